"""Test tokenization and sequence packing: lossless round trips, the placement heuristic and packing efficiency."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
)
from tests.support import assert_rows_equal, read_table, settings
from tillhouse.llm import tokens
from tillhouse.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from tillhouse.llm.queries import packing_plan
from tillhouse.llm.tokens import tokenize_and_chunk


def tokenizer_file(name="byte_bpe_50k.json"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def expected_pieces(rows, capacity, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or tokenizer_file())
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield row["doc_id"], chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_contiguous(chunks, capacity):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_token_ids_match_tokenizer_output(spark, name):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "a",
        "the",
        "'s",
        "'",
        "7",
        ".",
        "é",
        "中",
        " ",
        "　",
        "\x85",
        "<|endoftext|>",
    ]
    parts += [",", "!", "'ll"]
    rows = edge_case_rows() + make_rows(
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)
    )
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows), 16, tokenizer_file=tokenizer_file(name)
    )
    assert_rows_equal(chunks_df, expected_pieces(rows, 16, tokenizer_file(name)))


def test_token_cache_returns_consistent_ids_across_batches(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", 100)
    rows = make_rows(generate_text(n, 60) for n in range(80))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            tokenize_and_chunk(make_documents_df(spark, rows, partitions=1), 64),
            expected_pieces(rows, 64),
        )


def test_chunks_round_trip_through_sequences(spark):
    rows = edge_case_rows() + make_rows(generate_text(n, 5 + n) for n in range(60))
    actual = []
    for sequence in assemble_sequences(
        pack_documents(make_documents_df(spark, rows), 128)
    ).collect():
        assert 4 * sequence.length == len(sequence.token_ids) <= 4 * 128
        ends = [*sequence.offsets[1:], sequence.length]
        actual += [
            (doc_id, sequence.token_ids[4 * a : 4 * b])
            for doc_id, a, b in zip(sequence.doc_ids, sequence.offsets, ends)
        ]
    assert Counter(actual) == Counter(
        (chunk[0], chunk[-1]) for chunk in expected_pieces(rows, 128)
    )


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    sequences = OpenSequences(20)
    gaps = defaultdict(lambda: 20)

    def compute_placement_cost(sequence, length):
        counts = Counter((gaps | {sequence: gaps[sequence] - length}).values())
        return sum(count**2 for gap, count in counts.items() if gap), gaps[sequence]

    for new_sequence_id in range(600):
        length = rng.randint(1, 20)
        costs = {
            sequence: compute_placement_cost(sequence, length)
            for sequence, gap in gaps.items()
            if gap >= length
        }
        selected_id, offset = sequences.place(length, new_sequence_id)
        assert (
            costs[selected_id] == min(costs.values())
            if costs
            else selected_id == new_sequence_id
        )
        assert offset == 20 - gaps[selected_id]
        gaps[selected_id] -= length


def test_balances_duplicate_chunks_across_shards_and_overwrites_offsets(spark):
    chunks_df = spark.range(600, numPartitions=1).selectExpr(
        "7 doc_id", "0 piece", "30 length", "'old' OFFSET", "id row"
    )
    packed_df = place_pieces(chunks_df, 100, shards=4)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "row",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(
        packed_df.selectExpr("spark_partition_id() shard").groupBy("shard").count(),
        [(n, 150) for n in range(4)],
    )
    assert assert_contiguous(packed_df.collect(), 100) == 200


def test_chunk_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="doesn't fit"):
        OpenSequences(20).place(21, 0)


def test_empty_input_returns_no_sequences(spark):
    assert_rows_equal(
        assemble_sequences(pack_documents(make_documents_df(spark, []))), []
    )


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, medium_dir):
    chunks = packing_plan(spark, medium_dir).collect()
    expected = [
        (*fields, zlib.crc32(ids))
        for *fields, ids in expected_pieces(read_table(medium_dir, "documents"), 2048)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert (
        assert_contiguous(chunks, 2048)
        <= 1.01 * sum(chunk.length for chunk in chunks) / 2048
    )
