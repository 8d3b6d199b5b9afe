"""End-to-end tests for the corpus pipeline. The toxic text and email address are synthetic."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
    make_arrow_table,
)
from tests.llm.test_toxicity import labelled_rows
from tests.support import assert_rows_equal
from tillhouse.storage.scratch import materialize


def write_data_folder(data_dir, rows, labels):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(make_arrow_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in labels], schema),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows, labels = labelled_rows(240)
    pii_text = f"{generate_text(900, 200)} write to ann@example.com"
    rows += edge_case_rows() + make_rows([pii_text, pii_text, f"Dear {pii_text}"], 1000)
    data_dir = write_data_folder(tmp_path, rows, labels)
    docs = make_documents_df(spark, rows)
    results = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }

    assert Counter(row["doc_id"] for row in rows) - id_counts["toxicity"] == Counter(
        range(0, 240, 4)
    )
    assert id_counts["toxicity"] - id_counts["ngram_jaccard_join"] == Counter(
        [1001, 1002, 9100]
    )
    (redacted,) = set(results["pii"]) - set(results["ngram_jaccard_join"])
    assert id_counts["pii"] == id_counts["ngram_jaccard_join"]
    assert redacted.text.endswith(" to [EMAIL]") and redacted.n_chars == len(
        redacted.text
    )
    assert (
        set(results["source_mixing"]) <= set(results["pii"])
        and max(Counter(results["source_mixing"]).values()) == 2
    )

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected_token_counts = Counter(
        token
        for row in results["source_mixing"]
        for token in [*tokenizer.encode(row.text or "").ids, 0]
    )
    assert (
        Counter(
            np.frombuffer(
                b"".join(row.token_ids for row in results["best_fit_packing"]), "<u4"
            ).tolist()
        )
        == expected_token_counts
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_data_folder(tmp_path, [], [])), []
    )
