"""Sum-of-squares packing of documents into training sequences (Csirik, Johnson, Kenyon, Orlin, Shor, Weber, 2006).

Given N(g) open sequences with a gap of g free tokens, each chunk is placed to minimise the sum of all N(g)².
This keeps many different gap sizes available, so most later chunks find an exact fit. The published algorithm
targets unbounded streams and may open a sequence just to create a gap. A corpus is finite, so this version opens
one only when a chunk fits no open sequence.

Chunks are distributed evenly across shards, each representative of the corpus's length distribution. A task streams
through one shard and stores only the ids of its open sequences, all of which stay open until the shard ends.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillhouse.llm.tokens import tokenize_and_chunk

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_SHARD = 20_000


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Run `tokenize_and_chunk` and add each chunk's `sequence_id` and `offset` from `place_pieces`, keeping token ids."""
    chunks = tokenize_and_chunk(
        docs, capacity, tokenizer_file=tokenizer_file, end_id=end_id
    )
    return place_pieces(chunks, capacity, shard_count(docs))


def shard_count(docs: DataFrame, docs_per_shard: int = DOCUMENTS_PER_SHARD) -> int:
    """Return the shard count for about `docs_per_shard` each, so task size and padding don't grow with the corpus."""
    return max(1, -(-docs.count() // docs_per_shard))


def place_pieces(chunks: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign a `sequence_id` and a contiguous `offset` to every row with a `length` of 1 to `capacity`.

    Chunks are placed longest first, with ties ordered by `doc_id` and `piece`. Among equal-cost placements, the
    tightest fit is chosen. Duplicate rows are placed separately. Other columns are passed through, except that the
    two new ones replace any of the same name. A null or out-of-range length fails the job.
    """

    @arrow_udf("sequence_id long, offset long")
    def pack_partition(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        sequences = OpenSequences(capacity)
        for lengths, row_ids in batches:
            placements = np.array(
                list(map(sequences.place, lengths.to_pylist(), row_ids.to_pylist())),
                np.int64,
            )
            yield pa.StructArray.from_arrays(
                list(placements.reshape(-1, 2).T), ["sequence_id", "offset"]
            )

    # Round-robin partitioning avoids key skew, and Spark keeps it deterministic across task retries.
    partitioned_df = chunks.repartition(shards).sortWithinPartitions(
        desc("length"), "doc_id", "piece"
    )
    numbered_df = partitioned_df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("serial")
    )
    packed_df = numbered_df.select(
        "row", pack_partition("row.length", "serial").alias("place")
    )
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "place.*"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `token_ids`, and the `doc_ids` and `offsets` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class OpenSequences:
    """The partially filled sequences of one shard, indexed by gap (remaining capacity)."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._ids = defaultdict(list)
        # For each gap size, the change in the sum of squares from adding or removing a sequence with that gap.
        # Full sequences aren't counted.
        self._on_entering = np.ones(capacity + 1)
        self._on_leaving = np.full(capacity + 1, np.inf)
        self._on_entering[0] = 0

    def place(self, length: int, new_sequence_id: int) -> tuple[int, int]:
        """Place a chunk and return its sequence id and offset. A newly opened sequence uses `new_sequence_id`."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit a sequence of {self._capacity}"
            )
        gap = length + int(
            np.argmin(self._on_leaving[length:] + self._on_entering[:-length])
        )
        if self._ids[gap]:
            sequence_id = self._ids[gap].pop()
            self._recount(gap)
        else:
            sequence_id, gap = new_sequence_id, self._capacity
        if gap > length:
            self._ids[gap - length].append(sequence_id)
            self._recount(gap - length)
        return sequence_id, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._ids[gap])
        self._on_entering[gap] = 2 * count + 1
        self._on_leaving[gap] = 1 - 2 * count if count else np.inf
