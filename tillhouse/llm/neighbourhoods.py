"""Build overlapping candidate groups such that any two similar texts share at least one group.

With shingles in a global order, rarest first, two similar sets must share several of their prefix shingles
(Wang, Li and Feng, 2012). A text whose prefix is mostly unique therefore has no match, which prunes most of a corpus
without shuffling any text. The remaining texts that share a shingle join the group of their minimum tag, so
near-duplicates are compared in a few groups rather than once per shared shingle. Finally, each text is removed from
the groups it is only weakly connected to.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lag,
    lead,
    log2,
    sort_array,
    when,
)

from tillhouse.llm.batches import bounded_slices, run_offsets
from tillhouse.llm.shingles import shingle_sets
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.storage.scratch import materialize

# Maximum number of frequent shingles sent to tasks. Shingle order affects only speed; any order finds every pair.
_MAX_FREQUENT = 2_000_000


class SimilarityConfig(NamedTuple):
    """Two texts are similar if their sets of `width`-word shingles have a Jaccard similarity of at least `min_percent`."""

    width: int = 5
    min_percent: int = 80

    def least_overlap(self, size: int) -> int:
        return -(-self.min_percent * size // 100)

    def prefix_length(self, size: int) -> int:
        return size - self.least_overlap(size) + self._surplus(size)

    def least_prefix_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set's prefix shares with the prefix of any similar set."""
        min_match_size = self.least_overlap(size)
        return min(min_match_size, self._surplus(min_match_size))

    def _surplus(self, size: int) -> int:
        return 7 + size * (100 - self.min_percent) // 500


def find_candidate_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `size` and sorted `groups` for each `tag` (a hash of `text`) that may have a similar text."""
    shared = materialize(
        _filter_shared_prefixes(_prefix_shingles(texts, config), config.min_percent)
    )
    shared_counts = shared.groupBy("tag", "needed").count()
    candidates = materialize(
        shared_counts.filter(col("count") >= col("needed")).select("tag")
    )
    postings = materialize(lookup_join(shared, candidates, ["tag"], "semi"))
    blocks = postings.groupBy("shingle").agg(
        F.min("tag").alias("group"), F.count("*").alias("holders")
    )
    members = salted_join(postings, blocks.filter("holders > 1"), ["shingle"], "inner")
    memberships = members.groupBy("tag", "group").agg(
        F.count("*").alias("shingles"),
        F.max("size").alias("size"),
        F.min("needed").alias("needed"),
    )
    # Similar texts share at least `needed` shingles. If each drops fewer than half that many, they still share a group.
    weakest_first = Window.partitionBy("tag").orderBy("shingles", desc("group"))
    retained = memberships.withColumn(
        "given_up", F.sum("shingles").over(weakest_first)
    ).filter("2 * given_up >= needed")
    return retained.groupBy("tag").agg(
        F.max("size").alias("size"), sort_array(collect_list("group")).alias("groups")
    )


def _distinct_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for chunk in bounded_slices(batch["text"]):
            encoded = batch["text"][chunk].dictionary_encode()
            _, first_indices = np.unique(encoded.indices.to_numpy(), return_index=True)
            yield batch["tag"][chunk].to_numpy()[first_indices], shingle_sets(
                encoded.dictionary, width
            )


def _frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by value, and their frequency levels, `floor(log2(count))`. Counts are
    summed over all batches in which a shingle repeats, so levels start at 1."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, sets in _distinct_shingle_sets(batches, width):
            sorted_shingles = np.sort(np.concatenate(sets))
            offsets = run_offsets(sorted_shingles)
            doc_freq = np.diff(offsets)
            yield pa.record_batch(
                {
                    "shingle": sorted_shingles[offsets[:-1][doc_freq > 1]],
                    "holders": doc_freq[doc_freq > 1],
                }
            )

    counts = texts.mapInArrow(
        count_repeated_shingles, "shingle long, holders long"
    ).groupBy("shingle")
    levels = materialize(
        counts.agg(floor(log2(F.sum("holders"))).cast("byte").alias("level"))
    )
    capacity, cutoff_level = _MAX_FREQUENT, 0
    for level, count in sorted(levels.groupBy("level").count().collect(), reverse=True):
        if (capacity := capacity - count) < 0:
            cutoff_level = level
            break
    table = levels.filter(col("level") > cutoff_level).toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), table["level"].to_numpy()


def _prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    frequent, levels = _frequent_shingles(texts, config.width)
    # Append a sentinel so that searchsorted always returns a valid index.
    frequent, levels = np.append(frequent, np.iinfo(np.int64).max), np.append(
        levels, np.int8(0)
    )

    def select_prefix(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.searchsorted(frequent, shingles)
        shingle_levels = levels[positions] * (frequent[positions] == shingles)
        prefix_indices = np.argsort(shingle_levels, kind="stable")[
            : config.prefix_length(len(shingles))
        ]
        return shingles[prefix_indices], shingle_levels[prefix_indices] > 0

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tags, sets in _distinct_shingle_sets(batches, config.width):
            prefixes, is_frequent = zip(*map(select_prefix, sets))
            sizes, lengths = [len(shingle_set) for shingle_set in sets], [
                len(prefix) for prefix in prefixes
            ]
            yield pa.record_batch(
                {
                    "shingle": np.concatenate(prefixes),
                    "is_frequent": np.concatenate(is_frequent),
                    "tag": np.repeat(tags, lengths),
                    "size": np.repeat(np.int32(sizes), lengths),
                    "needed": np.repeat(
                        np.int32([config.least_prefix_overlap(size) for size in sizes]),
                        lengths,
                    ),
                }
            )

    return texts.mapInArrow(
        emit_postings,
        "shingle long, is_frequent boolean, tag long, size int, needed int",
    )


def _filter_shared_prefixes(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Keep the prefix shingles that also appear in the prefix of another text of compatible size.

    Frequent shingles are assumed to be shared, which avoids the skew of sending all their rows to one task.
    """
    by_size = Window.partitionBy(
        "shingle", when(col("is_frequent"), col("tag"))
    ).orderBy("size", "tag")
    size, tag = col("size"), col("tag")
    has_smaller = (lag(tag).over(by_size) != tag) & (
        100.0 * lag(size).over(by_size) >= float(min_percent) * size
    )
    has_larger = (lead(tag).over(by_size) != tag) & (
        100.0 * size >= float(min_percent) * lead(size).over(by_size)
    )
    flagged = prefixes.withColumn(
        "is_shared", col("is_frequent") | has_smaller | has_larger
    )
    return (
        flagged.filter("is_shared")
        .select("shingle", "tag", "size", "needed")
        .distinct()
    )
