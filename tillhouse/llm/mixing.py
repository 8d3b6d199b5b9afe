"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit within its target. To fill the remainder, each document gets
an exponentially distributed key with its quality as the rate, and documents are selected in key order until the
target is met. The ordering uses only keys and sizes and reduces to one cutoff key per source, so the documents
themselves are only joined to a table with one row per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import (
    SYMBOL_PATTERN,
    let,
    ratio_or_zero,
    sanitize_text,
    extract_words,
)
from tillhouse.operators.running import (
    count_before,
    sum_before,
    with_sliced_running_aggregates,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

_MIN_QUALITY = 1e-6
_SEED_COLUMNS = ["origin", "ticket"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a budget of `volume` times the corpus size across sources, each capped at `max_epochs`.

    If `weights` is a dict, it maps source names to weights, and unlisted sources are excluded. If it is a sequence,
    the weights are assigned round-robin to the sources in name order, with null last.
    """

    weights: dict[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, dict) else self.weights
        )
        if not values or min(values) < 0 or self.volume < 0 or self.max_epochs < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def text_metrics() -> Column:
    """Return a struct of the text's `size` in words and a `quality` score that penalizes repetition and symbols."""
    text = sanitize_text()

    def compute_metrics(words: Column) -> Column:
        size = F.size(words)
        # Unlike the plain type-token ratio, the ratio of logarithms is nearly independent of text length.
        diversity = ratio_or_zero(log1p(F.size(array_distinct(words))), log1p(size))
        symbol_ratio = ratio_or_zero(regexp_count(text, lit(SYMBOL_PATTERN)), size)
        return struct(
            size.alias("size"),
            (F.pow(diversity, 2) / (1 + symbol_ratio)).alias("quality"),
        )

    return let(extract_words(text), compute_metrics)


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), metrics: Column | None = None
) -> DataFrame:
    """Return the sampling plan, with one row per row of `docs`.

    The columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `copies` and `quality`.

    `metrics` is a struct of `size` and `quality`, defaulting to `text_metrics()`. Documents are never split, so a
    source misses its target by at most half the size of the document at the cutoff. The result is deterministic for
    a given seed, regardless of partitioning.

    A null text has size 0, and a null source is treated like any other source. A source without words gets no copies.
    Rows with the same source, id and text each get their own sampling key, however many there are. Rows with null or
    non-positive quality are sampled last. Other columns are ignored, and empty input returns an empty result.
    """
    scored_docs = materialize(_measure_documents(docs, col("doc_id"), config, metrics))
    keyed_docs = _with_sampling_keys(scored_docs, _find_duplicate_seeds(scored_docs))
    return _with_copy_counts(keyed_docs, _sampling_cutoffs(keyed_docs, config)).select(
        col("row").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "origin.source",
        "copies",
        "quality",
    )


def mix(
    docs: DataFrame, config: MixConfig = MixConfig(), metrics: Column | None = None
) -> DataFrame:
    """Return each row of `docs` as many times as `plan_mix` specifies, with all columns unchanged."""
    scored_docs = _measure_documents(docs, struct("*"), config, metrics)
    doc_stats = materialize(scored_docs.drop("row"))
    duplicate_seeds = _find_duplicate_seeds(doc_stats)
    plan = _with_copy_counts(
        _with_sampling_keys(scored_docs, duplicate_seeds),
        _sampling_cutoffs(_with_sampling_keys(doc_stats, duplicate_seeds), config),
    )
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _measure_documents(
    docs: DataFrame, payload: Column, config: MixConfig, metrics: Column | None
) -> DataFrame:
    """Compute each row's `origin`, `size`, `quality` and `ticket`, the hash that seeds its sampling key."""
    scored_docs = docs.select(
        payload.alias("row"),
        # Wrap the source in a struct so that a null source joins and sorts like any other.
        struct(
            isnull("source").alias("unnamed"),
            col("source").cast("string").alias("source"),
        ).alias("origin"),
        xxhash64(lit(config.seed), "doc_id", sanitize_text()).alias("ticket"),
        (text_metrics() if metrics is None else metrics).alias("measure"),
    )
    quality = greatest(
        nanvl(col("measure.quality").cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )
    return scored_docs.select(
        "row",
        *_SEED_COLUMNS,
        greatest(col("measure.size").cast("long"), lit(0)).alias("size"),
        quality.alias("quality"),
    )


def _find_duplicate_seeds(scored_docs: DataFrame) -> DataFrame | None:
    """Return the seeds shared by more than one row, or None if all seeds are unique."""
    duplicate_seeds = materialize(
        scored_docs.groupBy(*_SEED_COLUMNS).count().filter("count > 1").drop("count")
    )
    return None if duplicate_seeds.isEmpty() else duplicate_seeds


def _with_sampling_keys(
    scored_docs: DataFrame, duplicate_seeds: DataFrame | None
) -> DataFrame:
    """Add the exponential sampling `key`. Rows with duplicate seeds are reseeded first so each gets its own key."""
    if duplicate_seeds is not None:
        reseeded = _reseed_duplicates(
            lookup_join(scored_docs, duplicate_seeds, _SEED_COLUMNS, "semi")
        )
        scored_docs = lookup_join(
            scored_docs, duplicate_seeds, _SEED_COLUMNS, "left_anti"
        ).unionByName(reseeded)
    uniform = (shiftrightunsigned("ticket", 12) + 0.5) / 2.0**52
    return scored_docs.withColumn("key", -log(uniform) / col("quality"))


def _reseed_duplicates(duplicates: DataFrame) -> DataFrame:
    # The serial number only breaks ties between identical rows, so reruns produce the same mix.
    tiebreakers = {
        "content": xxhash64(to_json(struct("*"))),
        "serial": monotonically_increasing_id(),
    }
    with_tiebreakers = materialize(duplicates.withColumns(tiebreakers))
    order_by = ["size", "quality", *tiebreakers]
    ranked = with_sliced_running_aggregates(
        with_tiebreakers, _SEED_COLUMNS, order_by, {"earlier": count_before()}
    )
    return ranked.withColumn("ticket", xxhash64("ticket", "earlier")).select(
        *duplicates.columns
    )


def _with_copy_counts(keyed_docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
    return lookup_join(keyed_docs, cutoffs, ["origin"]).withColumn(
        "copies", col("epochs") + extra_copy
    )


def _sampling_cutoffs(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target, number of full `epochs` and `last_key` cutoff for its partial epoch, if any."""
    targets = _source_targets(keyed_docs, config)
    key_sizes = keyed_docs.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    key_sizes = with_sliced_running_aggregates(
        key_sizes, ["origin"], ["key"], {"before": sum_before(col("size"))}
    )
    remainder = col("target") - col("epochs") * col("source_size")
    reduces_error = coalesce("before", lit(0)) + col("size") / 2 < remainder
    cutoffs = (
        lookup_join(key_sizes, targets, ["origin"])
        .filter(reduces_error)
        .groupBy("origin")
        .agg(F.max("key").alias("last_key"))
    )
    return materialize(targets.join(cutoffs, "origin", "left"))


def _source_targets(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    sizes = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(sizes, config.weights))
    cap = config.max_epochs * col("source_size").cast("double")
    target = least(cap, _words_per_weight(sources, cap, config.volume) * col("weight"))
    epochs = floor(ratio_or_zero(target, col("source_size"))).cast("int")
    return sources.select(
        "origin", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _with_weights(
    sources: DataFrame, weights: dict[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, dict):
        cases = (
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_sliced_running_aggregates(
        sources, [], ["origin"], {"rank": count_before()}
    )
    weight_index = coalesce("rank", lit(0)) % len(weights)
    return ranked.withColumn(
        "weight",
        get(lit([float(weight) for weight in weights]), weight_index.cast("int")),
    )


def _words_per_weight(sources: DataFrame, cap: Column, volume: float) -> float:
    """Return the budget per unit of weight, redistributing capped sources' excess until no more sources hit their cap."""
    rate = 0.0
    while True:
        is_capped = cap <= rate * col("weight")
        remaining_budget, uncapped_weight = sources.agg(
            volume * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= rate:
            return rate
        rate = remaining_budget / uncapped_weight
