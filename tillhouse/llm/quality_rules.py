"""Rule-based document quality checks and host-level blocking, using only Spark SQL functions.

If most of a host's pages fail the rules, its remaining pages are rejected too. Failure rates are noisy for small
hosts, so every rate is shrunk towards a beta prior estimated from all hosts (empirical Bayes).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_repeat,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    let,
    sanitize_text,
    extract_words,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

_WINDOW_WORDS = 3
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Document quality thresholds, and the smoothed failure rate above which a host is blocked."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.7
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def base_rules(self) -> dict[str, Column]:
        return {
            "short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
        }

    def rules(self) -> dict[str, Column]:
        min_chars, max_chars = (
            length * col("n_words") for length in self.mean_word_length
        )
        return self.base_rules() | {
            "symbols": col("n_symbols") > self.max_symbols_per_word * col("n_words"),
            "duplicate_lines": col("n_dup_lines")
            > self.max_duplicate_line_share * col("n_lines"),
            "word_length": ~col("word_chars").between(min_chars, max_chars),
        }


def apply_quality_rules(
    docs: DataFrame,
    source_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the `text_counts` metrics, failed rules and host status for each row of `docs`.

    `source_col` names a column of URLs or host names. A document is `kept` if it fails no rule and its host isn't
    blocked; `base_failed` flags it as short or repetitive. Texts are read once and never shuffled.

    Null text is treated as empty, and so too short. Documents without a host are checked against the rules only.
    Duplicate rows and null ids are each counted and evaluated. A value exactly at a threshold passes. Other columns
    are ignored, and empty input produces empty output.
    """
    counts_df = materialize(
        text_counts(docs, col("doc_id"), extract_host(col(source_col)).alias("host"))
    )
    failed_rules = array_compact(
        array(
            *(when(condition, name) for name, condition in thresholds.rules().items())
        )
    )
    checked_df = counts_df.withColumns(
        {
            "base_failed": array_contains(
                array(*thresholds.base_rules().values()), True
            ),
            "failed_rules": failed_rules,
        }
    )
    failed = size("failed_rules") > 0
    host_stats = evaluate_hosts(
        checked_df.select("host", failed.alias("failed")),
        thresholds.max_host_failure_rate,
    )
    blocked = coalesce("host_blocked", lit(False))
    joined_df = lookup_join(
        checked_df,
        host_stats.select("host", "host_failure_rate", "host_blocked"),
        ["host"],
    )
    return joined_df.select(
        *checked_df.columns,
        "host_failure_rate",
        blocked.alias("host_blocked"),
        (~failed & ~blocked).alias("kept")
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate `failed` flags by `host` into counts, a posterior mean failure rate and a `host_blocked` flag."""
    agg_exprs = F.count("*").alias("n_documents"), count_if("failed").alias("n_failed")
    hosts = materialize(
        rule_results.filter(col("host").isNotNull()).groupBy("host").agg(*agg_exprs)
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("n_failed") + alpha) / (col("n_documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the beta distribution of the hosts' true failure rates by the method of moments (Kleinman, 1973).

    Hosts are weighted equally, so the largest can't dominate the prior. The sampling variance expected for
    hosts of these sizes is subtracted.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, mean_inverse_size = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, strength = _PRIOR_STRENGTH_BOUNDS
    if 0 < mean < 1 and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            strength = min(strength, max(min_strength, 1 / correlation - 1))
    return mean * strength, (1 - mean) * strength


def extract_host(source: Column) -> Column:
    """Return the lower-case host of a URL or bare host name, without `www.` or `m.`, or null if it is empty."""
    source = trim(source.cast("string"))
    host = when(source.contains("://"), try_parse_url(source, lit("HOST"))).otherwise(
        source
    )
    return nullif(
        regexp_replace(lower(host), r"^(www\d?|m)\.(?=.+\..)|\.$", ""), lit("")
    )


def text_counts(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return `passthrough_cols` and the `text` metrics used by the quality rules.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (lines containing a word),
    `n_dup_lines` (those that duplicate an earlier line) and `n_repeat_words` (words in any repeated trigram).
    """
    text = sanitize_text()
    parsed_df = docs.select(
        struct(*passthrough_cols).alias("carried"),
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _duplicate_ngram_words),
    }
    return parsed_df.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _duplicate_ngram_words(text_words: Column) -> Column:
    """Count words in duplicate n-grams by sorting within the row: cheaply by hash first, then the candidates by text."""

    def hash_ngram(_: Column, start: Column) -> Column:
        ngram = (get(text_words, start + offset) for offset in range(_WINDOW_WORDS))
        return shiftleft(xxhash64(*ngram), 32).bitwiseOR(start.cast("long"))

    def resolve_ngram(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(0x7FFFFFFF).cast("int")
        ngram = concat_ws(
            " ", *(get(text_words, start + offset) for offset in range(_WINDOW_WORDS))
        )
        return struct(ngram.alias("window"), start.alias("start"))

    ngram_count = greatest(size(text_words) - (_WINDOW_WORDS - 1), lit(0))
    candidates = _filter_duplicates_by_key(
        transform(array_repeat(lit(0), ngram_count), hash_ngram),
        lambda x: shiftright(x, 32),
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, resolve_ngram), lambda x: x["window"]
    )
    word_positions = transform(
        duplicates["start"], lambda start: sequence(start, start + (_WINDOW_WORDS - 1))
    )
    return size(array_distinct(flatten(word_positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Sorting the elements must also order them by key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, idx: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, idx - 1)), key(get(sorted_values, idx + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), keep_duplicates)
