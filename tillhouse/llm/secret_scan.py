"""Detect credentials in text: a high-recall regex finds candidates and a random forest filters out false positives.

The forest is trained on labelled findings. Its features include a candidate's length, character class transitions,
dictionary coverage, document path and surrounding words. Scanning uses only Spark SQL functions and shuffles
candidates, never full texts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import let, ratio_or_zero, sanitize_text
from tillhouse.llm.forest import Forest, fit_forest
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

# Words that commonly appear in identifiers, placeholders and references.
DICTIONARY = tuple("""
    access account admin api application auth base build cache change check class client config connection content
    context count create data default demo dummy enabled enter env error event example factory fake false field file
    format from get handler here http index info insert internal item key list load local login manager message method
    model name none null number object option pass password path placeholder private process project property provider
    public read redacted replace request required resource response result sample secret server service session set
    settings state store string system table test the todo token true type update user value version with word your
    """.split())

_ASSIGNMENT = r"""[=:][ \t]*+["']?+"""
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Matches an assigned value, or any long token that isn't a plain word.
_CANDIDATE = (
    rf"""{_ASSIGNMENT}(?!//)[!-~&&[^"',;&=:]]{{8,}}+={{0,2}}"""
    rf"|(?<!{_TOKEN_CHARACTER})(?![A-Z]?+[a-z]*+(?!{_TOKEN_CHARACTER})){_TOKEN_CHARACTER}{{16,}}+={{0,2}}"
)
_CONTEXT_CHARS = 48

# Published key and token prefixes, and keywords that make a secret more or less likely.
_ISSUER_PREFIX = "^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|eyJ|npm_|pypi-)"
_SECRET_KEYWORD_PATTERN = "pass|pwd|secret|token|key|auth|bearer|credential"
_BENIGN_KEYWORD_PATTERN = (
    r"commit|sha\d|md5|hash|checksum|digest|etag|uuid|revision|(\b|_)id\b"
)
_EXAMPLE_KEYWORD_PATTERN = "example|sample|dummy|placeholder|fake"
_EXAMPLE_PATH = "test|spec|fixture|mock|example|sample|docs?/|readme"
_SETTINGS_PATH = (
    r"\.env|config|settings|secret|credential|deploy|\.(ya?ml|ini|properties|pem)$"
)


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to build its features."""

    forest: Forest
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets for scoring or labelling.

    Returns `doc_id`, `path` (from `path_col`), `start` and `end` in code points (end exclusive), the `value`,
    and the context `before` and `after` it. Rows are deduplicated by id, path and text. A null or empty
    text has no candidates.
    """
    text = sanitize_text()

    def attach_context(matches: Column) -> Column:
        def build_match_structs(gaps: Column) -> Column:
            return transform(
                matches,
                lambda match, i: struct(
                    i.alias("number"),
                    match.alias("match"),
                    (length(gaps[i]) + length(match)).alias("advance"),
                    right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
                ),
            )

        return when(
            size(matches) > 0, let(split(text, _CANDIDATE), build_match_structs)
        )

    match_rows = docs.select(
        "doc_id",
        col(path_col).cast("string").alias("path"),
        xxhash64("text").alias("text_hash"),
        inline(let(regexp_extract_all(text, lit(_CANDIDATE), 0), attach_context)),
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "text_hash").orderBy("number")
    )
    assignment_prefix = regexp_extract("match", f"^{_ASSIGNMENT}", 0)
    value = substr("match", length(assignment_prefix) + 1)
    return match_rows.distinct().select(
        "doc_id",
        "path",
        (end - length(value)).alias("start"),
        end.alias("end"),
        value.alias("value"),
        concat("before", assignment_prefix).alias("before"),
        "after",
    )


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = 20_000,
) -> SecretFilter:
    """Train a filter on `find_candidates` rows with a `label`: 1 for a secret and 0 for a false positive.

    Samples at most `max_examples` rows by hash. Rows with any other label are ignored.
    """
    labelled = findings.filter("label IN (0, 1)").select(
        "value", "before", "after", "path", "label"
    )
    sampled = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_examples)
    examples = materialize(
        sampled.select(
            _build_features(dictionary).alias("features"), col("label").cast("double")
        )
    )
    return SecretFilter(fit_forest(examples), tuple(dictionary))


def score_candidates(candidates: DataFrame, model: SecretFilter) -> DataFrame:
    """Add `score`, the probability that a candidate is a secret. A null path or context is treated as empty."""
    return candidates.withColumn(
        "score", model.forest.probability(_build_features(model.dictionary))
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan `docs` and return `doc_id`, `n_candidates`, the maximum `score` and `secrets` for each input row.

    `secrets` lists the `start`, `end` and `score` of every candidate at or above the threshold, in text order. The
    secret values are omitted so that the report can be shared.

    A null or empty text has no candidates and scores 0. Duplicate rows and rows with null ids each get the result
    for their own text. Other columns are ignored, and empty input produces empty output.
    """
    row_key = struct(
        "doc_id", xxhash64(isnull(path_col), path_col, "text").alias("row_hash")
    )
    keyed = docs.select(row_key.alias("doc_id"), col(path_col).alias("path"), "text")
    scored = score_candidates(find_candidates(keyed, "path"), model)
    secret = when(col("score") >= threshold, struct("start", "end", "score"))
    per_doc = scored.groupBy("doc_id").agg(
        count("*").alias("n_candidates"),
        F.max("score").alias("score"),
        collect_list(secret).alias("secrets"),
    )
    return lookup_join(keyed.select("doc_id"), materialize(per_doc), ["doc_id"]).select(
        "doc_id.doc_id",
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
        coalesce("score", lit(0.0)).alias("score"),
        sort_array(coalesce("secrets", array())).alias("secrets"),
    )


def _build_features(dictionary: Sequence[str]) -> Column:
    value = coalesce("value", lit(""))
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )
    preceding_words = regexp_extract(before, r"(\w+\W+)?\w*\W*$", 0)
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def match_ratio(pattern: str) -> Column:
        return ratio_or_zero(regexp_count(value, lit(pattern)), length(value))

    features = (
        length(value),
        size(array_distinct(split(value, ""))),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("[0-9A-Fa-f]"),
        match_ratio("(?i)[aeiou]"),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(.)(?=\1)"),
        1
        - ratio_or_zero(
            length(regexp_replace(value, f"(?i){dictionary_pattern}", "")),
            length(value),
        ),
        value.rlike(_ISSUER_PREFIX),
        path.rlike(_EXAMPLE_PATH),
        path.rlike(_SETTINGS_PATH),
        before.rlike(f"{_ASSIGNMENT}$"),
        preceding_words.rlike(_SECRET_KEYWORD_PATTERN),
        preceding_words.rlike(_BENIGN_KEYWORD_PATTERN),
        concat_ws(" ", before, lower(value), after).rlike(_EXAMPLE_KEYWORD_PATTERN),
    )
    return array(*(feature.cast("double") for feature in features))
