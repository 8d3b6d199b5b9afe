"""Detect license notices with an exact set-similarity join of text blocks and templates, using only Spark SQL functions.

A block matches a template if it contains a given fraction of the template's distinct words. With words ordered by
ascending document frequency, a match must contain one of the template's first few words (prefix filter), enough
template words in total (length filter), and enough of them after the first shared word (positional filter; Xiao, Wang,
Lin and Yu, 2008). The filters produce no false negatives, and the remaining candidates are verified exactly.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import nested_literal, let, sanitize_text
from tillhouse.llm.license_notices import PHRASES, TEMPLATES
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

# Runs of lowercase ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A line break after a full sentence, or a blank line. Other line breaks are treated as wrapping within a paragraph.
_PARAGRAPH_BREAK = r"[.!?\n][ \t\r]*+\n"

Templates = Sequence[tuple[str, str]]
_TokenizedTemplates = list[tuple[str, list[str]]]


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 90,
) -> DataFrame:
    """Return the license labels for each row of `docs`, from `find_matching_blocks` and literal phrase matches.

    `n_base` counts phrase occurrences, `first_word` and `last_word` are their minimum and maximum start offsets, and
    `base_labels` holds their labels. `labels` also includes those of the matching blocks. `score` is the highest
    containment among the matches: 1 for a phrase match and 0 if nothing matches.

    A null or empty text has no words, no labels and null offsets. Duplicate rows and rows with null ids each get the
    result for their own text. The threshold is inclusive. Other columns are ignored, and empty input returns an empty
    result.
    """
    tokenized = _tokenize_templates(templates, min_percent)
    keyed_docs = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_id"), "text"
    )
    features = keyed_docs.select(
        "doc_id", _tokenize_column(sanitize_text()).alias("words")
    ).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        let(col("words"), lambda words: _find_phrase_positions(words, phrases)).alias(
            "places"
        ),
        _filter_to_vocabulary(col("words"), tokenized),
    )
    features = materialize(features)
    matches = _match_templates(
        keyed_docs,
        tokenized,
        _order_by_document_frequency(features, tokenized),
        min_percent,
    ).groupBy("doc_id")
    match_summary = materialize(
        matches.agg(
            collect_set("label").alias("matched"), F.max("containment").alias("best")
        )
    )
    base_labels = array_distinct("places.label")
    return lookup_join(features, match_summary, ["doc_id"]).select(
        "doc_id.doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        sort_array(base_labels).alias("base_labels"),
        sort_array(array_union(base_labels, coalesce("matched", array()))).alias(
            "labels"
        ),
        when(size("places") > 0, 1.0)
        .otherwise(coalesce("best", lit(0.0)))
        .alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame, templates: Templates = TEMPLATES, min_percent: int = 90
) -> DataFrame:
    """Return the block-template matches with a containment of at least `min_percent`.

    The columns are `doc_id`, `paragraph`, `block_start` (word offset in the paragraph), `label` and `containment`.

    A paragraph's blocks are twice as long as the longest template and overlap by half, so a notice fits within one
    block regardless of its position or line wrapping. A match is dropped if another label in the same block matches a
    strict superset of its words; for example, LGPL takes precedence over GPL.
    """
    tokenized = _tokenize_templates(templates, min_percent)
    token_order = _order_by_document_frequency(
        docs.select(
            _filter_to_vocabulary(_tokenize_column(sanitize_text()), tokenized)
        ),
        tokenized,
    )
    return _match_templates(docs, tokenized, token_order, min_percent)


def _tokenize_templates(templates: Templates, min_percent: int) -> _TokenizedTemplates:
    tokenized = [(label, _tokenize(text)) for label, text in templates]
    if (
        not tokenized
        or not all(tokens for _, tokens in tokenized)
        or not 0 < min_percent <= 100
    ):
        raise ValueError(
            "the scan needs templates with words, and a percentage from 1 to 100"
        )
    return tokenized


def _match_templates(
    docs: DataFrame,
    templates: _TokenizedTemplates,
    token_order: list[str],
    min_percent: int,
) -> DataFrame:
    entries = _build_prefix_index(templates, token_order, min_percent)
    index_schema = "array<struct<token: string, place: int, label: string, template: array<string>, needed: int>>"
    # Safe to broadcast: the index size depends only on the caller's templates, not on the corpus.
    index = broadcast(
        docs.sparkSession.range(1).select(inline(nested_literal(entries, index_schema)))
    )

    stride = max(len(tokens) for _, tokens in templates)
    blocks = _candidate_blocks(
        docs, stride, token_order, sorted({entry["token"] for entry in entries})
    )
    probes = blocks.select("*", posexplode("block").alias("block_place", "token"))
    max_overlap = least(
        size("template") - col("place"), size("block") - col("block_place")
    )
    already_seen = arrays_overlap(
        F.slice("template", 1, col("place")), F.slice("block", 1, col("block_place"))
    )
    matches = (
        probes.join(index, "token")
        .filter(
            (size("block") >= col("needed"))
            & (max_overlap >= col("needed"))
            & ~already_seen
        )
        .withColumn("shared", array_intersect("template", "block"))
        .filter(size("shared") >= col("needed"))
    )
    return _keep_most_specific(matches)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _tokenize_column(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _vocabulary(templates: _TokenizedTemplates) -> list[str]:
    return sorted({token for _, tokens in templates for token in tokens})


def _filter_to_vocabulary(words: Column, templates: _TokenizedTemplates) -> Column:
    """Keep only template words. Other words cannot contribute to an overlap, so they need no ranking."""
    return array_intersect(
        words, nested_literal(_vocabulary(templates), "array<string>")
    ).alias("template_words")


def _order_by_document_frequency(
    docs: DataFrame, templates: _TokenizedTemplates
) -> list[str]:
    """Return the template vocabulary sorted by ascending document frequency."""
    counts = dict(
        docs.select(explode("template_words").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(_vocabulary(templates), key=lambda token: counts.get(token, 0))


def _build_prefix_index(
    templates: _TokenizedTemplates, token_order: list[str], min_percent: int
) -> list[dict]:
    rank = {token: pos for pos, token in enumerate(token_order)}
    entries = []
    for label, tokens in templates:
        template = sorted(set(tokens), key=rank.get)
        min_overlap = -(-min_percent * len(template) // 100)
        for pos, token in enumerate(template[: len(template) - min_overlap + 1]):
            entries.append(
                {
                    "token": token,
                    "place": pos,
                    "label": label,
                    "template": template,
                    "needed": min_overlap,
                }
            )
    return entries


def _candidate_blocks(
    docs: DataFrame, stride: int, token_order: list[str], prefix_tokens: list[str]
) -> DataFrame:
    """Return the blocks that contain a template prefix token, each reduced to its template words, rarest first."""

    def has_prefix_token(words: Column) -> Column:
        return exists(words, lambda word: word.isin(prefix_tokens))

    def split_into_blocks(words: Column) -> Column:
        def slice_block(start: Column) -> Column:
            return F.slice(words, start + 1, 2 * stride)

        def build_block(start: Column) -> Column:
            block = array_intersect(
                nested_literal(token_order, "array<string>"), slice_block(start)
            )
            return struct(start.cast("long").alias("block_start"), block.alias("block"))

        starts = when(
            has_prefix_token(words), sequence(lit(0), size(words) - 1, lit(stride))
        )
        return transform(
            F.filter(starts, lambda start: has_prefix_token(slice_block(start))),
            build_block,
        )

    paragraphs = docs.select(
        "doc_id",
        posexplode(split(sanitize_text(), _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    return paragraphs.select(
        "doc_id",
        "paragraph",
        inline(let(_tokenize_column(col("text")), split_into_blocks)),
    )


def _keep_most_specific(matches: DataFrame) -> DataFrame:
    def subsumes(other: Column, match: Column) -> Column:
        return (
            (size(other["shared"]) > size(match["shared"]))
            & (size(array_except(match["shared"], other["shared"])) == 0)
            & (other["label"] != match["label"])
        )

    match = struct(
        "label", (size("shared") / size("template")).alias("containment"), "shared"
    )
    block_keys = "doc_id", "paragraph", "block_start"
    by_block = matches.groupBy(*block_keys, "block").agg(
        collect_set(match).alias("matches")
    )
    most_specific = F.filter(
        "matches",
        lambda candidate: ~exists("matches", lambda other: subsumes(other, candidate)),
    )
    return by_block.select(*block_keys, inline(most_specific)).drop("shared")


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(tokens: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                (
                    get(words, start + offset) == token
                    for offset, token in enumerate(tokens)
                ),
            )

        starts = F.filter(sequence(lit(0), size(words) - 1), matches_at).cast(
            "array<long>"
        )
        occurrences = transform(
            starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )
        return when(array_contains(words, max(tokens, key=len)), occurrences).otherwise(
            empty_array
        )

    empty_array = nested_literal([], "array<struct<start: long, label: string>>")
    return concat(
        empty_array,
        *(
            find_occurrences(_tokenize(phrase), label)
            for phrase, label in phrases.items()
        )
    )
