"""Small test corpora. All text, names, numbers and credentials are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row size copies key digest tag node score label features words host kept spans place path origin length offset "
    "n_links component_id quality target _salt"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed, num_words):
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        parts += [word, rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]]
    return "".join(parts[:-1])


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_rows(texts, first_id=0, source="web"):
    return [
        {"doc_id": first_id + n, "text": text, "source": source}
        for n, text in enumerate(texts)
    ]


def edge_case_rows(long_words=30_000):
    """Return rows covering nulls, blank text, unusual whitespace, a very long text, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two words here é 😀",
        "a\x00b \x1c c",
        generate_text(1, long_words),
    ]
    duplicate_row = {"doc_id": 9100, "text": generate_text(2, 80), "source": "web"}
    return [
        *make_rows(texts, 9000),
        duplicate_row,
        duplicate_row,
        duplicate_row | {"text": generate_text(3, 70)},
        {"doc_id": None, "text": generate_text(4, 60), "source": "web"},
        {"doc_id": -5, "text": generate_text(5, 90), "source": None},
        {"doc_id": None, "text": None, "source": None},
    ]


def make_arrow_table(rows):
    rows_with_length = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in rows
    ]
    return pa.Table.from_pylist(rows_with_length, DOCUMENT_SCHEMA)


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame, adding `CONFLICTING_COLUMNS` to expose column name collisions."""
    extra_columns = {name: lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(make_arrow_table(rows))
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def assert_native_plans(plans):
    assert plans and not [
        plan
        for plan in plans
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    ]
