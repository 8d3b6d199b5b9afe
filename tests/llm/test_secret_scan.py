"""Tests for secret scanning. All credentials and credential-like strings here are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, rand

from tests.llm.samples import (
    assert_native_plans,
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
)
from tests.support import assert_rows_equal
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.forest import fit_forest
from tillhouse.llm.secret_scan import (
    find_candidates,
    scan_secrets,
    score_candidates,
    train_secret_filter,
)
from tillhouse.storage.scratch import materialize


def make_labelled_candidates(spark, seed, count):
    """Build a DataFrame of labelled candidates. Some differ only in their preceding words, others only in their path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        hexadecimal = rng.randbytes(rng.randint(8, 20)).hex()
        alphanumeric = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(12, 40))
        )
        label, path, line = rng.choice(
            [
                (1, "app/main.py", f'token = "{hexadecimal}"'),
                (0, "app/main.py", f'checksum = "{hexadecimal}"'),
                (1, "app/main.py", f"password={alphanumeric}"),
                (0, "tests/fixtures.py", f"password={alphanumeric}"),
                (
                    0,
                    "app/main.py",
                    f"password={rng.choice(['your', 'default', 'get'])}_secret_value",
                ),
            ]
        )
        rows += make_rows(
            [f"{generate_text(i, 9)} {line} {generate_text(i, 5)}"], 2 * i + label, path
        )
    return find_candidates(make_documents_df(spark, rows)).withColumn(
        "label", col("doc_id") % 2
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_filter(
        make_labelled_candidates(spark, 0, 800), max_examples=600
    )


def test_accuracy_on_held_out_candidates(spark, model):
    scored_rows = score_candidates(
        make_labelled_candidates(spark, 1, 300), model
    ).collect()
    assert (
        len(scored_rows) == 300
        and np.mean([(row.score >= 0.5) == row.label for row in scored_rows]) >= 0.98
    )


def test_candidate_offsets_are_in_code_points(spark):
    text = "é😀 pwd='s3cr3t-pw' https://example.com/x Donaudampfschifffahrt a=b 0123456789abcdef01=="
    candidates = (
        find_candidates(make_documents_df(spark, make_rows([text]) * 2))
        .orderBy("start")
        .collect()
    )
    assert [row.value for row in candidates] == ["s3cr3t-pw", "0123456789abcdef01=="]
    assert all(text[row.start : row.end] == row.value for row in candidates)
    assert candidates[0].before == "é😀 pwd='" and candidates[1].after == ""


def test_returns_one_result_per_edge_case_row(spark, crowded, model):
    line = 'token = "3f9a1c77d02be4586a1f09cd"'
    secret_row = {
        "doc_id": None,
        "text": f"{line} checksum = 3f9a1c77d02be4586a1f09cd",
        "source": None,
    }
    long_text = f"{generate_text(0, 30_000)} {line}"
    scanned_df = scan_secrets(
        make_documents_df(
            spark,
            edge_case_rows() + [secret_row, secret_row] + make_rows([long_text], 9100),
        ),
        model,
    )
    expected = [(row["doc_id"], 0, []) for row in edge_case_rows()] + [
        (None, 2, [9])
    ] * 2
    expected += [(9100, 1, [len(long_text) - 25])]
    assert_rows_equal(
        scanned_df.select("doc_id", "n_candidates", "secrets.start"), expected
    )


def test_handles_empty_input_and_empty_training_set(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = train_secret_filter(
        find_candidates(empty_df).withColumn("label", lit(1))
    )
    assert_rows_equal(scan_secrets(empty_df, untrained_model), [])
    assert_rows_equal(
        score_candidates(make_labelled_candidates(spark, 0, 1), untrained_model).select(
            "score"
        ),
        [(0.5,)],
    )


def test_forest_expression_matches_mllib_probabilities(spark):
    features_df = spark.range(500, numPartitions=1).select(
        array(*(rand(seed) for seed in range(3))).alias("features")
    )
    train_df = materialize(
        features_df.withColumn(
            "label", expr("double(features[0] * features[1] > 0.3 * rand(9))")
        )
    )
    vectors_df = train_df.withColumn("vector", array_to_vector("features"))
    mllib_model = RandomForestClassifier(
        featuresCol="vector", numTrees=7, maxDepth=5, minInstancesPerNode=3, seed=0
    ).fit(vectors_df)
    forest = fit_forest(train_df, trees=7, depth=5)
    difference = vector_to_array("probability")[1] - forest.probability(col("features"))
    assert (
        mllib_model.transform(vectors_df).agg(F.max(F.abs(difference))).first()[0]
        < 1e-12
    )


def test_scan_uses_no_python_udfs(spark, small_dir, model, written_plans):
    materialize(scan_secrets(read_documents(spark, small_dir), model))
    assert_native_plans(written_plans)
