"""Tests for quality signals, quantile sketches and thresholds. Low-quality text is synthetic."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kinetrace.llm import jobs, quality
from kinetrace.llm.quality_sql import BASE_QUALITY_COUNTS_SQL
from kinetrace.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.llm.brute_force import quality_counts
from tests.llm.samples import documents, generate_text, rows_of


def test_sketches_merge_exactly_and_keep_their_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    df = spark.createDataFrame(pa.table({"part": np.arange(3500) % 7, "value": values}))
    df = df.selectExpr("*", "'all' AS name")
    merged_df = merge_sketches(build_sketches(df, ["name", "part"], "value"), ["name"])
    assert sorted(merged_df.collect()) == sorted(
        build_sketches(df, ["name"], "value").collect()
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = estimate_quantiles(merged_df, ["name"], quantiles).first()
    for name, quantile in quantiles.items():
        exact = np.sort(values)[math.ceil(quantile * len(values)) - 1]
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR * 1.001)


def test_quality_counts_match_hand_computed_values(spark):
    texts = ["a b c a b c d", "x\n \nx\n \nx \n\nx", "é#\u00a0| <>"]
    texts += ["la la la la", "c a", "b c a b"]
    metrics = rows_of(quality.measure_quality(documents(spark, enumerate(texts))))
    assert [[row[name] for name in quality.COUNT_COLUMNS[:5]] for row in metrics] == [
        [7, 7, 0, 0, 6],
        [4, 4, 0, 2, 4],
        [2, 6, 4, 0, 0],
        [4, 8, 0, 0, 4],
        [2, 2, 0, 0, 0],
        [4, 4, 0, 0, 0],
    ]


@pytest.mark.parametrize("broadcast_groups", [quality.MAX_BROADCAST_GROUPS, 0])
def test_thresholds_are_per_group_with_language_fallback_for_small_groups(
    spark, monkeypatch, broadcast_groups
):
    def make_tabular_text(seed):
        return generate_text(80, seed).replace(" ", " | ")

    monkeypatch.setattr(quality, "MAX_BROADCAST_GROUPS", broadcast_groups)
    valid_rows = [(n, generate_text(60 + n, n), "aa", None) for n in range(200)]
    valid_rows += [(n, make_tabular_text(n), "aa", "tables") for n in range(200, 250)]
    valid_rows += [
        (300, generate_text(20_000, 0), "aa", None),
        (301, generate_text(90, 1), None, "rare"),
    ]
    low_quality_rows = [
        (400, make_tabular_text(0), "aa", None),
        (401, make_tabular_text(1), "aa", "rare"),
    ]
    low_quality_rows += [
        (402, generate_text(90, 2).upper(), "aa", None),
        (403, generate_text(49, 3), "aa", None),
    ]
    actual = rows_of(
        quality.drop_low_quality(documents(spark, valid_rows + low_quality_rows))
    )
    assert [tuple(row.values())[:4] for row in actual] == valid_rows


def test_job_matches_brute_force(spark, corpus, texts):
    def build_expected_row(doc_id, text):
        counts = quality_counts(text)
        return doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]

    actual = jobs.quality_rules(spark, corpus).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        build_expected_row(*row) for row in texts
    )
    assert all(row.kept == (not row.base_failed and not row.outlying) for row in actual)


def test_job_matches_reference_sql_and_quality_labels(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    actual = jobs.quality_rules(spark, data_dir).collect()
    assert sorted(row[:7] for row in actual) == sorted(
        conn.sql(BASE_QUALITY_COUNTS_SQL).fetchall()
    )
    labels = dict(
        conn.sql(f"SELECT doc_id, quality FROM '{data_dir}/labels.parquet'").fetchall()
    )
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98
