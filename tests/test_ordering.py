"""Test that chunked calculations match a single pass over each full series."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinetrace.operators.ordering import (
    add_group_ordered_row_numbers,
    add_row_numbers,
    range_chunks,
)
from kinetrace.operators.sequences import find_runs, smooth_short_runs
from kinetrace.operators.windows import lag_features

SERIES = st.dictionaries(
    st.integers(-(2**63), 2**63 - 1) | st.integers(0, 200),
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.sampled_from([4, 4, 4, 5, None])),
    min_size=1,
    max_size=150,
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def table(spark, series):
    rows = [(row_id, *fields) for row_id, fields in series.items()]
    return spark.createDataFrame(rows, "row_id long, subject long, value int").coalesce(
        2
    )


def group_by_subject(series):
    ordered = sorted(
        (subject, row_id, value) for row_id, (subject, value) in series.items()
    )
    return [list(rows) for _, rows in groupby(ordered, lambda row: row[0])]


@few_examples
@given(series=SERIES)
def test_lags_and_leads_are_edge_padded_per_subject(spark, series):
    expected = {
        row[1]: tuple(
            rows[min(max(i + offset, 0), len(rows) - 1)][2]
            for offset in (-1, -2, -3, 1, 2)
        )
        for rows in group_by_subject(series)
        for i, row in enumerate(rows)
    }
    lagged = lag_features(table(spark, series), ["value"], lags=3, leads=2).collect()
    assert len(lagged) == len(series)
    assert {row.row_id: row[3:] for row in lagged} == expected


@few_examples
@given(series=SERIES)
def test_runs_match_a_single_pass(spark, series):
    expected = []
    for rows in group_by_subject(series):
        labelled = (row for row in rows if row[2] is not None)
        runs = [list(run) for _, run in groupby(labelled, lambda row: row[2])]
        padded_labels = [None, *(run[0][2] for run in runs), None]
        expected += [
            (
                run[0][0],
                run_no,
                padded_labels[run_no],
                run[0][1],
                run[-1][1],
                len(run),
                padded_labels[run_no - 1],
                padded_labels[run_no + 1],
            )
            for run_no, run in enumerate(runs, 1)
        ]
    assert (
        sorted(map(tuple, find_runs(table(spark, series), "value").collect()))
        == expected
    )


@few_examples
@given(series=SERIES)
def test_row_numbers_are_consecutive_and_follow_sort_order(spark, series):
    df = table(spark, series)
    numbered = add_row_numbers(df).select("line_no", "row_id").collect()
    assert sorted(numbered) == list(enumerate(sorted(series), 1))
    grouped = (
        add_group_ordered_row_numbers(df, "subject", "row_id", "no")
        .select("no", "row_id")
        .collect()
    )
    assert sorted(grouped) == list(
        enumerate(
            (
                row[1]
                for subject_rows in group_by_subject(series)
                for row in subject_rows
            ),
            1,
        )
    )


@pytest.mark.parametrize(
    ("labels", "max_length", "expected"),
    [
        ("44544", 1, "44444"),
        ("55744", 1, "55744"),
        ("445455", 1, "445455"),
        ("44455444", 1, "44455444"),
        ("444554446444", 2, "444444444444"),
        ("4455444", 2, "4455444"),
        ("44456444", 2, "44456444"),
    ],
)
def test_smooths_only_short_runs_between_longer_runs_with_same_label(
    spark, labels, max_length, expected
):
    df = table(spark, {row_id: (1, int(label)) for row_id, label in enumerate(labels)})
    smoothed = (
        smooth_short_runs(df, "value", max_length=max_length)
        .orderBy("row_id")
        .collect()
    )
    assert "".join(str(row.smoothed_class) for row in smoothed) == expected


def test_range_chunks_are_balanced_for_skewed_ids(spark):
    df = spark.range(30_000).select(
        (col("id") + (col("id") % 3 == 0).cast("long") * 10**15).alias("id")
    )
    chunk_sizes = df.groupBy(range_chunks(df, "id")).count()
    assert chunk_sizes.agg(F.max("count")).first()[0] < 30_000 / 16
