"""Helpers for comparing results and reading job output."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from kinetrace.sources.tables import FEATURE_COUNT, SCHEMAS


def run_sql(data_dir: str, sql: str):
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return conn.sql(sql).to_arrow_table()


def _values_match(found, expected) -> bool:
    if isinstance(found, list) and isinstance(expected, list):
        return (
            found == expected
            or len(found) == len(expected)
            and all(map(_values_match, found, expected))
        )
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def _row_sort_key(row: dict) -> list[str]:
    return [repr(value) for value in row.values() if isinstance(value, (int, str))]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        sorted(table.to_pylist(), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row!s:.300} != {expected_row!s:.300}"


def frame(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def stack_vectors(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list())


def load_usable_windows(
    data_dir: str, table: str = "train_windows", labelled: bool = True
) -> pd.DataFrame:
    """Load valid windows sorted by row id, adding seven-class and focus labels when labelled."""
    windows = pd.read_parquet(f"{data_dir}/{table}.parquet").sort_values("row_id")
    valid_mask = [
        v is not None and np.isfinite(v).sum() == len(v) == FEATURE_COUNT
        for v in windows.features
    ]
    windows = windows[valid_mask]
    if labelled and "activity" in windows:
        windows = windows[windows.activity.between(1, 12)]
        codes = windows.activity.astype(int)
        windows = windows.assign(
            label=codes.clip(upper=7), focus=(codes == 4) + 2 * (codes == 5)
        )
    return windows.reset_index(drop=True)


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Measure shuffle write and task result bytes for Spark jobs run inside the block.

    The yielded counter is populated on exit, under the keys ``shuffled`` and ``collected``.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    byte_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield byte_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        byte_counts.update(
            shuffled=stage.shuffleWriteBytes(), collected=stage.resultSize()
        )


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def report(output_dir: Path, name: str) -> list[dict]:
    return [
        json.loads(line) for line in read_output_lines(output_dir / "reports" / name)
    ]


def predict_nearest_centroid(
    data_dir: str, label: str = "label", labels=None
) -> np.ndarray:
    """Predict the class with the nearest training centroid for each valid test window."""
    train = load_usable_windows(data_dir)
    test = load_usable_windows(data_dir, "test_windows")
    labels = train[label] if labels is None else labels(train)
    centroids = pd.DataFrame(stack_vectors(train.features)).groupby(labels).mean()
    distances = np.linalg.norm(
        stack_vectors(test.features)[:, None] - centroids.to_numpy(), axis=2
    )
    return centroids.index.to_numpy()[distances.argmin(axis=1)]
