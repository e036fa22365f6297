"""Test that streams match batch results however input arrives, restarting after each file."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinetrace.operators.overrides import corrections
from kinetrace.plans import evaluation, sensors
from kinetrace.sources.tables import read_table
from kinetrace.streaming import frames, predictions
from tests.odd_tables import odd_tables
from tests.support import frame, stack_vectors


@pytest.fixture
def deliveries(write_rows, tmp_path):
    """Return a helper that writes an edge-case table in thirds, yielding its directory each time."""

    def write_batches(table_name, preprocess=list):
        rows = preprocess(odd_tables()[table_name])
        for batch_no in range(3):
            batch = rows[batch_no * len(rows) // 3 : (batch_no + 1) * len(rows) // 3]
            write_rows(tmp_path / table_name / f"{batch_no}.parquet", table_name, batch)
            yield str(tmp_path / table_name)

    return write_batches


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize("max_delay", [None, "1 day"])
def test_each_frame_is_emitted_once_from_out_of_order_readings(
    spark, odd_dir, deliveries, output, max_delay
):
    for input_dir in deliveries("sensor_samples"):
        result = frames.stream_sensor_frames(
            spark, input_dir, output, max_delay=max_delay
        )
    key_cols = ["subject", "frame_no", "start_ts"]
    actual = frame(result, *key_cols)
    expected = frame(sensors.frame_samples(spark, odd_dir), *key_cols)
    acc, gyro = (
        np.linalg.norm(
            [stack_vectors(expected[f"{sensor}_{axis}"]) for axis in "xyz"], axis=0
        )
        for sensor in ("acc", "gyro")
    )
    assert actual[key_cols].equals(expected[key_cols])
    np.testing.assert_allclose(
        actual.iloc[:, 3:].T, [acc.mean(axis=1), acc.max(axis=1), gyro.mean(axis=1)]
    )


def test_redelivered_readings_do_not_emit_duplicate_frames(
    spark, odd_dir, deliveries, output
):
    for input_dir in deliveries(
        "sensor_samples", lambda rows: sorted(rows, key=lambda row: row[2]) * 2
    ):
        result = frames.stream_sensor_frames(spark, input_dir, output)
    expected = sensors.frame_samples(spark, odd_dir).select("subject", "frame_no")
    assert sorted(result.select("subject", "frame_no").collect()) == sorted(
        expected.collect()
    )


def test_each_correction_is_emitted_once_regardless_of_arrival_order(
    spark, odd_dir, deliveries, output
):
    table_names = ("scored_windows", "specialist_scores")
    for input_dirs in zip(*map(deliveries, table_names)):
        result = predictions.stream_confident_override(spark, *input_dirs, output)
    expected = corrections(
        *(read_table(spark, odd_dir, name) for name in table_names),
        predictions.LIVE_SPECIALIST,
    )
    assert (
        sorted(result.collect())
        == sorted(expected.select(result.columns).collect())
        != []
    )


@pytest.mark.parametrize("max_delay", [None, "1 day"])
def test_training_metrics_count_duplicate_rows_once(
    spark, odd_dir, deliveries, output, max_delay
):
    for input_dir in deliveries("training_logits"):
        result = predictions.stream_training_monitor(
            spark, input_dir, output, max_delay=max_delay
        )
    key_cols = ["run_id", "epoch", "phase", "used"]
    actual = frame(result, *key_cols)
    expected = frame(
        evaluation.epoch_losses(spark, odd_dir).filter("used > 0"), *key_cols
    )
    assert actual[key_cols].equals(expected[key_cols])
    np.testing.assert_allclose(actual.focal_loss, expected.focal_loss)


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, odd_dir, deliveries, output
):
    batches = deliveries("training_logits")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            predictions.stream_training_monitor,
            spark,
            next(batches),
            output,
            interval="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            for _ in batches:
                query.processAllAvailable()
        finally:
            query.stop()
    expected = evaluation.epoch_losses(spark, odd_dir).agg(F.sum("used")).first()
    assert future.result().agg(F.sum("used")).first() == expected
