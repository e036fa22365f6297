"""Framing of streaming sensor readings, which may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    sequence,
    shiftleft,
    shiftright,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kinetrace.functions.arrays import magnitude
from kinetrace.functions.signals import SAMPLE_RATE
from kinetrace.operators.readings import FRAME_SIZE, FRAME_STEP, axes, is_valid_reading
from kinetrace.session import ship_package
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.tables import FILES_PER_BATCH, stream_table
from kinetrace.streaming.running import append_stream, deduplicate_map_side

# State is keyed by subject and 2,048-sample span, so state per key is bounded for any series length.
SPAN_BITS = 11
FRAMES_PER_SPAN = (1 << SPAN_BITS) // FRAME_STEP
SPAN_MILLIS = ((1 << SPAN_BITS) + FRAME_SIZE) * 1000 // SAMPLE_RATE
READING_DTYPE = np.dtype(
    [("offset", "<i4"), ("micros", "<i8"), ("acc", "<f8"), ("gyro", "<f8")]
)
STATE_SCHEMA = "emitted binary, waiting binary"
SUMMARY_SCHEMA = (
    "subject bigint, frame_no bigint, start_ts bigint, "
    "acc_mean double, acc_max double, gyro_mean double"
)


def _emit_complete_frames(
    expires: bool, key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    prev_state = state.get if state.exists else (bytes(FRAMES_PER_SPAN), b"")
    emitted = np.frombuffer(prev_state[0], bool).copy()
    readings = np.frombuffer(prev_state[1], READING_DTYPE)
    for batch in arrivals:
        new_readings = (
            batch[list(READING_DTYPE.names)]
            .to_records(index=False)
            .astype(READING_DTYPE)
        )
        readings = np.concatenate([readings, new_readings])
        readings = readings[np.unique(readings["offset"], return_index=True)[1]]

    frame_starts = np.arange(FRAMES_PER_SPAN) * FRAME_STEP
    start_idx, end_idx = np.searchsorted(
        readings["offset"], [frame_starts, frame_starts + FRAME_SIZE]
    )
    ready_idx = np.flatnonzero((end_idx - start_idx == FRAME_SIZE) & ~emitted)
    emitted[ready_idx] = True
    positions = np.arange(len(readings))[:, None]
    is_pending = (
        (positions >= start_idx[~emitted]) & (positions < end_idx[~emitted])
    ).any(axis=1)
    state.update((emitted.tobytes(), readings[is_pending].tobytes()))
    if expires:
        max_event_time_ms = int(readings["micros"].max()) // 1000
        state.setTimeoutTimestamp(
            max(max_event_time_ms + SPAN_MILLIS, state.getCurrentWatermarkMs() + 1)
        )
    if not len(ready_idx):
        return

    frames = readings[start_idx[ready_idx, None] + np.arange(FRAME_SIZE)]
    subject, span = key
    yield pd.DataFrame(
        {
            "subject": subject,
            "frame_no": span * FRAMES_PER_SPAN + ready_idx,
            "start_ts": frames["micros"][:, 0],
            "acc_mean": frames["acc"].mean(axis=1),
            "acc_max": frames["acc"].max(axis=1),
            "gyro_mean": frames["gyro"].mean(axis=1),
        }
    )


def summarize_frames(samples: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Emit a motion summary for each frame in a stream of readings as soon as it is complete.

    By default, late readings are always accepted. Setting ``max_delay`` (e.g. '24 hours') adds a
    watermark: readings behind it are dropped and state for expired spans is evicted.
    """
    ship_package(samples.sparkSession)
    sample_no = col("sample_no")
    spans = sequence(
        shiftright(sample_no - FRAME_STEP, SPAN_BITS), shiftright(sample_no, SPAN_BITS)
    )
    valid_samples = deduplicate_map_side(
        samples.where(is_valid_reading()), ["subject", "sample_no"]
    )
    readings = (
        (valid_samples.withWatermark("ts", max_delay) if max_delay else valid_samples)
        .withColumn("span", explode(spans))
        .select(
            "subject",
            "span",
            (sample_no - shiftleft("span", SPAN_BITS)).alias("offset"),
            unix_micros("ts").alias("micros"),
            magnitude(*axes("acc")).alias("acc"),
            magnitude(*axes("gyro")).alias("gyro"),
            *(["ts"] if max_delay else []),
        )
    )
    timeout = (
        GroupStateTimeout.EventTimeTimeout if max_delay else GroupStateTimeout.NoTimeout
    )
    summaries = readings.groupBy("subject", "span").applyInPandasWithState(
        partial(_emit_complete_frames, bool(max_delay)),
        SUMMARY_SCHEMA,
        STATE_SCHEMA,
        "append",
        timeout,
    )
    return summaries.withColumn("start_ts", timestamp_micros("start_ts"))


def stream_sensor_frames(
    spark: SparkSession,
    inbox: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Group readings from ``inbox`` into frames and write each complete frame's summary once."""
    job_output = JobOutput.open(spark, output, "stream_sensor_frames")
    samples = stream_table(spark, inbox, "sensor_samples", files_per_batch)
    return append_stream(
        summarize_frames(samples, max_delay), job_output, "frame_summaries", interval
    )
