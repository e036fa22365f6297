"""Jobs that transform raw motion-sensor readings into frames, features and window tables.

Readings are deduplicated and results do not depend on arrival order. A reading is valid if its six
channels are finite. A frame is 128 consecutive valid readings; frames overlap by 50%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, split_part

from kinetrace.operators import frame_features, readings
from kinetrace.operators.feature_vectors import (
    feature_names,
    feature_ranges,
    build_feature_vectors,
    scale_features,
)
from kinetrace.operators.ordering import add_group_ordered_row_numbers
from kinetrace.operators.readings import (
    CHANNELS,
    array_mode,
    build_motion_frames,
    build_raw_frames,
)
from kinetrace.session import materialize, run_concurrently
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.tables import read_table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_samples")


def median_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove single-sample spikes from every channel with a three-point moving median."""
    return readings.despike(_read_samples(spark, data_dir))


def separate_gravity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each acceleration reading into gravity (below 0.3 Hz) and body motion (up to 20 Hz)."""
    return readings.split_gravity_and_body(_read_samples(spark, data_dir))


def jerk_and_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute jerk (rate of change) and three-axis magnitudes per reading and sensor."""
    return readings.jerks_and_magnitudes(_read_samples(spark, data_dir))


def frame_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the readings into frames, each with its start time and most frequent activity."""
    return build_raw_frames(
        _read_samples(spark, data_dir), carried=["ts", "activity"]
    ).select(
        "subject",
        "frame_no",
        get("ts", 0).alias("start_ts"),
        array_mode("activity").alias("activity"),
        *CHANNELS,
    )


def frame_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-domain summary statistics per frame and channel."""
    return frame_features.time_features(
        build_raw_frames(_read_samples(spark, data_dir))
    )


def frame_axis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal magnitude area and pairwise axis correlations per frame and sensor."""
    return frame_features.axis_features(
        build_raw_frames(_read_samples(spark, data_dir))
    )


def frame_ar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fourth-order autoregression per frame and channel; constant signals yield null."""
    return frame_features.ar_features(build_raw_frames(_read_samples(spark, data_dir)))


def frame_spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency-domain features per frame and channel to capture gait periodicity."""
    return frame_features.spectral_features(
        build_raw_frames(_read_samples(spark, data_dir))
    )


def frame_angle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frame's orientation relative to gravity, which distinguishes postures."""
    return frame_features.angle_features(
        build_motion_frames(_read_samples(spark, data_dir), clean=False)
    )


def sensor_window_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denoise readings, separate gravity and write per-frame means and standard deviations.

    Writes the ``sensor_windows`` table and a report on duplicate and invalid readings.
    """
    out = JobOutput.open(spark, output, "sensor_window_table")
    samples = _read_samples(spark, data_dir)
    frames = build_motion_frames(samples).withColumn("activity", array_mode("activity"))
    windows, _ = run_concurrently(
        spark,
        lambda: out.table("sensor_windows", frame_features.core_features(frames)),
        lambda: out.report("reading_quality", readings.reading_quality(samples)),
    )
    return windows


def extract_window_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranges_path: str | None = None,
) -> DataFrame:
    """Build a labelled table of 561 features per frame from raw readings, scaled to [-1, 1].

    The ``feature_windows`` table has the ``train_windows`` columns plus ``frame_no``, so the
    training jobs can read it. ``feature_ranges`` stores each feature's name and original range.
    Pass that table as ``ranges_path`` to apply the training scale to new readings; the scaled
    values may then fall outside [-1, 1].
    """
    out = JobOutput.open(spark, output, "extract_window_features")
    frames = build_motion_frames(_read_samples(spark, data_dir), jerks=True)
    unscaled = materialize(
        build_feature_vectors(frames.withColumn("activity", array_mode("activity")))
    )

    def load_or_create_ranges() -> DataFrame:
        if ranges_path:
            return spark.read.parquet(ranges_path)
        name = split_part(lit(" ".join(feature_names())), lit(" "), "feature_no")
        return out.table(
            "feature_ranges", feature_ranges(unscaled).withColumn("name", name)
        )

    ranges, numbered = run_concurrently(
        spark,
        load_or_create_ranges,
        lambda: add_group_ordered_row_numbers(
            unscaled, "subject", "frame_no", "row_id"
        ),
    )
    windows = numbered.select("row_id", "subject", "frame_no", "activity", "features")
    return out.table("feature_windows", scale_features(windows, ranges))
