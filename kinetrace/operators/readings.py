"""Cleaning, filtering and framing of raw accelerometer and gyroscope readings.

Each operation needs one shuffle. A subject's series is split into *tiles*, fixed-size ranges of
``sample_no`` that overlap by the few neighbouring readings a calculation needs. Group size is
therefore independent of series length, and readings are deduplicated before the shuffle.

A *segment* is a maximal series of valid readings with consecutive ``sample_no``. No calculation
crosses a segment boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    lead,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from kinetrace.functions.arrays import all_of, is_finite, magnitude, integer_divide
from kinetrace.functions.signals import (
    SAMPLE_RATE,
    jerk,
    low_pass,
    moving_median,
    settling_samples,
)
from kinetrace.session import ship_package

MIN_TILE_BITS = 11
FRAME_SIZE = 128
FRAME_STEP = 64
NOISE_CORNER_HZ = 20.0
GRAVITY_CORNER_HZ = 0.3


def axes(*signals: str) -> list[str]:
    """Return the column names for the x, y and z axes of each signal."""
    return [f"{signal}_{axis}" for signal in signals for axis in "xyz"]


SENSORS = ("acc", "gyro")
CHANNELS = axes(*SENSORS)
MOTION_CHANNELS = axes("body", "gravity", "gyro")
MOTION_AND_JERKS = [*MOTION_CHANNELS, *axes("body_jerk", "gyro_jerk")]


def is_valid_reading() -> Column:
    """Check that all six channels are finite."""
    return all_of(is_finite(channel) for channel in CHANNELS)


def reading_quality(samples: DataFrame) -> DataFrame:
    """Return one row counting distinct ``readings``, ``repeated`` rows and ``invalid`` readings."""
    counts_df = samples.groupBy("subject", "sample_no").agg(
        count("*").alias("copies"), count_if(is_valid_reading()).alias("valid")
    )
    return counts_df.agg(
        count("*").alias("readings"),
        zeroifnull(F.sum(col("copies") - 1)).alias("repeated"),
        count_if(col("valid") == 0).alias("invalid"),
    )


def _in_tile(sample_no: Column) -> Column:
    return sample_no.between(col("first_tick"), col("last_tick"))


def _build_tiles(
    samples: DataFrame, fields: Sequence[str], before: int, after: int
) -> DataFrame:
    """Collect sorted valid ``readings`` per subject and tile, overlapping by the given sample counts.

    A tile is at least three times as long as its overlap, which bounds the redundant work.
    """
    bits = max(MIN_TILE_BITS, (3 * (before + after)).bit_length())
    sample_no = col("sample_no")
    tile_ids = sequence(
        shiftright(sample_no - after, bits), shiftright(sample_no + before, bits)
    )
    return (
        samples.filter(is_valid_reading())
        .withColumn("tile", explode(tile_ids))
        .groupBy("subject", shiftleft("tile", bits).alias("first_tick"))
        .agg(sort_array(collect_set(struct("sample_no", *fields))).alias("readings"))
        .withColumn("last_tick", col("first_tick") + ((1 << bits) - 1))
    )


def _explode_tiles(
    tiles: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Explode tiles into one row per reading, adding ``columns`` before dropping the overlap."""
    exploded_df = tiles.select(
        "subject", "first_tick", "last_tick", inline_outer("readings")
    )
    trimmed_df = exploded_df.withColumns(columns or {}).filter(
        _in_tile(col("sample_no"))
    )
    return trimmed_df.drop("first_tick", "last_tick")


def _channels_at_offset(offset: int) -> Column:
    """Return the channels ``offset`` samples later, or null if that reading is missing or invalid."""
    tile_window = Window.partitionBy("subject", "first_tick").orderBy("sample_no")
    is_present = (
        lead("sample_no", offset).over(tile_window) == col("sample_no") + offset
    )
    return when(
        is_present,
        struct(
            *(lead(name, offset).over(tile_window).alias(name) for name in CHANNELS)
        ),
    )


def despike(samples: DataFrame) -> DataFrame:
    """Apply a three-point moving median to every channel, leaving segment endpoints unchanged."""

    def median(channel: str) -> Column:
        left = col("earlier")[channel]
        current = col(channel)
        right = col("later")[channel]
        median_value = greatest(
            least(left, current), least(greatest(left, current), right)
        )
        return when(left.isNotNull() & right.isNotNull(), median_value).otherwise(
            current
        )

    tiles = _build_tiles(samples, CHANNELS, before=1, after=1)
    readings = _explode_tiles(
        tiles, {"earlier": _channels_at_offset(-1), "later": _channels_at_offset(1)}
    )
    return readings.select(
        "subject", "sample_no", *(median(name).alias(name) for name in CHANNELS)
    )


def jerks_and_magnitudes(
    samples: DataFrame, sample_rate: float = SAMPLE_RATE
) -> DataFrame:
    """Compute the magnitude, jerk (change per second) and jerk magnitude per reading and sensor."""

    def build_sensor_struct(sensor: str) -> Column:
        jerks = [
            (col(name) - col("earlier")[name]) * sample_rate for name in axes(sensor)
        ]
        return struct(
            lit(sensor).alias("sensor"),
            magnitude(*axes(sensor)).alias("magnitude"),
            *(axis_jerk.alias(name) for axis_jerk, name in zip(jerks, axes("jerk"))),
            magnitude(*jerks).alias("jerk_magnitude"),
        )

    readings = _explode_tiles(
        _build_tiles(samples, CHANNELS, before=1, after=0),
        {"earlier": _channels_at_offset(-1)},
    )
    return readings.select(
        "subject", "sample_no", inline(array(*map(build_sensor_struct, SENSORS)))
    )


def _build_motion_tiles(
    samples: DataFrame, median: bool, denoise: bool, after: int, jerks: bool = False
) -> DataFrame:
    """Build tiles of body, gravity and gyro channels; ``jerks`` adds body and gyro derivatives.

    The filters are recursive (IIR), but their state decays. Each tile has enough warm-up samples for
    earlier input to fall below floating-point precision, so it matches one pass over the segment.
    """
    ship_package(samples.sparkSession)
    warmup_samples = settling_samples(GRAVITY_CORNER_HZ) + settling_samples(
        NOISE_CORNER_HZ
    )
    tiles = _build_tiles(
        samples, ["activity", *CHANNELS], warmup_samples, after + median
    )
    output_channels = MOTION_AND_JERKS if jerks else MOTION_CHANNELS

    def separate_gravity(segment: np.ndarray) -> np.ndarray:
        segment = moving_median(segment) if median else segment
        acc, gyro = np.split(
            low_pass(segment, NOISE_CORNER_HZ) if denoise else segment, 2
        )
        gravity = low_pass(acc, GRAVITY_CORNER_HZ)
        derivatives = [jerk(acc - gravity), jerk(gyro)] if jerks else []
        return np.vstack([acc - gravity, gravity, gyro, *derivatives])

    def apply_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, tile in enumerate(batch["readings"]):
                sample_nos, activity, *channels = tile.values.flatten()
                gaps = np.flatnonzero(np.diff(sample_nos) != 1) + 1
                motion = np.hstack(
                    [
                        separate_gravity(segment)
                        for segment in np.hsplit(np.array(channels), gaps)
                    ]
                )
                readings = pa.StructArray.from_arrays(
                    [sample_nos, activity, *motion],
                    ["sample_no", "activity", *output_channels],
                )
                column = pa.ListArray.from_arrays([0, len(readings)], readings)
                yield batch.slice(row_index, 1).set_column(2, "readings", column)

    fields = ", ".join(f"{name} double" for name in output_channels)
    readings_type = f"array<struct<sample_no bigint, activity int, {fields}>>"
    schema = (
        f"subject bigint, first_tick bigint, readings {readings_type}, last_tick bigint"
    )
    return tiles.mapInArrow(apply_filters, schema)


def split_gravity_and_body(samples: DataFrame) -> DataFrame:
    """Split each reading's denoised acceleration into low-frequency gravity and body motion."""
    readings = _explode_tiles(
        _build_motion_tiles(samples, median=False, denoise=True, after=0)
    )
    return readings.select("subject", "sample_no", *axes("gravity", "body"))


def _tiles_to_frames(
    tiles: DataFrame, fields: Sequence[str], size: int, step: int
) -> DataFrame:
    def slice_frame(first_reading: Column, index: Column) -> Column:
        sample_no = first_reading["sample_no"]
        is_complete = (
            get("readings", index + (size - 1))["sample_no"] - sample_no == size - 1
        )
        is_frame_start = (sample_no % step == 0) & _in_tile(sample_no)
        return when(is_frame_start & is_complete, F.slice("readings", index + 1, size))

    frames = explode(array_compact(transform("readings", slice_frame)))
    frame = col("frame")
    return tiles.select("subject", frames.alias("frame")).select(
        "subject",
        integer_divide(frame[0]["sample_no"], step).alias("frame_no"),
        *(frame[name].alias(name) for name in fields),
    )


def build_raw_frames(
    samples: DataFrame,
    carried: Sequence[str] = (),
    size: int = FRAME_SIZE,
    step: int = FRAME_STEP,
) -> DataFrame:
    """Build one row per ``size`` consecutive valid readings starting at ``step * frame_no``.

    The six channels and the ``carried`` columns become time-ordered arrays.
    """
    fields = [*carried, *CHANNELS]
    return _tiles_to_frames(
        _build_tiles(samples, fields, before=0, after=size - 1), fields, size, step
    )


def build_motion_frames(
    samples: DataFrame, clean: bool = True, jerks: bool = False
) -> DataFrame:
    """Build frames of ``activity`` codes and body, gravity and gyro channels.

    With ``clean``, a moving median and the noise filter run before gravity is separated. With
    ``jerks``, whole segments are differentiated before framing, so a frame's first jerk is valid.
    """
    tiles = _build_motion_tiles(
        samples, median=clean, denoise=clean, after=FRAME_SIZE - 1, jerks=jerks
    )
    output_channels = MOTION_AND_JERKS if jerks else MOTION_CHANNELS
    return _tiles_to_frames(
        tiles, ["activity", *output_channels], FRAME_SIZE, FRAME_STEP
    )


def array_mode(values: Column | str) -> Column:
    """Return an array's most frequent non-null value (smallest on ties), or null if it has none."""
    sort_keys = transform(
        array_compact(array_distinct(values)),
        lambda value: struct(F.size(array_remove(values, value)), value.alias("code")),
    )
    return array_min(sort_keys)["code"]
