"""Operators on window tables: validation, labels, lags and model inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    flatten,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from kinetrace.functions.arrays import is_finite_vector, integer_divide
from kinetrace.functions.labels import LABEL_SCHEMES, is_activity
from kinetrace.functions.matrices import splitmix64_hash
from kinetrace.functions.randomness import DEFAULT_SEED, random_long
from kinetrace.operators.ordering import add_row_numbers, with_bounded_window_columns
from kinetrace.session import ship_package
from kinetrace.sources.tables import FEATURE_COUNT

UNLABELLED = -1


def rejection_reason(windows: DataFrame, width: int = FEATURE_COUNT) -> Column:
    """Return a window's first validation failure, or null if valid. Checks labels if present."""
    checks = [
        ("no_features", col("features").isNotNull()),
        ("bad_width", size("features") == width),
        ("bad_value", is_finite_vector("features", width)),
    ]
    if "activity" in windows.columns:
        checks.insert(0, ("bad_activity", is_activity("activity")))
    return coalesce(
        *(when(is_valid, None).otherwise(reason) for reason, is_valid in checks)
    )


def filter_valid_windows(windows: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Keep windows with exactly ``width`` finite features and, if labelled, a known activity."""
    if "activity" in windows.columns:
        windows = windows.filter(is_activity("activity"))
    return windows.filter(is_finite_vector("features", width))


def filter_invalid_windows(windows: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Return the windows that ``filter_valid_windows`` drops, with a ``reason`` column."""
    return windows.withColumn("reason", rejection_reason(windows, width)).filter(
        col("reason").isNotNull()
    )


def filter_classes(
    rows: DataFrame, classes: Iterable, label_col: str = "label"
) -> DataFrame:
    """Keep rows whose label is one of ``classes``."""
    return rows.filter(col(label_col).isin(list(classes)))


def count_labels_by_scheme(windows: DataFrame) -> DataFrame:
    """Compute window count, distinct subjects and share of rows per labelling scheme and label."""
    labels = [
        struct(
            lit(scheme).alias("scheme"),
            when(is_activity("activity"), label_fn("activity"))
            .otherwise(UNLABELLED)
            .alias("label"),
        )
        for scheme, label_fn in LABEL_SCHEMES.items()
    ]
    return (
        windows.groupBy("subject", "activity")
        .count()
        .select("subject", "count", inline(array(*labels)))
        .groupBy("scheme", "label")
        .agg(
            F.sum("count").alias("windows"), count_distinct("subject").alias("subjects")
        )
        .withColumn(
            "share",
            col("windows") / F.sum("windows").over(Window.partitionBy("scheme")),
        )
    )


def lag_features(
    rows: DataFrame,
    columns: Sequence[str] = ("features",),
    lags: int = 2,
    leads: int = 0,
    key: str = "subject",
    order: str = "row_id",
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``<column>_lag1``, ``<column>_lag2``, ... and ``<column>_lead1``, ... per key.

    Offsets past the start or end of a series are padded with its first or last row. A null
    value in an existing neighbouring row stays null.
    """

    def build_offset_columns(window_spec: WindowSpec) -> dict[str, Column]:
        result = {}
        for suffix, shift_fn, max_offset in (("lag", lag, lags), ("lead", lead, leads)):
            for column in columns:
                value = col(column)
                for offset in range(1, max_offset + 1):
                    row_exists = shift_fn(order, offset).over(window_spec).isNotNull()
                    value = when(
                        row_exists, shift_fn(column, offset).over(window_spec)
                    ).otherwise(value)
                    result[f"{column}_{suffix}{offset}"] = value
        return result

    if not lags and not leads:
        return rows
    return with_bounded_window_columns(
        rows, key, order, build_offset_columns, lags, leads, chunk
    )


def assemble_features(
    rows: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Concatenate numeric and array ``columns``, in order, into one ``array<double>`` column."""
    parts = [
        (
            col(column)
            if isinstance(rows.schema[column].dataType, ArrayType)
            else array(column)
        )
        for column in columns
    ]
    return rows.withColumn(
        output_col, concat(*(part.cast("array<double>") for part in parts))
    )


@dataclass(frozen=True)
class DesignSpec:
    """Model input layout: a window's features and optional ``flag``, plus their lags and leads."""

    flag: bool = True
    lags: int = 2
    leads: int = 0

    def __post_init__(self):
        if self.lags < 0 or self.leads < 0:
            raise ValueError("lags and leads must not be negative")

    @property
    def width(self) -> int:
        """Length of the assembled feature vector."""
        return (FEATURE_COUNT + self.flag) * (1 + self.lags + self.leads)

    def vectors(
        self,
        windows: DataFrame,
        output_col: str = "features",
        chunk: Column | None = None,
    ) -> DataFrame:
        """Add the model input vector: the current window, then its lags, then its leads."""
        columns = ["features", "flag"] if self.flag else ["features"]
        suffixes = [f"lag{offset}" for offset in range(1, self.lags + 1)]
        suffixes += [f"lead{offset}" for offset in range(1, self.leads + 1)]
        offset_columns = [
            f"{column}_{suffix}" for suffix in suffixes for column in columns
        ]
        lagged = lag_features(windows, columns, self.lags, self.leads, chunk=chunk)
        return assemble_features(lagged, [*columns, *offset_columns], output_col).drop(
            *offset_columns
        )


BASE_DESIGN = DesignSpec(flag=False, lags=0)


def window_sequences(
    windows: DataFrame, length: int, chunk: Column | None = None
) -> DataFrame:
    """Split each subject's labelled windows into sequences of ``length``; the last may be shorter."""
    if length < 1:
        raise ValueError("a sequence has at least one window")
    numbered = add_row_numbers(windows, name="place", keys=["subject"], chunk=chunk)
    members = sort_array(collect_list(struct("row_id", "label", "features")))
    return (
        numbered.groupBy(
            "subject", integer_divide(col("place") - 1, length).alias("sequence_no")
        )
        .agg(members.alias("members"))
        .select(
            "subject",
            "sequence_no",
            col("members.row_id").alias("row_ids"),
            col("members.label").alias("labels"),
            flatten("members.features").alias("features"),
        )
    )


def segment_signal(
    rows: DataFrame, column: str, width: int, length: int, channels: int = 1
) -> DataFrame:
    """Explode each vector into one row per non-overlapping ``segment`` of ``length`` time steps.

    Vectors and segments are both channel-major: ``channels`` equal-length signals, concatenated.
    """
    if length < 1 or channels < 1 or width % (length * channels):
        raise ValueError(
            f"{width} values do not divide into {channels} x {length} segments"
        )
    num_steps = width // channels
    vector = when(size(column) == width, col(column)).otherwise(
        raise_error(lit(f"{column} must hold {width} values"))
    )
    segments = transform(
        sequence(lit(1), lit(num_steps), lit(length)),
        lambda start: concat(
            *(
                F.slice(vector, start + channel * num_steps, length)
                for channel in range(channels)
            )
        ),
    )
    return rows.select("*", posexplode(segments).alias("segment_no", "segment")).drop(
        column
    )


def perturb(
    rows: DataFrame,
    deviation: float = 0.1,
    column: str = "features",
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add independent Gaussian noise to every element, preserving nulls, NaNs and infinities.

    Each draw is a hash of the seed, the row's integer ``key`` and the element's position.
    """
    ship_package(rows.sparkSession)

    @arrow_udf("array<double>")
    def add_noise(vectors: pa.Array, row_seeds: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        offsets = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
        positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        hashes = splitmix64_hash(np.repeat(row_seeds.to_numpy(), lengths), positions)
        radius = np.sqrt(-2 * np.log(((hashes >> 24) + 0.5) / 2**39))
        noise = deviation * radius * np.cos(2 * np.pi / 2**24 * (hashes % 2**24))
        values = pc.add(vectors.flatten(), noise)
        return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

    return rows.withColumn(column, add_noise(column, random_long(seed, "noise", key)))
