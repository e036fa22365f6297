"""Parser for tab-separated window files: a header line, then one window per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, regexp_replace, size, split, trim, when

from kinetrace.functions.arrays import is_finite_vector
from kinetrace.operators.joins import salted_join
from kinetrace.sources.tables import FEATURE_COUNT

OK = "ok"

SUBJECT_FIELD = r"\A *[0-9]{1,18} *\z"
ACTIVITY_FIELD = r"\A *0*([1-9]|1[0-2]) *\z"
# Casts are permissive, so reject any character that cannot appear in a plain decimal number.
NON_NUMERIC = r"[^0-9eE+\-. \t]"


def _count_leading_fields(lines: DataFrame, num_features: int) -> DataFrame:
    """Return the number of fields before the features in each file (null for an invalid header)."""
    feature_header = " ".join(f"F{i}" for i in range(1, num_features + 1))
    header = trim(regexp_replace("line", r"\s+", " "))
    num_leading = when(header == f"subject {feature_header}", 1).when(
        header == f"subject activity {feature_header}", 2
    )
    return (
        lines.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.max(num_leading).alias("lead"))
    )


def parse_window_lines(
    lines: DataFrame, num_features: int = FEATURE_COUNT
) -> DataFrame:
    """Parse rows of ``file_name``, ``line_no`` and ``line`` using each file's header.

    Returns one row per non-blank data line, with a ``status`` of 'ok', 'bad_header', 'bad_width'
    or 'bad_value'. Only 'ok' rows have ``subject``, ``features`` and, in labelled files,
    ``activity``. The lines of a large file are distributed across all tasks.
    """
    is_data_line = (col("line_no") > 1) & col("line").rlike(r"\S")
    key_cols = ["file_name", "line_no"]
    # Join headers to the line keys first, so the wide rows are shuffled only for deduplication.
    leading_counts = salted_join(
        lines.select(key_cols).distinct(),
        _count_leading_fields(lines, num_features),
        *key_cols,
    )
    data_lines = (
        lines.filter(is_data_line)
        .dropDuplicates(key_cols)
        .join(leading_counts.hint("shuffle_hash"), key_cols, "left")
    )
    num_leading = col("lead")
    parsed = (
        data_lines.withColumn("text", regexp_replace("line", r"\r\z", ""))
        .withColumn("fields", split("text", "\t"))
        .withColumn(
            "features",
            F.slice("fields", num_leading + 1, num_features).try_cast("array<double>"),
        )
    )
    subject = get("fields", 0)
    activity = when(num_leading == 2, get("fields", 1))
    has_valid_values = (
        subject.rlike(SUBJECT_FIELD)
        & (activity.isNull() | activity.rlike(ACTIVITY_FIELD))
        & ~col("text").rlike(NON_NUMERIC)
        & is_finite_vector("features", num_features)
    )
    status = (
        when(num_leading.isNull(), "bad_header")
        .when(size("fields") != num_leading + num_features, "bad_width")
        .when(has_valid_values, OK)
        .otherwise("bad_value")
    )
    is_ok = col("status") == OK
    return parsed.withColumn("status", status).select(
        "file_name",
        "line_no",
        "status",
        when(is_ok, subject.try_cast("long")).alias("subject"),
        when(is_ok, activity.try_cast("int")).alias("activity"),
        when(is_ok, col("features")).alias("features"),
        when(~is_ok, col("line")).alias("rejected_line"),
    )
