"""Order-dependent calculations that avoid processing a whole series in one task.

A plain ``Window.partitionBy(subject)`` sorts all of a subject's rows in one task. Here the
sort key is first split into *chunks*, contiguous ranges that each hold a small part of the table.
Windows run per key and chunk, and a second, small window combines only a few rows per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from kinetrace.functions.arrays import long_array
from kinetrace.operators.joins import salted_join
from kinetrace.session import materialize, shuffle_partitions

CHUNK_COL = "_chunk"
CHUNKS_PER_TASK = 4
MAX_CHUNK_BITS = 16
SAMPLES_PER_CHUNK = 100


def _chunk_bits(spark: SparkSession) -> int:
    return min(
        (CHUNKS_PER_TASK * shuffle_partitions(spark) - 1).bit_length(), MAX_CHUNK_BITS
    )


def range_chunks(df: DataFrame, order_col: str) -> Column:
    """Return chunk ids that increase with the integer ``order_col``, split at its quantiles.

    Only ``order_col`` is read. The result is valid for any subset of ``df``, so callers can compute
    it from a raw table and avoid evaluating their filters twice.
    """
    bits = _chunk_bits(df.sparkSession)
    num_chunks = 1 << bits
    probabilities = expr(
        f"array({', '.join(f'{i / num_chunks}D' for i in range(1, num_chunks))})"
    )
    # Boundaries affect only load balance, never results, so a sample is enough to estimate them.
    sample_df = df.sample(
        min(SAMPLES_PER_CHUNK * num_chunks / max(df.count(), 1), 1.0), seed=0
    )
    quantiles = sample_df.agg(
        percentile_approx(order_col, probabilities, 4 * num_chunks)
    ).first()[0]
    bounds = long_array(quantiles or [])

    def bisect(low: Column, step: Column) -> Column:
        return when(get(bounds, low + step - 1) < col(order_col), low + step).otherwise(
            low
        )

    return aggregate(lit([1 << bit for bit in reversed(range(bits))]), lit(0), bisect)


def hash_chunks(spark: SparkSession, hash_value: Column) -> Column:
    """Return chunk ids that increase with a uniform 64-bit ``hash_value``, without a data scan."""
    bits = _chunk_bits(spark)
    return (shiftright(hash_value, 64 - bits) + (1 << (bits - 1))).cast("int")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    chunk: Column,
    values: Mapping[str, Column],
    size: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of each of ``values`` per key, up to and including the current row.

    If ``size`` is given, add a column of that name with the key's row count.
    """
    chunked_df = df.withColumn(CHUNK_COL, struct(*keys, chunk.alias("part")))
    key_window = Window.partitionBy(*(f"{CHUNK_COL}.{key}" for key in keys))
    preceding_window = key_window.orderBy(f"{CHUNK_COL}.part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        f"_carried_{name}": F.sum(name).over(preceding_window) for name in values
    }
    offsets_df = (
        chunked_df.groupBy(CHUNK_COL)
        .agg(
            count("*").alias("_rows"),
            *(F.sum(values[name]).alias(name) for name in values),
        )
        .withColumns(
            offsets | ({size: F.sum("_rows").over(key_window)} if size else {})
        )
        .drop("_rows", *values)
    )
    running_window = (
        Window.partitionBy(CHUNK_COL)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        # Spark underestimates the size of rows read from short lines and would otherwise broadcast.
        .join(offsets_df.hint("shuffle_hash"), CHUNK_COL)
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_carried_{name}") for name in values}
        )
        .drop(CHUNK_COL, *offsets)
    )


def add_global_row_numbers(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    chunk: Column,
    name: str,
    weight: Column | int = 1,
) -> tuple[DataFrame, int]:
    """Number all rows, incrementing by an integer ``weight``; return the DataFrame and the total.

    ``chunk`` comes from ``range_chunks`` or ``hash_chunks``, so at most 65,536 sizes are collected.
    """
    chunked_df = df.withColumn(CHUNK_COL, chunk)
    weight_sum = F.sum(lit(weight))
    sizes = dict(chunked_df.groupBy(CHUNK_COL).agg(weight_sum).collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(chunk_id, 0) for chunk_id in range(max(sizes, default=0) + 1)
        ),
    ]
    running_window = (
        Window.partitionBy(CHUNK_COL)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_number = get(long_array(offsets), col(CHUNK_COL)) + weight_sum.over(
        running_window
    )
    return chunked_df.withColumn(name, row_number).drop(CHUNK_COL), offsets[-1]


def add_row_numbers(
    df: DataFrame,
    order_col: str = "row_id",
    name: str = "line_no",
    keys: Sequence[str] = (),
    chunk: Column | None = None,
) -> DataFrame:
    """Add row numbers partitioned by ``keys`` and ordered by the integer ``order_col``.

    Row numbers are consecutive and start at 1.
    """
    chunk = range_chunks(df, order_col) if chunk is None else chunk
    if keys:
        return add_running_totals(df, keys, [order_col], chunk, {name: lit(1)})
    return add_global_row_numbers(df, [order_col], chunk, name)[0]


def add_group_ordered_row_numbers(
    df: DataFrame, group_col: str, order_col: str, name: str
) -> DataFrame:
    """Number all rows from 1, ordered by the integer columns ``group_col`` and ``order_col``."""
    sizes_df = materialize(df.groupBy(group_col).agg(count("*").alias("_size")))
    end_offsets_df, _ = add_global_row_numbers(
        sizes_df, [group_col], range_chunks(sizes_df, group_col), "_end", col("_size")
    )
    return (
        salted_join(
            add_row_numbers(df, order_col, name, [group_col]),
            end_offsets_df,
            group_col,
            order_col,
        )
        .withColumn(name, col(name) + col("_end") - col("_size"))
        .drop("_end", "_size")
    )


def with_bounded_window_columns(
    df: DataFrame,
    key: str,
    order_col: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
    chunk: Column | None = None,
) -> DataFrame:
    """Add window expressions that look at most ``before`` rows back and ``after`` rows ahead.

    Equivalent to ``df.withColumns(build_columns(Window.partitionBy(key).orderBy(order_col)))``.
    Interior rows are computed within their chunk. Boundary rows are computed together with the
    boundary rows of the key's other chunks. Both branches reuse the same shuffle. ``order_col``
    must be non-null and unique within a key.
    """
    chunk = range_chunks(df, order_col) if chunk is None else chunk
    chunk_window = Window.partitionBy(key, CHUNK_COL).orderBy(order_col)

    def is_near_boundary(head: int, tail: int) -> Column:
        return (F.row_number().over(chunk_window) <= head) | lead(order_col, tail).over(
            chunk_window
        ).isNull()

    context_rows = before + after
    flagged_df = df.withColumn(CHUNK_COL, chunk).withColumns(
        {
            "_border": is_near_boundary(before, after),
            "_context": is_near_boundary(context_rows, context_rows),
        }
    )
    interior_df = flagged_df.withColumns(build_columns(chunk_window)).filter(
        ~col("_border")
    )
    key_window = Window.partitionBy(key).orderBy(order_col)
    boundary_df = (
        flagged_df.filter("_context")
        .withColumns(build_columns(key_window))
        .filter("_border")
    )
    return interior_df.unionByName(boundary_df).drop(CHUNK_COL, "_border", "_context")
