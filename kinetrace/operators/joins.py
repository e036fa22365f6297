"""Join narrow lookup tables to wide rows while keeping partitions balanced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from kinetrace.session import shuffle_partitions

SALT_COL = "_salt"
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8


def shuffle_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str = "row_id"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on a unique ``join_key`` using a shuffle hash join.

    Feature vectors compress well, so Spark would underestimate their size and broadcast them or
    use too few partitions. The explicit shuffle is the one a large join needs anyway.
    """
    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), join_key)
    return partitioned_df.join(lookup_df.hint("shuffle_hash"), join_key)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df``, one row per ``join_key``, to ``df``, salting the key to avoid skew.

    The salt is a hash of the ``salt_by`` column. Lookup rows are replicated only for salts that
    occur, so rare keys cost nothing extra. ``keys_df`` may be a cheaper source of the ``join_key``
    and ``salt_by`` columns of ``df``.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    salt = pmod(xxhash64(salt_by), lit(SALTS_PER_TASK * num_tasks))
    salted_keys_df = (df if keys_df is None else keys_df).select(
        join_key, salt.alias(SALT_COL)
    )
    replicated_df = salted_keys_df.distinct().join(lookup_df, join_key)
    salted_df = df.withColumn(SALT_COL, salt).repartition(num_tasks, join_key, SALT_COL)
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [join_key, SALT_COL], how
    ).drop(SALT_COL)
