"""Seeded permutations, and the exact-size splits, shards and folds derived from them.

Results depend only on the seed and the unique ``key`` values, never on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from kinetrace.functions.arrays import integer_divide
from kinetrace.functions.randomness import DEFAULT_SEED, random_long
from kinetrace.operators.ordering import (
    hash_chunks,
    add_global_row_numbers,
    add_row_numbers,
    add_running_totals,
)

POSITION_COL = "_place"
GROUP_SIZE_COL = "_size"


def _add_random_positions(
    rows: DataFrame, key: str, seed: int, salt: str, within: Sequence[str] = ()
):
    """Add each row's random 1-based position in its group (``POSITION_COL``) and ``GROUP_SIZE_COL``."""
    random_key = random_long(seed, salt, key)
    chunk = hash_chunks(rows.sparkSession, random_key)
    if not within:
        numbered_df, num_rows = add_global_row_numbers(
            rows, [random_key, key], chunk, POSITION_COL
        )
        return numbered_df.withColumn(GROUP_SIZE_COL, lit(num_rows).cast("long"))
    return add_running_totals(
        rows,
        within,
        [random_key, key],
        chunk,
        {POSITION_COL: lit(1)},
        size=GROUP_SIZE_COL,
    )


def _ceil_share(size: Column, share: float) -> Column:
    """Compute ``ceil(size * share)`` in integer arithmetic to avoid floating-point rounding errors."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    ratio = Fraction(share).limit_denominator(100_000)
    return integer_divide(
        size * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )


def shuffle_order(
    rows: DataFrame,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
    name: str = "shuffle_no",
) -> DataFrame:
    """Add each row's 0-based position in a random permutation."""
    permuted_df = _add_random_positions(rows, key, seed, "shuffle")
    return permuted_df.select(*rows.columns, (col(POSITION_COL) - 1).alias(name))


def hold_out(
    rows: DataFrame,
    share: float = 0.2,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Flag ``ceil(share * n)`` random rows of the table, or of each group, as ``held_out``."""
    held_out = col(POSITION_COL) <= _ceil_share(col(GROUP_SIZE_COL), share)
    permuted_df = _add_random_positions(rows, key, seed, "holdout", within)
    return permuted_df.select(*rows.columns, held_out.alias("held_out"))


def is_held_out(
    keys_df: DataFrame,
    share: float = 0.2,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a key-only predicate equivalent to ``hold_out``, which avoids shuffling wide rows."""
    random_key = random_long(seed, "holdout", key)
    holdout_df = hold_out(keys_df.select(key), share, key, seed).filter("held_out")
    cutoff = holdout_df.agg(F.max(struct(random_key, key))).first()[0]
    if cutoff is None:
        return lit(False)
    return (random_key < cutoff[0]) | (
        (random_key == cutoff[0]) & (col(key) <= cutoff[1])
    )


def split_subsets(
    rows: DataFrame,
    share: float = 0.2,
    validate: bool = False,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a ``subset`` column: 'test' for the rows that ``hold_out`` selects, otherwise 'train'.

    With ``validate``, half of the held-out rows (rounded up) are 'test' and the rest are 'valid'.
    """
    holdout_size = _ceil_share(col(GROUP_SIZE_COL), share)
    test_size = _ceil_share(holdout_size, 0.5) if validate else holdout_size
    position = col(POSITION_COL)
    subset = (
        when(position <= test_size, "test")
        .when(position <= holdout_size, "valid")
        .otherwise("train")
    )
    permuted_df = _add_random_positions(rows, key, seed, "holdout", within)
    return permuted_df.select(*rows.columns, subset.alias("subset"))


def assign_client_shards(
    rows: DataFrame, num_clients: int, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly shard rows by a 0-based ``client_no``; the first clients receive any remainder."""
    if num_clients < 1:
        raise ValueError("there must be at least one client")
    client_no = ((col(POSITION_COL) - 1) % num_clients).cast("int")
    return _add_random_positions(rows, key, seed, "clients").select(
        *rows.columns, client_no.alias("client_no")
    )


def assign_folds(
    rows: DataFrame,
    folds: int = 10,
    repeats: int = 1,
    key: str = "row_id",
    label: str = "label",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign random stratified folds; return key, ``repeat_no``, label and ``fold_no`` per repeat.

    Rows are sorted by label, randomly ordered within each label, and assigned round-robin, so fold
    sizes differ by at most one row both per label and in total.
    """
    random_key = random_long(seed, "folds", "repeat_no", key)
    chunk = struct(label, hash_chunks(rows.sparkSession, random_key).alias("draws"))
    repeated_df = rows.select(
        key, label, explode(lit(list(range(repeats)))).alias("repeat_no")
    )
    numbered_df = add_running_totals(
        repeated_df, ["repeat_no"], [random_key, key], chunk, {POSITION_COL: lit(1)}
    )
    return numbered_df.select(key, "repeat_no", label, _round_robin_fold(folds))


def assign_ordered_folds(
    rows: DataFrame,
    folds: int = 10,
    order_col: str = "row_id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign a 0-based ``fold_no`` round-robin within each group, ordered by ``order_col``."""
    return add_row_numbers(rows, order_col, POSITION_COL, within).select(
        *rows.columns, _round_robin_fold(folds)
    )


def assign_group_folds(
    rows: DataFrame, folds: int = 10, group_col: str = "subject"
) -> DataFrame:
    """Assign one ``fold_no`` per distinct group, round-robin in order, so no group spans folds."""
    return assign_ordered_folds(rows.select(group_col).distinct(), folds, group_col)


def _round_robin_fold(folds: int) -> Column:
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return ((col(POSITION_COL) - 1) % folds).cast("int").alias("fold_no")
