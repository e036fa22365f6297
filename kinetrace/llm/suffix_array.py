"""Generalised suffix array and longest common prefix (LCP) construction using DataFrames.

Suffixes are ranked by prefix doubling (Manber and Myers 1993) and discarded from later passes once
their rank is final (Dementiev et al. 2008). Each pass combines four doublings, because every Spark
shuffle has a time and memory overhead regardless of row count. A rank is the number of smaller
suffixes, so it stays valid while other ranks are refined; equal suffixes share a rank. Counts are
pre-aggregated before the shuffle and cumulative sums run over balanced chunks, which tolerates skew
such as a single symbol or sequence making up a third of the input.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from kinetrace.session import materialize_as_parquet

# Factor by which the ranked prefix length grows on each pass.
SPAN_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array with LCP values.

    ``suffixes`` holds the final ``rank`` of every input row. ``entries`` has one row per rank, with
    the number of equal suffixes (``copies``), the ``key`` and ``place`` of the ``first``
    occurrence, and the length of the prefix shared with the previous entry (``lcp``).
    """

    suffixes: DataFrame
    entries: DataFrame
    size: int


def rank_chunks(rank_col: str, size: int) -> Column:
    """Return a chunk id that splits ``size`` ranks into about ``sqrt(size)`` equal ranges."""
    return floor(col(rank_col) / (math.isqrt(size) + 1))


def _add_next_ranks(df: DataFrame, span: int) -> DataFrame:
    """Add the ``next`` ranks to unresolved suffixes, at stride ``span`` within their sequence."""
    window = Window.partitionBy("key", "end").orderBy("place")
    next_ranks = array(
        *(
            lead("rank", step * span).over(window)
            for step in range(1, SPAN_GROWTH_FACTOR)
        )
    )
    return (
        df.withColumns({"next": next_ranks, "needed": bool_or("open").over(window)})
        # Keep resolved suffixes whose ranks earlier unresolved suffixes may still look up.
        .filter("needed")
        .withColumn("next", when(col("open"), array_compact("next")))
        .drop("needed")
    )


def _build_buckets(df: DataFrame, span: int, payload_cols: list[str]) -> DataFrame:
    """Group unresolved suffixes by ``rank`` and ``next``, range-partitioned into numbered chunks.

    Within each ``chunk`` and rank, ``previous`` is the preceding bucket's ``next`` value and
    ``through`` is the inclusive running total of ``copies``.
    """
    window = Window.partitionBy("chunk", "rank").orderBy("next")
    running_total = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.filter("open")
        .groupBy("rank", "next")
        .agg(
            count("*").alias("copies"),
            F.min(struct("key", "place")).alias("first"),
            (
                (count("*") > 1)
                & (F.max(expr("end - place")) > SPAN_GROWTH_FACTOR * span)
            ).alias("open"),
            *(F.max(name).alias(name) for name in (*payload_cols, "lcp", "split_at")),
        )
        .repartitionByRange("rank", "next")
        .withColumn("chunk", spark_partition_id())
        .withColumns({"through": running_total, "previous": lag("next").over(window)})
    )


def _refine_ranks(buckets: DataFrame, chunks: list[Row], span: int) -> DataFrame:
    """Compute each bucket's ``new_rank``, given the ``last`` bucket of every chunk in ``chunks``.

    When a bucket splits from its predecessor, their common prefix length is in
    ``[lcp, lcp + span)``.
    """
    carry_in = [None] * (max((row.chunk for row in chunks), default=0) + 1)
    last = None
    for row in sorted(chunks):
        carry_in[row.chunk] = last
        offset = last["through"] if last and last["rank"] == row.last.rank else 0
        last = row.last.asDict() | {"through": offset + row.last.through}
    schema = "array<struct<rank: bigint, next: array<bigint>, through: bigint>>"
    boundary = get(from_json(lit(json.dumps(carry_in)), schema), col("chunk"))
    rank_offset = zeroifnull("border.through") + col("through") - col("copies")
    matches = zip_with(
        "next", coalesce("previous", "border.next"), lambda a, b: a.eqNullSafe(b)
    )
    min_lcp = (span * array_position(matches, False)).cast("int")
    return buckets.withColumn(
        "border", when(boundary.rank == col("rank"), boundary)
    ).withColumns(
        {
            "new_rank": col("rank") + rank_offset,
            "lcp": when(rank_offset > 0, min_lcp).otherwise(col("lcp")),
            "split_at": when(rank_offset > 0, span).otherwise(col("split_at")),
        }
    )


def _rank_suffixes(symbols: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Rank suffixes iteratively and return the suffixes and entries resolved in each pass.

    An entry's ``split_at`` is the span at which it split from its predecessor.
    """
    payload_cols = symbols.drop("key", "place", "end").columns
    ranked = symbols.withColumns(
        {"rank": col("symbol"), "lcp": lit(0), "split_at": lit(0), "open": lit(True)}
    )
    suffixes, entries, span = [], [], 1
    while True:
        prefixes = materialize_as_parquet(_add_next_ranks(ranked, span), "prefixes")
        buckets = materialize_as_parquet(
            _build_buckets(prefixes, span, payload_cols), "buckets"
        )
        last = F.max(struct("rank", "next", "through")).alias("last")
        chunks = (
            buckets.groupBy("chunk").agg(last, bool_or("open").alias("open")).collect()
        )
        buckets = _refine_ranks(buckets, chunks, span)
        state_cols = ["lcp", "split_at", "open"]
        refined = (
            prefixes.filter("open")
            .drop(*state_cols)
            .join(
                buckets.select("rank", "next", "new_rank", *state_cols),
                ["rank", "next"],
            )
            .withColumn("rank", col("new_rank"))
            .select(ranked.columns)
        )
        resolved = buckets.filter("NOT open").withColumn("rank", col("new_rank"))
        entries.append(
            resolved.select("rank", "copies", "first", *payload_cols, "lcp", "split_at")
        )
        if not any(row.open for row in chunks):
            return [*suffixes, refined.drop(*state_cols)], entries
        already_resolved = prefixes.filter("NOT open").select(
            *ranked.columns, lit(False)
        )
        ranked = materialize_as_parquet(
            refined.withColumn("fresh", lit(True)).union(already_resolved), "ranks"
        )
        suffixes.append(ranked.filter("fresh AND NOT open").drop("fresh", *state_cols))
        ranked = ranked.drop("fresh")
        span = span * SPAN_GROWTH_FACTOR


def _compute_lcp(entries: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the ``rank`` and ``exact`` LCP of entries that split after the first pass.

    Along a diagonal, where both adjacent suffixes advance by one position, the LCP drops by one.
    Only the first pair on each diagonal is compared symbol by symbol, for O(n log n) comparisons in
    total (Kärkkäinen, Manzini and Puglisi 2009). Ranking already bounds that pair's LCP to
    within a factor of two.
    """
    predecessors = entries.selectExpr("rank + copies AS rank", "first AS other")
    adjacent_pairs = entries.filter("split_at > 1").join(predecessors, "rank")
    diagonal = struct(
        "other.key", (col("other.place") - col("first.place")).alias("shift")
    )
    window = Window.partitionBy("key").orderBy("place")
    continues_diagonal = (lag("place").over(window) == col("place") - 1) & (
        lag("diagonal").over(window) == col("diagonal")
    )
    diagonals = (
        adjacent_pairs.select(
            "rank", "lcp", "split_at", "first.*", diagonal.alias("diagonal")
        )
        .withColumn("head", when(continues_diagonal, None).otherwise(col("place")))
        .withColumn("head", F.max("head").over(window))
    )
    diagonals = materialize_as_parquet(diagonals, "diagonals")
    candidate_positions = expr("sequence(head + lcp, head + lcp + split_at - 1)")
    left_symbols = symbols.select("key", "place", "symbol")
    right_symbols = left_symbols.toDF("other_key", "other_place", "other_symbol")
    mismatches = (
        diagonals.filter("place = head")
        .withColumn("place", explode(candidate_positions))
        .selectExpr(
            "*", "diagonal.key AS other_key", "place + diagonal.shift AS other_place"
        )
        .join(right_symbols, ["other_key", "other_place"], "left")
        .join(left_symbols, ["key", "place"], "left")
        .filter("(symbol = other_symbol) IS NOT TRUE")
        .groupBy("key", "head")
        .agg(F.min("place").alias("mismatch"))
    )
    return diagonals.join(mismatches, ["key", "head"]).selectExpr(
        "rank", "mismatch - place AS exact"
    )


def build_suffix_array(symbols: DataFrame, size: int) -> SuffixArray:
    """Build a suffix array over the sequences in ``symbols``, a materialized DataFrame.

    Each row is one ``symbol`` at position ``place`` of document ``key``, in a sequence that ends at
    ``end`` (exclusive). Sequences in the same document must be separated by an unused position.
    Symbols are integers below ``size``, spaced by at least their row counts. Any additional columns
    must be determined by the suffix's content and are passed through to both outputs.
    """
    suffixes, entries_by_pass = _rank_suffixes(symbols)
    entries = reduce(DataFrame.union, entries_by_pass)
    if len(entries_by_pass) > 1:
        entries = materialize_as_parquet(entries, "entries")
        with_exact_lcp = entries.join(_compute_lcp(entries, symbols), "rank", "left")
        entries = with_exact_lcp.withColumn("lcp", coalesce("exact", "lcp")).drop(
            "exact"
        )
    entries = materialize_as_parquet(entries.drop("split_at"), "lcp")
    return SuffixArray(reduce(DataFrame.union, suffixes), entries, size)
