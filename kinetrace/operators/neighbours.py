"""Exact and approximate k-nearest-neighbour search by Euclidean distance.

Points are clustered into *cells* and written once to a table partitioned by cell. Queries are
shuffled once into bounded groups of similar vectors. Each task keeps one group in memory and scans
the cells nearest to its queries. An exact search then scans only the remaining cells that, by the
triangle inequality, could still contain a closer point (Lu et al. 2012). Vectors are not replicated
per probe, so disk usage is linear in the input size regardless of how many cells a query probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, size, xxhash64

from kinetrace.functions.matrices import splitmix64_hash, to_vectors
from kinetrace.functions.randomness import DEFAULT_SEED, uniform
from kinetrace.functions.shortlists import SearchScope, TopKNeighbours
from kinetrace.operators.blocks import (
    Batches,
    Block,
    DataFrameBlocks,
    rows_per_block,
    dense_block,
    map_groups,
    parcel,
    estimate_num_partitions,
    stack,
    take,
)
from kinetrace.operators.cells import Cells, sample_vectors, init_centroids
from kinetrace.operators.joins import shuffle_join
from kinetrace.session import new_scratch_path, materialize_as_parquet, run_concurrently
from kinetrace.sources.files import (
    qualify_path,
    remove_at_exit,
    resolve_task_filesystem,
)

# Sufficient when approximate neighbours are acceptable; keeps the cost far below quadratic.
GOOD_RECALL = 0.95
TILE_BYTES = 128 << 20
ROW_GROUP_BYTES = 16 << 20
# Query groups shrink as the point count grows, so that a task runs for a few minutes at most.
PRODUCTS_PER_TASK = 1 << 43
MIN_GROUP_ROWS = 256
MIN_TILES_FOR_CELLS = 4
CALIBRATION_QUERIES = 256
# An exact search fits its centroids on a sample: they affect its speed, but not its result.
GUIDES_PER_CELL = 128

ANY_POINT = SearchScope()
OTHER_POINTS = SearchScope(different="row_id")


@dataclass(frozen=True)
class _CellGrouping:
    """Groups of about ``rows`` rows, formed by merging nearby small cells and splitting large ones."""

    sizes: np.ndarray
    starts: np.ndarray
    rows: int

    @classmethod
    def of(
        cls, sizes: np.ndarray, cell_order: np.ndarray, max_rows: int, num_tasks: int
    ) -> _CellGrouping:
        """Group cells in ``cell_order``, going below ``max_rows`` if needed to fill ``num_tasks``."""
        starts = np.empty_like(sizes)
        starts[cell_order] = np.cumsum(sizes[cell_order]) - sizes[cell_order]
        rows_per_task = max(math.ceil(sizes.sum() / num_tasks), MIN_GROUP_ROWS)
        return cls(
            sizes,
            starts,
            max(1, min(max_rows, rows_per_task, math.ceil(sizes.sum() / 2))),
        )

    @property
    def count(self) -> int:
        """The number of groups; at least two, as for every other block table."""
        return max(2, math.ceil(self.sizes.sum() / self.rows))

    def groups(self, cell_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return the group id of each row, given its cell."""
        offsets = splitmix64_hash(row_ids) % np.maximum(self.sizes[cell_ids], 1)
        return (self.starts[cell_ids] + offsets) // self.rows


def _write_partitioned_by_cell(
    points: DataFrameBlocks, cells: Cells, grouping: _CellGrouping
) -> str:
    """Write the points as a scratch table with one partition per cell, and return its URI."""
    spark = points.source.sparkSession

    def assign_cells(block: Block) -> Batches:
        cell_ids = cells.centres.closest(block["features"])
        vectors = to_vectors(block["features"].astype(float, copy=False))
        assignments = {
            "_cell": cell_ids,
            "_group": grouping.groups(cell_ids, block["row_id"]),
        }
        yield pa.record_batch(
            {"features": vectors, **{n: block[n] for n in metadata_cols}, **assignments}
        )

    metadata_cols = points.source.drop("features").columns
    long_fields = ", ".join(
        f"`{name}` long" for name in (*metadata_cols, "_cell", "_group")
    )
    assigned_df = points.rows(assign_cells, f"features array<double>, {long_fields}")
    partitioned_df = assigned_df.repartitionById(
        grouping.count, col("_group").cast("int")
    ).drop("_group")
    path = new_scratch_path(spark, "cells")
    partitioned_df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        "_cell"
    ).parquet(path)
    remove_at_exit(spark, path)
    return qualify_path(spark, path)


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    scopes: Sequence[SearchScope]
    carry: Sequence[str]
    cells: Cells
    axes: np.ndarray
    table: str
    probes: int
    exact: bool
    points_at_once: int

    def answer(self, _: int, blocks: Iterator[Block]) -> Batches:
        """Return the ranked neighbours for one group of queries."""
        queries = stack(list(blocks))
        queries = take(queries, np.argsort(queries["_cell"], kind="stable"))
        top_k = TopKNeighbours(queries, self.k, self.scopes, self.carry, self.axes)
        probed = self.cells.nearest(queries, self.probes)
        self._visit(top_k, probed)
        search_radius = top_k.reach()
        unresolved = np.isinf(search_radius) | self.exact
        if unresolved.any():
            remaining = self.cells.within_reach(queries, search_radius) & ~probed
            self._visit(top_k, remaining & unresolved[:, None])
        return map(pa.record_batch, top_k.pairs())

    def _visit(self, top_k: TopKNeighbours, probe_mask: np.ndarray) -> None:
        """Scan each cell for the queries that probe it, nearest first to shrink the search radius."""
        centroids = self.cells.centres
        order = np.linalg.norm(
            centroids.points - top_k.origin[centroids.columns], axis=1
        ).argsort()
        for cell_id in order[(probe_mask.any(axis=0) & (self.cells.sizes > 0))[order]]:
            query_indices = np.flatnonzero(probe_mask[:, cell_id])
            for points in self._points_of(cell_id):
                top_k.offer(query_indices, points)

    def _points_of(self, cell_id: int) -> Iterator[Block]:
        filesystem, table_path = self._storage
        for file_info in filesystem.get_file_info(
            fs.FileSelector(f"{table_path}/_cell={cell_id}")
        ):
            if file_info.extension == "parquet":
                with pq.ParquetFile(file_info.path, filesystem=filesystem) as file:
                    yield from map(
                        dense_block,
                        file.iter_batches(self.points_at_once, use_threads=False),
                    )

    @cached_property
    def _storage(self) -> tuple[fs.FileSystem, str]:
        return resolve_task_filesystem(self.table)


def _pair_schema(passthrough_cols: Sequence[str]) -> str:
    extra_fields = "".join(f", neighbour_{name} long" for name in passthrough_cols)
    return f"row_id long, scope int, neighbour_id long, distance double{extra_fields}, rank_no int"


def _drop_excess_duplicates(
    points: DataFrame, max_copies: int
) -> tuple[DataFrame, int, int]:
    """Keep up to ``max_copies`` of each point; return the points, their count and their dimension.

    Among identical points, only those with the lowest ids can be selected as neighbours.
    """
    value_cols = [name for name in points.columns if name != "row_id"]
    count, max_group_size, dim = (
        points.groupBy(xxhash64(*value_cols), size("features").alias("width"))
        .count()
        .agg(F.sum(least("count", lit(max_copies))), F.max("count"), F.max("width"))
        .first()
    )
    if count and max_group_size > max_copies:
        fingerprint = array(*(xxhash64(lit(salt), *value_cols) for salt in range(2)))
        row_number = F.row_number().over(
            Window.partitionBy("fingerprint").orderBy("row_id")
        )
        hashed_df = points.select("row_id", fingerprint.alias("fingerprint"))
        retained_df = hashed_df.withColumn("copy", row_number).filter(
            col("copy") <= max_copies
        )
        points = materialize_as_parquet(
            shuffle_join(points, retained_df.select("row_id")), "points"
        )
    return points, count or 0, dim


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    scopes: Sequence[SearchScope] = (ANY_POINT,),
    passthrough_cols: Sequence[str] = (),
    recall: float = 1.0,
    tile_rows: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest ``points`` for every query, under each of ``scopes``.

    Both inputs need a unique ``row_id`` and finite ``features``. The result has the query's
    ``row_id``, the ``scope`` index, a 1-based ``rank_no``, ``neighbour_id``, ``distance`` and
    ``neighbour_<name>`` for each integer column in ``passthrough_cols``. Scopes share distance
    computations, so extra scopes add little cost. With ``recall`` below 1, about that fraction of
    the true neighbours is found, and nearby points fill the remaining ranks. Tasks read the stored
    points from the shared directory, which must be on a file system that Arrow can open.
    """
    spark = queries.sparkSession
    key_cols = {"row_id"} | {
        name for scope in scopes for name in astuple(scope) if name
    }

    def select_columns(df: DataFrame, names: set[str]) -> DataFrame:
        return df.select(
            "features", *(col(name).cast("long") for name in sorted(names))
        )

    queries = select_columns(queries, key_cols)
    candidates = select_columns(points, key_cols | set(passthrough_cols))
    (points, num_points, dim), num_queries = run_concurrently(
        spark, lambda: _drop_excess_duplicates(candidates, k + 1), queries.count
    )
    if not num_points or not num_queries:
        return spark.createDataFrame([], _pair_schema(passthrough_cols))

    def to_blocks(df: DataFrame, num_rows: int) -> DataFrameBlocks:
        return DataFrameBlocks.of(
            df, dim, estimate_num_partitions(df, num_rows, dim, MIN_GROUP_ROWS)
        )

    point_blocks = to_blocks(points, num_points)
    query_blocks = to_blocks(queries, num_queries)
    tile_rows = tile_rows or TILE_BYTES // (8 * max(dim, 256))
    cells, queries_per_cell, num_probes = (
        Cells.single(num_points),
        np.array([num_queries]),
        1,
    )
    if recall < 1 or num_points * num_queries >= MIN_TILES_FOR_CELLS * tile_rows**2:
        # Scale the cell count with sqrt(num_points) to balance cell selection against scan cost.
        num_cells = math.isqrt(num_points) // 2 + 1
        training_blocks = None
        if recall == 1 and GUIDES_PER_CELL * num_cells < num_points:
            is_sampled = (
                uniform(DEFAULT_SEED, "guides", "row_id")
                < GUIDES_PER_CELL * num_cells / num_points
            )
            training_blocks = to_blocks(points.filter(is_sampled), num_points)
        cells = Cells.around(
            point_blocks,
            init_centroids(points, num_points, dim, num_cells),
            guides=training_blocks,
        )
        queries_per_cell = query_blocks.total(
            lambda block: cells.nearest(block).sum(axis=0)
        )
    if recall < 1:
        sample = sample_vectors(
            queries, num_queries, CALIBRATION_QUERIES, "calibration"
        )
        num_probes = cells.probes_for(recall, sample, point_blocks, k)

    cores = spark.sparkContext.defaultParallelism
    cell_order = cells.centres.tour()
    table_uri = _write_partitioned_by_cell(
        point_blocks, cells, _CellGrouping.of(cells.sizes, cell_order, tile_rows, cores)
    )
    max_exact_rows = min(
        tile_rows // 2, max(PRODUCTS_PER_TASK // (num_points * dim), MIN_GROUP_ROWS)
    )
    grouping = _CellGrouping.of(
        queries_per_cell,
        cell_order,
        max_exact_rows if recall == 1 else tile_rows // 2,
        2 * cores,
    )

    def partition_queries(block: Block) -> Batches:
        cell_ids = cells.centres.closest(block["features"])
        groups = grouping.groups(cell_ids, block["row_id"])
        for group in np.unique(groups):
            yield parcel(
                take(block | {"_cell": cell_ids}, groups == group), group=group
            )

    batch_size = min(tile_rows, rows_per_block(dim))
    axes = cells.centres.main_axes(dim)
    search = _NeighbourSearch(
        k,
        scopes,
        passthrough_cols,
        cells,
        axes,
        table_uri,
        num_probes,
        recall == 1,
        batch_size,
    )
    payloads_df = query_blocks.rows(partition_queries, "group long, payload binary")
    return map_groups(
        payloads_df,
        grouping.count,
        search.answer,
        _pair_schema(passthrough_cols),
        merge=False,
    )
