"""Process a table of vectors as small dense NumPy blocks.

Dense linear algebra is far faster in BLAS than row by row in the JVM. Spark partitions, caches and
shuffles the blocks; a task holds a few at a time, and only model-sized aggregates are collected.
"""

from __future__ import annotations

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby, islice, repeat
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import BinaryType, StructType

from kinetrace.functions.matrices import iter_slices, to_matrix
from kinetrace.session import (
    limit_arrow_batch_size,
    new_scratch_path,
    ship_package,
    shuffle_partitions,
)
from kinetrace.sources.files import (
    qualify_path,
    remove_at_exit,
    resolve_task_filesystem,
)

Block = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]
StatisticsFn = Callable[[Iterator[Block]], Iterable]

BLOCK_BYTES = 8 << 20
PARTITION_BYTES = 256 << 20
MERGE_BYTES = 256 << 20
COLLECT_BYTES = 16 << 20
UNFINISHED_BYTES = 256 << 10
RELAY_BYTES = 4 << 20
MAX_FAN_IN = 128

PAYLOAD = StructType().add("payload", BinaryType())


def parcel(value: Any, **labels: int) -> pa.RecordBatch:
    """Pickle ``value`` into a one-row batch's ``payload``, with ``labels`` as integer keys."""
    payload = pa.array([pickle.dumps(value, protocol=5)], pa.binary())
    return pa.record_batch(
        {**{name: [int(n)] for name, n in labels.items()}, "payload": payload}
    )


def deserialize_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Unpickle the ``payload`` of each row created by ``parcel``."""
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["payload"]
    )


def dense_block(batch: pa.RecordBatch, width: int | None = None) -> Block:
    """Convert numeric columns to vectors and arrays to matrices; ``features`` has ``width``."""

    def to_ndarray(name: str, column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return to_matrix(column, width if name == "features" else None)
        return column.to_numpy(zero_copy_only=False)

    return {name: to_ndarray(name, batch[name]) for name in batch.column_names}


def take(block: Block, indices: np.ndarray | slice) -> Block:
    """Select rows from a block."""
    return {name: values[indices] for name, values in block.items()}


def stack(blocks: Sequence[Block]) -> Block:
    """Concatenate blocks row-wise."""
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def add(left, right):
    """Add two arrays, or two equally shaped tuples of arrays, element-wise."""
    return tuple(map(add, left, right)) if isinstance(left, tuple) else left + right


def unchanged(value):
    """Return ``value`` unchanged (the identity function)."""
    return value


def rows_per_block(width: int) -> int:
    """Return the number of rows per block for vectors of length ``width``."""
    return max(1, BLOCK_BYTES // (8 * max(width, 256)))


def estimate_num_partitions(
    df: DataFrame, num_rows: int, width: int, min_rows: int = 1024
) -> int:
    """Size partitions by data volume, adding parallelism while each still has ``min_rows``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        2, min(num_rows // min_rows, cores), -(-num_rows * width * 8 // PARTITION_BYTES)
    )


def partition_by_group(
    payload_df: DataFrame, num_groups: int, merge: bool = True
) -> DataFrame:
    """Repartition and sort by ``group``; with ``merge``, groups may share a partition."""
    num_tasks = max(
        1,
        (
            min(num_groups, 4 * shuffle_partitions(payload_df.sparkSession))
            if merge
            else num_groups
        ),
    )
    partitioned_df = payload_df.repartitionById(
        num_tasks, (col("group") % num_tasks).cast("int")
    )
    return partitioned_df.sortWithinPartitions("group")


def map_groups(
    payload_df: DataFrame,
    num_groups: int,
    func: Callable[[int, Iterator], Batches],
    schema: StructType | str,
    merge: bool = True,
) -> DataFrame:
    """Stream each group's payloads through ``func``; with ``merge``, groups may share a task."""

    def process_partition(batches: Batches) -> Batches:
        pairs = (
            zip(batch["group"].to_pylist(), deserialize_payloads([batch]))
            for batch in batches
        )
        for group, group_pairs in groupby(chain.from_iterable(pairs), itemgetter(0)):
            yield from func(group, map(itemgetter(1), group_pairs))

    return partition_by_group(payload_df, num_groups, merge).mapInArrow(
        process_partition, schema
    )


class BlockDataset(ABC):
    """A partitioned collection of blocks that supports aggregation."""

    @abstractmethod
    def map(self, func: Callable[[Block], Block]) -> BlockDataset:
        """Apply ``func`` to each block; it may be re-evaluated on every read."""

    @abstractmethod
    def cached(self, checkpoint: bool = False) -> BlockDataset:
        """Cache the blocks for reuse until ``release``; ``checkpoint`` also truncates lineage."""

    def release(self) -> None:
        """Unpersist any cached blocks."""

    @abstractmethod
    def total_of_partitions(
        self, stats_fn: StatisticsFn, nbytes: int, combine=add, finish=unchanged
    ):
        """Combine the results, about ``nbytes`` each, that ``stats_fn`` yields per partition."""

    def total(self, stat_fn: Callable, nbytes: int = 0, combine=add, finish=unchanged):
        """Aggregate the per-block results of ``stat_fn``, about ``nbytes`` each, in one pass.

        Returns ``finish`` of the aggregate, evaluated in the process that ran the final reduce.
        """

        def reduce_partition(blocks: Iterator[Block]) -> list:
            values = map(stat_fn, blocks)
            return [reduce(combine, values, first) for first in islice(values, 1)]

        return self.total_of_partitions(reduce_partition, nbytes, combine, finish)

    def total_for_tasks(
        self, stats_fn: StatisticsFn, nbytes: int, finish: Callable
    ) -> Callable:
        """Return a loader for a ``total_of_partitions`` result that is mainly read by tasks."""
        result = self.total_of_partitions(stats_fn, nbytes, add, finish)
        return lambda: result


def _to_payload_rdd(payload_df: DataFrame) -> RDD:
    return payload_df.rdd.map(lambda row: pickle.loads(row.payload))


def _load_value(uri: str) -> Any:
    fs, path = resolve_task_filesystem(uri)
    (value,) = deserialize_payloads(
        pq.read_table(path, filesystem=fs, use_threads=False).to_batches()
    )
    return value


def _tree_reduce(partials: RDD, nbytes: int, combine: Callable, finish: Callable):
    """Reduce in a tree deep enough that no process receives more than ``MERGE_BYTES``.

    Large partials are fully reduced on executors, so driver load does not grow with partitions.
    The size threshold is much lower when the driver only needs the output of ``finish``.
    """
    num_partitions = partials.getNumPartitions()
    fan_in = min(max(MERGE_BYTES // (nbytes or 1), 2), MAX_FAN_IN)
    max_bytes = COLLECT_BYTES if finish is unchanged else UNFINISHED_BYTES
    if num_partitions <= 2 or (
        num_partitions <= fan_in and num_partitions * nbytes <= max_bytes
    ):
        return finish(partials.reduce(combine))

    def merge_partials(pairs: Iterator[tuple[int, Any]]) -> list:
        values = map(itemgetter(1), sorted(pairs, key=itemgetter(0)))
        return [reduce(combine, values, first) for first in islice(values, 1)]

    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / fan_in)
        indexed = partials.mapPartitionsWithIndex(
            lambda index, values: zip(repeat(index), values)
        )
        partials = indexed.partitionBy(
            num_partitions, lambda index: index // fan_in
        ).mapPartitions(merge_partials)
    (result,) = partials.map(finish).collect()
    return result


@dataclass(frozen=True)
class DataFrameBlocks(BlockDataset):
    """A block dataset backed by a DataFrame whose Arrow batches are decoded in each task."""

    source: DataFrame
    decode: Callable[[Batches], Iterator[Block]]

    @classmethod
    def of(cls, df: DataFrame, width: int, partitions: int) -> DataFrameBlocks:
        """Create a lazy view with numeric columns as vectors and array columns as matrices."""
        ship_package(df.sparkSession)
        limit_arrow_batch_size(df.sparkSession)

        def decode(batches: Batches) -> Iterator[Block]:
            for batch in batches:
                for row_slice in iter_slices(batch.num_rows, rows_per_block(width)):
                    yield dense_block(batch[row_slice], width)

        return cls(df.coalesce(partitions), decode)

    def map(self, func: Callable[[Block], Block]) -> DataFrameBlocks:
        decode = self.decode
        return DataFrameBlocks(self.source, lambda batches: map(func, decode(batches)))

    def rows(
        self, func: Callable[[Block], Iterable[pa.RecordBatch]], schema
    ) -> DataFrame:
        """Build a DataFrame from the record batches that ``func`` yields for each block."""
        decode = self.decode

        def process_partition(batches: Batches) -> Batches:
            for block in decode(batches):
                yield from func(block)

        return self.source.mapInArrow(process_partition, schema)

    def cached(self, checkpoint: bool = False) -> CachedBlocks:
        payload_df = self.rows(lambda block: [parcel(block)], PAYLOAD)
        return CachedBlocks(_to_payload_rdd(payload_df)).cached(checkpoint)

    def total_of_partitions(
        self, stats_fn: StatisticsFn, nbytes: int, combine=add, finish=unchanged
    ):
        return _tree_reduce(
            _to_payload_rdd(self._partials(stats_fn)), nbytes, combine, finish
        )

    def total_for_tasks(
        self, stats_fn: StatisticsFn, nbytes: int, finish: Callable
    ) -> Callable:
        """Return a result loader, staging large results in a scratch table to bypass the driver."""
        if nbytes <= RELAY_BYTES:
            return super().total_for_tasks(stats_fn, nbytes, finish)

        def merge_partials(batches: Batches) -> Batches:
            yield parcel(finish(reduce(add, deserialize_payloads(batches))))

        partials_df = self._partials(stats_fn).withColumn("place", spark_partition_id())
        result_df = (
            partials_df.repartition(1)
            .sortWithinPartitions("place")
            .mapInArrow(merge_partials, PAYLOAD)
        )
        spark = result_df.sparkSession
        path = new_scratch_path(spark, "total")
        result_df.write.parquet(path, compression="none")
        remove_at_exit(spark, path)
        return partial(_load_value, qualify_path(spark, path))

    def _partials(self, stats_fn: StatisticsFn) -> DataFrame:
        decode = self.decode
        return self.source.mapInArrow(
            lambda batches: map(parcel, stats_fn(decode(batches))), PAYLOAD
        )


@dataclass(frozen=True)
class CachedBlocks(BlockDataset):
    """Blocks for iterative training; as in MLlib, an RDD avoids query planning on every pass."""

    blocks: RDD

    def map(self, func: Callable[[Block], Block]) -> CachedBlocks:
        return CachedBlocks(self.blocks.map(func))

    def cached(self, checkpoint: bool = False) -> CachedBlocks:
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if checkpoint:
            self.blocks.checkpoint()
        self.blocks.count()
        return self

    def release(self) -> None:
        self.blocks.unpersist()

    def total_of_partitions(
        self, stats_fn: StatisticsFn, nbytes: int, combine=add, finish=unchanged
    ):
        return _tree_reduce(
            self.blocks.mapPartitions(stats_fn), nbytes, combine, finish
        )


@dataclass(frozen=True)
class InMemoryBlocks(BlockDataset):
    """In-memory blocks of a bounded sample, for fitting a model within a single task."""

    partitions: list[list[Block]]

    def map(self, func: Callable[[Block], Block]) -> InMemoryBlocks:
        return InMemoryBlocks([list(map(func, blocks)) for blocks in self.partitions])

    def cached(self, checkpoint: bool = False) -> InMemoryBlocks:
        return self

    def total_of_partitions(
        self, stats_fn: StatisticsFn, nbytes: int, combine=add, finish=unchanged
    ):
        partials = (stats_fn(iter(blocks)) for blocks in self.partitions)
        return finish(reduce(combine, chain.from_iterable(partials)))
