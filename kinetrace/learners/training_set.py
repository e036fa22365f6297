"""Labelled training data, prepared once and shared across models.

Cross-validation and bagging fit one learner to many weightings of the same rows. Each weighting is
a *fit*. Every row stores one weight per fit, so a single pass over the data serves all fits.
"""

from __future__ import annotations

import pickle
import threading
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import attrgetter
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from kinetrace.functions.matrices import splitmix64_hash, iter_slices, to_vectors
from kinetrace.functions.randomness import DEFAULT_SEED, random_long, uniform
from kinetrace.operators.blocks import (
    Batches,
    Block,
    BlockDataset,
    InMemoryBlocks,
    DataFrameBlocks,
    rows_per_block,
    partition_by_group,
    dense_block,
    parcel,
    estimate_num_partitions,
    stack,
    take,
)
from kinetrace.operators.cells import sample_vectors
from kinetrace.operators.metrics import per_class
from kinetrace.session import limit_blas_threads, get_checkpoint_dir

Value = TypeVar("Value")
SampleWork = Callable[[int, Block], Iterable[Value]]
BlockTransform = Callable[[Block], Block]

SAMPLING_SALT = "sample"
# Shards with at least this fraction of the table are built by filtering; smaller ones by a shuffle.
MIN_SELECTED_FRACTION = 1 / 8


def single_precision(block: Block) -> Block:
    """Return the block with its features cast to float32."""
    return block | {"features": block["features"].astype(np.float32, copy=False)}


def _take_lowest_draws(block: Block, start: float, count: int) -> Block:
    """Return the first ``count`` rows ordered by ``draw``, from ``start`` and wrapping around."""
    return take(block, np.argsort((block["draw"] - start) % 1, kind="stable")[:count])


@dataclass(frozen=True)
class MiniBatchSchedule:
    """A seeded row order and a split into ``turns`` mini-batches for each epoch."""

    epochs: int
    turns: int
    seed: int

    def lots(self, row_ids: np.ndarray, epoch: np.ndarray | int) -> np.ndarray:
        """Return each row's random sort key for an epoch."""
        return splitmix64_hash(splitmix64_hash(row_ids, self.seed), epoch)

    def turn_of(self, row_ids: np.ndarray, epoch: np.ndarray | int) -> np.ndarray:
        """Return each row's mini-batch index for an epoch."""
        return self.lots(row_ids, epoch) % self.turns


class Examples(ABC):
    """The training data interface used by learners.

    Blocks hold ``row_id``, ``features``, ``weights`` (rows x fits), ``target`` (the label's index
    in ``classes``) and two keys derived from the id: ``draw`` (a uniform sampling key) and ``lot``
    (a random shard key). ``counts`` is fits x classes. Use as a context manager to free the caches.
    """

    def __init__(self, classes: np.ndarray, counts: np.ndarray, size: int, width: int):
        self.classes = classes
        self.counts = counts
        self.size = size
        self.width = width
        self._shared: dict[str, object] = {}
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for value in self._shared.values():
            if isinstance(value, BlockDataset):
                value.release()
            elif isinstance(value, DataFrame):
                value.unpersist()

    def shared(self, name: str, build: Callable[[], Value]) -> Value:
        """Return the value cached under ``name``, building it once across concurrent learners."""
        with self._locks[name]:
            if name not in self._shared:
                self._shared[name] = build()
            return self._shared[name]

    @abstractmethod
    def scan(self) -> BlockDataset:
        """Return double-precision blocks for single-pass learners."""

    @abstractmethod
    def compact(self) -> BlockDataset:
        """Return cached single-precision blocks for iterative learners."""

    def passing(self) -> BlockDataset:
        """Like ``compact``, but rereads large tables; for learners that cache their own format."""
        return self.compact()

    @abstractmethod
    def shards(self, num_shards: int, fraction: float = 1.0) -> BlockDataset:
        """Like ``compact``, for a random ``fraction`` of rows split by id into ``num_shards`` partitions."""

    def shards_in_turns(
        self, num_shards: int, fraction: float, schedule: MiniBatchSchedule
    ) -> Callable[[int, int], BlockDataset]:
        """Return a function that filters ``shards`` to the rows of a given epoch and mini-batch."""
        shards = self.shards(num_shards, fraction)
        return lambda epoch, batch_index: shards.map(
            lambda block: take(
                block, schedule.turn_of(block["row_id"], epoch) == batch_index
            )
        )

    @abstractmethod
    def sample_features(self, count: int) -> np.ndarray:
        """Return the features of at most ``count`` random rows, independent of partitioning."""

    @abstractmethod
    def on_samples(
        self,
        num_tasks: int,
        max_rows: int,
        task_fn: SampleWork,
        preprocess: BlockTransform,
        samples: int = 1,
    ) -> list[Value]:
        """Run ``task_fn`` in ``num_tasks`` tasks of at most ``max_rows`` rows and collect its output.

        Task ``t`` gets the random sample ``t % samples``. The samples overlap as little as the
        number of rows allows. ``preprocess`` shrinks blocks before they are shuffled.
        """


class TrainingSet(Examples):
    """A DataFrame of ``row_id``, an integer ``label`` and ``features``, with one weight per fit."""

    def __init__(
        self, rows: DataFrame, weights: Sequence[Column] | Column | None = None
    ):
        if not isinstance(weights, Column):
            weights = array(*(weight.cast("int") for weight in weights or [lit(1)]))
        self.spark = rows.sparkSession
        self.rows = rows.withColumn("weights", weights)
        weighted_df = self.rows.select(
            "label", F.size("features"), posexplode("weights")
        )
        by_fit = weighted_df.toDF("label", "width", "fit", "weight").groupBy(
            "label", "fit"
        )
        class_stats = per_class(
            by_fit.agg(F.count("*"), F.max("width"), F.sum("weight")).toDF(
                "label", "fit", "size", "width", "weight"
            ),
            F.max("size").alias("size"),
            F.max("width").alias("width"),
            sort_array(collect_list(struct("fit", "weight")))["weight"].alias("counts"),
        )
        if not class_stats:
            raise ValueError("there are no rows to learn from")
        super().__init__(
            np.array([row.label for row in class_stats], np.int32),
            np.array([row.counts for row in class_stats], float).T,
            size=sum(row.size for row in class_stats),
            width=max(row.width or 0 for row in class_stats),
        )
        self.partitions = estimate_num_partitions(rows, self.size, self.width)
        get_checkpoint_dir(self.spark)
        limit_blas_threads(self.spark)

    def rows_of(self, fit: int) -> DataFrame:
        """Return one fit as an unweighted DataFrame, repeating each row according to its weight."""
        copies = explode(array_repeat(lit(0), col("weights")[fit]))
        return self.rows.select(
            "row_id", "label", "features", copies.alias("_copy")
        ).drop("_copy")

    def scan(self, condition: Column | None = None) -> DataFrameBlocks:
        return self._blocks(
            self.rows if condition is None else self.rows.filter(condition),
            self.partitions,
        )

    def compact(self) -> BlockDataset:
        # Cache large tables without a shuffle; repartition small ones, which may be a single file.
        if self.partitions <= self.spark.sparkContext.defaultParallelism:
            return self.shards(self.partitions)
        return self.shared("compact", lambda: self.passing().cached())

    def passing(self) -> BlockDataset:
        if self.partitions <= self.spark.sparkContext.defaultParallelism:
            return self.compact()
        return self.scan().map(single_precision)

    def shards(self, num_shards: int, fraction: float = 1.0) -> BlockDataset:
        def build() -> BlockDataset:
            sampled_df = self.rows.filter(_sampling_key() < fraction)
            sharded_df = sampled_df.repartitionById(
                num_shards, pmod(_shard_key(), lit(num_shards)).cast("int")
            )
            sorted_df = sharded_df.sortWithinPartitions("row_id")
            return self._blocks(sorted_df, num_shards).map(single_precision).cached()

        return self.shared(f"shards:{num_shards}:{fraction}", build)

    def shards_in_turns(
        self, num_shards: int, fraction: float, schedule: MiniBatchSchedule
    ) -> Callable[[int, int], BlockDataset]:
        """Filter mini-batches from a cached DataFrame, so each row reaches Python once per epoch."""
        if schedule.turns <= 1:
            return super().shards_in_turns(num_shards, fraction, schedule)

        def encode_block(block: Block) -> Batches:
            batch_indices = schedule.turn_of(
                block["row_id"][:, None], np.arange(schedule.epochs)
            )
            columns = {
                "weights": to_vectors(block["weights"]),
                "features": [
                    row.tobytes() for row in single_precision(block)["features"]
                ],
                "turns": to_vectors(batch_indices.astype(np.int32)),
            }
            yield pa.record_batch(block | columns)

        def decode_batches(batches: Batches) -> Iterator[Block]:
            for batch in filter(len, batches):
                features = [
                    np.frombuffer(row, np.float32)
                    for row in batch["features"].to_pylist()
                ]
                yield dense_block(batch.drop_columns("features")) | {
                    "features": np.stack(features)
                }

        def assign_mini_batches(rows: DataFrame, partitions: int) -> DataFrame:
            blocks = self._blocks(rows, partitions)
            passthrough_ddl = blocks.source.drop("features").schema.toDDL()
            return blocks.rows(
                encode_block, f"{passthrough_ddl}, features binary, turns array<int>"
            )

        def build() -> DataFrame:
            sampled_df = self.rows.filter(_sampling_key() < fraction)
            shard_id = pmod(_shard_key(), lit(num_shards))
            if fraction / num_shards < MIN_SELECTED_FRACTION:
                sharded_df = assign_mini_batches(
                    sampled_df, self.partitions
                ).repartitionById(num_shards, shard_id.cast("int"))
            else:
                shard_dfs = [
                    assign_mini_batches(sampled_df.filter(shard_id == i), 1)
                    for i in range(num_shards)
                ]
                # An RDD union keeps one task per shard and keeps each mini-batch's query plan small.
                union_rdd = self.spark.sparkContext.union([df.rdd for df in shard_dfs])
                sharded_df = self.spark.createDataFrame(
                    union_rdd, shard_dfs[0].schema, verifySchema=False
                )
            sharded_df.persist().count()
            return sharded_df

        cached_df = self.shared(f"turns:{num_shards}:{fraction}:{schedule}", build)
        return lambda epoch, batch_index: DataFrameBlocks(
            cached_df.filter(f"turns[{epoch}] = {batch_index}").drop("turns"),
            decode_batches,
        )

    def sample_features(self, count: int) -> np.ndarray:
        return sample_vectors(self.rows, self.size, count, SAMPLING_SALT)

    def on_samples(
        self,
        num_tasks: int,
        max_rows: int,
        task_fn: SampleWork,
        preprocess: BlockTransform,
        samples: int = 1,
    ) -> list[Value]:
        # Oversample slightly so that sampling variance does not leave a sample short of max_rows.
        fraction = (max_rows + 6 * max_rows**0.5 + 20) / self.size
        starts = np.arange(num_tasks) % samples / samples

        def route_to_tasks(block: Block) -> Batches:
            for task, start in enumerate(starts):
                yield parcel(
                    take(block, (block["draw"] - start) % 1 < fraction), group=task
                )

        def shuffle_samples() -> RDD:
            sampled_df = self.rows.filter(_sampling_key() % (1 / samples) < fraction)
            blocks = self._blocks(sampled_df, self.partitions).map(preprocess)
            return partition_by_group(
                blocks.rows(route_to_tasks, "group long, payload binary"), num_tasks
            ).rdd

        def process_partition(records: Iterator[Row]) -> Iterator[Value]:
            for task, task_records in groupby(records, attrgetter("group")):
                task_blocks = (pickle.loads(row.payload) for row in task_records)
                yield from task_fn(
                    task,
                    _take_lowest_draws(
                        stack(list(task_blocks)), starts[task], max_rows
                    ),
                )

        # Jobs on the same RDD reuse its shuffle files, so samples are shuffled once for all fits.
        cache_key = sha256(
            cloudpickle.dumps((num_tasks, max_rows, samples, preprocess))
        ).hexdigest()
        return (
            self.shared(f"samples:{cache_key}", shuffle_samples)
            .mapPartitions(process_partition)
            .collect()
        )

    def _blocks(self, rows: DataFrame, partitions: int) -> DataFrameBlocks:
        target = array_position(lit(self.classes.tolist()), col("label")) - 1
        keyed_df = rows.withColumns(
            {"target": target, "draw": _sampling_key(), "lot": _shard_key()}
        )
        projected_df = keyed_df.select(
            "row_id", "target", "draw", "lot", "weights", "features"
        )
        return DataFrameBlocks.of(projected_df, self.width, partitions)


def _sampling_key() -> Column:
    return uniform(DEFAULT_SEED, SAMPLING_SALT, "row_id")


def _shard_key() -> Column:
    return random_long(DEFAULT_SEED, "shards", "row_id")


class LocalSample(Examples):
    """A task's in-memory rows for one fit, exposed as a dataset with a single fit at index 0."""

    def __init__(self, block: Block, fit: int, classes: np.ndarray):
        weights = block["weights"][:, fit]
        if not weights.any():
            raise ValueError("the sample is too small to hold a row of every fit")
        self.block = take(block | {"weights": weights[:, None]}, weights > 0)
        counts = np.bincount(block["target"], weights, len(classes))
        super().__init__(classes, counts[None], *self.block["features"].shape)

    def _cut(self, block: Block) -> list[Block]:
        return [
            take(block, batch)
            for batch in iter_slices(len(block["target"]), rows_per_block(self.width))
        ]

    def scan(self) -> BlockDataset:
        return self.compact().map(
            lambda block: block | {"features": block["features"].astype(float)}
        )

    def compact(self) -> BlockDataset:
        return InMemoryBlocks([self._cut(self.block)])

    def shards(self, num_shards: int, fraction: float = 1.0) -> BlockDataset:
        shard_ids = np.where(
            self.block["draw"] < fraction, self.block["lot"] % num_shards, -1
        )
        return InMemoryBlocks(
            [self._cut(take(self.block, shard_ids == i)) for i in range(num_shards)]
        )

    def sample_features(self, count: int) -> np.ndarray:
        return _take_lowest_draws(self.block, 0, count)["features"].astype(float)

    def on_samples(
        self,
        num_tasks: int,
        max_rows: int,
        task_fn: SampleWork,
        preprocess: BlockTransform,
        samples: int = 1,
    ) -> list[Value]:
        preprocessed = preprocess(self.block)
        task_blocks = (
            _take_lowest_draws(preprocessed, task % samples / samples, max_rows)
            for task in range(num_tasks)
        )
        return [
            value
            for task, block in enumerate(task_blocks)
            for value in task_fn(task, block)
        ]
