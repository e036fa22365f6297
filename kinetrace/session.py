"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import ctypes
import io
import math
import pickle
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kinetrace.sources.files import create_file, qualify_path, remove_at_exit

Item = TypeVar("Item")
Result = TypeVar("Result")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    BATCH_BYTES_SETTING: "8m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BLAS_THREAD_SETTERS = ("scipy_openblas_set_num_threads64_", "openblas_set_num_threads")
CLOSURE_BYTES = 1 << 20

_ship_package_lock = threading.Lock()
_contexts_with_package: WeakSet = WeakSet()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, using ``DEFAULT_SETTINGS`` for unset keys."""
    builder = SparkSession.builder.appName("kinetrace").config(
        map={
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if no limit is set, e.g. in an externally created session.

    Spark's default suits narrow rows. Signals and vectors use many times their size in task memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_SETTINGS[BATCH_BYTES_SETTING])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where that is unset, the scratch area of the session's own file system serves instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        tmp_dir = sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        checkpoint_dir = qualify_path(spark, f"{tmp_dir}/kinetrace")
        if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/kinetrace/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in shared storage and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives accurate size statistics;
    estimates would otherwise grow without bound in iterative joins. The directory is deleted
    when the application exits.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    remove_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_blas_threads(spark: SparkSession) -> None:
    """In local mode, limit this process to one BLAS thread, matching the limit for each task.

    OpenBLAS threads busy-wait on one another, which stalls when Spark tasks saturate the cores.
    """
    if spark.sparkContext.master.startswith("local"):
        blas = ctypes.CDLL(np.linalg._umath_linalg.__file__)
        for name in BLAS_THREAD_SETTERS:
            if hasattr(blas, name):
                getattr(blas, name)(1)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so that Python tasks can import it if not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        # A package imported from an archive has already been distributed by spark-submit.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'package')}.zip"
        sc.addPyFile(create_file(spark, path, zip_buffer.getvalue()))
        _contexts_with_package.add(sc)


def share_with_tasks(spark: SparkSession, value: Item) -> Callable[[], Item]:
    """Return a getter for ``value`` for use in tasks, which must treat its arrays as read-only.

    A worker holds two copies of a closure, pickled and unpickled. To avoid this, large arrays are
    broadcast once and deserialized as zero-copy views.
    """
    buffers: list[pickle.PickleBuffer] = []
    pickled_value = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    if sum(buffer.raw().nbytes for buffer in buffers) <= CLOSURE_BYTES:
        return lambda: value
    broadcast_buffers = spark.sparkContext.broadcast(
        [buffer.raw().tobytes() for buffer in buffers]
    )
    return lambda: pickle.loads(pickled_value, buffers=broadcast_buffers.value)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent ``items`` concurrently and return results in input order.

    Each job may broadcast and collect model-sized data, so at most one thread runs per GiB of heap.
    """
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    pool = ThreadPoolExecutor(min(threads, math.ceil(max_heap_bytes / 2**30)))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
