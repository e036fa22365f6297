"""Corpus table readers and shared helpers for applying text operators to DataFrames.

Operators accept any DataFrame with an integer ``doc_id`` and a ``text``, and follow these rules:

* Null text is treated as empty, and stays null in operators that rewrite text.
* Rows with the same ``doc_id`` and ``text`` count as one document and all receive its result.
* Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tiebreaker.
* An output column overwrites any input column of the same name; other columns are unchanged.
* An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinetrace.session import limit_arrow_batch_size, materialize, ship_package

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_TYPES = {"item_id": "bigint", "text": "string"}
SLICE_BYTES = 1 << 21
MAX_DOC_ID = 2**63 - 1
# A document key takes under 100 bytes in a hash table.
MAX_BROADCAST_KEYS = 200_000

Columns = Mapping[str, "pa.Array | np.ndarray | list"]


def _read_parquet(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    return spark.read.parquet(path).select(
        *(col(name).cast(dtype) for name, dtype in types.items())
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus stored as ``<data_dir>/documents.parquet``."""
    return _read_parquet(spark, f"{data_dir}/documents.parquet", DOCUMENT_TYPES)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test items stored as ``<data_dir>/benchmark.parquet``."""
    return _read_parquet(spark, f"{data_dir}/benchmark.parquet", BENCHMARK_TYPES)


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Build a sortable key that identifies a document even if its id is null or duplicated."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("id"),
        xxhash64(doc_id, "text").alias("version"),
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``dfs``."""
    existing = {name.lower() for df in dfs for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing
    )


def join_document_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes``, which must have at most one row per document ``key``.

    The narrow attributes table is the build side of the hash join, so the text is shuffled at most
    once and never sorted.
    """
    join_key = unused_column_name(docs, attributes)
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *attributes.drop("key").columns
    )
    build_side = attributes.withColumnRenamed("key", join_key).hint("shuffle_hash")
    return keyed_docs.join(build_side, join_key, "left").drop(join_key)


def select_documents(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``left_semi`` or ``left_anti`` join on document ``keys``.

    Small key sets are broadcast to avoid a shuffle.
    """
    join_key = unused_column_name(docs)
    distinct_keys = materialize(keys.toDF(join_key).distinct())
    strategy = (
        "broadcast" if distinct_keys.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(distinct_keys.hint(strategy), join_key, how)
        .drop(join_key)
    )


def bounded_slices(
    sizes: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed ``target_size`` by at most their last row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting, ordering and casting ``columns`` to match ``schema``."""
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}, schema
    )


def _release_unused_memory() -> None:
    """Release freed memory to the OS, since the worker outlives the task and may sit idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, emitting one batch per yielded mapping."""
    ship_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (record_batch(columns, arrow_schema) for columns in func(batches))
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one Arrow batch at a time."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_text_column(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Compute a struct column by applying ``func`` to whole texts, a few megabytes at a time."""
    ship_package(spark)
    limit_arrow_batch_size(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in bounded_slices(pc.binary_length(texts).to_numpy()):
                columns = func(texts[chunk].cast(pa.string()))
                yield record_batch(columns, arrow_schema).to_struct_array()
        _release_unused_memory()

    return arrow_udf(process_texts, return_type)(sanitized_text())


def add_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the text, without a shuffle."""
    result_col = unused_column_name(docs)
    return (
        docs.withColumn(result_col, map_text_column(docs.sparkSession, func, schema))
        .withColumns(
            {name: col(result_col)[name] for name in StructType.fromDDL(schema).names}
        )
        .drop(result_col)
    )
