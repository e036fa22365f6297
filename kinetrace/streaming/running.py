"""Shared streaming helpers: map-side deduplication, triggers and sinks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kinetrace.sources.incremental import UpsertTable
from kinetrace.sources.outputs import JobOutput


def deduplicate_map_side(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows by ``key_cols`` within each Arrow batch, before the shuffle.

    Stateful operators have no map-side combine, so all duplicates of a hot key would go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def run_stream(
    writer: DataStreamWriter, job_output: JobOutput, name: str, interval: str | None
) -> None:
    """Process all available data and stop or, if given, trigger every ``interval`` until stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.trigger(**trigger).start(
        checkpointLocation=job_output.path(f"checkpoints/{name}")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame, job_output: JobOutput, name: str, interval: str | None
) -> DataFrame:
    """Append each row of a stream exactly once to the table ``name``, and return that table."""
    writer = df.writeStream.format("parquet").option("path", job_output.path(name))
    run_stream(writer, job_output, name, interval)
    return job_output.spark.read.schema(df.schema).parquet(job_output.path(name))


def upsert_stream(
    df: DataFrame,
    key_cols: list[str],
    job_output: JobOutput,
    name: str,
    interval: str | None,
) -> DataFrame:
    """Upsert a streaming aggregate into the table ``name``, and return that table."""
    table = UpsertTable(
        job_output.spark,
        job_output.path(name),
        df.schema.toNullable().toDDL(),
        key_cols,
    )
    writer = df.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_stream(writer, job_output, name, interval)
    return table.read()
