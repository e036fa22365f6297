"""Streaming jobs that add lag features to feature windows and classify them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from kinetrace.operators.windows import BASE_DESIGN, lag_features, filter_valid_windows
from kinetrace.plans.models import WindowModel
from kinetrace.session import run_concurrently
from kinetrace.sources.incremental import BatchTable, UpsertTable
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.tables import FILES_PER_BATCH, stream_table
from kinetrace.streaming.running import run_stream, upsert_stream

NUM_LAGS = 2
HISTORY_SCHEMA = (
    "subject bigint, recent array<struct<row_id: bigint, features: array<double>>>"
)
LAGGED_SCHEMA = "row_id bigint, subject bigint, lag1_row_id bigint, lag2_row_id bigint, design array<double>"


def _lag_batch(
    batch_df: DataFrame,
    batch_id: int,
    lagged_table: BatchTable,
    history_table: UpsertTable,
) -> None:
    """Write lag features for one micro-batch and upsert each subject's latest windows as history.

    History is stored in a table rather than in per-subject streaming state, which would send all
    of a subject's windows to one task. A replayed batch reads the same history snapshot as its
    first attempt.
    """
    windows = filter_valid_windows(batch_df)
    previous_windows = (
        history_table.read(before=batch_id)
        .join(batch_df.select("subject").distinct(), "subject", "left_semi")
        .select("subject", inline("recent"), lit(False).alias("is_new"))
    )
    all_windows = (
        windows.withColumn("is_new", lit(True)).unionByName(previous_windows).persist()
    )
    try:
        with_lags = lag_features(all_windows, ["row_id", "features"], NUM_LAGS)
        lagged_windows = with_lags.filter("is_new").select(
            "row_id",
            "subject",
            col("row_id_lag1").alias("lag1_row_id"),
            col("row_id_lag2").alias("lag2_row_id"),
            concat("features", "features_lag1", "features_lag2").alias("design"),
        )
        # Spark applies the rank limit within each task before the shuffle.
        recency_rank = row_number().over(
            Window.partitionBy("subject").orderBy(desc("row_id"))
        )
        latest_windows = (
            all_windows.withColumn("age", recency_rank)
            .filter(col("age") <= NUM_LAGS)
            .groupBy("subject")
            .agg(collect_list(struct("row_id", "features")).alias("recent"))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: lagged_table.write(lagged_windows, batch_id),
            lambda: history_table.upsert(latest_windows, batch_id),
        )
    finally:
        all_windows.unpersist()


def stream_lag_features(
    spark: SparkSession,
    inbox: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append each valid window in ``inbox`` to a table, with its subject's two previous windows.

    Files must arrive in ``row_id`` order, but rows within a batch may be unordered. A subject's
    history never expires.
    """
    job_output = JobOutput.open(spark, output, "stream_lag_features")
    lagged_table = BatchTable(spark, job_output.path("lagged_windows"), LAGGED_SCHEMA)
    history_table = UpsertTable(
        spark, job_output.path("subject_history"), HISTORY_SCHEMA, key=["subject"]
    )
    writer = stream_table(
        spark, inbox, "test_windows", files_per_batch
    ).writeStream.foreachBatch(
        lambda batch_df, batch_id: _lag_batch(
            batch_df, batch_id, lagged_table, history_table
        )
    )
    run_stream(writer, job_output, "lagged_windows", interval)
    return lagged_table.read()


def stream_score_windows(
    spark: SparkSession,
    inbox: str,
    model_path: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Classify the windows in ``inbox`` with a saved model and upsert totals per subject and class.

    The model must score each row independently, so neighbour vote, flag and lag features are not
    supported.
    """
    model = WindowModel.load(spark, model_path)
    if model.design != BASE_DESIGN:
        raise ValueError("a stream can only be scored by a model of the plain features")
    job_output = JobOutput.open(spark, output, "stream_score_windows")
    windows = filter_valid_windows(
        stream_table(spark, inbox, "test_windows", files_per_batch)
    )
    totals = (
        model.classifier.transform(windows)
        .groupBy("subject", "prediction")
        .agg(
            count("*").alias("windows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    return upsert_stream(
        totals, ["subject", "prediction"], job_output, "activity_totals", interval
    )
