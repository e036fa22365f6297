"""Streaming jobs for prediction corrections and training metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinetrace.operators import curves
from kinetrace.operators.overrides import Specialist, corrections
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.tables import FILES_PER_BATCH, stream_table
from kinetrace.streaming.running import (
    append_stream,
    deduplicate_map_side,
    upsert_stream,
)

LIVE_SPECIALIST = Specialist("residual_focal", 19, 0.6)


def stream_confident_override(
    spark: SparkSession,
    window_inbox: str,
    score_inbox: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    specialist: Specialist = LIVE_SPECIALIST,
) -> DataFrame:
    """Append a standing-to-sitting correction once both a prediction and its score have arrived.

    The two may arrive in either order, with any delay between them. Only standing predictions and
    specialist scores confident enough to override them are kept in state.
    """
    job_output = JobOutput.open(spark, output, "stream_confident_override")
    windows = stream_table(spark, window_inbox, "scored_windows", files_per_batch)
    scores = stream_table(spark, score_inbox, "specialist_scores", files_per_batch)
    specialist_scores = deduplicate_map_side(
        scores.filter(specialist.wrote()), ["row_id"]
    )
    corrected = corrections(windows, specialist_scores, specialist)
    result = corrected.select("row_id", "subject", "confidence", "final_class")
    return append_stream(result, job_output, "corrections", interval)


def stream_training_monitor(
    spark: SparkSession,
    inbox: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Upsert accuracy and focal loss per run, epoch and phase as logits arrive in ``inbox``.

    Rows are deduplicated by example key. By default, late rows are always accepted. Setting
    ``max_delay`` adds a watermark: rows behind it are dropped and older deduplication state is
    evicted.
    """
    job_output = JobOutput.open(spark, output, "stream_training_monitor")
    evaluated = curves.judge_logits(
        stream_table(spark, inbox, "training_logits", files_per_batch)
    )
    example_key_cols = list(curves.EXAMPLE_KEY)
    valid_examples = deduplicate_map_side(
        evaluated.filter(col("prediction").isNotNull()), example_key_cols
    )
    if max_delay:
        watermarked = valid_examples.withWatermark("logged_at", max_delay)
        deduplicated = watermarked.dropDuplicatesWithinWatermark(example_key_cols)
    else:
        deduplicated = valid_examples.dropDuplicates(example_key_cols)
    group_cols = ["run_id", "epoch", "phase"]
    metrics = curves.epoch_metrics(deduplicated, group_cols)
    result = metrics.select(
        *group_cols, "used", "last_batch_no", "accuracy", "focal_loss"
    )
    return upsert_stream(result, group_cols, job_output, "training_metrics", interval)
