"""Input table schemas and the batch and streaming readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

FEATURE_COUNT = 561
FILES_PER_BATCH = 1000

SCHEMAS = {
    "train_windows": "row_id bigint, subject bigint, activity int, features array<double>",
    "test_windows": "row_id bigint, subject bigint, features array<double>",
    "window_lines": "file_name string, line_no bigint, line string",
    "sensor_samples": (
        "subject bigint, sample_no bigint, ts timestamp, received_at timestamp, activity int, "
        "acc_x double, acc_y double, acc_z double, gyro_x double, gyro_y double, gyro_z double"
    ),
    "ecg_signals": "record_name string, samples array<smallint>",
    "ecg_manifest": "line_no bigint, record_name string",
    "ecg_labels": "record_name string, revision int, rhythm string",
    "scored_windows": (
        "row_id bigint, subject bigint, activity int, stack_class int, forest_class int"
    ),
    "specialist_scores": (
        "row_id bigint, model string, epoch int, focus_class int, confidence double"
    ),
    "training_logits": (
        "run_id bigint, epoch int, phase string, batch_no int, sample_id bigint, label int, "
        "logits array<double>, logged_at timestamp"
    ),
    "fold_scores": (
        "run_id bigint, model string, repeat_no int, fold_no int, accuracy double, "
        "finished_at timestamp"
    ),
    "network_weights": (
        "network string, layer string, unit_no int, weights array<double>, bias double"
    ),
}


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named input tables; each may be a file or a directory."""
    return [f"{data_dir}/{name}.parquet" for name in names]


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint the files at or under ``paths`` using only path, size and modification time."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest_expr = bit_xor(xxhash64("path", "length", "modificationTime"))
    file_count, total_bytes, digest = files.agg(
        count("*"), F.sum("length"), digest_expr
    ).first()
    return f"{file_count} files, {total_bytes} bytes, {digest}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(*table_paths(data_dir, name))


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files for table ``name`` recursively from ``input_dir``, oldest first."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
