"""Jobs that load, prepare and split the feature window tables.

A window is valid if it has exactly 561 finite features and, where labelled, an activity 1-12.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinetrace.functions.arrays import integer_divide
from kinetrace.functions.labels import (
    LABEL_SCHEMES,
    binary_label,
    collapse_labels,
    is_activity,
)
from kinetrace.functions.randomness import DEFAULT_SEED
from kinetrace.operators.inference import score_signals, resolve_network_loader
from kinetrace.operators.metrics import label_counts
from kinetrace.operators.ordering import add_row_numbers, range_chunks
from kinetrace.operators.splits import assign_folds, shuffle_order, split_subsets
from kinetrace.operators.windows import (
    DesignSpec,
    lag_features,
    perturb,
    count_labels_by_scheme,
    segment_signal,
    filter_invalid_windows,
    filter_valid_windows,
    window_sequences,
)
from kinetrace.session import materialize, run_concurrently
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.tables import FEATURE_COUNT, read_table
from kinetrace.sources.text import attach_column, read_column, read_lines
from kinetrace.sources.window_files import OK, parse_window_lines

WINDOW_TABLES = ("train_windows", "test_windows")


def read_training_windows(
    spark: SparkSession, data_dir: str, scheme: str = "seven"
) -> DataFrame:
    """Read the valid training windows and add a ``label`` using the given labelling scheme."""
    windows = filter_valid_windows(read_table(spark, data_dir, "train_windows"))
    return windows.withColumn("label", LABEL_SCHEMES[scheme]("activity"))


def read_scoring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid unlabelled windows."""
    return filter_valid_windows(read_table(spark, data_dir, "test_windows"))


def training_design(
    spark: SparkSession,
    data_dir: str,
    scheme: str = "seven",
    design: DesignSpec = DesignSpec(),
) -> DataFrame:
    """Read training windows, add the ground-truth ``flag``, and add it and lags to ``features``."""
    chunk = range_chunks(read_table(spark, data_dir, "train_windows"), "row_id")
    windows = read_training_windows(spark, data_dir, scheme).withColumn(
        "flag", binary_label("activity")
    )
    return design.vectors(windows, chunk=chunk)


def quarantine_windows(out: JobOutput, data_dir: str, *tables: str) -> None:
    """Quarantine the invalid windows in ``tables`` and report counts by rejection reason."""
    for table in tables:
        rejected = filter_invalid_windows(read_table(out.spark, data_dir, table))
        quarantined = out.table(f"quarantined_{table}", rejected)
        out.report(f"quarantined_{table}", label_counts(quarantined, "reason"))


def ingest_window_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load tab-separated window files into a typed table and quarantine malformed lines.

    Reads the text files under ``files`` if given, otherwise the ``window_lines`` table.
    Writes the ``windows`` and ``quarantined_lines`` tables and a report of line counts; a rerun
    overwrites them. Returns every data line with its status.
    """
    out = JobOutput.open(spark, output, "ingest_window_files")
    lines = (
        read_lines(spark, files)
        if files
        else read_table(spark, data_dir, "window_lines")
    )
    parsed = materialize(parse_window_lines(lines))
    is_valid = col("status") == OK
    rejected = parsed.filter(~is_valid).select(
        "file_name", "line_no", "status", "rejected_line"
    )
    windows, quarantined, _ = run_concurrently(
        spark,
        lambda: out.table("windows", parsed.filter(is_valid).drop("rejected_line")),
        lambda: out.table("quarantined_lines", rejected),
        lambda: out.report("line_counts", label_counts(parsed, "status")),
    )
    return windows.unionByName(
        quarantined.drop("rejected_line"), allowMissingColumns=True
    )


def prepare_training_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    flag: bool = True,
    lags: int = 2,
    leads: int = 0,
) -> DataFrame:
    """Write the seven-class training table, by default with the dynamic flag and two lags."""
    out = JobOutput.open(spark, output, "prepare_training_windows")
    design_df = training_design(
        spark, data_dir, design=DesignSpec(flag, lags, leads)
    ).select("row_id", "subject", "flag", "label", col("features").alias("design"))
    output_df, _ = run_concurrently(
        spark,
        lambda: out.table("training_design", design_df),
        lambda: quarantine_windows(out, data_dir, "train_windows"),
    )
    return output_df


def prepare_scoring_windows(
    spark: SparkSession,
    data_dir: str,
    flag_file: str,
    output: str | None = None,
    flag: bool = True,
    lags: int = 2,
    leads: int = 0,
) -> DataFrame:
    """Write the scoring table, by default with flags from a binary prediction file and two lags.

    Line n of ``flag_file`` maps to the n-th valid window ordered by ``row_id``. The file is
    rejected if the line and window counts differ, because the flags would be misaligned.
    """
    out = JobOutput.open(spark, output, "prepare_scoring_windows")
    chunk = range_chunks(read_table(spark, data_dir, "test_windows"), "row_id")
    numbered = add_row_numbers(read_scoring_windows(spark, data_dir), chunk=chunk)
    flagged = attach_column(numbered, read_column(spark, flag_file, "flag", "int"))
    design_df = DesignSpec(flag, lags, leads).vectors(flagged, "design", chunk)
    return out.table(
        "scoring_design",
        design_df.select("row_id", "subject", "line_no", "flag", "design"),
    )


def prepare_window_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None, length: int = 10
) -> DataFrame:
    """Write the training set for recurrent models: labelled sequences of consecutive windows.

    Each subject's valid windows are ordered by ``row_id`` and split from the first window without
    overlap or padding. Each ``window_sequences`` row lists their ids, classes and features.
    """
    out = JobOutput.open(spark, output, "prepare_window_sequences")
    chunk = range_chunks(read_table(spark, data_dir, "train_windows"), "row_id")
    sequences = window_sequences(read_training_windows(spark, data_dir), length, chunk)
    return out.table("window_sequences", sequences)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows and subjects per class under each scheme; unknown activities get label -1."""
    return count_labels_by_scheme(read_table(spark, data_dir, "train_windows"))


def lag_and_lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two lags and one lead of the features for every window, including invalid ones."""
    lagged = lag_features(read_table(spark, data_dir, "train_windows"), lags=2, leads=1)
    offset_columns = (
        col(f"features_{name}").alias(name) for name in ("lag1", "lag2", "lead1")
    )
    return lagged.select("row_id", "subject", "activity", *offset_columns)


def segment_design_vectors(
    spark: SparkSession, data_dir: str, length: int = 281
) -> DataFrame:
    """Split each design vector into equal-length segments for sequence networks."""
    design_df = training_design(spark, data_dir).select("row_id", "features")
    return segment_signal(design_df, "features", DesignSpec().width, length)


def _read_window_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_windows").drop("features")


def shuffle_rows(
    spark: SparkSession, data_dir: str, batch_size: int = 32, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle the training windows reproducibly and assign mini-batch numbers."""
    shuffled = shuffle_order(_read_window_keys(spark, data_dir), seed=seed)
    return shuffled.withColumn("batch_no", integer_divide("shuffle_no", batch_size))


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the training windows into 'train' and an exactly sized 'test' subset."""
    return split_subsets(_read_window_keys(spark, data_dir), test_share, seed=seed)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 10,
    repeats: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the labelled windows to stratified folds, reshuffling for each repeat."""
    windows = _read_window_keys(spark, data_dir).filter(is_activity("activity"))
    labelled = windows.withColumn("label", collapse_labels("activity"))
    return assign_folds(labelled, folds, repeats, seed=seed)


def add_noise(
    spark: SparkSession, data_dir: str, deviation: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment the training windows with independent Gaussian noise on every feature."""
    return perturb(read_table(spark, data_dir, "train_windows"), deviation, seed=seed)


def score_windows_with_network(
    spark: SparkSession, data_dir: str, network: str = "posture"
) -> DataFrame:
    """Score the unlabelled windows with a saved specialist network; invalid windows get nulls.

    ``network`` is a name in the ``network_weights`` table or the path to an ``.onnx`` file.
    """
    loader = resolve_network_loader(spark, data_dir, network)
    windows = read_table(spark, data_dir, "test_windows").drop("subject")
    scored = score_signals(windows, "features", loader, FEATURE_COUNT)
    return scored.withColumnRenamed("prediction", "focus_class")
