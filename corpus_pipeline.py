"""Corpus pipeline: language filtering, line and near-duplicate removal, decontamination, encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the ``documents`` columns and ignore any extra columns. Every
stage accepts an empty DataFrame, and text is never truncated for length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from kinetrace.llm.bpe import encode_documents
from kinetrace.llm.corpus import DOCUMENT_TYPES, read_benchmark, read_documents
from kinetrace.llm.decontamination import drop_contaminated
from kinetrace.llm.jobs import WORD_TOKENIZER, token_digests
from kinetrace.llm.language import filter_by_language_score, train_language_model
from kinetrace.llm.line_runs import remove_repeated_runs
from kinetrace.llm.simhash import drop_near_duplicates
from kinetrace.llm.tokenizer import BroadcastTokenizer
from kinetrace.session import new_scratch_path

COLUMNS = list(DOCUMENT_TYPES)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose most likely language has a probability of at least 0.5.

    The model is trained on rows with a ``lang`` label and scores all rows using only their text.
    Rows whose text is null, empty or has no letters are dropped. If no row is labelled, only those
    rows are dropped.
    """
    docs = docs.select(COLUMNS)
    return filter_by_language_score(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed when the text changes. Rows with no lines removed, including null and
    empty texts, pass through unchanged. Duplicate rows get identical results.
    """
    deduped_df = remove_repeated_runs(docs.select(COLUMNS))
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 3), keeping the smallest id per cluster.

    Duplicate rows form a single cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's five-word shingles."""
    return drop_contaminated(docs.select(COLUMNS), read_benchmark(spark, sf_dir))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and digests of the ids and decoded text; null text has none."""
    tokenizer = BroadcastTokenizer.load(spark, WORD_TOKENIZER)
    encoded_df = encode_documents(docs, tokenizer, forms=("ids", "packed", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *token_digests(), "ids")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` in order, writing each result to a new Parquet table under ``output``."""
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
