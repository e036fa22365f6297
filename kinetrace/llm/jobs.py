"""Jobs that each apply one operator to the ``documents`` table and return per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from kinetrace.llm.bpe import encode_documents
from kinetrace.llm.corpus import read_benchmark, read_documents
from kinetrace.llm.decontamination import SearchConfig, flag_contamination
from kinetrace.llm.language import identify_languages, train_language_model
from kinetrace.llm.line_runs import remove_repeated_runs
from kinetrace.llm.pseudonyms import derive_corpus_secret, pseudonymise
from kinetrace.llm.quality import assess_quality
from kinetrace.llm.secret_scan import RULES, scan_secrets
from kinetrace.llm.simhash import near_duplicate_groups
from kinetrace.llm.substrings import remove_repeated_units
from kinetrace.llm.token_store import read_token_store, write_token_store
from kinetrace.llm.tokenizer import BroadcastTokenizer
from kinetrace.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SECRET_CONFIG_KEY = "spark.kinetrace.pseudonyms.secret"


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )


def token_digests() -> list[Column]:
    """Return SHA-256 columns for a document's ``packed`` ids and ``decoded`` text."""
    return [
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def substring_dedup(
    spark: SparkSession, data_dir: str, unit: str = "line", min_words: int = 25
) -> DataFrame:
    """Deduplicate lines and long passages, keeping first occurrences, and report removed spans."""
    deduped = remove_repeated_units(read_documents(spark, data_dir), unit, min_words)
    return deduped.select(
        "doc_id",
        "text",
        _total_span_length("removed").alias("n_removed_chars"),
        "removed",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``; ``base_sha256`` hashes those from ``RULES``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        fields = ("kind", "start", "end")
        spans = transform(
            findings, lambda finding: concat_ws(":", *(finding[f] for f in fields))
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def simhash_near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(spark: SparkSession, data_dir: str, reach: float = 4.0) -> DataFrame:
    """Compute document quality metrics and flag outliers within each language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(read_documents(spark, data_dir), reach=reach)
    return assessed.select("doc_id", *metric_cols, "base_failed", "kept", "outlying")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of both results."""
    docs = read_documents(spark, data_dir)
    broadcast_tokenizer = BroadcastTokenizer.load(spark, tokenizer)
    encoded = encode_documents(docs, broadcast_tokenizer, forms=("packed", "decoded"))
    return encoded.select("doc_id", "n_tokens", *token_digests())


def line_dedup(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = 2,
    min_chars: int = 32,
    long_words: int = 25,
) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences, and report the removed lines."""
    docs = read_documents(spark, data_dir)
    deduped = remove_repeated_runs(docs, min_lines, min_chars, long_words)
    removed_count = _total_span_length("removed_lines").alias("n_removed_lines")
    return deduped.select("doc_id", "text", removed_count, "removed_lines")


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms.

    Set ``spark.kinetrace.pseudonyms.secret`` to keep pseudonyms consistent across datasets or to
    reverse them. If unset, the secret is derived from the original corpus.
    """
    docs = read_documents(spark, data_dir)
    masked = pseudonymise(
        docs, spark.conf.get(SECRET_CONFIG_KEY, None) or derive_corpus_secret(docs)
    )
    replaced_count = size("replaced").cast("bigint").alias("n_replaced")
    return masked.select("doc_id", "text", replaced_count, "replaced")


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Flag documents that contain an item from the ``benchmark`` table."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return flag_contamination(docs, benchmark, SearchConfig(shingle_words, threshold))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids to a compressed store, read them back and return their checksums."""
    output_dir = output or new_scratch_path(spark, "token_files")
    broadcast_tokenizer = BroadcastTokenizer.load(spark, tokenizer)
    write_token_store(
        read_documents(spark, data_dir), broadcast_tokenizer, output_dir, end_id
    )
    stored = read_token_store(spark, output_dir, forms=["packed"])
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("packed").alias("ids_crc32")
    )


def language_id(
    spark: SparkSession, data_dir: str, max_windows: int = 16_384
) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~col("held_out")), max_windows)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
