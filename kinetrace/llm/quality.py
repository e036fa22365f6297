"""Document quality filters with adaptive thresholds per language and source.

A fixed word length or punctuation cutoff tuned for English news would reject an entire German forum.
Instead, each signal's distribution is sketched per language and source, and documents that are
outliers within their group are rejected. Thresholds are interquartile range (IQR) fences rather
than quantile cutoffs, so a group without outliers loses no documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kinetrace.llm.corpus import (
    Columns,
    add_text_columns,
    document_key,
    select_documents,
)
from kinetrace.llm.sketches import build_sketches, merge_sketches, estimate_quantiles
from kinetrace.llm.words import (
    TextBuffer,
    TokenizedWords,
    build_byte_mask_table,
    ngram_starts,
)
from kinetrace.operators.joins import salted_join
from kinetrace.session import materialize, materialize_as_parquet

SYMBOLS = build_byte_mask_table(b"#*$%&|<>")
LINE_BREAK = build_byte_mask_table(b"\n")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Thresholds take about 200 bytes per group.
MAX_BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``. ``min_spread`` is a floor on its IQR within a group."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null for a text with no words."""
        return try_divide(self.numerator, self.denominator)

    @property
    def is_outlying(self) -> Column:
        """Whether the value is outside the thresholds joined to its row."""
        return ~self.value.between(col(f"{self.name}_low"), col(f"{self.name}_high"))


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.4, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.025),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.075),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", min_spread=0.075),
    QualitySignal("capitals", "n_upper_words", "n_words", min_spread=0.05),
    QualitySignal("letterless_words", "n_letterless_words", "n_words", min_spread=0.05),
)


def _flag_repeated_words(words: TokenizedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts = ngram_starts(words.rows, REPEAT_WINDOW)
    ngram_ids = words.rows[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), np.bool_)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _compute_quality_counts(texts: pa.Array) -> Columns:
    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(
            words.rows, vocab_values.to_numpy(zero_copy_only=False)[words.ids]
        )

    buffer = TextBuffer.of(texts)
    words = TokenizedWords.split(buffer)
    lines = TokenizedWords.split(buffer, LINE_BREAK)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_rows = lines.rows[has_words]
    is_duplicate_line = pd.Index(
        line_rows * len(lines.vocabulary) + lines.ids[has_words]
    ).duplicated()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    return {
        "n_words": count_per_text(words.rows),
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": count_per_text(buffer.rows(np.flatnonzero(buffer.among(SYMBOLS)))),
        "n_dup_lines": count_per_text(line_rows[is_duplicate_line]),
        "n_repeat_words": count_per_text(words.rows[_flag_repeated_words(words)]),
        "n_lines": count_per_text(line_rows),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_over_words(pc.invert(has_letter)),
    }


def measure_quality(docs: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and ``base_failed`` per full text, keeping document and group keys."""
    projected = docs.select(
        "doc_id",
        document_key().alias("key"),
        col("lang").cast("string"),
        col("source").cast("string"),
        "text",
    )
    is_too_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics = add_text_columns(
        projected,
        _compute_quality_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    return metrics.drop("text").withColumn("base_failed", is_too_short | is_repetitive)


def build_quality_sketches(
    metrics: DataFrame, signals: Sequence[QualitySignal] = QUALITY_SIGNALS
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal`` from rows that pass the base rules."""
    signal_values = metrics.where(~col("base_failed")).select(
        "lang", "source", *(signal.value.alias(signal.name) for signal in signals)
    )
    unpivoted = signal_values.unpivot(["lang", "source"], None, "signal", "value")
    return build_sketches(unpivoted, ["lang", "source", "signal"], "value")


def compute_quality_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    reach: float = 4.0,
    min_group: int = 50,
) -> DataFrame:
    """Compute ``<signal>_low`` and ``<signal>_high`` thresholds per ``lang`` and ``source``.

    Thresholds are ``reach`` IQRs beyond the quartiles. A group with fewer than ``min_group``
    documents falls back to its language's merged sketches, or to the corpus-wide sketches if the
    language is also too small. ``sketches`` may be a union of sketches from multiple batches.
    """
    levels = {"own": ["lang", "source"], "language": ["lang"], "corpus": []}
    sketches = materialize(merge_sketches(sketches, ["lang", "source", "signal"]))
    group_stats = sketches.select("lang", "source", "signal").distinct()
    for level, group_cols in levels.items():
        keys = [*group_cols, "signal"]
        quartiles = estimate_quantiles(
            merge_sketches(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        eligible_quartiles = quartiles.where(
            col("size") >= (min_group if group_cols else 0)
        )
        # Wrap the join keys in a struct to make the join null-safe.
        level_stats = eligible_quartiles.select(
            struct(*keys).alias("on"), struct("q1", "q3").alias(level)
        )
        group_stats = (
            group_stats.withColumn("on", struct(*keys))
            .join(level_stats, "on", "left")
            .drop("on")
        )

    q1, q3 = (coalesce(*levels)[name] for name in ("q1", "q3"))
    threshold_exprs = []
    for signal in signals:
        margin = reach * greatest(q3 - q1, lit(signal.min_spread))
        lower_bound = q1 - margin if signal.two_sided else lit(0.0)
        for side, threshold in (("low", lower_bound), ("high", q3 + margin)):
            signal_threshold = when(col("signal") == signal.name, threshold)
            threshold_exprs.append(
                F.max(signal_threshold).alias(f"{signal.name}_{side}")
            )
    return group_stats.groupBy("lang", "source").agg(*threshold_exprs)


def apply_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Add ``outlying`` signal names and a ``kept`` flag. Groups without thresholds have no outliers."""
    group_key = xxhash64(isnull("lang"), "lang", isnull("source"), "source")
    thresholds = materialize(
        thresholds.withColumn("group", group_key).drop("lang", "source")
    )
    keyed_metrics = metrics.withColumn("group", group_key)
    if thresholds.count() <= MAX_BROADCAST_GROUPS:
        joined = keyed_metrics.join(broadcast(thresholds), "group", "left")
    else:
        joined = salted_join(keyed_metrics, thresholds, "group", "key", "left")
    violations = (when(signal.is_outlying, signal.name) for signal in signals)
    flagged = joined.select(
        *metrics.columns, array_compact(array(*violations)).alias("outlying")
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("outlying") == 0))


def _compute_quality_flags(
    docs: DataFrame, signals: Sequence[QualitySignal], reach: float, min_group: int
) -> DataFrame:
    metrics = materialize_as_parquet(measure_quality(docs), "quality")
    thresholds = compute_quality_thresholds(
        build_quality_sketches(metrics, signals), signals, reach, min_group
    )
    return apply_thresholds(metrics, thresholds, signals)


def assess_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    reach: float = 4.0,
    min_group: int = 50,
) -> DataFrame:
    """Return each row's id, group, ``COUNT_COLUMNS``, ``base_failed``, ``outlying`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words or more than half of its words are in
    repeated trigrams. Null and empty texts have zero words. Other texts are kept unless a signal is
    outside the group's thresholds from ``compute_quality_thresholds``. Bounds are inclusive, and
    there is no maximum document length.
    A null ``lang`` or ``source`` is treated as a regular group value. Duplicate rows are counted
    separately and get identical results, other columns are ignored, and empty input produces empty
    output.
    """
    return _compute_quality_flags(docs, signals, reach, min_group).drop("key")


def drop_low_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    reach: float = 4.0,
    min_group: int = 50,
) -> DataFrame:
    """Drop documents with any row rejected by ``assess_quality``, leaving other rows unchanged."""
    quality_flags = _compute_quality_flags(docs, signals, reach, min_group)
    return select_documents(
        docs, quality_flags.where("NOT kept").select("key"), "left_anti"
    )
