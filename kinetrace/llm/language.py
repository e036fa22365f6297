"""Language identification with a byte-level recurrent network.

Each text is split into consecutive fixed-size windows, so texts of any length can be batched
together. The network classifies every byte, and the probabilities are averaged per document. The
result approximates the fraction of the text written in each language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    explode,
    length,
    lit,
    nullifzero,
    octet_length,
    pmod,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from kinetrace.llm.corpus import (
    Columns,
    add_text_columns,
    map_text_column,
    sanitized_text,
)
from kinetrace.llm.gru import PADDING, ByteTagger, train_tagger
from kinetrace.llm.words import (
    UTF8_CONTINUATION_TABLE,
    TextBuffer,
    group_values_by_row,
    concat_ranges,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\pL"
WINDOW_BYTES = 128
PROBABILITY_BATCH_SIZE = 1 << 19
MAX_LANGUAGES = 1000
MAX_HIDDEN = 512
PREDICTION_SCHEMA = "lang_pred string, score double"
PASSAGES_SCHEMA = "lang_starts array<struct<lang: string, start: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the trained tagger, or None if there was no training data."""

    languages: tuple[str, ...]
    tagger: ByteTagger | None


def _build_padded_windows(text: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows with shape (position, window) and each window's row index."""
    sizes = np.diff(text.borders)
    window_counts = -(-sizes // WINDOW_BYTES)
    window_rows = np.repeat(np.arange(len(sizes)), window_counts)
    remaining = sizes[window_rows] - WINDOW_BYTES * concat_ranges(window_counts)
    symbols = np.full((len(window_rows), WINDOW_BYTES), PADDING, np.int16)
    symbols[np.arange(WINDOW_BYTES) < remaining[:, None]] = np.frombuffer(
        text.data, np.uint8
    )
    return symbols.T, window_rows


def _sample_windows(labelled: DataFrame, max_windows: int, seed: int) -> pa.Table:
    """Sample up to ``max_windows`` windows across all text, with an equal quota per language."""
    texts = labelled.filter(
        col("lang").isNotNull() & (octet_length("text") > 0)
    ).select(
        col("lang").cast("string"),
        xxhash64("doc_id", "text").alias("identity"),
        sanitized_text().cast("binary").alias("bytes"),
    )
    texts = texts.withColumn(
        "windows", ceil(length("bytes") / WINDOW_BYTES).cast("int")
    )
    totals = texts.groupBy("lang").agg(F.sum("windows")).take(MAX_LANGUAGES + 1)
    if len(totals) > min(MAX_LANGUAGES, max_windows):
        raise ValueError(f"more than {min(MAX_LANGUAGES, max_windows)} languages")
    quota = max_windows // max(len(totals), 1)
    # Sample about twice the quota before the shuffle to keep each language's partition small.
    rates = (
        lit(value) for lang, total in totals for value in (lang, 2.0 * quota / total)
    )
    sample_key = pmod(xxhash64("identity", "number", lit(seed)), lit(1 << 52)) / (
        1 << 52
    )
    window_bytes = substring("bytes", col("number") * WINDOW_BYTES + 1, WINDOW_BYTES)
    rank_spec = Window.partitionBy("lang").orderBy("draw", "window")
    return (
        texts.withColumn(
            "rate", create_map(*rates).cast("map<string, double>")[col("lang")]
        )
        .withColumn("number", explode(sequence(lit(0), col("windows") - 1)))
        .filter(sample_key < col("rate"))
        .select("lang", sample_key.alias("draw"), window_bytes.alias("window"))
        .distinct()
        .withColumn("turn", row_number().over(rank_spec))
        .filter(col("turn") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )


def train_language_model(
    labelled: DataFrame,
    max_windows: int = 16_384,
    hidden: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the rows that have both ``text`` and ``lang``.

    The training sample has at most ``max_windows`` windows of ``WINDOW_BYTES`` each. They are
    sampled from all labelled text with a seeded hash, so the model is independent of the input
    partitioning. If there is no labelled text, the model has no languages.
    """
    if not 1 <= hidden <= MAX_HIDDEN:
        raise ValueError(f"hidden must be from 1 to {MAX_HIDDEN}")
    sample = _sample_windows(labelled, max_windows, seed)
    if not sample.num_rows:
        return LanguageModel((), None)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    symbols, _ = _build_padded_windows(
        TextBuffer.of(sample["window"].combine_chunks().cast(pa.binary()))
    )
    tagger = train_tagger(symbols, labels.indices.to_numpy(), hidden, steps, seed)
    return LanguageModel(tuple(labels.dictionary.to_pylist()), tagger)


def _find_language_boundaries(
    text: TextBuffer, labels: np.ndarray, names: pa.Array
) -> pa.ListArray:
    """Return the language and start offset of each text's segments, given per-byte labels."""
    char_offsets = np.flatnonzero(~text.among(UTF8_CONTINUATION_TABLE))
    rows = text.rows(char_offsets)
    labels = labels[char_offsets]
    changes = np.flatnonzero(np.diff(rows * len(names) + labels, prepend=-1))
    starts = text.code_points(rows[changes], char_offsets[changes]).astype(np.int32)
    segments = pa.StructArray.from_arrays(
        [names.take(labels[changes]), starts], ["lang", "start"]
    )
    return group_values_by_row(rows[changes], segments, len(text.borders) - 1)


def _predict(texts: pa.Array, model: LanguageModel, passages: bool = False) -> Columns:
    text = TextBuffer.of(texts)
    num_langs = len(model.languages)
    symbols, window_rows = _build_padded_windows(text)
    totals = np.zeros((len(texts), num_langs + 1))
    labels = np.full(symbols.shape, num_langs, np.int16)
    batch_size = PROBABILITY_BATCH_SIZE // WINDOW_BYTES // max(num_langs, 4)
    for start in range(0, len(window_rows) if model.tagger else 0, batch_size):
        chunk = slice(start, start + batch_size)
        batch = np.ascontiguousarray(symbols[:, chunk])
        probs = model.tagger.probabilities(batch)
        if passages:
            labels[:, chunk] = probs.argmax(axis=1)
        probs *= (batch != PADDING)[:, None]
        np.add.at(totals[:, :num_langs], window_rows[chunk], probs.sum(axis=0).T)

    has_letters = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_determined = has_letters & (num_langs > 0)
    names = pa.array([*model.languages, UNDETERMINED])
    columns = {
        "lang_pred": names.take(
            np.where(is_determined, totals.argmax(axis=1), num_langs)
        ),
        "score": is_determined
        * totals.max(axis=1)
        / np.maximum(totals.sum(axis=1), 1e-9),
    }
    if passages:
        columns["lang_starts"] = _find_language_boundaries(
            text, labels.T[symbols.T != PADDING], names
        )
    return columns


def identify_languages(
    docs: DataFrame, model: LanguageModel, passages: bool = False
) -> DataFrame:
    """Add ``lang_pred`` and its mean probability ``score``, using only each row's full text.

    With ``passages``, ``lang_starts`` lists the code point offsets where the predicted language
    changes. Text that is null or has no letters gets ``und`` with score 0, as does all text if the
    model has no languages. Ties go to the language that sorts first. Rows are processed
    independently without a shuffle, so duplicate rows and nulls in other columns have no effect.
    Output columns overwrite input columns of the same name. An empty input gives an empty result.
    """
    schema = (
        f"{PREDICTION_SCHEMA}, {PASSAGES_SCHEMA}" if passages else PREDICTION_SCHEMA
    )
    return add_text_columns(
        docs, partial(_predict, model=model, passages=passages), schema
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose language is identified with a score of at least ``min_score``.

    If the model has no languages, only rows whose text has no letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    prediction = map_text_column(
        docs.sparkSession, partial(_predict, model=model), PREDICTION_SCHEMA
    )
    return docs.filter(nullifzero(prediction["score"]) >= min_score)
