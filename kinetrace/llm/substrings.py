"""Substring deduplication by hashing normalised lines or paragraphs.

Each unit is hashed to a 128-bit digest. Units are grouped by digest across the corpus, the first
occurrence is kept, and runs of duplicates are removed at their original offsets.

Line matching misses passages embedded in the middle of a line, so sliding word windows are compared
too. Consecutive windows are merged into one unit, a stretch, if they share an anchor: the n-gram
with the minimum hash in each window (winnowing: Schleimer, Wilkerson and Aiken 2003). Identical
windows have identical anchors, so windows only need to be compared individually when stretches
share an anchor but differ in content, such as at the boundaries of a duplicate passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from kinetrace.llm.corpus import (
    Columns,
    join_document_attributes,
    bounded_slices,
    document_key,
    select_documents,
    unused_column_name,
    map_text_column,
    sanitized_text,
)
from kinetrace.llm.spans import SPANS_SCHEMA, merge_spans, coalesce_spans
from kinetrace.llm.words import (
    TextBuffer,
    TokenizedWords,
    group_values_by_row,
    concat_ranges,
    hash_strings,
    ngram_hashes,
    ngram_starts,
)
from kinetrace.session import materialize_as_parquet

UNIT_DELIMITERS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n\s*\n")}
# The two 64-bit halves of a digest. For windows and stretches, the first is the anchor hash.
DIGEST_COLUMNS = ["anchor", "content"]
UNITS_SCHEMA = "array<struct<anchor: bigint, content: bigint, start: int, end: int>>"


def _normalise_vocabulary(vocabulary: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKD"))
    return pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", "")


class _TokenizedBatch:
    """A batch of texts split into words.

    ``counted`` holds the indices of words with a letter or digit, and ``hashes`` their hashes.
    """

    def __init__(self, texts: pa.Array):
        self.size = len(texts)
        self.text = TextBuffer.of(texts)
        self.words = TokenizedWords.split(self.text)
        normalised = _normalise_vocabulary(self.words.vocabulary)
        self.counted = np.flatnonzero(
            pc.binary_length(normalised).to_numpy()[self.words.ids]
        )
        self.hashes = hash_strings(normalised)[self.words.ids[self.counted]]

    def anchors(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor position and hash for each window of ``window_size`` counted words.

        An anchor is an n-gram one third the length of the window.
        """
        ngram_size = max(window_size // 3, 1)
        candidates = ngram_hashes(self.hashes, ngram_size)
        sort_keys = candidates << 32 | np.arange(len(candidates), dtype=np.uint64)
        num_windows = max(len(self.hashes) - window_size + 1, 0)
        min_keys = sort_keys[:num_windows].copy()
        for shift in range(1, window_size - ngram_size + 1):
            np.minimum(min_keys, sort_keys[shift : shift + num_windows], out=min_keys)
        positions = (min_keys & 0xFFFFFFFF).astype(np.int64)
        return positions, candidates[positions]

    def lines(self, unit: str) -> np.ndarray:
        """Return one row per line or paragraph with its digest and half-open word index range."""
        words, data = self.words, self.text.data
        breaks = [match.start() for match in UNIT_DELIMITERS[unit].finditer(data)]
        boundaries = np.unique(
            np.searchsorted(words.starts, np.append(self.text.borders, breaks))
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        low, high = np.searchsorted(self.counted, [starts, ends])
        ranges = np.column_stack(
            [low, high, words.starts[starts], words.ends[ends - 1]]
        ).tolist()
        # Symbol-only units would be empty after normalisation, so hash their raw bytes.
        contents = (
            self.hashes[a:b] if a < b else data[start:end]
            for a, b, start, end in ranges
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, contents)), np.int64
        )
        return np.column_stack([digests.reshape(-1, 2), starts, ends])

    def passages(
        self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return rows in the ``lines`` format for the counted word ranges ``[low, high)``."""
        contents = (self.hashes[a:b] for a, b in zip(low.tolist(), high.tolist()))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(low)
        )
        digests = np.column_stack([anchors, hashes]).view(np.int64)
        return np.column_stack([digests, self.counted[low], self.counted[high - 1] + 1])

    def listed(self, units: np.ndarray) -> pa.Array:
        """Group rows from ``lines`` and ``passages`` into one ``UNITS_SCHEMA`` array per text."""
        anchors, contents, starts, ends = units[
            np.argsort(units[:, 2], kind="stable")
        ].T
        rows = self.words.rows[starts]
        offsets = np.stack([self.words.starts[starts], self.words.ends[ends - 1]])
        fields = [
            anchors,
            contents,
            *self.text.code_points(rows, offsets).astype(np.int32),
        ]
        values = pa.StructArray.from_arrays(fields, [*DIGEST_COLUMNS, "start", "end"])
        return group_values_by_row(rows, values, self.size)

    def located(self, spans: pa.Array) -> np.ndarray:
        """Convert ``spans`` from code point offsets to half-open word index ranges."""
        words, ranges = self.words, spans.flatten()
        rows = np.repeat(np.arange(self.size), pc.list_value_length(spans).to_numpy())
        word_keys = words.rows << 32 | self.text.code_points(words.rows, words.starts)
        span_keys = [
            rows << 32 | ranges.field(name).to_numpy() for name in ("start", "end")
        ]
        return np.searchsorted(word_keys, span_keys)


def _extract_units(
    texts: pa.Array, unit: str, min_words: int, embedded: bool
) -> Columns:
    batch = _TokenizedBatch(texts)
    units = batch.lines(unit)
    if embedded:
        positions, anchors = batch.anchors(min_words)
        windows = ngram_starts(batch.words.rows[batch.counted], min_words)
        first = windows[np.diff(positions[windows], prepend=-1) != 0]
        last = windows[np.diff(positions[windows], append=-1) != 0]
        units = np.vstack(
            [units, batch.passages(anchors[first], first, last + min_words)]
        )
    return {"units": batch.listed(units)}


def _extract_windows(texts: pa.Array, stretches: pa.Array, min_words: int) -> pa.Array:
    """Expand ``stretches`` into one unit per sliding window."""
    batch = _TokenizedBatch(texts)
    low, high = np.searchsorted(batch.counted, batch.located(stretches))
    counts = np.maximum(high - low - min_words + 1, 0)
    windows = np.repeat(low, counts) + concat_ranges(counts)
    _, anchors = batch.anchors(min_words)
    return batch.listed(batch.passages(anchors[windows], windows, windows + min_words))


def _make_span_function(
    func: Callable[[pa.Array, pa.Array], pa.Array], schema: str
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to texts and spans a few megabytes at a time."""

    def apply_in_slices(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(texts).to_numpy())
        return pa.concat_arrays(
            [func(texts[s].cast(pa.string()), spans[s]) for s in slices]
        )

    return arrow_udf(apply_in_slices, schema)


def _filter_shared_digests(units: DataFrame, digest_col: str) -> DataFrame:
    """Return the units whose ``digest_col`` value occurs more than once."""
    duplicates = materialize_as_parquet(
        units.groupBy(digest_col).count().filter("count > 1").select(digest_col),
        "shared",
    )
    return materialize_as_parquet(
        units.join(duplicates, digest_col, "left_semi"), "sharing"
    )


def _flag_duplicates(units: DataFrame) -> DataFrame:
    """Flag units that duplicate an earlier occurrence in a boolean ``later`` column."""
    sort_key = struct(isnull("rank").alias("unranked"), "rank", "key", "start", "end")
    originals = materialize_as_parquet(
        units.groupBy(DIGEST_COLUMNS).agg(F.min(sort_key).alias("original")),
        "originals",
    )
    # Skip duplicates that overlap the original, as in periodic text: removal would corrupt it.
    is_duplicate = expr("key != original.key OR start >= original.end").alias("later")
    flagged = units.join(originals, DIGEST_COLUMNS).select(
        "key", "anchor", "start", "end", is_duplicate
    )
    return materialize_as_parquet(flagged, "compared")


def _deduplicate_ranges(units: DataFrame) -> DataFrame:
    """Collect distinct ``ranges`` per document, deduplicating repeated rows before the shuffle."""
    return units.groupBy("key").agg(collect_set(struct("start", "end")).alias("ranges"))


def _find_duplicate_units(
    docs: DataFrame, unit: str, min_words: int, embedded: bool
) -> DataFrame:
    """Return units and windows that also occur earlier in ``docs``. Requires a ``rank`` column."""

    def explode_units(df: DataFrame, units: Column) -> DataFrame:
        doc_units = df.select(document_key().alias("key"), "rank", units.alias("units"))
        return materialize_as_parquet(doc_units, "units").select(
            "key", "rank", inline("units")
        )

    extract = partial(_extract_units, unit=unit, min_words=min_words, embedded=embedded)
    units = explode_units(
        docs,
        map_text_column(docs.sparkSession, extract, f"units {UNITS_SCHEMA}")["units"],
    )
    # Most units are unique. Prefilter on 64 bits of the digest to keep the shuffled rows narrow.
    units = _flag_duplicates(_filter_shared_digests(units, "anchor"))
    if embedded:
        candidates = _filter_shared_digests(units.filter("NOT later"), "anchor")
        candidate_docs = select_documents(docs, candidates.select("key"), "left_semi")
        windows_udf = _make_span_function(
            partial(_extract_windows, min_words=min_words), UNITS_SCHEMA
        )
        docs_with_ranges = join_document_attributes(
            candidate_docs, _deduplicate_ranges(candidates)
        )
        windows = explode_units(
            docs_with_ranges, windows_udf(sanitized_text(), "ranges")
        )
        units = units.unionByName(
            _flag_duplicates(_filter_shared_digests(windows, "content"))
        )
    return units.filter("later")


def _filter_removable_spans(
    texts: pa.Array, spans: pa.Array, min_words: int
) -> pa.Array:
    """Filter sorted ``spans`` to those in a contiguous run of at least ``min_words`` words.

    If the spans cover every word of a text, return a single span for the whole text instead.
    """
    batch = _TokenizedBatch(texts)
    start_idx, end_idx = batch.located(spans)
    rows, (low, high) = batch.words.rows[start_idx], np.searchsorted(
        batch.counted, [start_idx, end_idx]
    )
    is_first_span = np.diff(rows, prepend=-1) != 0
    run_ids = np.cumsum(is_first_span | (low > np.roll(high, 1)))
    meets_min_words = np.bincount(run_ids, high - low)[run_ids] >= min_words
    covers_text = (
        np.bincount(rows, end_idx - start_idx)[rows]
        == np.bincount(batch.words.rows)[rows]
    )

    ranges = spans.flatten()
    lengths = pc.utf8_length(texts).to_numpy()
    starts = np.where(covers_text, 0, ranges.field("start").to_numpy())
    ends = np.where(covers_text, lengths[rows], ranges.field("end").to_numpy())
    mask = np.where(covers_text, is_first_span, meets_min_words)
    removable = pa.StructArray.from_arrays([starts[mask], ends[mask]], ["start", "end"])
    return group_values_by_row(rows[mask], removable, len(texts))


def _remove_spans(texts: pa.Array, spans: pa.Array, min_words: int) -> pa.Array:
    """Return the deduplicated ``text`` (null if unchanged) and the ``removed`` spans."""

    def strip_spans(text: str, removed: list[dict]) -> str:
        starts = [0, *(span["end"] for span in removed)]
        ends = [*(span["start"] for span in removed), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends))

    removable = _filter_removable_spans(texts, spans, min_words)
    pairs = zip(texts.to_pylist(), removable.to_pylist())
    cleaned = pa.array(
        [strip_spans(text, ranges) if ranges else None for text, ranges in pairs],
        pa.string(),
    )
    return pa.StructArray.from_arrays([cleaned, removable], ["text", "removed"])


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 25,
    embedded: bool = True,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate texts by ``line`` or ``paragraph``, keeping the first occurrence.

    Units of any length are compared by their words, ignoring case, whitespace, punctuation and
    Unicode form. Adjacent duplicates form a run, which is removed if it has at least ``min_words``
    words (about 50 tokens by default) or covers the whole text, so isolated common phrases are
    kept. With ``embedded``, a duplicate passage of at least ``min_words`` words is removed in full,
    regardless of where it starts.

    Occurrences are ordered by ``rank`` (nulls last), then document, then offset; duplicates within
    a single text also count. Every input row is returned with an updated ``text`` and a ``removed``
    column of code point ranges in the original text. Line breaks around a removed range are kept,
    but a fully duplicated text becomes empty. Null and blank texts are unchanged, and long texts
    are never truncated. See ``kinetrace.llm.corpus`` for the handling of null ids, duplicate rows,
    column name collisions and empty tables.
    """
    if unit not in UNIT_DELIMITERS or min_words < 1:
        raise ValueError(
            f"unit must be one of {sorted(UNIT_DELIMITERS)} and min_words positive"
        )
    ranked = docs.select(
        "doc_id", "text", (lit(0) if rank is None else rank).alias("rank")
    )
    duplicates = _deduplicate_ranges(
        _find_duplicate_units(ranked, unit, min_words, embedded)
    )
    docs_with_spans = join_document_attributes(
        docs, merge_spans(duplicates.select("key", inline("ranges")), "removed")
    )
    affected_text = when(col("removed").isNotNull(), sanitized_text()).otherwise("")
    remove_udf = _make_span_function(
        partial(_remove_spans, min_words=min_words),
        f"text string, removed {SPANS_SCHEMA}",
    )
    temp_col = unused_column_name(docs)
    result = col(temp_col)
    return (
        docs_with_spans.withColumn(
            temp_col, remove_udf(affected_text, coalesce_spans("removed"))
        )
        .withColumns(
            {"text": coalesce(result["text"], "text"), "removed": result["removed"]}
        )
        .drop(temp_col)
    )
