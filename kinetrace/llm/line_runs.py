"""Line-level deduplication: remove repeated runs of lines using a suffix array over line ids.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeated run,
so only the segments between unique lines are indexed. All occurrences of a run are adjacent in the
suffix array and form one longest common prefix (LCP) interval. No Python code runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    array_prepend,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lead,
    least,
    length,
    lit,
    md5,
    nullif,
    posexplode_outer,
    row_number,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kinetrace.llm.corpus import (
    MAX_DOC_ID,
    join_document_attributes,
    document_key,
    unused_column_name,
)
from kinetrace.llm.spans import merge_spans, coalesce_spans
from kinetrace.llm.suffix_array import SuffixArray, build_suffix_array, rank_chunks
from kinetrace.operators.ordering import (
    hash_chunks,
    add_global_row_numbers,
    add_running_totals,
)
from kinetrace.session import materialize_as_parquet

WHITESPACE_CHARS = " \t\v\f\r"


def _explode_lines(docs: DataFrame, long_words: int) -> DataFrame:
    """Return one row per non-blank line.

    ``place`` is the index among non-blank lines and ``line_no`` is the original line number.
    ``total``, the document's non-blank line count, is set only on its first row.
    """

    def to_line_struct(line: Column, line_no: Column) -> Column:
        return struct(
            line_no.alias("line_no"),
            btrim(line, lit(WHITESPACE_CHARS)).alias("content"),
        )

    non_blank_lines = F.filter(
        transform(split("text", "\n"), to_line_struct), lambda line: line.content != ""
    )
    return (
        docs.select(document_key().alias("key"), non_blank_lines.alias("lines"))
        .withColumn("total", F.size("lines"))
        # Use an outer explode: an inner one would split every text again to filter out empty arrays.
        .select("key", "total", posexplode_outer("lines").alias("place", "line"))
        .filter("place IS NOT NULL")
        .select(
            "key",
            "place",
            "line.line_no",
            when(col("place") == 0, col("total")).alias("total"),
            length("line.content").alias("chars"),
            col("line.content")
            .rlike(rf"^(?>\S+\s+){{{long_words - 1}}}+\S")
            .alias("long"),
            unhex(md5("line.content")).alias("digest"),
        )
    )


def _build_line_index(
    docs: DataFrame, min_lines: int, min_chars: int, long_words: int
) -> tuple[SuffixArray, DataFrame]:
    """Build a suffix array over the repeated lines and return it with the indexed lines.

    ``need`` is the number of lines a run starting at a given line needs to meet the size thresholds.
    A run longer than ``deepest`` lines also qualifies without its first line, so the next suffix
    covers it. ``brief`` flags the first line of a document that consists entirely of repeated lines
    but is too short to meet the thresholds.
    """
    if min(min_lines, min_chars, long_words) < 1:
        raise ValueError("a run has at least one line, one word and one character")
    lines = materialize_as_parquet(_explode_lines(docs, long_words), "lines")
    repeated_lines = materialize_as_parquet(
        lines.groupBy("digest").count().filter("count > 1"), "repeated-lines"
    )
    chunks = hash_chunks(docs.sparkSession, xxhash64("digest"))
    numbered, size = add_global_row_numbers(
        repeated_lines, ["digest"], chunks, "through", col("count")
    )
    line_ids = numbered.selectExpr("digest", "through - count AS symbol")

    doc_window = Window.partitionBy("key").orderBy("place")
    segment_window = Window.partitionBy("key", "stretch").orderBy("before")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_chars_window = segment_window.rangeBetween(0, min_chars - 1)
    min_lines_window = segment_window.rowsBetween(0, min_lines - 1)
    lines_to_long_line = (
        F.min(when(col("long"), col("place"))).over(min_lines_window) - col("place") + 1
    )
    effective_min_lines = coalesce(lines_to_long_line, lit(min_lines))
    required_lines = greatest(
        count("*").over(min_chars_window).cast("int"), effective_min_lines
    )
    symbols = (
        lines.join(line_ids, "digest")
        .drop("digest")
        .distinct()
        .withColumn("stretch", col("place") - row_number().over(doc_window))
        .withColumn("before", F.sum("chars").over(doc_window) - col("chars"))
        .withColumn("end", F.max("place").over(full_segment_window) + 1)
        .withColumn(
            "need",
            when(F.sum("chars").over(min_chars_window) >= min_chars, required_lines),
        )
        .withColumn(
            "deepest", least(lead("need").over(segment_window), expr("end - place"))
        )
        .withColumn("brief", expr("total <=> end AND (need IS NULL OR need > end)"))
        .select("key", "place", "end", "symbol", "need", "deepest", "line_no", "brief")
    )
    symbols = materialize_as_parquet(symbols, "line-ids")
    return build_suffix_array(symbols.drop("line_no", "brief"), size), symbols


def _find_repeated_runs(index: SuffixArray, symbols: DataFrame) -> DataFrame:
    """Add ``reach``, the exclusive end of the run starting at each line that also occurs earlier."""
    depths = sequence("need", greatest("need", "deepest"))
    short_docs = symbols.filter("brief").selectExpr(
        "key", "place", "symbol", "end AS depth"
    )
    # Any suffix with the same first line as a short document may be its first occurrence.
    short_doc_lengths = short_docs.groupBy("symbol").agg(
        collect_set("depth").alias("lengths")
    )
    all_depths = coalesce(array_union(depths, "lengths"), depths, "lengths")
    entries = index.entries.join(
        materialize_as_parquet(short_doc_lengths, "lengths"), "symbol", "left"
    ).select("symbol", "rank", "lcp", "first", explode(all_depths).alias("depth"))
    is_interval_start = (col("lcp") < col("depth")).cast("int")
    group_cols = ["symbol", "depth"]
    chunks = rank_chunks("rank", index.size)
    first_occurrences = (
        add_running_totals(
            materialize_as_parquet(entries, "depths"),
            group_cols,
            ["rank"],
            chunks,
            {"interval": is_interval_start},
        )
        .groupBy(*group_cols, "interval")
        .agg(F.min("first").alias("original"))
        .select("original.*", "depth")
    )
    by_position = materialize_as_parquet(first_occurrences, "originals").groupBy(
        "key", "place"
    )
    first_occurrence_depths = by_position.agg(collect_list("depth").alias("firsts"))
    candidate_depths = when(col("brief"), array("end")).when(
        expr("place + need <= end"), depths
    )
    duplicate_depths = coalesce(
        array_except(candidate_depths, "firsts"), candidate_depths
    )
    joined = symbols.join(first_occurrence_depths, ["key", "place"], "left")
    return joined.withColumn("reach", col("place") + array_max(duplicate_depths))


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    """Drop the ``lines`` covered by the sorted ``spans`` and join the rest with newlines."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 32, long_words: int = 25
) -> DataFrame:
    """Remove runs of lines that also occur earlier in the same document or in a previous one.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters, which preserves common
    headers. The line minimum is waived if the run has a line of at least ``long_words`` words, and a
    run that makes up an entire document qualifies in that document regardless of size. Lines are
    trimmed before comparison. Blank lines are ignored when matching and are removed only between
    removed lines. Occurrences may overlap, so a long sequence of identical lines collapses to one.
    The first occurrence of a line is always retained.

    Returns every input row with ``text`` rewritten and a ``removed_lines`` column of half-open ranges
    of original line numbers. Null and empty texts are unchanged, and a fully duplicated text becomes
    empty. A text of n lines takes O(n log n) work. See ``kinetrace.llm.corpus`` for the handling of
    null ids, duplicate rows, column name collisions and empty inputs.
    """
    index, symbols = _build_line_index(docs, min_lines, min_chars, long_words)
    doc_window = Window.partitionBy("key").orderBy("place")
    is_next_adjacent = lead("place").over(doc_window) == col("place") + 1
    end = when(is_next_adjacent, lead("line_no").over(doc_window)).otherwise(
        col("line_no") + 1
    )
    removed_ranges = (
        _find_repeated_runs(index, symbols)
        .withColumn("reach", F.max("reach").over(doc_window))
        .filter("place < reach")
        .select("key", col("line_no").alias("start"), end.alias("end"))
    )
    lines_col = unused_column_name(docs)
    spans = col("removed_lines")
    return (
        join_document_attributes(docs, merge_spans(removed_ranges, "removed_lines"))
        .withColumn(lines_col, when(spans.isNotNull(), split("text", "\n")))
        .withColumn("text", coalesce(_remove_line_spans(col(lines_col), spans), "text"))
        .withColumn("removed_lines", coalesce_spans("removed_lines"))
        .drop(lines_col)
    )


def find_maximal_runs(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 32, long_words: int = 25
) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``n_lines`` for each repeated run not inside a longer one.

    All occurrences are reported, including the first. ``n_lines`` excludes blank lines. The size
    thresholds are those of ``remove_repeated_runs``, without the exemption for entire documents.
    """
    index, symbols = _build_line_index(docs, min_lines, min_chars, long_words)
    next_entries = index.entries.selectExpr("rank AS next_rank", "lcp AS next_lcp")
    max_lcps = index.entries.join(
        next_entries, expr("next_rank = rank + copies"), "left"
    ).selectExpr("rank", "copies", "greatest(lcp, next_lcp) AS shared")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_end = col("place") + col("n_lines")
    return (
        index.suffixes.join(max_lcps, "rank")
        .withColumn("n_lines", expr("if(copies > 1, end - place, shared)"))
        .withColumn(
            "maximal", run_end > zeroifnull(F.max(run_end).over(preceding_window))
        )
        .filter("maximal AND n_lines >= need")
        .join(symbols.select("key", "place", "line_no"), ["key", "place"])
        .select(nullif("key.id", lit(MAX_DOC_ID)).alias("doc_id"), "line_no", "n_lines")
    )
