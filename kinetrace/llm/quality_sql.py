"""DuckDB reference query for the counts used by the base quality rules."""

BASE_QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, [word, lead(word) OVER ordered, lead(word, 2) OVER ordered] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ordered AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three[3] IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(
        string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM texts
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""
