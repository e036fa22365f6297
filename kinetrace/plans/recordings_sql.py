"""DuckDB reference queries that the tests use to verify the recording jobs."""

CURRENT_LABELS = """
SELECT *, rhythm IS DISTINCT FROM first_rhythm AS relabelled FROM (
    SELECT record_name, max(revision) AS revision, last(rhythm ORDER BY revision) AS rhythm,
           first(rhythm ORDER BY revision) AS first_rhythm
    FROM ecg_labels GROUP BY record_name
)
"""

MANIFEST_ENTRIES = f"""
WITH listed AS (
    SELECT record_name, min(line_no) AS line_no FROM ecg_manifest
    WHERE record_name IS NOT NULL GROUP BY record_name
)
SELECT listed.record_name, line_no, rhythm,
       CASE WHEN signals.record_name IS NULL THEN 'no_signal'
            WHEN samples IS NULL OR len(samples) = 0 OR list_count(samples) < len(samples)
                THEN 'bad_signal'
            WHEN rhythm IS NULL THEN 'no_label'
            WHEN rhythm NOT IN ('N', 'A', 'O', '~') THEN 'bad_label'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN len(samples)::INT END AS sample_count,
       CASE WHEN status = 'ok' THEN list_sum(samples)::BIGINT END AS sample_sum
FROM listed
LEFT JOIN ecg_signals signals ON signals.record_name = listed.record_name
LEFT JOIN ({CURRENT_LABELS}) labels ON labels.record_name = listed.record_name
"""

SEGMENT_BALANCE = f"""
WITH strides(rhythm, stride) AS (VALUES ('N', 500), ('A', 83), ('O', 250), ('~', 25)),
counted AS (
    SELECT rhythm, count(sample_count) AS recordings,
           count(*) FILTER (sample_count <= 3000) AS too_short,
           coalesce(sum(len(range(0, sample_count - 3000, 500))), 0)::BIGINT AS plain_segments,
           coalesce(sum(len(range(0, sample_count - 3000, stride))), 0)::BIGINT AS balanced_segments
    FROM strides LEFT JOIN ({MANIFEST_ENTRIES}) USING (rhythm) GROUP BY rhythm
)
SELECT *, balanced_segments / nullif(sum(balanced_segments) OVER (), 0) AS balanced_share
FROM counted
"""

STANDARDIZED_RECORDINGS = """
SELECT record_name,
       [if(deviation > 0, (value - mean) / deviation, 0) FOR value IN samples] AS signal
FROM (
    SELECT *, list_avg(samples) AS mean, list_stddev_pop(samples) AS deviation FROM ecg_signals
    WHERE len(samples) > 0 AND list_count(samples) = len(samples)
)
"""
