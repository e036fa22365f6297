"""DuckDB reference queries that the tests use to verify the window jobs."""

FINITE_FEATURES = (
    "len(features) = 561 AND len(list_filter(features, lambda x: isfinite(x))) = 561"
)
VALID_TRAINING_WINDOWS = (
    f"SELECT * FROM train_windows WHERE activity BETWEEN 1 AND 12 AND {FINITE_FEATURES}"
)
VALID_SCORING_WINDOWS = f"SELECT * FROM test_windows WHERE {FINITE_FEATURES}"


def lagged_design_sql(windows_sql: str, features_expr: str) -> str:
    """Build SQL that concatenates ``features_expr`` and its two lags into a ``design`` column."""
    return f"""
WITH placed AS (
    SELECT *, {features_expr} AS block, row_number() OVER (PARTITION BY subject ORDER BY row_id) AS place
    FROM ({windows_sql})
)
SELECT own.*, one.row_id AS lag1_row_id, two.row_id AS lag2_row_id,
       own.block || one.block || two.block AS design
FROM placed own
JOIN placed one ON one.subject = own.subject AND one.place = greatest(own.place - 1, 1)
JOIN placed two ON two.subject = own.subject AND two.place = greatest(own.place - 2, 1)
"""


TRAINING_DESIGN = f"""
SELECT row_id, subject, flag, least(activity, 7) AS label, design
FROM ({lagged_design_sql(
    f"SELECT *, (activity <= 3)::INT AS flag FROM ({VALID_TRAINING_WINDOWS})",
    "list_append(features, flag::DOUBLE)",
)})
"""

DESIGN_SEGMENTS = f"""
SELECT row_id, part::INT AS segment_no, design[281 * part + 1 : 281 * (part + 1)] AS segment
FROM (SELECT *, unnest(range(6)) AS part FROM ({TRAINING_DESIGN}))
"""

PARSED_WINDOW_LINES = r"""
WITH lines AS (SELECT DISTINCT * FROM window_lines),
headers AS (
    SELECT file_name,
           CASE list_filter(regexp_split_to_array(line, '[\s\v]+'), lambda name: name <> '')
               WHEN ['subject'] || ['F' || n FOR n IN range(1, 562)] THEN 1
               WHEN ['subject', 'activity'] || ['F' || n FOR n IN range(1, 562)] THEN 2
           END AS roles
    FROM lines WHERE line_no = 1
),
body AS (
    SELECT file_name, line_no, roles,
           [trim(f, ' ') FOR f IN string_split(regexp_replace(line, '\r$', ''), chr(9))] AS fields
    FROM lines LEFT JOIN headers USING (file_name)
    WHERE line_no > 1 AND NOT regexp_full_match(line, '[\s\v]*')
),
judged AS (
    SELECT *, CASE
        WHEN roles IS NULL THEN 'bad_header'
        WHEN len(fields) <> roles + 561 THEN 'bad_width'
        WHEN regexp_full_match(fields[1], '[0-9]{1,18}')
            AND (roles = 1 OR regexp_full_match(fields[2], '0*([1-9]|1[012])'))
            AND len(list_filter(fields[roles + 1:], lambda f:
                regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(f AS DOUBLE)))) = 561 THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM body
)
SELECT file_name, line_no, status,
       CASE WHEN status = 'ok' THEN try_cast(fields[1] AS BIGINT) END AS subject,
       CASE WHEN status = 'ok' AND roles = 2 THEN try_cast(fields[2] AS INT) END AS activity,
       CASE WHEN status = 'ok' THEN try_cast(fields[roles + 1:] AS DOUBLE[]) END AS features
FROM judged
"""

CLASS_COUNTS = """
WITH labelled AS (
    SELECT subject, activity,
           unnest(['activity', 'seven', 'binary', 'focus']) AS scheme,
           unnest([activity, least(activity, 7), (activity <= 3)::INT,
                   CASE activity WHEN 4 THEN 1 WHEN 5 THEN 2 ELSE 0 END]) AS code
    FROM train_windows
)
SELECT scheme, CASE WHEN activity BETWEEN 1 AND 12 THEN code ELSE -1 END AS label,
       count(*) AS windows, count(DISTINCT subject) AS subjects,
       count(*) / (SELECT count(*) FROM train_windows) AS share
FROM labelled GROUP BY 1, 2
"""

LAGS_AND_LEAD = """
SELECT row_id, subject, activity,
       first_value(features) OVER (series ROWS 1 PRECEDING) AS lag1,
       first_value(features) OVER (series ROWS 2 PRECEDING) AS lag2,
       last_value(features) OVER (series ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS lead1
FROM train_windows
WINDOW series AS (PARTITION BY subject ORDER BY row_id)
"""
