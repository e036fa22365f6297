"""The corrections stated in plain DuckDB SQL, which the tests compare them with."""


def objections(model: str, epoch: int, threshold: float) -> str:
    """SQL for the windows that one specialist confidently calls sitting."""
    return f"""
SELECT DISTINCT row_id, confidence FROM specialist_scores
WHERE model = '{model}' AND epoch = {epoch} AND focus_class = 1
  AND confidence > {threshold}::DOUBLE AND NOT isnan(confidence)
"""


CORRECTED_PREDICTIONS = """
SELECT row_id, row_number() OVER (ORDER BY row_id) AS line_no, stack_class, specialist_class,
       CASE WHEN changed THEN 4 ELSE stack_class END AS final_class, changed
FROM (
    SELECT *, CASE focus_class WHEN 1 THEN 4 WHEN 2 THEN 5 ELSE focus_class END AS specialist_class,
           coalesce(stack_class = 5 AND specialist_class = 4
                    AND confidence > 0.8::DOUBLE AND NOT isnan(confidence), false) AS changed
    FROM scored_windows
    LEFT JOIN (
        SELECT DISTINCT * FROM specialist_scores WHERE model = 'residual_focal' AND epoch = 1
    ) USING (row_id)
)
"""

SHARED_FOCUS_WINDOWS = """
SELECT DISTINCT row_id, subject, stack_class, focus_class + 3 AS specialist_class
FROM scored_windows JOIN specialist_scores USING (row_id)
WHERE model = 'residual_focal' AND epoch = 1 AND stack_class IN (4, 5) AND focus_class IN (1, 2)
"""

DISAGREEMENTS = """
WITH cells AS (
    SELECT DISTINCT model, epoch, unnest([4, 4, 5, 5]) AS stack_class,
           unnest([4, 5, 4, 5]) AS specialist_class
    FROM specialist_scores
),
matched AS (
    SELECT DISTINCT row_id, model, epoch, stack_class, focus_class + 3 AS specialist_class
    FROM scored_windows JOIN specialist_scores USING (row_id) WHERE focus_class IN (1, 2)
)
SELECT model, epoch, stack_class, specialist_class, count(row_id) AS windows
FROM cells LEFT JOIN matched USING (model, epoch, stack_class, specialist_class) GROUP BY ALL
"""

OVERRIDE_CASCADE = f"""
SELECT row_id, stack_class, if(stage_no IS NULL, stack_class, 4) AS final_class, stage_no
FROM (
    SELECT *, CASE WHEN stack_class IS DISTINCT FROM 5 THEN NULL
                   WHEN row_id IN (SELECT row_id FROM ({objections("conv", 9, 0.9)})) THEN 1
                   WHEN row_id IN (SELECT row_id FROM ({objections("residual", 9, 0.8)})) THEN 2
                   WHEN row_id IN (SELECT row_id FROM ({objections("conv_focal", 9, 0.6)})) THEN 3
              END AS stage_no
    FROM scored_windows
)
"""

CAPPED_OVERRIDE = f"""
WITH chosen AS (
    SELECT row_id, confidence FROM scored_windows JOIN ({objections("conv", 9, 0.8)}) USING (row_id)
    WHERE stack_class = 5 ORDER BY confidence DESC, row_id LIMIT 10
)
SELECT row_id, if(confidence IS NULL, stack_class, 4) AS final_class,
       confidence IS NOT NULL AS changed
FROM scored_windows LEFT JOIN chosen USING (row_id)
"""

THRESHOLD_SWEEP = """
WITH tried AS (
    SELECT *, stack_class = 5 AND focus_class = 1 AND confidence > threshold_pct / 100
              AND NOT isnan(confidence) AS changed
    FROM (SELECT DISTINCT *, unnest([60, 80, 90]) AS threshold_pct FROM specialist_scores)
    LEFT JOIN scored_windows USING (row_id)
)
SELECT model, epoch, threshold_pct, count(*) FILTER (changed) AS changes,
       count(*) FILTER (changed AND activity = 4) AS repaired,
       count(*) FILTER (changed AND activity = 5) AS broken, repaired - broken AS net_gain
FROM tried GROUP BY model, epoch, threshold_pct
"""

_RUNS = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY row_id)
              - row_number() OVER (PARTITION BY subject, stack_class ORDER BY row_id) AS island
    FROM scored_windows WHERE stack_class IS NOT NULL
),
extents AS (
    SELECT subject, stack_class AS label, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
           count(*) AS windows
    FROM islands GROUP BY subject, stack_class, island
)
SELECT subject, row_number() OVER series AS run_no, label, first_row_id, last_row_id, windows,
       lag(label) OVER series AS previous_label, lead(label) OVER series AS next_label,
       lag(windows) OVER series > 1 AND lead(windows) OVER series > 1 AS between_long_runs
FROM extents WINDOW series AS (PARTITION BY subject ORDER BY first_row_id)
"""

LABEL_RUNS = f"SELECT * EXCLUDE (between_long_runs) FROM ({_RUNS})"

SMOOTHED_LABELS = f"""
SELECT row_id, subject, coalesce(repair, stack_class) AS smoothed_class,
       repair IS NOT NULL AS changed
FROM scored_windows LEFT JOIN (
    SELECT first_row_id AS row_id, next_label AS repair FROM ({_RUNS})
    WHERE windows = 1 AND previous_label = next_label AND between_long_runs
) USING (row_id)
WHERE stack_class IS NOT NULL
"""

INVALID_TRANSITIONS = f"""
SELECT subject, first_row_id, last_row_id, windows, next_label AS surrounding_class
FROM ({_RUNS}) WHERE label = 7 AND previous_label = next_label
"""

ACTIVITY_CHANGES = """
WITH steps AS (
    SELECT [lag(least(activity, 7)) OVER series, least(activity, 7)] AS truth,
           [lag(stack_class) OVER series, stack_class] AS said
    FROM scored_windows WHERE activity BETWEEN 1 AND 12 AND stack_class BETWEEN 1 AND 7
    WINDOW series AS (PARTITION BY subject ORDER BY row_id)
)
SELECT from_class, to_class,
       (SELECT count(*) FROM steps WHERE truth = [from_class, to_class]) AS true_pairs,
       (SELECT count(*) FROM steps WHERE said = [from_class, to_class]) AS predicted_pairs
FROM (SELECT (range // 7 + 1)::INT AS from_class, (range % 7 + 1)::INT AS to_class FROM range(49))
"""

CORRECTION_GAINS = f"""
WITH overridden AS (
    SELECT *, if(stack_class = 5 AND confidence IS NOT NULL, 4, stack_class) AS class
    FROM scored_windows LEFT JOIN ({objections("residual_focal", 1, 0.8)}) USING (row_id)
    WHERE stack_class IS NOT NULL
),
smoothed AS (
    SELECT *, least(activity, 7) AS label, lag(class) OVER series AS previous,
           if(lag(class, 2) OVER series = previous AND lead(class) OVER series = previous
              AND lead(class, 2) OVER series = previous, previous, class) AS smooth
    FROM overridden WINDOW series AS (PARTITION BY subject ORDER BY row_id)
)
SELECT *, correct / nullif(judged, 0) AS accuracy FROM (
    SELECT unnest(['forest', 'stack', 'override', 'smoothed']) AS stage, count(*) AS judged,
           unnest([count(*) FILTER (forest_class = label), count(*) FILTER (stack_class = label),
                   count(*) FILTER (class = label), count(*) FILTER (smooth = label)]) AS correct
    FROM smoothed WHERE activity BETWEEN 1 AND 12
)
"""
