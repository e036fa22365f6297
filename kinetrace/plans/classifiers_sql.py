"""Naive Bayes stated in plain DuckDB SQL, which the tests compare the job with."""

from kinetrace.plans.windows_sql import VALID_SCORING_WINDOWS, VALID_TRAINING_WINDOWS

NAIVE_BAYES_SCORES = f"""
WITH known AS (
    SELECT least(activity, 7) AS label, unnest(range(561)) AS place, unnest(features) AS value
    FROM ({VALID_TRAINING_WINDOWS})
),
spreads AS (SELECT count(*) AS windows, var_pop(value) AS variance FROM known GROUP BY place),
normals AS (
    SELECT label, place, count(*) / (SELECT max(windows) FROM spreads) AS prior, avg(value) AS mean,
           var_pop(value) + 1e-9 * (SELECT max(variance) FROM spreads) AS variance
    FROM known GROUP BY label, place
),
scores AS (
    SELECT row_id, label,
           ln(max(prior))
               - sum(ln(2 * pi() * variance) + (value - mean) ^ 2 / variance) / 2 AS score
    FROM (
        SELECT row_id, unnest(range(561)) AS place, unnest(features) AS value
        FROM ({VALID_SCORING_WINDOWS})
    ) JOIN normals USING (place)
    GROUP BY row_id, label
)
SELECT row_id, min(label) FILTER (score = best) AS prediction, max(score) AS log_score,
       1 / sum(exp(score - best)) AS confidence
FROM (SELECT *, max(score) OVER (PARTITION BY row_id) AS best FROM scores) GROUP BY row_id
"""
