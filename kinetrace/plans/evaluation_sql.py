"""The evaluation reports stated in plain DuckDB SQL, which the tests compare them with."""

CONFUSION_MATRIX = """
WITH judged AS (
    SELECT least(activity, 7) AS label, stack_class AS prediction FROM scored_windows
    WHERE activity BETWEEN 1 AND 12 AND stack_class IS NOT NULL
),
classes AS (SELECT list_distinct(list(label) || list(prediction)) AS codes FROM judged),
cells AS (
    SELECT label, unnest(codes) AS prediction
    FROM (SELECT codes, unnest(codes) AS label FROM classes)
),
counted AS (
    SELECT label, prediction, count(judged.label) AS windows
    FROM cells LEFT JOIN judged USING (label, prediction) GROUP BY ALL
)
SELECT *, windows / nullif(sum(windows) OVER (PARTITION BY label), 0) AS label_share FROM counted
"""

SUBJECT_ACCURACIES = """
WITH said AS (
    SELECT subject, CASE WHEN activity BETWEEN 1 AND 12 THEN least(activity, 7) END AS label,
           unnest(['stack', 'forest']) AS model, unnest([stack_class, forest_class]) AS prediction
    FROM scored_windows
)
SELECT subject, model, count(label = prediction) AS judged,
       count(*) FILTER (label = prediction) / nullif(judged, 0) AS accuracy,
       count(*) FILTER (label <= 3 AND prediction BETWEEN 1 AND 3
                        OR label >= 4 AND prediction BETWEEN 4 AND 7)
           / nullif(judged, 0) AS binary_accuracy
FROM said GROUP BY subject, model
"""

MODEL_AGREEMENT = """
SELECT count(*) AS windows, count(same) AS compared, count(*) FILTER (same) AS agreed,
       agreed / nullif(compared, 0) AS agreement,
       count(*) FILTER (NOT same AND stack_class = label) AS stack_right,
       count(*) FILTER (NOT same AND forest_class = label) AS forest_right
FROM (
    SELECT *, stack_class = forest_class AS same,
           CASE WHEN activity BETWEEN 1 AND 12 THEN least(activity, 7) END AS label
    FROM scored_windows
)
"""

LATEST_SUCCESSFUL_FOLDS = """
SELECT * FROM fold_scores WHERE isfinite(accuracy) AND accuracy BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY run_id, model, repeat_no, fold_no ORDER BY finished_at DESC, accuracy DESC) = 1
"""

FOLD_SCORE_SUMMARY = f"""
SELECT run_id, model, count(*) AS folds, avg(accuracy) AS mean_accuracy,
       min(accuracy) AS min_accuracy, quantile_cont(accuracy, 0.25) AS lower_quartile,
       quantile_cont(accuracy, 0.5) AS median_accuracy,
       quantile_cont(accuracy, 0.75) AS upper_quartile, max(accuracy) AS max_accuracy
FROM ({LATEST_SUCCESSFUL_FOLDS}) GROUP BY run_id, model
"""

FOLD_SCORE_WHISKERS = f"""
SELECT run_id, model,
       least(q1, list_min([a FOR a IN scores IF a >= q1 - reach])) AS lower_whisker,
       greatest(q3, list_max([a FOR a IN scores IF a <= q3 + reach])) AS upper_whisker,
       len([a FOR a IN scores IF a < q1 - reach]) AS low_outliers,
       len([a FOR a IN scores IF a > q3 + reach]) AS high_outliers
FROM (
    SELECT run_id, model, list(accuracy) AS scores, quantile_cont(accuracy, 0.25) AS q1,
           quantile_cont(accuracy, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM ({LATEST_SUCCESSFUL_FOLDS}) GROUP BY run_id, model
)
"""

BEST_MODELS = f"""
SELECT run_id, count(*) AS models, min(model) FILTER (mean_accuracy >= best - 1e-9) AS best_model,
       max(mean_accuracy) AS best_accuracy,
       max(mean_accuracy) FILTER (model = 'stack') AS stack_accuracy
FROM (SELECT *, max(mean_accuracy) OVER (PARTITION BY run_id) AS best FROM ({FOLD_SCORE_SUMMARY}))
GROUP BY run_id
"""

EVALUATED_EXAMPLES = """
SELECT *, coalesce(len(logits) = 3 AND len(list_filter(logits, lambda z: isfinite(z))) = 3, false)
              AS finite,
       coalesce(finite AND label BETWEEN 0 AND 2, false) AS usable,
       (list_position(logits, peak) - 1)::INT AS prediction,
       list_sum([exp(z - peak) FOR z IN logits]) AS mass,
       CASE WHEN usable THEN peak - logits[label + 1] + ln(mass) END AS entropy,
       CASE label WHEN 0 THEN 0.2 WHEN 1 THEN 1.0 ELSE 1.2 END
           * (1 - exp(-entropy)) ^ 2 * entropy AS focal
FROM (SELECT DISTINCT *, list_max(logits) AS peak FROM training_logits)
"""

EPOCH_LOSSES = f"""
SELECT run_id, epoch, phase, count(entropy) AS used, count(*) - count(entropy) AS skipped,
       avg(entropy) AS cross_entropy,
       sum(if(label = 1, 5, 1) * entropy) / sum(if(label = 1, 5, 1)) FILTER (usable)
           AS weighted_entropy,
       avg(focal) AS focal_loss
FROM ({EVALUATED_EXAMPLES}) GROUP BY run_id, epoch, phase
"""

RUNNING_ACCURACY = f"""
SELECT DISTINCT run_id, epoch, batch_no, count(*) OVER so_far AS seen,
       count(*) FILTER (prediction = label) OVER so_far AS correct,
       correct / seen AS running_accuracy
FROM ({EVALUATED_EXAMPLES}) WHERE usable AND phase = 'train'
WINDOW so_far AS (PARTITION BY run_id, epoch ORDER BY batch_no)
"""

BEST_EPOCHS = f"""
WITH epochs AS (
    SELECT run_id, epoch, count(*) FILTER (prediction = label) / count(*) AS accuracy,
           avg(focal) AS focal_loss
    FROM ({EVALUATED_EXAMPLES}) WHERE usable AND phase = 'valid' GROUP BY run_id, epoch
)
SELECT own.*, max(past.accuracy) AS best_accuracy,
       first(past.epoch ORDER BY past.accuracy DESC, past.epoch) AS best_epoch,
       min(past.focal_loss) AS lowest_loss
FROM epochs own JOIN epochs past ON past.run_id = own.run_id AND past.epoch <= own.epoch
GROUP BY ALL
"""

EPOCH_CONFUSION = f"""
WITH judged AS (SELECT * FROM ({EVALUATED_EXAMPLES}) WHERE usable AND phase = 'valid'),
cells AS (
    SELECT run_id, epoch, (cell // 3)::INT AS label, (cell % 3)::INT AS prediction
    FROM (SELECT DISTINCT run_id, epoch, unnest(range(9)) AS cell FROM judged)
)
SELECT run_id, epoch, label, prediction, count(sample_id) AS examples
FROM cells LEFT JOIN judged USING (run_id, epoch, label, prediction) GROUP BY ALL
"""

EPOCH_SCORE_LINES = f"""
SELECT run_id, epoch, row_number() OVER (PARTITION BY run_id, epoch ORDER BY sample_id) AS line_no,
       prediction AS focus_class, printf('%.4f', 1 / mass) AS confidence_text
FROM ({EVALUATED_EXAMPLES}) WHERE finite AND phase = 'valid'
"""
