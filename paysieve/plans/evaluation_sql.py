"""DuckDB reference SQL defining the expected results of the evaluation queries."""

from paysieve.plans.inputs_sql import BASE_CTES

_EVALUATION_CTES = f"""{BASE_CTES},
models(model, listed) AS (VALUES ('live', 1), ('trial_a', 2), ('trial_b', 3)),
judged AS (
    SELECT model, is_fraud AS actual, score, (score > 0.5)::INT AS predicted, scored_by_all
    FROM (SELECT *, trial_a_score + trial_b_score IS NOT NULL AS scored_by_all FROM scored)
    UNPIVOT (score FOR model IN (live_score AS live, trial_a_score AS trial_a, trial_b_score AS trial_b))
),
curve AS (
    SELECT DISTINCT model, score AS threshold,
        count(*) FILTER (actual = 1) OVER alerts AS caught, count(*) FILTER (actual = 0) OVER alerts AS mistaken,
        count(*) FILTER (actual = 1) OVER whole AS frauds, count(*) FILTER (actual = 0) OVER whole AS normals
    FROM judged WINDOW whole AS (PARTITION BY model), alerts AS (PARTITION BY model ORDER BY score DESC)
)"""

RISK_BANDING = f"{BASE_CTES} SELECT dpt_id, live_score AS fraud_probability, fraud_predicted, risk_level FROM scored"

CONFUSION_MATRIX = f"""{_EVALUATION_CTES}
SELECT model, actual, predicted, count(score) AS payment_count
FROM (SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM models)
LEFT JOIN judged USING (model, actual, predicted) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""{_EVALUATION_CTES},
classes AS (
    SELECT model, ['Normal', 'Fraud'][class + 1] AS label,
        coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS "precision",
        coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (actual = class) AS support, coalesce(avg((actual = predicted)::INT), 0) AS accuracy
    FROM (SELECT model, unnest([0, 1]) AS class FROM models) LEFT JOIN judged USING (model) GROUP BY model, class
)
FROM classes
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT model, 'weighted avg', coalesce(sum("precision" * support) / nullif(sum(support), 0), 0),
    coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
    coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL"""

ROC_CURVE = f"""{_EVALUATION_CTES}
SELECT model, threshold, caught AS true_positives, mistaken AS false_positives,
    caught / nullif(frauds, 0) AS true_positive_rate, mistaken / nullif(normals, 0) AS false_positive_rate
FROM curve"""

PRECISION_RECALL_CURVE = f"""{_EVALUATION_CTES}
SELECT model, threshold, caught + mistaken AS alert_count, caught / (caught + mistaken) AS "precision",
    caught / nullif(frauds, 0) AS recall
FROM curve"""

MODEL_COMPARISON = f"""{_EVALUATION_CTES},
ranked AS (
    SELECT *, avg(actual) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here,
        rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS midrank
    FROM judged WHERE scored_by_all
),
quality AS (
    SELECT model, listed, count(score) AS payment_count,
        count(*) FILTER (actual = 1) AS frauds, count(*) FILTER (actual = 0) AS normals,
        (sum(midrank * actual) - frauds * (frauds + 1) / 2) / nullif(frauds * normals, 0) AS roc_auc,
        if(normals > 0, avg(precision_here) FILTER (actual = 1), NULL) AS average_precision,
        coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1,
        coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall
    FROM models LEFT JOIN ranked USING (model) GROUP BY model, listed
)
SELECT * EXCLUDE (listed, frauds, normals),
    row_number() OVER (ORDER BY round(average_precision, 12) DESC NULLS LAST, listed) = 1 AS is_best
FROM quality"""
