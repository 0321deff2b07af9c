"""DuckDB SQL equivalents of the model evaluation jobs."""

from kerbstone.plans.register import SCENE_TEXT_COLUMNS
from kerbstone.plans.register_sql import CLASSES, LABELLED_CTE, cells

_VALID_PREDICTIONS_CTE = f"""usable AS (
  SELECT DISTINCT *, list_position(probabilities, list_max(probabilities)) - 1 AS label,
    {CLASSES}[label + 1] AS predicted, scored_at::DATE AS scored_on
  FROM prediction_log
  WHERE len(probabilities) = 4 AND len([p FOR p IN probabilities IF isfinite(p) AND p BETWEEN 0 AND 1]) = 4
)"""
LABELLED_PREDICTIONS_CTES = f"{LABELLED_CTE}, {_VALID_PREDICTIONS_CTE}, graded AS (FROM usable JOIN labelled USING (row_id))"
LOG_LOSS = f"avg(-ln(least(greatest(probabilities[list_position({CLASSES}, severity)], 1e-7), 1 - 1e-7)))"


def class_scores_query(group_by: str) -> str:
    """Build a query for support, precision, recall and F1 per group and class from the ``graded`` CTE."""
    return f"""
SELECT {group_by}, class AS severity, support, n_predicted,
  if(hits = 0, 0, hits / n_predicted) AS precision_score, if(hits = 0, 0, hits / support) AS recall_score,
  if(hits = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score
FROM (
  SELECT {group_by}, class, count(*) FILTER (severity = class) AS support, count(*) FILTER (predicted = class) AS n_predicted,
    count(*) FILTER (severity = class AND predicted = class) AS hits
  FROM (SELECT *, unnest({CLASSES}) AS class FROM graded) GROUP BY ALL
) WHERE support + n_predicted > 0
"""


PREDICTED_CLASSES = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT prediction_id, model_name, row_id, label, predicted, list_max(probabilities) AS confidence FROM usable
"""

LOSS_AND_ACCURACY = f"""
WITH {LABELLED_PREDICTIONS_CTES}
SELECT model_name, count(*) AS n, {LOG_LOSS} AS log_loss, avg((predicted = severity)::INT) AS accuracy,
  list_max(map_values(histogram(severity))) / n AS majority_share
FROM graded GROUP BY model_name
"""

CONFUSION_MATRIX = f"""
WITH {LABELLED_PREDICTIONS_CTES},
counts AS (SELECT model_name, severity AS actual, predicted, count(*) AS k FROM graded GROUP BY ALL),
grid AS (
  SELECT *, unnest({CLASSES}) AS predicted FROM (SELECT DISTINCT model_name, unnest({CLASSES}) AS actual FROM counts)
)
SELECT model_name, actual, predicted, coalesce(k, 0) AS n,
  n / sum(k) OVER (PARTITION BY model_name, actual) AS share_of_actual
FROM grid LEFT JOIN counts USING (model_name, actual, predicted)
"""

CLASSIFICATION_REPORT = (
    f"WITH {LABELLED_PREDICTIONS_CTES} {class_scores_query('model_name')}"
)

AVERAGE_SCORES = f"""
WITH report AS ({CLASSIFICATION_REPORT})
SELECT model_name, 'macro' AS averaging, sum(support)::BIGINT AS support, avg(precision_score) AS precision_score,
  avg(recall_score) AS recall_score, avg(f1_score) AS f1_score
FROM report GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', sum(support)::BIGINT, weighted_avg(precision_score, support),
  weighted_avg(recall_score, support), weighted_avg(f1_score, support)
FROM report GROUP BY model_name
"""

PER_CLASS_SCORES_BY_DAY = f"""
WITH {LABELLED_PREDICTIONS_CTES}
SELECT model_name, scored_on, severity, unnest(['precision', 'recall', 'f1']) AS metric,
  unnest([precision_score, recall_score, f1_score]) AS score
FROM ({class_scores_query("model_name, scored_on")})
"""

ERRORS_BY_CONDITION = f"""
WITH {LABELLED_PREDICTIONS_CTES}
SELECT model_name, column_name, value AS category, count(*) AS n, count(*) FILTER (predicted != severity) AS n_wrong,
  n_wrong / n AS error_rate,
  count(*) FILTER (severity IN ('Fatal', 'Serious') AND predicted IN ('Minor', 'PDO')) AS n_severe_missed
FROM ({cells("graded", SCENE_TEXT_COLUMNS, "model_name, severity, predicted")}) WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

MODEL_HEAD_TO_HEAD = f"""
WITH {LABELLED_PREDICTIONS_CTES},
latest AS (
  SELECT row_id, model_name, predicted, predicted = severity AS is_right FROM graded
  QUALIFY row_number() OVER (PARTITION BY row_id, model_name ORDER BY scored_at DESC, prediction_id DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
  count(*) FILTER (a.predicted = b.predicted) AS n_agree, count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
  count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
  count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b
FROM latest a JOIN latest b ON a.row_id = b.row_id AND a.model_name < b.model_name GROUP BY 1, 2
"""

SEVERE_RISK_THRESHOLDS = f"""
WITH {LABELLED_PREDICTIONS_CTES},
risks AS (
  SELECT model_name, round(10000 * (probabilities[1] + probabilities[4]))::INT AS risk,
    severity IN ('Fatal', 'Serious') AS is_severe
  FROM graded
),
areas AS (
  SELECT model_name, avg((sign(severe.risk - other.risk) + 1) / 2) AS roc_auc
  FROM risks severe JOIN risks other USING (model_name) WHERE severe.is_severe AND NOT other.is_severe GROUP BY 1
)
SELECT model_name, threshold, count(*) FILTER (risk >= threshold) AS n_flagged,
  count(*) FILTER (risk >= threshold AND is_severe) AS n_caught, n_caught / n_flagged AS precision_score,
  avg((risk >= threshold)::INT) FILTER (is_severe) AS recall_score,
  avg((risk >= threshold)::INT) FILTER (NOT is_severe) AS false_alarm_rate, roc_auc
FROM (SELECT DISTINCT model_name, risk AS threshold FROM risks)
JOIN risks USING (model_name) LEFT JOIN areas USING (model_name)
GROUP BY model_name, threshold, roc_auc
"""
