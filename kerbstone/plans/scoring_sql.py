"""DuckDB SQL implementations of the scoring jobs, evaluating the stored neural networks layer by layer."""

from kerbstone.plans.evaluation_sql import LOG_LOSS, class_scores_query
from kerbstone.plans.register import SCENE_NUMERIC_COLUMNS, SCENE_TEXT_COLUMNS
from kerbstone.plans.register_sql import CLASSES, LABELLED_CTE, cells
from kerbstone.plans.roads_sql import COSTS_TO_GOALS


def _scoring_query(table: str, key: str) -> str:
    """Build SQL returning ``key``, ``model_name``, ``probabilities`` and ``predicted`` per input row and model."""
    return f"""
WITH RECURSIVE inputs AS (
  SELECT {key}, model_name, slot, (coalesce(value, fill_number) - center) / spread AS x
  FROM ({cells(table, SCENE_NUMERIC_COLUMNS, key)}) JOIN model_inputs USING (column_name)
  UNION ALL
  SELECT {key}, model_name, slot, (if(coding = 'ordinal',
    coalesce(list_position(categories, coalesce(value, fill_text)) - 1, len(categories)),
    list_contains(categories, coalesce(value, fill_text))::INT) - center) / spread
  FROM ({cells(table, SCENE_TEXT_COLUMNS, key)}) JOIN model_inputs USING (column_name)
),
layers AS (
  SELECT * EXCLUDE (kernel), [list_slice(kernel, j, len(kernel), units) FOR j IN range(1, len(bias) + 1)] AS weights
  FROM model_layers
),
passed({key}, model_name, layer_no, x) AS (
  SELECT {key}, model_name, 0, list(x ORDER BY slot) FROM inputs GROUP BY 1, 2
  UNION ALL
  SELECT {key}, model_name, layer_no + 1, CASE layer_kind
      WHEN 'dense' THEN [list_dot_product(x, w) + bias[j] FOR w, j IN weights]
      WHEN 'batch_norm'
        THEN [gamma[j] * (v - moving_mean[j]) / sqrt(moving_variance[j] + 0.001) + beta[j] FOR v, j IN x]
      WHEN 'relu' THEN [greatest(v, 0) FOR v IN x]
      WHEN 'softmax' THEN [1 / list_sum([exp(least(other - v, 700)) FOR other IN x]) FOR v IN x]
      ELSE x
    END
  FROM passed JOIN layers USING (model_name, layer_no)
)
SELECT {key}, model_name, arg_max(x, layer_no) AS probabilities,
  {CLASSES}[list_position(probabilities, list_max(probabilities))] AS predicted
FROM passed GROUP BY 1, 2
"""


SCORED_REPORTS_CTES = f"""reports AS (SELECT DISTINCT * FROM scene_reports),
scored AS (FROM ({_scoring_query("reports", "report_id")}) JOIN reports USING (report_id))"""

CLASS_PROBABILITIES = """probabilities[1] AS p_fatal, probabilities[2] AS p_minor, probabilities[3] AS p_pdo,
  probabilities[4] AS p_serious"""

SCORE_SCENE_REPORTS = f"""
WITH {SCORED_REPORTS_CTES} SELECT report_id, model_name, {CLASS_PROBABILITIES}, predicted FROM scored
"""

EVALUATE_STORED_MODELS = f"""
WITH {LABELLED_CTE}, graded AS (FROM ({_scoring_query("labelled", "row_id")}) JOIN labelled USING (row_id))
FROM (
  SELECT model_name, count(*) AS n, {LOG_LOSS} AS log_loss, avg((predicted = severity)::INT) AS accuracy
  FROM graded GROUP BY 1
) JOIN (
  SELECT model_name, avg(f1_score) AS macro_f1, weighted_avg(f1_score, support) AS weighted_f1
  FROM ({class_scores_query("model_name")}) GROUP BY 1
) USING (model_name)
"""

DISPATCH_SEVERE_CRASHES = f"""
WITH {SCORED_REPORTS_CTES},
nearest AS (FROM ({COSTS_TO_GOALS}) QUALIFY row_number() OVER (PARTITION BY place ORDER BY remaining_cost, goal) = 1),
known AS (
  SELECT place, if(goal IS NULL, 'unreachable', 'ok') AS found, goal, coalesce(remaining_cost, 'inf'::DOUBLE) AS cost
  FROM road_map LEFT JOIN nearest USING (place)
)
SELECT report_id, predicted, coalesce(found, 'invalid') AS status, goal AS destination, cost AS total_cost
FROM scored LEFT JOIN known USING (place) WHERE model_name = 'deep' AND predicted IN ('Fatal', 'Serious')
"""

SEVERITY_RISK_BY_PLACE = f"""
WITH {SCORED_REPORTS_CTES}
SELECT place, count(*) AS n_reports, sum(probabilities[1] + probabilities[4]) AS expected_severe,
  count(*) FILTER (predicted IN ('Fatal', 'Serious')) AS n_predicted_severe,
  (SELECT count(*) FROM crashes WHERE crashes.place = scored.place) AS n_past_crashes,
  (SELECT count(*) FROM crashes WHERE crashes.place = scored.place AND accident_type IN ('Fatal', 'Serious'))
    AS n_past_severe
FROM scored WHERE model_name = 'deep' AND place IS NOT NULL GROUP BY place
"""
