"""DuckDB reference queries for each streaming job's expected output after processing its entire feed."""

from kerbstone.plans.evaluation_sql import LABELLED_PREDICTIONS_CTES
from kerbstone.plans.register import SCENE_NUMERIC_COLUMNS, SCENE_TEXT_COLUMNS
from kerbstone.plans.register_sql import cells
from kerbstone.plans.roads_sql import ARCS_FROM_LINES, ROAD_ARCS
from kerbstone.plans.routes_sql import LEAST_COST_ROUTES
from kerbstone.plans.scoring_sql import CLASS_PROBABILITIES, SCORED_REPORTS_CTES

REPORT_SCORES = f"""
WITH {SCORED_REPORTS_CTES} SELECT report_id, place, {CLASS_PROBABILITIES}, predicted FROM scored WHERE model_name = 'deep'
"""

HOURLY_SEVERITY = f"""
WITH {SCORED_REPORTS_CTES}
SELECT occurred_at::DATE AS occurred_on, hour(occurred_at)::INT AS hour_of_day, predicted, count(*) AS n_reports,
  count(*) FILTER (received_at - occurred_at > INTERVAL 1 HOUR) AS n_late
FROM scored WHERE model_name = 'compact' AND occurred_at IS NOT NULL GROUP BY 1, 2, 3
"""

INPUT_QUALITY = f"""
WITH reports AS (SELECT DISTINCT *, received_at::DATE AS received_on FROM scene_reports),
ranges AS (
  SELECT column_name, min(value) AS low, max(value) AS high FROM ({cells("crashes", SCENE_NUMERIC_COLUMNS)}) GROUP BY 1
),
words AS (SELECT DISTINCT column_name, value, true AS is_known FROM ({cells("crashes", SCENE_TEXT_COLUMNS)}))
SELECT received_on, column_name, count(*) AS n_reports, count(*) FILTER (is_missing) AS n_missing,
  count(*) FILTER (NOT is_missing AND is_known IS NOT TRUE) AS n_unseen
FROM (
  SELECT received_on, column_name, value IS NULL AS is_missing, value BETWEEN low AND high AS is_known
  FROM ({cells("reports", SCENE_NUMERIC_COLUMNS, "received_on")}) LEFT JOIN ranges USING (column_name)
  UNION ALL SELECT received_on, column_name, value IS NULL, is_known
  FROM ({cells("reports", SCENE_TEXT_COLUMNS, "received_on")}) LEFT JOIN words USING (column_name, value)
) GROUP BY 1, 2
"""

CONFUSION_COUNTS = f"""
WITH {LABELLED_PREDICTIONS_CTES} SELECT model_name, severity AS actual, predicted, count(*) AS n FROM graded GROUP BY ALL
"""

ROUTE_ANSWERS = f"""
SELECT * REPLACE (if(status = 'unreachable', 'No path found.', array_to_string(route, ' -> ')) AS route)
FROM ({LEAST_COST_ROUTES})
"""

CURRENT_ARCS = f"""
SELECT src, dst, coalesce(typed.weight, mapped.weight) AS weight, line_no
FROM ({ROAD_ARCS}) mapped FULL JOIN ({ARCS_FROM_LINES}) typed USING (src, dst)
"""
