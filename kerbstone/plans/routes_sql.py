"""DuckDB SQL implementations of the least-cost routing jobs. A* is tested against a sequential search instead."""

from kerbstone.plans.register_sql import strip_whitespace
from kerbstone.plans.roads_sql import ARCS_FROM_LINES, MERGE_ROAD_UPDATES, ROAD_ARCS

VALIDATE_REQUESTS = f"""
SELECT request_id, start_place, goal_place,
  CASE WHEN a.place IS NULL AND b.place IS NULL THEN 'unknown_both' WHEN a.place IS NULL THEN 'unknown_start'
    WHEN b.place IS NULL THEN 'unknown_goal' ELSE 'valid' END AS status,
  EXISTS (FROM goal_estimates WHERE goal = goal_place) AS has_estimates
FROM (
  SELECT DISTINCT request_id, {strip_whitespace("start_place")} AS start_place, {strip_whitespace("goal_place")} AS goal_place
  FROM route_requests
) LEFT JOIN road_map a ON a.place = start_place LEFT JOIN road_map b ON b.place = goal_place
"""


def _least_cost_routes_query(arcs_query: str) -> str:
    return f"""
WITH RECURSIVE arcs AS ({arcs_query}), requests AS ({VALIDATE_REQUESTS}),
best(start_place, goal_place, cost, route) USING KEY (start_place, goal_place) AS (
  SELECT DISTINCT start_place, start_place, 0::DOUBLE, [start_place] FROM requests WHERE status = 'valid'
  UNION ALL
  SELECT fresh.start_place, dst, min(fresh.cost + weight),
    min({{'cost': fresh.cost + weight, 'route': fresh.route || [dst]}}).route
  FROM best fresh JOIN arcs ON src = fresh.goal_place
  LEFT JOIN recurring.best known ON known.start_place = fresh.start_place AND known.goal_place = dst
  WHERE known.cost IS NULL OR (fresh.cost + weight, fresh.route || [dst]) < (known.cost, known.route) GROUP BY 1, 2
)
SELECT request_id, CASE WHEN NOT is_valid THEN 'invalid' WHEN cost IS NULL THEN 'unreachable' ELSE 'ok' END AS status,
  if(is_valid, route, NULL) AS route, if(is_valid, coalesce(cost, 'inf'::DOUBLE), NULL) AS total_cost
FROM (SELECT *, status = 'valid' AS is_valid FROM requests) LEFT JOIN best USING (start_place, goal_place)
"""


LEAST_COST_ROUTES = _least_cost_routes_query(ROAD_ARCS)

TYPED_NETWORK_ROUTES = f"""
SELECT * REPLACE (array_to_string(route, ' -> ') AS route) FROM ({_least_cost_routes_query(ARCS_FROM_LINES)})
"""

EXPAND_ROUTES = f"""
WITH RECURSIVE arcs AS ({ROAD_ARCS}),
walks(route, total_cost) AS (
  SELECT DISTINCT [start_place], 0::DOUBLE FROM ({VALIDATE_REQUESTS}) WHERE status = 'valid'
  UNION ALL
  SELECT route || [dst], total_cost + weight FROM walks JOIN arcs ON src = route[-1]
  WHERE len(route) <= 3 AND NOT list_contains(route, dst)
)
SELECT route, route[1] AS start_place, route[-1] AS end_place, len(route)::INT - 1 AS hops, total_cost
FROM walks WHERE len(route) > 1
"""

REROUTE_AFTER_UPDATES = f"""
SELECT request_id, earlier.route AS old_route, earlier.total_cost AS old_cost,
  later.route AS new_route, later.total_cost AS new_cost,
  CASE WHEN old_route IS NULL THEN 'connected' WHEN new_cost < old_cost THEN 'cheaper'
    WHEN new_cost > old_cost THEN 'dearer' ELSE 'same_cost' END AS change
FROM ({LEAST_COST_ROUTES}) earlier JOIN ({_least_cost_routes_query(MERGE_ROAD_UPDATES)}) later USING (request_id)
WHERE old_route IS DISTINCT FROM new_route OR old_cost != new_cost
"""

ROAD_LOAD = f"""
SELECT route[step] AS src, route[step + 1] AS dst, count(*) AS n_requests,
  count(DISTINCT (route[1], route[-1])) AS n_pairs
FROM (SELECT route, unnest(range(1, len(route))) AS step FROM ({LEAST_COST_ROUTES})) GROUP BY 1, 2
"""
