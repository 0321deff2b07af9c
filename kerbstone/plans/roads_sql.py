"""DuckDB SQL implementations of the road network jobs."""

from kerbstone.plans.register_sql import WHITESPACE_PATTERN, strip_whitespace

ROAD_ARCS = """
SELECT src, entry.neighbor AS dst, arg_max(entry.weight, position) AS weight
FROM (SELECT place AS src, unnest(neighbors) AS entry, generate_subscripts(neighbors, 1) AS position FROM road_map)
WHERE entry.neighbor IS NOT NULL AND isfinite(entry.weight) AND entry.weight > 0 GROUP BY 1, 2
"""

ARCS_FROM_LINES = f"""
SELECT src, dst, arg_max(cost, line_no) AS weight, max(line_no) AS line_no
FROM (
  SELECT line_no, unnest([parts[1], parts[2]]) AS src, unnest([parts[2], parts[1]]) AS dst,
    try_cast(parts[3] AS DOUBLE) AS cost
  FROM (SELECT line_no, regexp_split_to_array({strip_whitespace("line_text")}, '{WHITESPACE_PATTERN}') AS parts FROM road_lines)
  WHERE len(parts) = 3 AND regexp_full_match(parts[3], '[0-9]+([.][0-9]+)?')
)
WHERE cost > 0 AND isfinite(cost) AND src IN (SELECT place FROM road_map) AND dst IN (SELECT place FROM road_map)
GROUP BY src, dst
"""

MERGE_ROAD_UPDATES = f"""
SELECT src, dst, coalesce(typed.weight, mapped.weight) AS weight, mapped.weight AS old_weight,
  CASE WHEN typed.weight = mapped.weight THEN 'confirmed' WHEN typed.weight != mapped.weight THEN 'updated'
    WHEN typed.weight IS NULL THEN 'untouched' ELSE 'inserted' END AS change
FROM ({ROAD_ARCS}) mapped FULL JOIN ({ARCS_FROM_LINES}) typed USING (src, dst)
"""

LIST_PLACES = f"""
WITH arcs AS ({ROAD_ARCS})
SELECT place, place IN (SELECT place FROM road_map) AS is_listed,
  (SELECT count(*) FROM arcs WHERE src = place) AS out_degree,
  (SELECT count(*) FROM arcs WHERE dst = place) AS in_degree
FROM (SELECT place FROM road_map UNION SELECT dst FROM arcs)
"""

ROAD_COMPONENTS = f"""
WITH RECURSIVE arcs AS ({ROAD_ARCS}),
links AS (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs),
smallest(place, component) USING KEY (place) AS (
  SELECT place, place FROM (SELECT place FROM road_map UNION SELECT dst FROM arcs)
  UNION ALL
  SELECT dst, min(fresh.component)
  FROM smallest fresh JOIN links ON fresh.place = src JOIN recurring.smallest known ON known.place = dst
  WHERE fresh.component < known.component GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
"""

ESTIMATE_TABLE = f"""
WITH arcs AS ({ROAD_ARCS}), finite AS (FROM goal_estimates WHERE isfinite(estimate))
SELECT *, if(place = goal, h = 0, h <= best_via_neighbor) AS is_consistent
FROM (
  SELECT goal, place, estimate AS h, coalesce((
    SELECT min(weight + onward.estimate) FROM arcs JOIN finite onward ON onward.place = dst
    WHERE src = here.place AND onward.goal = here.goal
  ), 'inf'::DOUBLE) AS best_via_neighbor
  FROM finite here
)
"""

COSTS_TO_GOALS = f"""
WITH RECURSIVE arcs AS ({ROAD_ARCS}),
costs(goal, place, cost) USING KEY (goal, place) AS (
  SELECT DISTINCT goal, goal, 0::DOUBLE FROM goal_estimates
  UNION ALL
  SELECT fresh.goal, src, min(fresh.cost + weight)
  FROM costs fresh JOIN arcs ON dst = fresh.place
  LEFT JOIN recurring.costs known ON known.goal = fresh.goal AND known.place = src
  WHERE fresh.cost + weight < coalesce(known.cost, 'inf'::DOUBLE) GROUP BY 1, 2
)
SELECT goal, place, cost AS remaining_cost, (
  SELECT min(dst) FROM arcs JOIN costs onward ON onward.place = dst
  WHERE src = here.place AND onward.goal = here.goal AND weight + onward.cost = here.cost
) AS next_place
FROM costs here
"""

ESTIMATE_AUDIT = f"""
SELECT goal, count(h) AS n_estimates, count(h) FILTER (remaining_cost IS NULL) AS n_unreachable,
  count(*) FILTER (h > remaining_cost) AS n_too_high,
  coalesce(max(h - remaining_cost) FILTER (h > remaining_cost), 0) AS max_excess, n_too_high = 0 AS is_admissible
FROM (SELECT *, if(isfinite(estimate), estimate, NULL) AS h FROM goal_estimates)
LEFT JOIN ({COSTS_TO_GOALS}) USING (goal, place) GROUP BY goal
"""
