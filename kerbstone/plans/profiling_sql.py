"""DuckDB SQL equivalents of the profiling jobs."""

from kerbstone.plans.profiling import CORRELATION_COLUMNS, HISTOGRAM_COLUMNS
from kerbstone.plans.register import (
    NUMERIC_ATTRIBUTES,
    SCENE_COLUMNS,
    SCENE_TEXT_COLUMNS,
)
from kerbstone.plans.register_sql import (
    CLASSES,
    LABELLED_CTE,
    MERGED_LABELS_CTE,
    STRICT_LABELS_CTE,
    cells,
    missing_counts_query,
)

# Missing rate in basis points, rounded half to even using integer arithmetic.
_MISSING_BASIS_POINTS = """if(n_rows = 0, 0, 10000 * n_missing // n_rows + CASE sign(2 * (10000 * n_missing % n_rows) - n_rows)
  WHEN 1 THEN 1 WHEN 0 THEN (10000 * n_missing // n_rows) % 2 ELSE 0 END)"""
_PEARSON = "if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)"

MISSING_PROFILE = f"""
SELECT column_name, n_missing, {_MISSING_BASIS_POINTS} / 100 AS missing_percent,
  row_number() OVER (ORDER BY {_MISSING_BASIS_POINTS} DESC, column_name)::INT AS sort_no
FROM ({missing_counts_query("crashes")})
"""

MISSING_SUMMARY = f"""
SELECT table_name, n_rows, count(*)::INT AS n_columns, sum(n_missing)::BIGINT AS missing_cells,
  count(*) FILTER ({_MISSING_BASIS_POINTS} > 0)::INT AS columns_with_missing
FROM (
  SELECT 'crashes' AS table_name, * FROM ({missing_counts_query("crashes")})
  UNION ALL SELECT 'scene_reports', *
  FROM ({missing_counts_query("scene_reports", ["report_id", "received_at", "occurred_at", "place", *SCENE_COLUMNS])})
) GROUP BY ALL
"""

LABEL_DISTRIBUTION = f"""
WITH {MERGED_LABELS_CTE}, {STRICT_LABELS_CTE}
SELECT stage, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
FROM (
  SELECT 'raw' AS stage, accident_type AS label FROM merged
  UNION ALL SELECT 'standard', severity FROM merged
  UNION ALL SELECT 'strict', severity FROM strictly_labelled
) GROUP BY stage, label
"""

CLASS_WEIGHTS = f"""
WITH {STRICT_LABELS_CTE}
SELECT severity, n, n / sum(n) OVER () AS share, sum(n) OVER () / (count(*) OVER () * n) AS weight
FROM (SELECT severity, count(*) AS n FROM strictly_labelled GROUP BY ALL)
"""

NUMERIC_SUMMARY = f"""
WITH {LABELLED_CTE}
SELECT column_name, coalesce(class, 'all') AS severity, count(value) AS n_values, min(value) AS min_value,
  max(value) AS max_value, avg(value) AS mean_value, median(value) AS median_value, stddev_pop(value) AS population_sd
FROM ({cells("labelled", NUMERIC_ATTRIBUTES, "severity AS class")}) GROUP BY column_name, ROLLUP (class)
"""

NUMERIC_HISTOGRAMS = f"""
WITH numbers AS (FROM ({cells("crashes", HISTOGRAM_COLUMNS)}) WHERE value IS NOT NULL),
spans AS (
  SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
    max(value) + margin AS high, avg(value) AS column_mean
  FROM numbers GROUP BY column_name
),
counts AS (
  SELECT column_name, least(30, 1 + floor(30 * (value - low) / (high - low)))::INT AS bin_no, count(*) AS n
  FROM numbers JOIN spans USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_no, low + (high - low) * (bin_no - 1) / 30 AS bin_low,
  low + (high - low) * bin_no / 30 AS bin_high, coalesce(n, 0) AS n, column_mean
FROM (SELECT *, unnest(range(1, 31))::INT AS bin_no FROM spans) LEFT JOIN counts USING (column_name, bin_no)
"""

CORRELATION_PAIRS = f"""
WITH numbers AS (FROM ({cells("crashes", CORRELATION_COLUMNS)}) WHERE value IS NOT NULL),
listed AS (FROM unnest({list(CORRELATION_COLUMNS)}) WITH ORDINALITY AS listed(name, place)),
measured AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n, {_PEARSON} AS pearson_r
  FROM numbers a JOIN numbers b USING (row_id) GROUP BY 1, 2
)
SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, pearson_r
FROM (SELECT a.name AS column_a, b.name AS column_b FROM listed a JOIN listed b ON a.place > b.place)
LEFT JOIN measured USING (column_a, column_b)
"""

FILLED_CORRELATION_MATRIX = f"""
WITH {STRICT_LABELS_CTE},
filled AS (
  SELECT row_id, column_name, coalesce(raw.value, median(raw.value) OVER own) AS value
  FROM ({cells("strictly_labelled", NUMERIC_ATTRIBUTES)}) raw
  WINDOW own AS (PARTITION BY column_name) QUALIFY 10 * count(raw.value) OVER own >= 4 * count(*) OVER own
)
SELECT a.column_name AS column_a, b.column_name AS column_b, {_PEARSON} AS pearson_r
FROM filled a JOIN filled b USING (row_id) GROUP BY 1, 2
"""

CATEGORICAL_PROFILE = f"""
SELECT column_name, value AS category, count(*) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share,
  row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS frequency_rank
FROM ({cells("crashes", ["place", *SCENE_TEXT_COLUMNS])}) WHERE value IS NOT NULL GROUP BY column_name, value
"""

SEVERITY_BY_HOUR = f"""
WITH {LABELLED_CTE},
timed AS (
  SELECT severity, CASE WHEN regexp_full_match(crash_time, '[0-9][0-9]?:[0-5][0-9](:[0-5][0-9])?')
    THEN split_part(crash_time, ':', 1)::INT END AS typed_hour
  FROM labelled
),
counts AS (SELECT if(typed_hour < 24, typed_hour, -1) AS hour_of_day, severity, count(*) AS k FROM timed GROUP BY ALL),
grid AS (SELECT range::INT AS hour_of_day, unnest({CLASSES}) AS severity FROM range(-1, 24))
SELECT hour_of_day, severity, coalesce(k, 0) AS n, n / sum(k) OVER (PARTITION BY hour_of_day) AS share
FROM grid LEFT JOIN counts USING (hour_of_day, severity)
"""

SEVERITY_BY_CONDITION = f"""
WITH {LABELLED_CTE}
SELECT *, n / sum(n) OVER (PARTITION BY column_name, category) AS share,
  share / (sum(n) OVER (PARTITION BY column_name, severity) / sum(n) OVER (PARTITION BY column_name)) AS lift
FROM (
  SELECT column_name, value AS category, severity, count(*) AS n
  FROM ({cells("labelled", SCENE_TEXT_COLUMNS, "severity")}) WHERE value IS NOT NULL GROUP BY ALL
)
"""

CRASH_PROFILE_REPORT = f"""
WITH counted AS ({missing_counts_query("crashes")}), bins AS ({NUMERIC_HISTOGRAMS})
SELECT 'shape' AS report, 'crashes' AS subject, 'rows' AS item, count(*)::DOUBLE AS figure FROM crashes
UNION ALL SELECT 'shape', 'crashes', 'columns', count(*) FROM counted
UNION ALL SELECT 'missing', column_name, 'count', n_missing FROM counted
UNION ALL SELECT 'missing', column_name, 'percent', 100 * n_missing / greatest(n_rows, 1) FROM counted
UNION ALL SELECT 'labels', stage, label, n FROM ({LABEL_DISTRIBUTION}) WHERE stage != 'strict'
UNION ALL SELECT 'histogram', column_name, bin_no::VARCHAR, n FROM bins
UNION ALL SELECT 'histogram', column_name, 'mean', column_mean FROM bins WHERE bin_no = 1
UNION ALL SELECT 'correlation', column_a, column_b, pearson_r FROM ({CORRELATION_PAIRS})
"""
