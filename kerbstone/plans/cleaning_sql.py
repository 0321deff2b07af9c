"""DuckDB SQL reference queries for the cleaning jobs."""

from kerbstone.plans.register import (
    CASUALTY_COUNTS,
    INJURY_SEVERITIES,
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    UNUSED_COLUMNS,
)
from kerbstone.plans.register_sql import (
    LABELLED_CTE,
    MERGED_LABELS_CTE,
    STRICT_LABELS_CTE,
    missing_counts_query,
    nan_to_null,
)

STANDARDIZE_LABELS = f"WITH {MERGED_LABELS_CTE} SELECT row_id, severity, severity != accident_type AS was_changed FROM merged"

MAP_LABELS_STRICT = f"WITH {STRICT_LABELS_CTE} SELECT row_id, accident_type, severity FROM strictly_labelled"

COLUMN_PRUNING_PLAN = f"""
WITH {LABELLED_CTE}, {STRICT_LABELS_CTE},
counted AS (
  SELECT unnest(['weighted', 'pre_outcome']) AS job, * FROM ({missing_counts_query("labelled")})
  UNION ALL SELECT 'one_hot', * FROM ({missing_counts_query("strictly_labelled")})
)
SELECT job, column_name,
  CASE column_type WHEN 'VARCHAR' THEN 'categorical' WHEN 'DATE' THEN 'none' ELSE 'numeric' END AS column_role,
  n_missing / greatest(n_rows, 1) AS missing_share,
  CASE WHEN job = 'one_hot' THEN CASE
      WHEN 10 * n_missing > 6 * n_rows THEN 'sparse'
      WHEN column_name IN ('accident_id', 'crash_date', 'crash_time', 'place') THEN 'identity'
      WHEN column_name IN {CASUALTY_COUNTS} THEN 'outcome'
      ELSE 'kept' END
    WHEN column_name IN {UNUSED_COLUMNS} THEN 'listed'
    WHEN 10 * n_missing > 7 * n_rows THEN 'sparse'
    WHEN column_name LIKE '%victim%' AND column_name LIKE '%movement%' THEN 'tokens'
    WHEN job = 'pre_outcome' AND column_name IN {CASUALTY_COUNTS + INJURY_SEVERITIES} THEN 'outcome'
    WHEN column_name IN ('accident_id', 'crash_date') THEN 'identity'
    ELSE 'kept'
  END AS decision
FROM counted WHERE column_name NOT IN ('row_id', 'accident_type')
"""

CLEANING_STAGE_SHAPES = f"""
WITH {LABELLED_CTE},
lifetimes AS (
  SELECT *, CASE
      WHEN column_name IN {UNUSED_COLUMNS} THEN 3
      WHEN 10 * n_missing > 7 * n_rows THEN 4
      WHEN column_name LIKE '%victim%' AND column_name LIKE '%movement%' THEN 5
      WHEN column_name IN {CASUALTY_COUNTS + INJURY_SEVERITIES} THEN 6
      WHEN column_name IN ('accident_id', 'crash_date') THEN 7
      ELSE 9
    END AS dropped_at
  FROM ({missing_counts_query("labelled")})
),
stages AS (
  SELECT 1 AS stage_no, column_name, n_missing, n_rows FROM ({missing_counts_query("crashes")})
  UNION ALL SELECT unnest(range(2, dropped_at))::INT, column_name, n_missing, n_rows FROM lifetimes
)
SELECT stage_no,
  ['loaded', 'labelled', 'listed', 'sparse', 'tokens', 'outcomes', 'identity', 'filled'][stage_no] AS stage,
  n_rows, count(*)::INT AS n_columns, if(stage_no = 8, 0, sum(n_missing))::BIGINT AS missing_cells
FROM stages WHERE column_name != 'row_id' GROUP BY stage_no, n_rows
"""

IMPUTE_MEDIAN = "SELECT row_id, {} FROM crashes".format(
    ", ".join(
        f"coalesce({nan_to_null(name)}, median({nan_to_null(name)}) OVER ()) AS {name}"
        for name in NUMERIC_ATTRIBUTES
    )
)

IMPUTE_MODE = "SELECT row_id, {} FROM crashes".format(
    ", ".join(
        f"coalesce({name}, (SELECT {name} FROM crashes WHERE {name} IS NOT NULL "
        f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown') AS {name}"
        for name in TEXT_ATTRIBUTES
    )
)
