"""DuckDB SQL implementations of the sampling jobs whose results do not depend on randomness."""

from kerbstone.plans.features_sql import PRE_OUTCOME_FEATURES
from kerbstone.plans.register_sql import LABELLED_CTE

_CLASS_SIZES_CTES = f"{LABELLED_CTE}, sizes AS (SELECT severity, count(*) AS rest FROM labelled GROUP BY ALL)"


def _cut(source: str, numerator: int, denominator: int) -> str:
    """Build SQL for per-class split sizes (``taken``, ``rest``) of ``source`` using the largest remainder method."""
    return f"""
SELECT severity, taken, n - taken AS rest FROM (
  SELECT severity, n, (n * wanted // total + (
    row_number() OVER (ORDER BY n * wanted % total DESC, severity) <= wanted - sum(n * wanted // total) OVER ()
  )::INT)::BIGINT AS taken
  FROM (
    SELECT severity, rest AS n, sum(rest) OVER () AS total,
      ({numerator} * total + {denominator - 1}) // {denominator} AS wanted
    FROM {source}
  )
)"""


TAIL_HOLDOUT = f"""
WITH {LABELLED_CTE}
SELECT row_id, severity, row_number() OVER (ORDER BY row_id) AS row_no,
  if(row_no <= 85 * count(*) OVER () // 100, 'train', 'validation') AS split_name
FROM labelled
"""

SPLIT_SUMMARY = f"""
WITH {_CLASS_SIZES_CTES}, two AS ({_cut("sizes", 3, 10)}), fifth AS ({_cut("sizes", 1, 5)}), eighth AS ({_cut("fifth", 1, 8)})
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY scheme, split_name) AS class_share,
  sum(n_rows) OVER (PARTITION BY scheme, split_name) / sum(n_rows) OVER (PARTITION BY scheme) AS split_share
FROM (
  SELECT 'two_way' AS scheme, 'test' AS split_name, severity, taken AS n_rows FROM two
  UNION ALL SELECT 'two_way', 'train', severity, rest FROM two
  UNION ALL SELECT 'three_way', 'test', severity, taken FROM fifth
  UNION ALL SELECT 'three_way', 'validation', severity, taken FROM eighth
  UNION ALL SELECT 'three_way', 'train', severity, rest FROM eighth
) WHERE n_rows > 0
"""

SMOTE_CLASS_BALANCE = f"""
WITH {_CLASS_SIZES_CTES}, two AS ({_cut("sizes", 3, 10)})
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY stage) AS share
FROM (
  SELECT 'test' AS stage, severity, taken AS n_rows, 0 AS n_synthetic FROM two
  UNION ALL SELECT 'train_before', severity, rest, 0 FROM two
  UNION ALL SELECT 'train_after', severity, max(rest) OVER (), max(rest) OVER () - rest FROM two WHERE rest > 0
) WHERE n_rows > 0
"""

CLASS_NEIGHBORS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY severity) AS size FROM ({PRE_OUTCOME_FEATURES})),
minority AS (FROM sized QUALIFY size < max(size) OVER ()),
nearest AS (
  SELECT a.row_id, severity, min({{'distance': list_distance(a.features, b.features), 'id': b.row_id}}, 5) AS five
  FROM minority a JOIN minority b USING (severity) WHERE a.row_id != b.row_id GROUP BY ALL
)
SELECT row_id, generate_subscripts(five, 1)::INT AS neighbor_rank, severity,
  unnest(five).id AS neighbor_id, unnest(five).distance AS distance
FROM nearest
"""
