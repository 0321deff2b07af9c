"""DuckDB SQL equivalents of the feature encoding and scaling jobs."""

from collections.abc import Sequence

from kerbstone.plans.register import (
    ATTRIBUTES,
    CASUALTY_COUNTS,
    INJURY_SEVERITIES,
    NUMERIC_ATTRIBUTES,
    SCENE_COLUMNS,
    SCENE_NUMERIC_COLUMNS,
    SCENE_TEXT_COLUMNS,
    UNUSED_COLUMNS,
)
from kerbstone.plans.register_sql import (
    LABELLED_CTE,
    MERGED_LABELS_CTE,
    STRICT_LABELS_CTE,
    cells,
    nan_to_null,
)


def _preprocessing_ctes(
    table: str, columns: Sequence[str], max_missing_tenths: int
) -> str:
    """Build CTEs for the imputed ``numbers`` and ``texts``, the ``vocabulary`` and the encoded values (``coded``)."""
    missing_rate_filter = (
        f"HAVING 10 * (count(*) - count(value)) <= {max_missing_tenths} * count(*)"
    )
    return f"""
raw_numbers AS ({cells(table, [name for name in columns if name in NUMERIC_ATTRIBUTES])}),
raw_texts AS ({cells(table, [name for name in columns if name not in NUMERIC_ATTRIBUTES])}),
medians AS (SELECT column_no, coalesce(median(value), 0) AS fill FROM raw_numbers GROUP BY 1 {missing_rate_filter}),
commonest AS (
  SELECT column_no, value FROM raw_texts WHERE value IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY column_no ORDER BY count(*) DESC, value) = 1
),
modes AS (
  SELECT column_no, coalesce(value, 'Unknown') AS fill
  FROM (SELECT column_no FROM raw_texts GROUP BY 1 {missing_rate_filter}) LEFT JOIN commonest USING (column_no)
),
numbers AS (SELECT row_id, column_no, coalesce(value, fill) AS x FROM raw_numbers JOIN medians USING (column_no)),
texts AS (SELECT row_id, column_no, coalesce(value, fill) AS word FROM raw_texts JOIN modes USING (column_no)),
vocabulary AS (
  SELECT column_no, word, row_number() OVER (PARTITION BY column_no ORDER BY word) - 1 AS code FROM texts GROUP BY 1, 2
),
coded AS (FROM numbers UNION ALL SELECT row_id, column_no, code FROM texts JOIN vocabulary USING (column_no, word)),
scales AS (SELECT column_no, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread FROM coded GROUP BY 1)
"""


def _ordinal_features_query(excluded_columns: Sequence[str]) -> str:
    excluded_columns = (
        *excluded_columns,
        *UNUSED_COLUMNS,
        "victim_1_movement",
        "victim_2_movement",
        "victim_3_movement",
    )
    columns = [
        name
        for name in ("crash_time", "place", *ATTRIBUTES)
        if name not in excluded_columns
    ]
    return f"""
WITH {LABELLED_CTE}, {_preprocessing_ctes("labelled", columns, 7)}
SELECT row_id, severity, list_position(['Fatal', 'Minor', 'PDO', 'Serious'], severity) - 1 AS label,
  list((x - center) / spread ORDER BY column_no) AS features
FROM coded JOIN scales USING (column_no) JOIN labelled USING (row_id) GROUP BY row_id, severity
"""


ORDINAL_FEATURES = _ordinal_features_query(())

PRE_OUTCOME_FEATURES = _ordinal_features_query(CASUALTY_COUNTS + INJURY_SEVERITIES)

ONE_HOT_FEATURES = f"""
WITH {STRICT_LABELS_CTE}, {_preprocessing_ctes("strictly_labelled", [name for name in ATTRIBUTES if name not in CASUALTY_COUNTS], 6)},
entries AS (
  SELECT row_id, [0, column_no] AS entry_no, x FROM numbers
  UNION ALL SELECT row_id, [1, column_no, code], (texts.word = vocabulary.word)::INT
  FROM texts JOIN vocabulary USING (column_no) WHERE code > 0
)
SELECT row_id, severity, list_position(['Fatal', 'Minor', 'Property_Damage', 'Serious'], severity) - 1 AS label,
  list(x ORDER BY entry_no) AS features
FROM entries JOIN strictly_labelled USING (row_id) GROUP BY row_id, severity
"""

ORDINAL_ENCODE = "SELECT row_id, {} FROM crashes".format(
    ", ".join(
        f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1) AS {name}"
        for name in ("crash_time", "place", *SCENE_TEXT_COLUMNS)
    )
)

ENCODE_TARGET = f"""
WITH {MERGED_LABELS_CTE}, coded AS (SELECT row_id, severity, dense_rank() OVER (ORDER BY severity)::INT - 1 AS label FROM merged)
SELECT *, [(position = label)::INT FOR position IN range(max(label) OVER () + 1)] AS one_hot FROM coded
"""

DUMMY_ENCODE = f"""
WITH texts AS ({cells("crashes", ["place", *SCENE_TEXT_COLUMNS])}),
indicators AS (
  SELECT *, row_number() OVER (ORDER BY column_no, value) - 1 AS position
  FROM (
    SELECT column_no, value FROM texts WHERE value IS NOT NULL GROUP BY 1, 2
    QUALIFY value > min(value) OVER (PARTITION BY column_no)
  )
)
SELECT row_id, (SELECT count(*) FROM indicators) AS width,
  coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS positions,
  coalesce(list(column_name || '_' || value ORDER BY position) FILTER (position IS NOT NULL), []) AS indicator_names
FROM texts LEFT JOIN indicators USING (column_no, value) GROUP BY row_id
"""

STANDARD_SCALE = "SELECT row_id, {} FROM crashes".format(
    ", ".join(
        f"({nan_to_null(name)} - avg({nan_to_null(name)}) OVER ()) "
        f"/ coalesce(nullif(stddev_pop({nan_to_null(name)}) OVER (), 0), 1) AS {name}"
        for name in NUMERIC_ATTRIBUTES
    )
)

TRANSFORM_SCENE_REPORTS = f"""
WITH {_preprocessing_ctes("crashes", SCENE_COLUMNS, 10)},
reports AS (SELECT DISTINCT * FROM scene_reports),
sizes AS (SELECT column_no, count(*) AS size FROM vocabulary GROUP BY 1),
words AS (
  SELECT report_id, column_no, coalesce(value, fill) AS word
  FROM ({cells("reports", SCENE_TEXT_COLUMNS, "report_id")}) JOIN modes USING (column_no)
),
entries AS (
  SELECT report_id, column_no, coalesce(value, fill) AS x, false AS is_unseen
  FROM ({cells("reports", SCENE_NUMERIC_COLUMNS, "report_id")}) JOIN medians USING (column_no)
  UNION ALL SELECT report_id, column_no, coalesce(code, size), code IS NULL
  FROM words JOIN sizes USING (column_no) LEFT JOIN vocabulary USING (column_no, word)
)
SELECT report_id, list((x - center) / spread ORDER BY column_no) AS features,
  count(*) FILTER (is_unseen)::INT AS n_unseen
FROM entries JOIN scales USING (column_no) GROUP BY report_id
"""
