"""Shared DuckDB SQL helpers and CTEs for querying the crash register."""

from collections.abc import Iterable

from kerbstone.plans.register import CRASH_SCHEMA, NUMERIC_ATTRIBUTES

REGISTER_COLUMNS = ("row_id", *CRASH_SCHEMA.names)
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
MERGED_LABEL_EXPR = "if(accident_type IN ('property damage only', 'Pdo', 'P.D.O', 'pdo', 'POD'), 'PDO', accident_type)"
CLASSES = "['Fatal', 'Minor', 'PDO', 'Serious']"


def strip_whitespace(column: str) -> str:
    return f"regexp_replace({column}, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$', '', 'g')"


def nan_to_null(column: str) -> str:
    """Build an expression that replaces NaN with null. Columns outside ``NUMERIC_ATTRIBUTES`` are left unchanged."""
    return (
        f"if(isnan({column}), NULL, {column})"
        if column in NUMERIC_ATTRIBUTES
        else column
    )


def cells(table: str, columns: Iterable[str], id_columns: str = "row_id") -> str:
    """Build a query that unpivots ``columns`` into rows of ``id_columns``, ``column_no``, ``column_name`` and ``value``."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, {REGISTER_COLUMNS.index(name)} AS column_no, '{name}' AS column_name, "
        f"{nan_to_null(name)} AS value FROM {table}"
        for name in columns
    )


def missing_counts_query(table: str, columns: Iterable[str] = REGISTER_COLUMNS) -> str:
    """Build a query that returns ``column_name``, ``column_type``, ``n_missing`` and ``n_rows`` for each column."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, typeof(min({name})) AS column_type, "
        f"count(*) - count({nan_to_null(name)}) AS n_missing, count(*) AS n_rows FROM {table}"
        for name in columns
    )


MERGED_LABELS_CTE = f"merged AS (SELECT *, {MERGED_LABEL_EXPR} AS severity FROM crashes WHERE accident_type IS NOT NULL)"

LABELLED_CTE = f"labelled AS (SELECT *, {MERGED_LABEL_EXPR} AS severity FROM crashes WHERE severity IN {CLASSES})"

STRICT_LABELS_CTE = f"""strictly_labelled AS (
  SELECT *, CASE
      WHEN bare IN ('Fatal', 'Minor', 'Serious') THEN bare
      WHEN bare = 'Serious and Empty Ones' THEN 'Serious'
      WHEN bare IN ('PDO', 'P.D.O', 'POD', 'property damage only') THEN 'Property_Damage'
    END AS severity
  FROM (SELECT *, {strip_whitespace("accident_type")} AS bare FROM crashes)
  WHERE severity IS NOT NULL
)"""
