"""Select columns by name and by data type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from kerbstone.functions import sql
from kerbstone.functions.names import column_names

NUMERIC = "numeric"
CATEGORICAL = "categorical"
NO_ROLE = "none"


def get_feature_role(data_type: DataType) -> str:
    """Return the feature role for a data type. Dates, booleans and nested types get ``NO_ROLE``."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return CATEGORICAL if isinstance(data_type, StringType) else NO_ROLE


def columns_by_role(df: DataFrame, role: str, exclude: Iterable[str] = ()) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if get_feature_role(field.dataType) == role and field.name not in excluded
    ]


def existing_columns(
    df: DataFrame, columns: Iterable[str], role: str | None = None
) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given, optionally filtered by ``role``."""
    available = set(columns_by_role(df, role) if role else df.columns)
    return [name for name in columns if name in available]


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"The table lacks {', '.join(missing)}, needed as {purpose}.")


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns by exact name, ignoring missing ones. Unlike ``DataFrame.drop``, this is case-sensitive."""
    to_drop = set(columns)
    return df.selectExpr(
        [sql.quoted(name) for name in df.columns if name not in to_drop]
    )


def replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace columns using a mapping of column name to SQL expression."""
    return df.selectExpr(
        [
            f"{expressions.get(name, sql.quoted(name))} AS {sql.quoted(name)}"
            for name in df.columns
        ]
    )


def normalize_column_names(
    df: DataFrame,
    aliases: Mapping[str, str] | None = None,
    headers: Sequence[str | None] | None = None,
) -> DataFrame:
    """Rename columns by applying ``column_names`` to the file ``headers`` if given, otherwise to the current names."""
    names_by_position = dict(enumerate(headers or df.columns, 1))
    return df.toDF(
        *column_names(
            names_by_position, (aliases or {}).items(), ignore_case=True
        ).values()
    )
