"""Normalisation of manually entered labels into classes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import sql, text
from kerbstone.operators.schema import require_columns
from kerbstone.runtime import collect_bounded

# Per-class statistics are held in memory, so label columns with higher cardinality are rejected.
MAX_CLASSES = 1000


@dataclass(frozen=True)
class LabelRule:
    """A rule that maps the raw label column ``source`` to the class column ``name``.

    Values are optionally stripped, then mapped through ``aliases``. The lookup is case-sensitive and unmapped
    values pass through unchanged. If ``classes`` is given, results outside it are treated as unlabelled.
    """

    source: str
    name: str = "class_name"
    aliases: Mapping[str, str] = field(default_factory=dict)
    classes: tuple[str, ...] | None = None
    strip: bool = False

    def expression(self) -> Column:
        """Build an expression that evaluates to the row's class, or null if it is unlabelled."""
        value = F.expr(sql.text(self.source))
        if self.strip:
            value = text.strip(value)
        if self.aliases:
            alias_map_sql = f"map_from_arrays({sql.string_array(self.aliases)}, {sql.string_array(self.aliases.values())})"
            value = F.coalesce(F.try_element_at(F.expr(alias_map_sql), value), value)
        return (
            value if self.classes is None else F.when(value.isin(*self.classes), value)
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return the rows with a valid label, adding the class column."""
        require_columns(df, [self.source], "the label column")
        return df.withColumn(self.name, self.expression()).filter(
            F.col(self.name).isNotNull()
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows with a missing or unknown label, adding a rejection ``reason`` column."""
        require_columns(df, [self.source], "the label column")
        reason = F.expr(
            f"if({sql.quoted(self.source)} IS NULL, 'missing_label', 'unknown_label')"
        )
        return df.filter(self.expression().isNull()).withColumn("reason", reason)


def class_sizes(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count per class, sorted by class name in code-point order."""
    return dict(
        sorted(collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes"))
    )
