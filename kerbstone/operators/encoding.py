"""Ordinal and one-hot encoding for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import sql, vectors
from kerbstone.operators.ranking import add_running_totals
from kerbstone.operators.schema import drop_columns, replace_columns
from kerbstone.operators.statistics import Moments, string_value_counts
from kerbstone.runtime import run_in_parallel, materialize

# Number of most frequent values per column to inline in the query as literals.
INLINE_VALUES = 64
# Larger vocabularies use a broadcast join up to this measured size, and a shuffle join above it.
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 48


@dataclass(frozen=True)
class VocabularySummary:
    """A bounded-size summary of one column's vocabulary."""

    count: int = 0
    size_in_bytes: int = 0
    commonest: tuple[tuple[str, int], ...] = ()
    code_moments: Moments | None = None

    @property
    def is_complete(self) -> bool:
        """Whether ``commonest``, the (value, code) pairs in descending frequency order, covers every value."""
        return self.count == len(self.commonest)


@dataclass(frozen=True)
class Vocabulary:
    """Each column's distinct values, indexed from 0 in code-point order.

    ``table`` has ``column_name``, ``value``, ``code`` and the count ``n``. It stays distributed.
    """

    table: DataFrame
    levels: dict[str, VocabularySummary]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Vocabulary:
        return cls.from_counts(string_value_counts(rows, columns), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> Vocabulary:
        ranked = add_running_totals(counts, ["column_name"], ["value"])
        table = materialize(
            ranked.selectExpr("column_name", "value", "rows_before AS code", "n")
        )
        return cls.from_table(table, columns)

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> Vocabulary:
        decimal_code = "CAST(code AS decimal(13, 0))"
        totals = table.groupBy("column_name").agg(
            F.count("*"),
            F.expr(f"sum(octet_length(value) + {_BYTES_PER_ENTRY})"),
            F.sum("n"),
            F.expr(f"sum({decimal_code} * n)"),
            F.expr(f"sum({decimal_code} * {decimal_code} * n)"),
        )
        ranked = table.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank",
        )
        totals, top_entries = run_in_parallel(
            table.sparkSession,
            totals.collect,
            ranked.filter(f"rank <= {INLINE_VALUES}").collect,
        )
        top_entries.sort(key=lambda entry: entry.rank)
        summaries = {}
        for name, cardinality, size_in_bytes, num_rows, code_sum, square_sum in totals:
            variance = (num_rows * int(square_sum) - int(code_sum) ** 2) / num_rows**2
            most_frequent = tuple(
                (entry.value, entry.code)
                for entry in top_entries
                if entry.column_name == name
            )
            moments = Moments(
                num_rows, 0.0, cardinality - 1.0, int(code_sum) / num_rows, variance
            )
            summaries[name] = VocabularySummary(
                cardinality, size_in_bytes, most_frequent, moments
            )
        return cls(
            table, {name: summaries.get(name, VocabularySummary()) for name in columns}
        )

    def with_codes(self, rows: DataFrame, targets: Mapping[str, str]) -> DataFrame:
        """Add a code column for each input-to-output pair in ``targets``. Null and unseen values encode as null."""
        input_columns = [sql.quoted(name) for name in rows.columns]
        code_exprs = []
        for index, (name, target) in enumerate(targets.items()):
            summary = self.levels[name]
            values = sql.string_array(value for value, _ in summary.commonest)
            codes = sql.array(
                (sql.literal(code) for _, code in summary.commonest), "bigint"
            )
            code = (
                f"try_element_at(map_from_arrays({values}, {codes}), {sql.text(name)})"
            )
            if not summary.is_complete:
                rows, code = self._join_rare_codes(rows, name, code, f"_joined_{index}")
            code_exprs.append(
                f"{code if code_exprs else sql.without_whole_stage_codegen(code)} AS {sql.quoted(target)}"
            )
        return rows.selectExpr(*input_columns, *code_exprs)

    def _join_rare_codes(
        self, rows: DataFrame, name: str, inline_code: str, alias: str
    ) -> tuple[DataFrame, str]:
        value = sql.text(name)
        lookup = self.table.filter(F.col("column_name") == name).selectExpr(
            f"value AS {alias}_key", f"code AS {alias}"
        )
        if self.levels[name].size_in_bytes <= BROADCAST_BYTES:
            return (
                rows.join(
                    F.broadcast(lookup), F.expr(f"{value} = {alias}_key"), "left"
                ),
                alias,
            )
        # Nulls and the most frequent values need no match, so salt their join keys to avoid skew.
        salt = f"string(hash({', '.join(map(sql.quoted, self.levels))}))"
        join_key = f"if({value} IS NULL OR {inline_code} IS NOT NULL, {salt}, {value})"
        joined = rows.join(lookup, F.expr(f"{join_key} = {alias}_key"), "left")
        return joined, f"if({value} IS NULL, NULL, coalesce({inline_code}, {alias}))"

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace every fitted column with its code."""
        targets = {name: f"_code_{index}" for index, name in enumerate(self.levels)}
        return drop_columns(
            replace_columns(self.with_codes(rows, targets), targets), targets.values()
        )

    def indicator_offsets(self) -> list[int]:
        """Return each column's indicator offset, followed by the total width. Each first level is dropped."""
        return list(
            accumulate(
                (max(summary.count - 1, 0) for summary in self.levels.values()),
                initial=0,
            )
        )

    def indicators(self) -> DataFrame:
        """Return the ``position``, ``indicator_name``, ``column_name`` and ``value`` of every indicator."""
        offsets = sql.array(map(sql.literal, self.indicator_offsets()[:-1]), "bigint")
        return self.table.filter("code > 0").selectExpr(
            f"map_from_arrays({sql.string_array(self.levels)}, {offsets})[column_name] + code - 1 AS position",
            "concat(column_name, '_', value) AS indicator_name",
            "column_name",
            "value",
        )

    def dummy_encode(self, rows: DataFrame) -> DataFrame:
        """Replace the fitted columns with a sparse one-hot vector: ``width``, ``positions``, ``indicator_names``."""
        targets = {name: f"_code_{index}" for index, name in enumerate(self.levels)}
        *offsets, width = self.indicator_offsets()
        positions, names = [], []
        for (name, code), offset in zip(targets.items(), offsets, strict=True):
            positions.append(f"if({code} > 0, {offset} + {code} - 1, -1)")
            names.append(
                f"if({code} > 0, concat({sql.literal(name + '_')}, {sql.text(name)}), '')"
            )
        return self.with_codes(rows, targets).selectExpr(
            *[sql.quoted(name) for name in rows.columns if name not in targets],
            f"{sql.literal(width)} AS width",
            f"array_remove({sql.without_whole_stage_codegen(sql.array(positions, 'bigint'))}, -1) AS positions",
            f"array_remove({sql.array(names, 'string')}, '') AS indicator_names",
        )


def encode_target(rows: DataFrame, column: str) -> tuple[DataFrame, Vocabulary]:
    """Add the class index ``label`` and its ``one_hot`` vector, inferring the classes from the data."""
    vocabulary = Vocabulary.fit(rows, [column])
    encoded = vocabulary.with_codes(rows, {column: "label"}).withColumn(
        "label", F.col("label").cast("int")
    )
    return (
        encoded.withColumn(
            "one_hot", vectors.one_hot(F.col("label"), vocabulary.levels[column].count)
        ),
        vocabulary,
    )
