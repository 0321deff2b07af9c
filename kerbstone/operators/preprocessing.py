"""Feature vector assembly: imputation, encoding and scaling in a single fitted, persistable step."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from kerbstone.functions import sql
from kerbstone.operators import statistics
from kerbstone.operators.encoding import VocabularySummary, Vocabulary
from kerbstone.operators.imputation import UNKNOWN_TEXT
from kerbstone.operators.schema import (
    CATEGORICAL,
    NUMERIC,
    existing_columns,
    require_columns,
)
from kerbstone.operators.statistics import Moments
from kerbstone.runtime import collect_bounded, run_in_parallel, create_small_dataframe
from kerbstone.sources.tables import read_committed_parquet

# Encoding types. LOOKUP is an ordinal encoding for columns with too many categories to store in the slot.
NUMBER = "number"
ORDINAL = "ordinal"
LOOKUP = "lookup"
INDICATOR = "indicator"

# Feature vectors are dense; use Vocabulary.dummy_encode for wider one-hot data.
MAX_FEATURES = 4096

SLOT_SCHEMA = (
    "slot int, feature_name string, column_name string, coding string, fill_number double, fill_text string, "
    "categories array<string>, center double, spread double"
)


class FeatureSlot(NamedTuple):
    """The definition of one feature vector element, computed as ``(encoded value - center) / spread``.

    Numeric values are used as is. Ordinal encoding gives the index in ``categories``, or ``len(categories)``
    for an unseen value. An indicator is 1 if the value is in ``categories``.
    """

    column_name: str
    coding: str
    fill_number: float = 0.0
    fill_text: str = ""
    categories: Sequence[str] = ()
    center: float = 0.0
    spread: float = 1.0

    @classmethod
    def from_row(cls, row: Row) -> FeatureSlot:
        return cls(*(row[name] for name in cls._fields))._replace(
            categories=tuple(row["categories"])
        )

    @property
    def feature_name(self) -> str:
        return (
            "_".join([self.column_name, *self.categories])
            if self.coding == INDICATOR
            else self.column_name
        )

    def scaled(self, moments: Moments | None) -> FeatureSlot:
        return (
            self._replace(center=moments.center, spread=moments.spread)
            if moments
            else self
        )


@dataclass(frozen=True)
class Preprocessor:
    """A fitted set of feature slots, plus the vocabulary that is joined to encode lookup slots."""

    slots: tuple[FeatureSlot, ...]
    vocabulary: Vocabulary | None = None

    @classmethod
    def fit_ordinal(cls, df: DataFrame, columns: Sequence[str]) -> Preprocessor:
        """Fit one standardised feature per column, ordinal-encoding categories in code-point order.

        The scaling parameters of an imputed, encoded column depend on the raw column's moments and fill value.
        Both are derived from value counts, so the input is scanned only once.
        """
        numeric_cols, categorical_cols = (
            existing_columns(df, columns, role) for role in (NUMERIC, CATEGORICAL)
        )
        counts = statistics.count_values(df, numeric_cols, categorical_cols)
        numeric_slots, vocabulary = run_in_parallel(
            df.sparkSession,
            lambda: _fit_numeric_slots(counts),
            lambda: Vocabulary.from_counts(counts.texts, categorical_cols),
        )
        slots = {
            name: FeatureSlot(name, NUMBER) for name in numeric_cols
        } | numeric_slots
        slots |= {
            name: _fit_ordinal_slot(name, summary, counts.rows)
            for name, summary in vocabulary.levels.items()
        }
        return cls(tuple(slots[name] for name in columns if name in slots), vocabulary)

    @classmethod
    def fit_one_hot(cls, df: DataFrame, columns: Sequence[str]) -> Preprocessor:
        """Fit unscaled numeric features followed by one-hot indicators, dropping each column's first category."""
        numeric_cols, categorical_cols = (
            existing_columns(df, columns, role) for role in (NUMERIC, CATEGORICAL)
        )
        counts = statistics.count_values(df, numeric_cols, categorical_cols)
        medians, vocabulary = run_in_parallel(
            df.sparkSession,
            lambda: statistics.medians_from_counts(counts.numbers),
            lambda: Vocabulary.from_counts(counts.texts, categorical_cols),
        )
        indicators = collect_bounded(
            vocabulary.indicators(),
            MAX_FEATURES,
            "indicators for a dense feature vector",
        )
        slots = [
            FeatureSlot(name, NUMBER, medians.get(name, 0.0)) for name in numeric_cols
        ]
        for _, _, name, value in sorted(indicators):
            mode, _ = vocabulary.levels[name].commonest[0]
            slots.append(
                FeatureSlot(name, INDICATOR, fill_text=mode, categories=(value,))
            )
        return cls(tuple(slots), vocabulary)

    def scaled_on(self, df: DataFrame) -> Preprocessor:
        """Return a copy with scaling refitted on ``df`` only (e.g. the training set), keeping imputation and encoding."""
        unscaled_slots = [slot._replace(center=0.0, spread=1.0) for slot in self.slots]
        features_df = replace(self, slots=tuple(unscaled_slots)).transform(df)
        # With an inner explode, Spark would infer an empty-array filter that recomputes every vector.
        exploded_df = features_df.selectExpr(
            "posexplode_outer(features) AS (position, value)"
        )
        moments = statistics.moments_by_position(exploded_df)
        return replace(
            self,
            slots=tuple(
                slot.scaled(moments.get(index))
                for index, slot in enumerate(unscaled_slots)
            ),
        )

    def transform(self, df: DataFrame, count_unseen: bool = False) -> DataFrame:
        """Add ``features`` and, optionally, ``n_unseen``, the number of categorical values not seen during fitting.

        The query fails if any vector still contains a null or NaN. Supports streaming DataFrames.
        """
        require_columns(df, (slot.column_name for slot in self.slots), "model input")
        passthrough_cols = [
            sql.quoted(name) for name in df.columns if name != "features"
        ]
        code_cols = {
            slot.column_name: f"_code_{index}"
            for index, slot in enumerate(self.slots)
            if slot.coding == LOOKUP
        }
        if code_cols:
            df = self.vocabulary.with_codes(df, code_cols)
        encoded_exprs = [self._coded(slot, code_cols) for slot in self.slots]
        feature_exprs = [
            f"({expr} - {sql.literal(slot.center)}) / {sql.literal(slot.spread)}"
            for slot, expr in zip(self.slots, encoded_exprs, strict=True)
        ]
        unseen_exprs = [
            f"int({expr} = {self._unseen_code(slot)})"
            for slot, expr in zip(self.slots, encoded_exprs, strict=True)
            if count_unseen and slot.coding in (ORDINAL, LOOKUP)
        ]
        # array_contains returns true for a NaN element and null for a null one, so only complete vectors return false.
        validated_expr = "if(NOT array_contains(features, double('nan')), features, raise_error('A feature is missing.'))"
        vector_expr = sql.without_whole_stage_codegen(
            sql.array(feature_exprs, "double")
        )
        unseen_count_expr = " + ".join(["0", *unseen_exprs])
        assembled_df = df.selectExpr(
            *passthrough_cols,
            f"{vector_expr} AS features",
            f"{unseen_count_expr} AS _unseen",
        )
        return assembled_df.selectExpr(
            *passthrough_cols,
            f"{validated_expr} AS features",
            *(["_unseen AS n_unseen"] if count_unseen else []),
        )

    def _unseen_code(self, slot: FeatureSlot) -> int:
        return (
            self.vocabulary.levels[slot.column_name].count
            if slot.coding == LOOKUP
            else len(slot.categories)
        )

    def _coded(self, slot: FeatureSlot, code_cols: dict[str, str]) -> str:
        name = slot.column_name
        imputed_expr = f"coalesce({sql.text(name)}, {sql.literal(slot.fill_text)})"
        if slot.coding == NUMBER:
            return f"coalesce({sql.number(name)}, {sql.literal(slot.fill_number)})"
        if slot.coding == INDICATOR:
            return (
                f"int({imputed_expr} IN ({', '.join(map(sql.literal, slot.categories))}))"
                if slot.categories
                else "0"
            )
        if slot.coding == ORDINAL:
            # array_position returns 0 for an unseen value, which wraps around to the code len(categories).
            return f"pmod(array_position({sql.string_array(slot.categories)}, {imputed_expr}) - 1, {len(slot.categories) + 1})"
        if slot.coding == LOOKUP:
            fill_code = dict(self.vocabulary.levels[name].commonest)[slot.fill_text]
            return f"if({sql.text(name)} IS NULL, {fill_code}, coalesce({code_cols[name]}, {self._unseen_code(slot)}))"
        raise ValueError(f"Unknown coding {slot.coding!r} for {name}.")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot with its feature name, fill value, categories and scaling parameters."""
        rows = [
            (index, slot.feature_name, *slot) for index, slot in enumerate(self.slots)
        ]
        return create_small_dataframe(spark, rows, SLOT_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        writes = [lambda: self.to_frame(spark).write.parquet(f"{path}/slots")]
        if self.vocabulary:
            writes.append(
                lambda: self.vocabulary.table.write.parquet(f"{path}/vocabulary")
            )
        run_in_parallel(spark, *writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        slot_rows = collect_bounded(
            read_committed_parquet(spark, f"{path}/slots"), MAX_FEATURES, "slots"
        )
        slots = tuple(FeatureSlot.from_row(row) for row in sorted(slot_rows))
        lookup_cols = [slot.column_name for slot in slots if slot.coding == LOOKUP]
        if not lookup_cols:
            return cls(slots)
        categorical_cols = [slot.column_name for slot in slots if slot.coding != NUMBER]
        return cls(
            slots,
            Vocabulary.from_table(
                read_committed_parquet(spark, f"{path}/vocabulary"), categorical_cols
            ),
        )


def _fit_numeric_slots(counts: statistics.ValueCounts) -> dict[str, FeatureSlot]:
    medians = statistics.medians_from_counts(counts.numbers)
    return {
        name: FeatureSlot(name, NUMBER, medians[name]).scaled(
            moments.filled(medians[name], counts.rows)
        )
        for name, moments in statistics.moments_from_counts(
            counts.numbers, medians
        ).items()
    }


def _fit_ordinal_slot(
    name: str, summary: VocabularySummary, row_count: int
) -> FeatureSlot:
    if not summary.count:
        return FeatureSlot(
            name, ORDINAL, fill_text=UNKNOWN_TEXT, categories=(UNKNOWN_TEXT,)
        )
    mode, mode_code = summary.commonest[0]
    slot = FeatureSlot(name, LOOKUP, fill_text=mode).scaled(
        summary.code_moments.filled(float(mode_code), row_count)
    )
    if summary.is_complete:
        return slot._replace(
            coding=ORDINAL,
            categories=tuple(sorted(value for value, _ in summary.commonest)),
        )
    return slot
