"""Rule-based feature selection."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbstone.operators.missing import MissingCounts, count_missing
from kerbstone.operators.schema import drop_columns, get_feature_role

KEPT = "kept"
DECISION_SCHEMA = (
    "column_name string, column_role string, missing_share double, decision string"
)


class PruningDecision(NamedTuple):
    column_name: str
    column_role: str
    missing_share: float
    decision: str


@dataclass(frozen=True)
class PruningRules:
    """Rules for dropping columns, in order of precedence. Column names must match exactly.

    ``listed``       columns known to be uninformative
    ``max_missing``  the maximum allowed fraction of missing values (inclusive)
    ``tokens``       drops every column whose name contains all of these substrings
    ``outcomes``     columns known only after the event, which would cause target leakage
    ``identity``     row identifier columns
    """

    listed: tuple[str, ...] = ()
    max_missing: float = 1.0
    tokens: tuple[str, ...] = ()
    outcomes: tuple[str, ...] = ()
    identity: tuple[str, ...] = ()

    def decide(self, column: str, missing_share: Fraction) -> str:
        reasons = {
            "listed": column in self.listed,
            "sparse": missing_share > Fraction(str(self.max_missing)),
            "tokens": bool(self.tokens)
            and all(token in column for token in self.tokens),
            "outcome": column in self.outcomes,
            "identity": column in self.identity,
        }
        return next((reason for reason, applies in reasons.items() if applies), KEPT)

    def plan(
        self, df: DataFrame, missing_counts: MissingCounts
    ) -> list[PruningDecision]:
        """Return a pruning decision for each column of ``df``, using its precomputed ``missing_counts``."""
        missing_shares = {name: missing_counts.share(name) for name in df.columns}
        return [
            PruningDecision(
                name,
                get_feature_role(df.schema[name].dataType),
                float(share),
                self.decide(name, share),
            )
            for name, share in missing_shares.items()
        ]


def prune_columns(
    df: DataFrame, rules: PruningRules, protected: Iterable[str] = ()
) -> DataFrame:
    """Drop the columns that ``rules`` rejects, except for ``protected`` ones such as keys."""
    candidates_df = drop_columns(df, protected)
    decisions = rules.plan(candidates_df, count_missing(candidates_df))
    return drop_columns(
        df, [entry.column_name for entry in decisions if entry.decision != KEPT]
    )
