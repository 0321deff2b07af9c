"""Mixing sources to target weights by thresholds on a hash, in built-in functions alone.

Each document draws a fixed random number. A source is taken whole as often as that fits its target, and
once more for the documents that drew less than a threshold. The threshold comes from a histogram of sizes
by source and hash bucket, in which only the bucket where the target is reached is refined, so documents
are never sorted or shuffled. Mixes are nested: a larger budget takes all that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.draws import DEFAULT_SEED, draw
from kerbstone.functions.sql import quoted
from kerbstone.llm.words import WORD_PATTERN
from kerbstone.runtime import materialize, materialize_with_count, spread

# The table of sources is ranked in one task and broadcast, so its rows are counted against this bound.
MAX_SOURCES = 1_000_000
BUCKET_BITS = 12
LEVELS = 3


@dataclass(frozen=True)
class MixConfig:
    """What to mix. Sizes are numbers of words.

    ``weights`` maps sources to weights, and gives 0 to the others. A sequence is instead dealt out to
    the sources in code-point order, null last, and repeats. The sources share ``budget`` times the size
    of the corpus by weight. None gives more than ``max_epochs`` times its size; what it cannot give is
    shared by weight among the rest.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = DEFAULT_SEED
    id_column: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a budget of 0 or more, and at least one epoch."
            )


def mix_report(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """A row per document: its id, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    Documents are taken whole, and a source misses its target by at most half of those that share the
    draw at its threshold, as a rule one. Rows with the same id and text share a draw. A null source is a
    source of its own, a null id is an id, and a null text has size 0. A source without words is not
    taken. Other columns are ignored, and no rows give no rows.
    """
    sized = _compute_document_sizes(docs, recipe)
    plan = _compute_sampling_thresholds(sized, recipe)
    copies = _copy_count(F.col("draw"), plan)
    return sized.join(F.broadcast(plan), "key").select(
        F.col("id").alias(recipe.id_column),
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as many times as ``mix_report`` says."""
    plan = _compute_sampling_thresholds(_compute_document_sizes(docs, recipe), recipe)
    rows = docs.select(F.struct("*").alias("row"), _key(recipe), _draw(recipe))
    repeats = F.explode(F.array_repeat(F.lit(True), _copy_count(F.col("draw"), plan)))
    return rows.join(F.broadcast(plan), "key").select("row", repeats).select("row.*")


def _key(recipe: MixConfig) -> Column:
    """The source inside a struct, where null equals null."""
    return F.struct(F.col(quoted(recipe.source)).cast("string").alias("source")).alias(
        "key"
    )


def _draw(recipe: MixConfig) -> Column:
    drawn = draw(recipe.seed, "mix", quoted(recipe.id_column), quoted(recipe.text))
    return F.shiftrightunsigned(drawn, 64 - LEVELS * BUCKET_BITS).alias("draw")


def _copy_count(drawn: Column, plan: DataFrame) -> Column:
    return plan["epochs"] + (drawn < plan["threshold"]).cast("int")


def _compute_document_sizes(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    words = F.regexp_count(F.col(quoted(recipe.text)), F.lit(WORD_PATTERN))
    size = F.coalesce(words, F.lit(0)).cast("long").alias("size")
    identity = F.col(quoted(recipe.id_column)).alias("id")
    return materialize(spread(docs).select(identity, _key(recipe), size, _draw(recipe)))


def _weight(recipe: MixConfig) -> Column:
    source = F.col("key.source")
    if isinstance(recipe.weights, Mapping):
        named = {
            name: float(weight)
            for name, weight in recipe.weights.items()
            if name is not None
        }
        names = F.lit(list(named)).cast("array<string>")
        weights = F.lit(list(named.values())).cast("array<double>")
        listed = F.coalesce(
            F.try_element_at(F.map_from_arrays(names, weights), source), F.lit(0.0)
        )
        return F.when(source.isNull(), float(recipe.weights.get(None, 0))).otherwise(
            listed
        )
    position = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in recipe.weights])[
        position % len(recipe.weights)
    ]


def _targets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Water filling. With the sources in the order in which they run out, each proposes the words per unit of
    weight that hold if all before it have run out, and the highest proposal is the true one.
    """
    sources, count = materialize_with_count(
        sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    )
    if count > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources.")
    weight = F.col("weight")
    most = F.col("source_size") * recipe.max_epochs
    running_out = Window.orderBy(F.try_divide(most, weight).asc_nulls_last(), "key")
    whole = Window.partitionBy()
    given = (
        F.sum(most).over(running_out.rowsBetween(Window.unboundedPreceding, 0)) - most
    )
    weight_before = (
        F.sum(weight).over(running_out.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    budget = F.sum("source_size").over(whole) * float(recipe.budget)
    proposal = F.when(
        weight > 0,
        F.try_divide(budget - given, F.sum(weight).over(whole) - weight_before),
    )
    level = F.coalesce(F.max("proposal").over(whole), F.lit(0.0))
    return (
        sources.withColumn("weight", _weight(recipe))
        .withColumn("proposal", proposal)
        .select(
            "key",
            "source_size",
            F.least(most.cast("double"), weight * level).alias("target"),
        )
    )


def _compute_sampling_thresholds(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source: size, target, whole ``epochs``, and the ``threshold`` below which a draw is taken once more."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    missing = F.greatest(F.col("target") - epochs * F.col("source_size"), F.lit(0.0))
    start = {"epochs": epochs, "missing": missing, "bucket": F.lit(0).cast("long")}
    plan = _targets(sized, recipe).withColumns(start)
    for level in reversed(range(LEVELS)):
        plan = _refine_thresholds(sized, plan, level * BUCKET_BITS)
    boundary = F.col("bucket") + (2 * F.col("missing") > F.col("words")).cast("long")
    # Texts without words lie below the boundary even if no word is missing.
    threshold = F.when(missing > 0, boundary).otherwise(0)
    return materialize(
        plan.select(
            "key", "source_size", "target", "epochs", threshold.alias("threshold")
        )
    )


def _refine_thresholds(sized: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Split each source's boundary bucket, and keep the part in which its missing words run out."""
    carried = ["key", "source_size", "target", "epochs", "missing"]
    histogram = (
        sized.join(F.broadcast(plan), "key")
        .filter(F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket"))
        .groupBy(*carried, F.shiftright("draw", shift).alias("bucket"))
        .agg(F.sum("size").alias("words"))
    )
    before = F.sum("words").over(Window.partitionBy("key").orderBy("bucket")) - F.col(
        "words"
    )
    return (
        histogram.withColumn("before", before)
        .filter("before <= missing")
        .groupBy(*carried)
        .agg(F.max(F.struct("bucket", "words", "before")).alias("last"))
        .withColumn("missing", F.col("missing") - F.col("last.before"))
        .select(*carried, "last.bucket", "last.words")
    )
