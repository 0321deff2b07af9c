"""Classification pipeline for any labelled table: clean, split, preprocess, rebalance, train, evaluate, save.

This module is independent of the crash schema. A ``Task`` defines the column roles and the method.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import sql, vectors
from kerbstone.functions.draws import DEFAULT_SEED
from kerbstone.operators import balancing, metrics, splitting, training
from kerbstone.operators.classifier import Classifier, probability_columns
from kerbstone.operators.labels import MAX_CLASSES, LabelRule, class_sizes
from kerbstone.operators.missing import count_missing
from kerbstone.operators.preprocessing import Preprocessor
from kerbstone.operators.pruning import DECISION_SCHEMA, KEPT, PruningRules
from kerbstone.operators.schema import NO_ROLE, drop_columns, require_columns
from kerbstone.operators.splitting import TEST, TRAIN, VALIDATION, StratifiedSplit
from kerbstone.runtime import (
    collect_bounded,
    run_in_parallel,
    materialize,
    create_small_dataframe,
    spread,
    union_all,
)
from kerbstone.sources.tables import Outputs

# Class rebalancing strategies for the training set.
PLAIN = "plain"
WEIGHTED = "weighted"
SMOTE = "smote"

_PREPARED_OUTPUT_NAMES = ("features", "preprocessing", "column_decisions", "unlabelled")


@dataclass(frozen=True)
class ClassificationMethod:
    """Classifier settings. Scaling is fitted on training rows for one-hot features and on all rows for ordinal ones."""

    one_hot: bool
    cuts: splitting.SplitFractions
    rebalancing: str
    plan: training.TrainingConfig
    max_missing: float
    may_use_outcomes: bool = False


METHODS = {
    "weighted": ClassificationMethod(
        False,
        splitting.TWO_WAY_WITH_VALIDATION,
        WEIGHTED,
        training.DEEP_CONFIG,
        0.7,
        may_use_outcomes=True,
    ),
    "pre_outcome": ClassificationMethod(
        False, splitting.TWO_WAY_WITH_VALIDATION, SMOTE, training.DEEP_CONFIG, 0.7
    ),
    "one_hot": ClassificationMethod(
        True, splitting.THREE_WAY, SMOTE, training.COMPACT_CONFIG, 0.6
    ),
}


@dataclass(frozen=True)
class Task:
    """Configuration for training a classifier on a table.

    ``keys`` uniquely identify a row and are never features. ``columns`` specifies other columns to exclude; the
    method sets the missing-value threshold and whether outcome columns are allowed. With ``fit_on_train``,
    imputation, encoding and scaling are fitted on the training rows rather than on all labelled rows.
    With ``exact_neighbors``, SMOTE compares all rows of a class instead of a bounded number per row.
    """

    method: ClassificationMethod
    keys: tuple[str, ...]
    label: LabelRule
    columns: PruningRules = PruningRules()
    seed: int = DEFAULT_SEED
    fit_on_train: bool = False
    exact_neighbors: bool = False

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Task:
        """Build a task from a mapping such as parsed JSON. The ``training`` key overrides ``TrainingConfig`` fields."""
        settings = _lists_to_tuples(config)
        method_name = settings.pop("method")
        if method_name not in METHODS:
            raise ValueError(
                f"Unknown method {method_name!r}; choose from {', '.join(METHODS)}."
            )
        method = replace(
            METHODS[method_name],
            plan=replace(METHODS[method_name].plan, **settings.pop("training", {})),
        )
        method = replace(
            method, max_missing=settings.pop("max_missing", method.max_missing)
        )
        label_rule = LabelRule(**_lists_to_tuples(settings.pop("label")))
        return cls(
            method,
            label=label_rule,
            columns=PruningRules(**_lists_to_tuples(settings.pop("columns", {}))),
            **settings,
        )

    @property
    def pruning(self) -> PruningRules:
        outcome_cols = () if self.method.may_use_outcomes else self.columns.outcomes
        return replace(
            self.columns, max_missing=self.method.max_missing, outcomes=outcome_cols
        )

    @property
    def quoted_keys(self) -> list[str]:
        return [sql.quoted(key) for key in self.keys]

    def candidates(self, df: DataFrame) -> DataFrame:
        """Drop the key and label columns, leaving the candidate feature columns."""
        return drop_columns(df, [*self.keys, self.label.source, self.label.name])


def _lists_to_tuples(settings: Mapping[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in settings.items()
    }


@dataclass(frozen=True)
class PreparedDataset:
    """A stored feature table (keys, class, ``label``, ``features``, ``split_name``) with its task and preprocessor."""

    task: Task
    features: DataFrame
    preprocessor: Preprocessor

    @cached_property
    def _counts(self) -> list[tuple[str, int]]:
        counts_df = self.features.groupBy(self.task.label.name).agg(
            F.count_if(F.col("split_name") != TEST)
        )
        return sorted(collect_bounded(counts_df, MAX_CLASSES, "classes"))

    @property
    def classes(self) -> tuple[str, ...]:
        return self.task.label.classes or tuple(name for name, _ in self._counts)

    @property
    def sizes_outside_test(self) -> dict[str, int]:
        return {name: row_count for name, row_count in self._counts if row_count}


def select_feature_columns(
    labelled_df: DataFrame, task: Task
) -> tuple[list[str], DataFrame]:
    """Return the feature columns in schema order and a DataFrame of per-column pruning decisions."""
    candidates_df = task.candidates(labelled_df)
    decisions = task.pruning.plan(candidates_df, count_missing(candidates_df))
    feature_cols = [
        entry.column_name
        for entry in decisions
        if entry.decision == KEPT and entry.column_role != NO_ROLE
    ]
    return feature_cols, create_small_dataframe(
        labelled_df.sparkSession, decisions, DECISION_SCHEMA
    )


def build_feature_table(df: DataFrame, task: Task, outputs: Outputs) -> DataFrame:
    """Write and return the features of all labelled rows, without splitting them."""
    labelled_df = _get_labelled_rows(df, task)
    feature_cols, decisions_df = select_feature_columns(labelled_df, task)
    preprocessor = _fit_preprocessor(labelled_df, feature_cols, task)
    classes = task.label.classes or tuple(class_sizes(labelled_df, task.label.name))
    features_df = _features(labelled_df, task, preprocessor, classes)
    return _write_features(
        features_df, preprocessor, outputs, column_decisions=decisions_df
    )


def prepare_dataset(
    df: DataFrame, task: Task, outputs: Outputs, split: StratifiedSplit | None = None
) -> PreparedDataset:
    """Split the labelled rows and write their features. Rows without a valid label are written to ``unlabelled``."""
    labelled_df = _get_labelled_rows(df, task)
    if outputs.is_resumable and all(map(outputs.published, _PREPARED_OUTPUT_NAMES)):
        preprocessor = Preprocessor.load(
            outputs.spark, outputs.published("preprocessing")
        )
        return PreparedDataset(task, outputs.read("features"), preprocessor)

    fitted_split, (feature_cols, decisions_df) = run_in_parallel(
        outputs.spark,
        lambda: split or fit_split(df, task),
        lambda: select_feature_columns(labelled_df, task),
    )
    train_df = _get_training_rows(labelled_df, fitted_split)
    preprocessor = _fit_preprocessor(
        train_df if task.fit_on_train else labelled_df, feature_cols, task
    )
    if task.method.one_hot:
        preprocessor = preprocessor.scaled_on(train_df)
    features_df = fitted_split.assign(
        _features(
            labelled_df, task, preprocessor, task.label.classes or fitted_split.classes
        )
    )
    unlabelled_df = task.label.rejected(df).select(
        *task.quoted_keys, sql.quoted(task.label.source), "reason"
    )
    stored_df = _write_features(
        features_df,
        preprocessor,
        outputs,
        column_decisions=decisions_df,
        unlabelled=unlabelled_df,
    )
    return PreparedDataset(task, stored_df, preprocessor)


def fit_split(df: DataFrame, task: Task) -> StratifiedSplit:
    return StratifiedSplit.fit(
        _get_labelled_rows(df, task),
        task.label.name,
        task.keys,
        task.method.cuts,
        task.seed,
    )


def fit(
    dataset: PreparedDataset,
    outputs: Outputs,
    rebalancing: str | None = None,
    stop_after: int | None = None,
) -> training.TrainingState:
    """Train on the rebalanced training set, validating on non-synthetic rows only.

    A resumable run writes a checkpoint after every epoch. ``rebalancing`` overrides the method's strategy.
    """
    task = dataset.task
    rebalanced_df = _rebalance_classes(
        dataset, rebalancing or task.method.rebalancing, outputs
    )
    state_dir = (
        f"{outputs.folder}/training_state/{outputs.run_id}"
        if outputs.is_resumable
        else None
    )
    num_classes = len(dataset.classes)
    num_features = len(dataset.preprocessor.slots)
    return training.train(
        rebalanced_df,
        num_classes,
        task.method.plan,
        task.seed,
        state_dir,
        stop_after,
        num_features,
    )


def fit_and_save(
    dataset: PreparedDataset, outputs: Outputs, rebalancing: str | None = None
) -> Classifier:
    """Run ``fit``, write the training ``history``, and save the best network and its preprocessor as ``model``."""
    spark = outputs.spark
    if (
        outputs.is_resumable
        and outputs.published("history")
        and (model_dir := outputs.published("model"))
    ):
        return Classifier.load(spark, model_dir)
    state = fit(dataset, outputs, rebalancing)
    model = Classifier(dataset.preprocessor, state.best, dataset.classes)
    run_in_parallel(
        spark,
        lambda: outputs.write("history", state.history_frame(spark)),
        lambda: outputs.publish("model", lambda path: model.save(spark, path)),
    )
    return model


def predict(dataset: PreparedDataset, model: Classifier, outputs: Outputs) -> DataFrame:
    """Write and return ``probabilities`` and the ``predicted`` class for the non-synthetic rows of all splits."""
    return outputs.write(
        "predictions", model.score_features(dataset.features).drop("label")
    )


def evaluate_predictions(
    predictions: Mapping[str, DataFrame], dataset: PreparedDataset, outputs: Outputs
) -> None:
    """Write test set metrics for one or more sets of predictions, keyed by model name."""
    combined_df = union_all(
        df.withColumn("model_name", F.lit(name)) for name, df in predictions.items()
    )
    test_df = combined_df.filter(F.col("split_name") == TEST)
    group_cols = ["model_name"]
    counts_df = materialize(
        metrics.aggregate_predictions(
            test_df, dataset.task.label.name, dataset.classes, group_cols
        )
    )
    outputs.write_all(
        test_scores=metrics.overall_scores(counts_df, group_cols),
        test_class_scores=metrics.classification_report(counts_df, group_cols),
        test_average_scores=metrics.average_scores(counts_df, group_cols),
        test_confusion_matrix=metrics.confusion_matrix(
            counts_df, dataset.classes, group_cols
        ),
    )


def classify(df: DataFrame, task: Task, outputs: Outputs) -> DataFrame:
    """Run the full pipeline and return each labelled row's keys, class, split, probabilities and prediction."""
    dataset = prepare_dataset(df, task, outputs)
    predictions_df = predict(dataset, fit_and_save(dataset, outputs), outputs)
    evaluate_predictions({task.method.rebalancing: predictions_df}, dataset, outputs)
    return predictions_df.select(
        *task.quoted_keys,
        task.label.name,
        "split_name",
        *probability_columns(dataset.classes),
        "predicted",
    )


def _get_labelled_rows(df: DataFrame, task: Task) -> DataFrame:
    labelled_df = task.label.labelled(df)
    require_columns(df, task.keys, "row keys")
    return labelled_df


def _get_training_rows(labelled_df: DataFrame, split: StratifiedSplit) -> DataFrame:
    # The explode blocks predicate pushdown, which would re-evaluate the label cleaning for every cut point.
    assigned_df = split.assign(labelled_df, "_split").withColumn(
        "_split", F.explode_outer(F.array("_split"))
    )
    return assigned_df.filter(F.col("_split") == TRAIN)


def _fit_preprocessor(
    df: DataFrame, feature_cols: list[str], task: Task
) -> Preprocessor:
    return (
        Preprocessor.fit_one_hot if task.method.one_hot else Preprocessor.fit_ordinal
    )(df, feature_cols)


def _features(
    labelled_df: DataFrame,
    task: Task,
    preprocessor: Preprocessor,
    classes: tuple[str, ...],
) -> DataFrame:
    label_index = vectors.class_index(F.col(task.label.name), classes).alias("label")
    transformed_df = preprocessor.transform(spread(labelled_df, *task.quoted_keys))
    return transformed_df.select(
        *task.quoted_keys, task.label.name, label_index, "features"
    )


def _write_features(
    features_df: DataFrame,
    preprocessor: Preprocessor,
    outputs: Outputs,
    **reports: DataFrame,
) -> DataFrame:
    spark = outputs.spark
    stored_tables, _ = run_in_parallel(
        spark,
        lambda: outputs.write_all(features=features_df, **reports),
        lambda: outputs.publish(
            "preprocessing", lambda path: preprocessor.save(spark, path)
        ),
    )
    return stored_tables["features"]


def _rebalance_classes(
    dataset: PreparedDataset, rebalancing: str, outputs: Outputs
) -> DataFrame:
    task = dataset.task
    class_col = dataset.task.label.name
    keys = task.quoted_keys
    row_key = F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys))
    train_val_df = dataset.features.filter(F.col("split_name") != TEST).select(
        row_key.alias("identity"),
        class_col,
        "label",
        "features",
        (F.col("split_name") == VALIDATION).alias("is_validation"),
        F.lit(1.0).alias("weight"),
    )
    if rebalancing == PLAIN:
        return train_val_df
    if rebalancing == WEIGHTED:
        return train_val_df.withColumn(
            "weight",
            balancing.class_weight_column(class_col, dataset.sizes_outside_test),
        )
    if rebalancing != SMOTE:
        raise ValueError(f"Unknown rebalancing {rebalancing!r}.")

    train_df = train_val_df.filter("NOT is_validation")
    oversampled_df = outputs.stage(
        "oversampled",
        lambda: balancing.smote(
            train_df,
            "identity",
            class_col,
            seed=task.seed,
            exact_neighbors=task.exact_neighbors,
        ),
    )
    counts_df = oversampled_df.groupBy(class_col).agg(
        F.expr("count_if(NOT is_synthetic) AS n_before"), F.expr("count(*) AS n_after")
    )
    outputs.write("class_counts", counts_df)
    balanced_train_df = oversampled_df.select(
        F.xxhash64("base_id", "sample_id").alias("identity"),
        class_col,
        vectors.class_index(F.col(class_col), dataset.classes).alias("label"),
        "features",
        F.lit(False).alias("is_validation"),
        F.lit(1.0).alias("weight"),
    )
    return balanced_train_df.unionByName(
        train_val_df.filter("is_validation").withColumn(
            "identity", F.xxhash64("identity")
        )
    )
