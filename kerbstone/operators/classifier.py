"""Scoring and persistence for a neural network bundled with its preprocessor and class names."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions import vectors
from kerbstone.functions.network import BATCH_NORM, DENSE, TENSORS, Layer, Network
from kerbstone.operators.labels import MAX_CLASSES
from kerbstone.operators.preprocessing import Preprocessor, FeatureSlot
from kerbstone.runtime import collect_bounded, run_in_parallel, create_small_dataframe
from kerbstone.sources import files
from kerbstone.sources.tables import read_committed_parquet

# Model definitions are collected to the driver and sent to every task, so their size is capped.
MAX_MODEL_ROWS = 50_000

_TENSOR_COLUMNS = (*TENSORS[DENSE], *TENSORS[BATCH_NORM])
_LAYER_SCHEMA = "layer_no int, layer_kind string, units int, " + ", ".join(
    f"{name} array<double>" for name in _TENSOR_COLUMNS
)


def predict_probabilities(
    network: Network, features: Column | str = "features"
) -> Column:
    """Compute class probabilities in double precision, one Arrow batch at a time and without a shuffle."""
    float64_network = replace(network, weights=network.weights.astype(np.float64))

    @F.arrow_udf("array<double>")
    def forward(batch: pa.Array) -> pa.Array:
        return vectors.from_matrix(float64_network.predict(vectors.to_matrix(batch)))

    # Mark the UDF nondeterministic so a filter on the prediction does not evaluate it a second time.
    return forward.asNondeterministic()(features)


def probability_columns(classes: Sequence[str]) -> list[Column]:
    """Split ``probabilities`` into one column per class, such as ``p_fatal``, or ``p_0`` if names collide."""
    names = ["p_" + re.sub(r"\W+", "_", name.lower()) for name in classes]
    if len(set(names)) < len(names):
        names = [f"p_{index}" for index in range(len(classes))]
    return [
        F.col("probabilities")[index].alias(name) for index, name in enumerate(names)
    ]


@dataclass(frozen=True)
class Classifier:
    preprocessor: Preprocessor
    network: Network
    classes: tuple[str, ...]

    def __post_init__(self):
        num_outputs = [
            layer.units for layer in self.network.layers if layer.kind == DENSE
        ][-1]
        if num_outputs != len(self.classes):
            raise ValueError(
                f"The network has {num_outputs} outputs for {len(self.classes)} classes."
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess raw batch or streaming rows and add ``probabilities`` and the ``predicted`` class."""
        return self.score_features(self.preprocessor.transform(df))

    def score_features(self, df: DataFrame) -> DataFrame:
        """Replace preprocessed ``features`` with ``probabilities`` and ``predicted``. Ties go to the first class."""
        scored = df.withColumn(
            "probabilities", predict_probabilities(self.network)
        ).drop("features")
        return scored.withColumn(
            "predicted",
            vectors.class_name(vectors.argmax("probabilities"), self.classes),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights, class names and preprocessor as Parquet tables in a new directory."""
        classes = create_small_dataframe(
            spark, enumerate(self.classes), "label int, class_name string"
        )
        run_in_parallel(
            spark,
            lambda: self.preprocessor.save(spark, path),
            lambda: _layers_to_dataframe(spark, self.network).write.parquet(
                f"{path}/layers"
            ),
            lambda: classes.write.parquet(f"{path}/classes"),
        )
        files.write_success_marker(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved model from ``path``, raising an error if any part is missing or incomplete."""
        if not files.has_success_marker(spark, path):
            raise FileNotFoundError(f"{path} is missing or incomplete.")
        preprocessor, layers, classes = run_in_parallel(
            spark,
            lambda: Preprocessor.load(spark, path),
            lambda: collect_bounded(
                read_committed_parquet(spark, f"{path}/layers"),
                MAX_MODEL_ROWS,
                "layers",
            ),
            lambda: collect_bounded(
                read_committed_parquet(spark, f"{path}/classes"), MAX_CLASSES, "classes"
            ),
        )
        network = _network_from_rows(len(preprocessor.slots), layers)
        return cls(preprocessor, network, tuple(name for _, name in sorted(classes)))


def classifiers_from_tables(
    inputs: DataFrame, layers: DataFrame, classes: Sequence[str]
) -> dict[str, Classifier]:
    """Build a classifier per ``model_name`` from registry tables with one row per feature slot and per layer."""
    slot_rows, layer_rows = run_in_parallel(
        inputs.sparkSession,
        lambda: collect_bounded(inputs, MAX_MODEL_ROWS, "model inputs"),
        lambda: collect_bounded(layers, MAX_MODEL_ROWS, "model layers"),
    )
    slot_rows.sort(key=lambda row: row.slot)
    models = {}
    for name in sorted({row.model_name for row in layer_rows}):
        slots = tuple(
            FeatureSlot.from_row(row) for row in slot_rows if row.model_name == name
        )
        network = _network_from_rows(
            len(slots), [row for row in layer_rows if row.model_name == name]
        )
        models[name] = Classifier(Preprocessor(slots), network, tuple(classes))
    return models


def score_with_models(
    df: DataFrame, models: Mapping[str, Classifier], keep_columns: Sequence[str]
) -> DataFrame:
    """Score ``df`` with every model in a single scan.

    Returns ``keep_columns``, ``model_name``, ``probabilities`` and ``predicted`` for each row and model.
    """
    result_columns = []
    for index, (name, model) in enumerate(models.items()):
        result_columns.append(f"_result_{index}")
        result = F.struct(F.lit(name).alias("model_name"), "probabilities", "predicted")
        df = model.score(df).withColumn(result_columns[-1], result)
    return df.select(*keep_columns, F.inline(F.array(*result_columns)))


def _layers_to_dataframe(spark: SparkSession, network: Network) -> DataFrame:
    rows, units = [], network.inputs
    for layer_no, (layer, tensors) in enumerate(
        zip(network.layers, network.tensors(), strict=True)
    ):
        units = layer.units or units
        arrays = [
            tensors[name].ravel().tolist() if name in tensors else []
            for name in _TENSOR_COLUMNS
        ]
        rows.append((layer_no, layer.kind, units, *arrays))
    return create_small_dataframe(spark, rows, _LAYER_SCHEMA)


def _network_from_rows(num_inputs: int, rows: Sequence[Row]) -> Network:
    sorted_rows = sorted(rows, key=lambda row: row.layer_no)
    weights = [
        value
        for row in sorted_rows
        for name in TENSORS[row.layer_kind]
        for value in row[name]
    ]
    return Network(
        num_inputs,
        tuple(Layer(row.layer_kind, row.units) for row in sorted_rows),
        np.array(weights),
    )
