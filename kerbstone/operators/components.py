"""Distributed connected components using partition-local merging and iterative graph contraction.

In each iteration, every task finds the components of its own edges and labels each with the node that has
the lowest hash. Each node takes its lowest-hash candidate label, and the next iteration's edges connect its
other candidates to that one. Only labels carry over, so the graph shrinks geometrically regardless of its
diameter, and a high-degree node is emitted once per task rather than once per edge.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.joins import salted_lookup
from kerbstone.runtime import (
    materialize,
    materialize_with_count,
    release,
    get_parallelism,
)

BATCHES_PER_MERGE = 64


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each node (``member``) of the undirected ``(src, dst)`` edges with its component ``label``.

    The label is one of the component's nodes. ``edges`` is scanned twice and must not contain nulls.
    """
    schema = edges.selectExpr("src AS member", "src AS proposed").schema
    window = Window.partitionBy("member").orderBy(F.xxhash64("proposed"), "proposed")
    label_columns = {
        "label": F.first("proposed").over(window),
        "is_choice": F.row_number().over(window) == 1,
    }
    # Range-partition because connected IDs tend to sort together. Later iterations are small, so Spark sizes them.
    edges = edges.repartitionByRange(get_parallelism(edges.sparkSession), "src", "dst")
    iterations, conflicts = [], True
    while conflicts:
        ranked = edges.select(
            "src",
            "dst",
            F.xxhash64("src").alias("src_rank"),
            F.xxhash64("dst").alias("dst_rank"),
        )
        candidates = ranked.mapInArrow(_propose_labels, schema).withColumns(
            label_columns
        )
        candidates, conflicts = materialize_with_count(candidates, "proposed != label")
        iterations.append(candidates)
        edges = (
            candidates.filter("proposed != label")
            .selectExpr("proposed AS src", "label AS dst")
            .distinct()
        )

    mappings = [
        candidates.filter("is_choice").select("member", "label")
        for candidates in iterations
    ]
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = salted_lookup(
            mapping, labels.toDF("label", "final"), ["label"], ["member"]
        )
        prev_labels = labels
        labels = materialize(
            joined.select("member", F.coalesce("final", "label").alias("label"))
        )
        release(prev_labels)
    if mappings:
        release(*iterations)
    return labels


def local_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, computed in memory within a task."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(batches, BATCHES_PER_MERGE):
        edges = pa.concat_batches(chunk)
        endpoints = pa.concat_arrays([edges["src"], edges["dst"]])
        order = np.argsort(
            np.concatenate([edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()])
        )
        nodes = endpoints.take(order).dictionary_encode()
        node_indices = np.empty(len(endpoints), np.int64)
        node_indices[order] = nodes.indices.to_numpy()
        roots = local_component_labels(
            len(nodes.dictionary), *np.split(node_indices, 2)
        )
        yield pa.record_batch(
            {"member": nodes.dictionary, "proposed": nodes.dictionary.take(roots)}
        )
