"""Approximate maximum inner product search (MIPS) over partitions learned by a classifier (see ``router``).

Each row is assigned to its most likely partition, and large partitions are split one level further. A query probes
its most likely partitions and ranks their rows by exact inner product. The number of probes needed depends on the
data, so it is calibrated first with a brute-force search on a bounded sample of the queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.draws import DEFAULT_SEED, draw, seeded_uniform
from kerbstone.functions.sql import quoted
from kerbstone.functions.vectors import from_matrix, to_matrix
from kerbstone.llm.arrays import lengths_to_offsets, run_start_mask
from kerbstone.llm.router import Router
from kerbstone.llm.sampling import balanced_sample
from kerbstone.runtime import materialize, release, get_parallelism

# Size limits for a block of rows or queries, in total vector components and in rows.
BLOCK_VALUES = 1 << 20
BLOCK_ROWS = 2048


class Calibration(NamedTuple):
    """The number of partitions to probe per query, and the recall this achieves on the sample."""

    probes: int
    recall: float


def filter_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return the ``id`` and double-precision ``vector`` of each row that is valid for search.

    Drops null ids and vectors that are null, empty, all zero or contain a null or non-finite component.
    Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored.
    """
    typed = rows.select(
        F.col(quoted(id_column)).cast("long").alias("id"),
        F.col(quoted(vector)).cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity, so the comparison is false for NaN too.
    is_valid = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0) AND id IS NOT NULL"
    return typed.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class PartitionIndex:
    """Vector index holding materialised ``rows`` (``id``, ``vector``, ``partition``), a router and partition ``sizes``.

    Rows and queries must come from ``filter_valid_vectors``. The index dimension is the most common vector
    length among the rows (the smallest on a tie). Vectors of any other length are ignored.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        partitions: int = 64,
        sample_size: int = 8192,
        seed: int = DEFAULT_SEED,
        partition_rows: int = 2048,
    ) -> PartitionIndex:
        """Build the index. Each router learns up to ``partitions`` partitions from at most ``sample_size`` vectors.

        A partition with at least twice ``partition_rows`` rows is split by a child router. The partition count
        therefore grows with the table, up to ``partitions`` squared, which bounds the router's size.
        """
        vectors = materialize(vectors)
        length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        dimension = most_common["length"] if most_common else 1
        valid_vectors = vectors.filter(F.size("vector") == dimension).select(
            "vector", F.lit(0).alias("label")
        )
        sample = (
            balanced_sample(valid_vectors, "vector", sample_size, seed)
            .toArrow()
            .sort_by("rank")["vector"]
        )
        router = Router.fit(
            to_matrix(sample) if len(sample) else np.empty((0, dimension)),
            partitions,
            seed,
        )
        rows = materialize(_assign_partitions(vectors, router))
        release(vectors)
        sizes = _partition_sizes(rows, router)
        children = _fit_child_routers(
            rows,
            sizes,
            np.minimum(sizes // partition_rows, partitions),
            sample_size,
            seed,
        )
        if not children:
            return cls(rows, router, sizes)
        router = replace(router, children=children)
        reassigned = materialize(_assign_partitions(rows, router))
        release(rows)
        return cls(reassigned, router, _partition_sizes(reassigned, router))

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_size: int = 256,
        seed: int = DEFAULT_SEED,
    ) -> Calibration:
        """Find the minimum number of probes that reaches the target ``recall`` on up to ``sample_size`` queries."""
        sample = queries.orderBy(draw(seed, "calibration", "id"), "id").limit(
            sample_size
        )
        routed = materialize(
            _route_vectors(sample, self.router, self.router.partitions, self.sizes, k)
        )
        ground_truth = self._nearest(routed, k).join(
            F.broadcast(routed.selectExpr("id AS query_id", "route")), "query_id"
        )
        depth_counts = (
            ground_truth.groupBy(F.expr("array_position(route, partition) AS depth"))
            .count()
            .toArrow()
        )
        release(routed)
        if not len(depth_counts):
            return Calibration(1, 1.0)
        cumulative_hits = np.cumsum(
            np.bincount(
                depth_counts["depth"].to_numpy(), depth_counts["count"].to_numpy()
            )
        )
        probes = max(
            int(np.searchsorted(cumulative_hits, min(recall, 1) * cumulative_hits[-1])),
            1,
        )
        return Calibration(probes, float(cumulative_hits[probes] / cumulative_hits[-1]))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return the top ``k`` rows in each query's partitions as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

        The row with the query's own id is excluded, and ties are broken by ascending id. Extra partitions are
        probed until they cover ``k`` other rows, so fewer results are returned only if the index is too small.
        The result is empty if there are no queries or the index is empty.
        """
        routed = materialize(
            _route_vectors(queries, self.router, probes, self.sizes, k)
        )
        return self._nearest(routed, k).select("query_id", "rank", "id", "score")

    def _nearest(self, routed: DataFrame, k: int) -> DataFrame:
        """Find the top ``k`` rows per query. Each (query block, row block) pair in a partition has its own join key."""
        queries = routed.select("id", "vector", F.explode("route").alias("partition"))
        block_size = max(min(BLOCK_VALUES // len(self.router.weights), BLOCK_ROWS), 1)
        sizes = {"queries": _partition_sizes(queries, self.router), "rows": self.sizes}
        block_counts = {
            side: _lookup_by_partition(-(-counts // block_size))
            for side, counts in sizes.items()
        }

        def build_blocks(members: DataFrame, side: str, other: str) -> DataFrame:
            block_id = (
                F.pmod(F.xxhash64("id"), block_counts[side])
                .cast("int")
                .alias(f"{side}_block")
            )
            grouped = members.filter(block_counts[other] > 0).groupBy(
                "partition", block_id
            )
            blocks = grouped.agg(F.collect_list(F.struct("id", "vector")).alias(side))
            return blocks.withColumn(
                f"{other}_block",
                F.explode(F.sequence(F.lit(0), block_counts[other] - 1)),
            )

        def rank_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for partition, query_block, row_block in zip(
                    batch["partition"], batch["queries"], batch["rows"], strict=True
                ):
                    top_k = _top_k_in_block(query_block.values, row_block.values, k)
                    yield pa.record_batch(
                        {**top_k, "partition": pa.repeat(partition, len(top_k["id"]))}
                    )

        join_keys = ["partition", "queries_block", "rows_block"]
        pairs = build_blocks(queries, "queries", "rows").join(
            build_blocks(self.rows, "rows", "queries").hint("merge"), join_keys
        )
        candidates = pairs.mapInArrow(
            rank_blocks, "query_id long, id long, score double, partition int"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def _assign_partitions(vectors: DataFrame, router: Router) -> DataFrame:
    def assign(column: pa.Array) -> pa.Array:
        return pa.array(router.place(to_matrix(column)))

    valid_vectors = vectors.filter(F.size("vector") == len(router.weights))
    return valid_vectors.select(
        "id",
        "vector",
        F.arrow_udf(assign, "int").asNondeterministic()("vector").alias("partition"),
    )


def _partition_sizes(members: DataFrame, router: Router) -> np.ndarray:
    counts = dict(members.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _lookup_by_partition(numbers: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(map(str, numbers))})[partition]")


def _fit_child_routers(
    rows: DataFrame,
    sizes: np.ndarray,
    child_counts: np.ndarray,
    sample_size: int,
    seed: int,
) -> dict[int, Router]:
    """Fit a router for each partition with a child count above 1, on the executors, using a sample of its rows."""
    if child_counts.max() < 2:
        return {}

    def fit_child(group: pa.Table) -> pa.Table:
        sample = np.unique(
            to_matrix(group.sort_by("draw")["vector"][:sample_size]), axis=0
        )
        child = Router.fit(
            sample, int(child_counts[group["partition"][0].as_py()]), seed
        )
        columns = {
            "weights": from_matrix(child.weights.T),
            "bias": child.biases,
            "part": np.arange(child.partitions),
        }
        return pa.table(
            {"partition": pa.repeat(group["partition"][0], child.partitions), **columns}
        )

    candidates = rows.filter(_lookup_by_partition(child_counts) > 1).withColumn(
        "draw", seeded_uniform(seed, "children", "id")
    )
    samples = candidates.filter(
        F.col("draw") * _lookup_by_partition(sizes) < sample_size
    )
    by_partition = samples.repartitionById(
        min(len(sizes), get_parallelism(rows.sparkSession)), "partition"
    )
    schema = "partition int, weights array<double>, bias double, part long"
    fitted = (
        by_partition.groupBy("partition")
        .applyInArrow(fit_child, schema)
        .toArrow()
        .sort_by("part")
    )
    children = {}
    for partition in fitted["partition"].unique().to_pylist():
        params = fitted.filter(fitted["partition"].to_numpy() == partition)
        children[partition] = Router(
            to_matrix(params["weights"]).T, params["bias"].to_numpy()
        )
    return children


def _route_vectors(
    vectors: DataFrame, router: Router, probes: int, sizes: np.ndarray, k: int
) -> DataFrame:
    """Add ``route``: each vector's ``probes`` most likely partitions, extended until they hold more than ``k`` rows."""
    step = max(BLOCK_VALUES // len(sizes), 1)

    def route_chunk(points: np.ndarray) -> pa.Array:
        order = router.route(points, len(sizes))
        is_probed = (np.arange(len(sizes)) < probes) | (
            np.cumsum(sizes[order], axis=1) - sizes[order] <= k
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_probed.sum(axis=1)), order[is_probed]
        )

    def route(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                route_chunk(to_matrix(column[i : i + step]))
                for i in range(0, len(column), step)
            ]
        )

    valid_vectors = vectors.filter(F.size("vector") == len(router.weights))
    return valid_vectors.withColumn(
        "route", F.arrow_udf(route, "array<int>").asNondeterministic()("vector")
    )


def _top_k_in_block(
    queries: pa.StructArray, rows: pa.StructArray, k: int
) -> dict[str, np.ndarray]:
    """Return the top ``k`` per query: shortlist by matrix product, then rescore in component order so equal vectors tie."""
    query_ids = queries.field("id").to_numpy()
    row_ids = rows.field("id").to_numpy()
    query_matrix = to_matrix(queries.field("vector"))
    row_matrix = to_matrix(rows.field("vector"))
    products = query_matrix @ row_matrix.T
    # Shortlist k + 1 candidates, since the query's own row may be among them.
    kth = max(len(row_ids) - k - 1, 0)
    tolerance = (
        4
        * query_matrix.shape[1]
        * np.finfo(float).eps
        * (np.abs(query_matrix) @ np.abs(row_matrix).max(axis=0))
    )
    query_idx, row_idx = np.nonzero(
        ~(products < (np.partition(products, kth, axis=1)[:, kth] - tolerance)[:, None])
    )
    is_not_self = query_ids[query_idx] != row_ids[row_idx]
    query_idx = query_idx[is_not_self]
    row_idx = row_idx[is_not_self]
    scores = np.zeros(len(query_idx))
    for query_values, row_values in zip(
        np.ascontiguousarray(query_matrix.T),
        np.ascontiguousarray(row_matrix.T),
        strict=True,
    ):
        scores += query_values.take(query_idx) * row_values.take(row_idx)
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    positions = np.arange(len(order))
    top_k = order[
        positions - np.maximum.accumulate(positions * run_start_mask(query_idx[order]))
        < k
    ]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "id": row_ids[row_idx[top_k]],
        "score": scores[top_k],
    }
