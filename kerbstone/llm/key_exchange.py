"""Aggregate counts by 64-bit key and return to each requester the totals for its keys.

Keys are range-partitioned across nodes. A requester (``asker``) sends its compressed keys to the nodes that own
them. Each node sums the counts and responds in request order, so responses do not need to include the keys. Each
key is sent once per requester, regardless of its frequency.

If every requester sent to every node, messages would shrink to single keys as the corpus grows. Fan-out is
therefore capped at ``MAX_FAN_OUT``, using as many stages as needed: a node in an intermediate stage merges a wide
key range for a few requesters, forwards the requests to the next stage, and relays the responses back.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from kerbstone.llm.arrays import compress, decompress, rank_hashes
from kerbstone.runtime import (
    materialize,
    release,
    short_lived_shuffles,
    get_parallelism,
)

NODE_KEYS = 2_000_000
MAX_FAN_OUT = 512

QUESTIONS = "asker long, node int, keys binary, counts binary"
_ANSWERS = "asker long, node int, counts binary, total long, distinct long"


class ExchangeStage(NamedTuple):
    """One stage of the exchange, with a node for each combination of key range and requester group."""

    fan_out: int
    ranges: int
    groups: int

    @classmethod
    def first(cls, keys: int, min_nodes: int) -> ExchangeStage:
        n_nodes = max(math.ceil(keys / NODE_KEYS), min_nodes, 2)
        n_stages = math.ceil(math.log(n_nodes, MAX_FAN_OUT))
        fan_out = math.ceil(n_nodes ** (1 / n_stages))
        return cls(fan_out, fan_out, fan_out ** (n_stages - 1))

    def next(self) -> ExchangeStage:
        return ExchangeStage(
            self.fan_out, self.ranges * self.fan_out, self.groups // self.fan_out
        )

    def questions(
        self, asker: int, group: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build a delta-encoded request for each node that owns any of ``keys``, which must be sorted and distinct."""
        range_ids = ((keys >> 32) * self.ranges >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        return pa.table(
            {
                "asker": np.full(len(starts), asker),
                "node": range_ids[starts] * self.groups + group % self.groups,
                "keys": pa.array(
                    map(_delta_encode, np.split(keys, starts)[1:]), pa.binary()
                ),
                "counts": pa.array(
                    map(compress, np.split(counts, starts)[1:]), pa.binary()
                ),
            }
        )


def resolve_count_requests(questions: DataFrame, stage: ExchangeStage) -> DataFrame:
    """Materialize a response to each request in ``questions``, which are addressed to the nodes of ``stage``.

    The ``total`` column sums to the overall count, and ``distinct`` sums to the number of keys with a positive count.
    """
    with short_lived_shuffles(questions.sparkSession):
        requests_by_node = _group_by_node(questions, "node", stage)
        if stage.groups == 1:
            return materialize(
                requests_by_node.applyInArrow(_answer_requests, _ANSWERS)
            )
        forwarded = materialize(
            requests_by_node.applyInArrow(
                lambda requests: _forward_requests(stage, requests),
                f"{QUESTIONS}, places binary",
            )
        )
        responses = resolve_count_requests(
            forwarded.filter("places IS NULL").drop("places"), stage.next()
        )
        pending = forwarded.filter("places IS NOT NULL").selectExpr(
            "node AS relay", "asker", "node", "places"
        )
        messages = pending.unionByName(
            responses.selectExpr("int(asker) AS relay", "*"), allowMissingColumns=True
        )
        relayed = materialize(
            _group_by_node(messages, "relay", stage).applyInArrow(
                _relay_responses, _ANSWERS
            )
        )
    release(forwarded, responses)
    return relayed


def decode_counts(answers: pa.Table) -> np.ndarray:
    """Decode one requester's responses into an array of counts in key order. Runs inside a task."""
    chunks = (
        decompress(chunk.as_py(), np.int64)
        for chunk in answers.sort_by("node")["counts"]
    )
    return np.concatenate([np.empty(0, np.int64), *chunks])


def _group_by_node(
    messages: DataFrame, node_column: str, stage: ExchangeStage
) -> GroupedData:
    n_partitions = min(
        stage.ranges * stage.groups, 4 * get_parallelism(messages.sparkSession)
    )
    return messages.repartitionById(n_partitions, node_column).groupBy(node_column)


def _delta_encode(ascending: np.ndarray) -> bytes:
    return compress(np.diff(ascending, prepend=ascending.dtype.type(0)))


def _merge_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a node's distinct keys, their total counts, and each request's indices into those keys."""
    request_keys = [
        np.cumsum(decompress(deltas.as_py(), np.uint64)) for deltas in questions["keys"]
    ]
    counts = np.concatenate(
        [decompress(chunk.as_py(), np.int64) for chunk in questions["counts"]]
    )
    keys = np.concatenate(request_keys)
    unique_indices, ranks = rank_hashes(keys)
    key_indices = np.split(
        ranks, np.cumsum([len(chunk) for chunk in request_keys])[:-1]
    )
    return (
        keys.take(unique_indices),
        np.bincount(ranks, counts).astype(np.int64),
        key_indices,
    )


def _build_responses(
    requests: pa.Table, response_counts: list[np.ndarray], total: int, distinct: int
) -> pa.Table:
    is_first = np.arange(len(requests)) == 0
    summary = {"total": is_first * total, "distinct": is_first * distinct}
    return pa.table(
        {
            "asker": requests["asker"],
            "node": requests["node"],
            "counts": map(compress, response_counts),
            **summary,
        }
    )


def _answer_requests(questions: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_requests(questions)
    return _build_responses(
        questions,
        list(map(totals.take, key_indices)),
        totals.sum(),
        np.count_nonzero(totals),
    )


def _forward_requests(stage: ExchangeStage, questions: pa.Table) -> pa.Table:
    """Return merged requests for the next stage, plus each requester's indices (``places``) into the responses."""
    keys, totals, key_indices = _merge_requests(questions)
    node = questions["node"][0].as_py()
    pending = questions.select(["asker", "node"]).append_column(
        "places", pa.array(map(_delta_encode, key_indices))
    )
    return pa.concat_tables(
        [stage.next().questions(node, node, keys, totals), pending],
        promote_options="default",
    )


def _relay_responses(messages: pa.Table) -> pa.Table:
    pending = messages.filter(messages["places"].is_valid())
    responses = messages.filter(messages["places"].is_null())
    totals = decode_counts(responses)
    response_counts = [
        totals.take(np.cumsum(decompress(deltas.as_py(), np.int64)))
        for deltas in pending["places"]
    ]
    return _build_responses(
        pending,
        response_counts,
        responses["total"].to_numpy().sum(),
        responses["distinct"].to_numpy().sum(),
    )
