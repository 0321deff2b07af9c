"""Streaming jobs for route requests and road network updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.arcs import arcs_from_adjacency, arcs_from_lines
from kerbstone.operators.regions import RegionalNetwork
from kerbstone.operators.requests import (
    ENDPOINT_COLUMNS,
    NO_ROUTE_MESSAGE,
    find_least_cost_routes,
    format_route,
    validate_requests,
)
from kerbstone.plans.inputs import LINE_SCHEMA, read_road_map
from kerbstone.plans.roads import ARC_KEY
from kerbstone.runtime import run_in_parallel, materialize
from kerbstone.sources.tables import Outputs
from kerbstone.streaming.feeds import Feed, static_side, store_batch

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz, start_place string, goal_place string"
ANSWER_SCHEMA = "request_id bigint, status string, route string, total_cost double"


def stream_route_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Deduplicate incoming requests and find the least-cost route for each. The network is built once, at startup."""
    outputs = Outputs(spark, output_dir)
    road_map = read_road_map(spark, data_dir)
    feed = feed or Feed.replay(data_dir, "route_requests", outputs)
    network = RegionalNetwork.build(arcs_from_adjacency(road_map).arcs)
    table = outputs.table("answers")

    def process_batch(places: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        routes = find_least_cost_routes(
            materialize(validate_requests(batch_df, places)), network
        ).drop(*ENDPOINT_COLUMNS)
        formatted_route = F.when(
            F.col("status") != "invalid", format_route("route", NO_ROUTE_MESSAGE)
        )
        store_batch(table, routes.withColumn("route", formatted_route), batch_id)

    with static_side(road_map.select("place"), "place") as places:
        feed.run(
            feed.read(spark, REQUEST_SCHEMA).dropDuplicates(["request_id"]),
            outputs,
            partial(process_batch, places),
        )
    return table.read(ANSWER_SCHEMA)


def stream_road_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Upsert incoming road lines into the arcs table, allowing for out-of-order arrival.

    The table keeps the highest ``line_no`` per arc on read, so a batch is upserted without scanning existing rows.
    """
    outputs = Outputs(spark, output_dir)
    road_map = read_road_map(spark, data_dir)
    feed = feed or Feed.replay(data_dir, "road_lines", outputs)
    table = outputs.table("arcs", ARC_KEY, newest="line_no")
    if not table.folders():
        table.replace(
            "map",
            arcs_from_adjacency(road_map).arcs.selectExpr(
                "*", "bigint(NULL) AS line_no"
            ),
        )

    def upsert_batch(places: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        parsed = arcs_from_lines(batch_df, places)
        run_in_parallel(
            spark,
            lambda: store_batch(table, parsed.arcs, batch_id),
            lambda: store_batch(
                outputs.table("invalid_lines"), parsed.rejected, batch_id
            ),
        )

    with static_side(road_map.select("place"), "place") as places:
        feed.run(feed.read(spark, LINE_SCHEMA), outputs, partial(upsert_batch, places))
    return table.read()
