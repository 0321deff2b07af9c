"""Tests that hot keys are spread across partitions, with auto-broadcast joins and adaptive query execution disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from kerbstone.operators.arcs import flag_known_places, enumerate_routes
from kerbstone.operators.balancing import smote
from kerbstone.operators.estimates import check_consistency
from kerbstone.operators.joins import salted_lookup
from kerbstone.operators.lanes import SaltBuckets
from kerbstone.operators.regions import RegionalNetwork
from kerbstone.operators.requests import find_least_cost_routes
from kerbstone.runtime import materialize
from tests.comparing import assert_rows_equal, to_tuples


@pytest.fixture(autouse=True)
def plain_shuffles(settings_of):
    settings_of(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


def max_partition_fraction(df: DataFrame, condition: str) -> float:
    """Return the largest fraction of rows matching ``condition`` held by a single partition."""
    matching_df = df.withColumn("task", F.spark_partition_id()).filter(condition)
    counts = [count for _, count in matching_df.groupBy("task").count().collect()]
    return max(counts) / sum(counts)


@pytest.fixture
def visits(spark) -> DataFrame:
    return spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 'hub', nullif(string(id % 50), '1')) AS place"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join(spark, visits, how):
    lookup_df = spark.createDataFrame(
        [("hub", 1), ("3", 2), ("3", 3), ("unused", 4), (None, 5)],
        "place string, value int",
    )
    assert_rows_equal(
        salted_lookup(visits, lookup_df, ["place"], ["id"], how),
        to_tuples(visits.join(lookup_df, "place", how)),
    )


def test_place_lookups_avoid_skew_on_hot_key(spark, visits):
    arcs_df = spark.createDataFrame(
        [("3", "hub", 1.0)], "src string, dst string, weight double"
    )
    assert (
        max_partition_fraction(
            flag_known_places(
                visits, "place", arcs_df.selectExpr("dst AS place"), "is_known"
            ),
            "is_known",
        )
        < 0.4
    )
    assert (
        max_partition_fraction(
            RegionalNetwork.build(arcs_df).locate(visits),
            "place = 'hub' AND region != ''",
        )
        < 0.4
    )


def test_smote_avoids_skew_on_singleton_class(spark):
    points_df = spark.range(4001).selectExpr(
        "id", "if(id = 0, 'lone', 'big') AS kind", "array(double(id)) AS features"
    )
    assert max_partition_fraction(smote(points_df, "id", "kind"), "is_synthetic") < 0.4


def test_route_requests_avoid_skew_on_hot_origin_destination_pair(spark, visits):
    network = RegionalNetwork.build(
        spark.range(1).selectExpr("'3' AS src", "'hub' AS dst", "1D AS weight")
    )
    requests_df = visits.selectExpr(
        "id AS request_id",
        "'3' AS start_place",
        "'hub' AS goal_place",
        "'valid' AS status",
    )
    assert (
        max_partition_fraction(
            find_least_cost_routes(materialize(requests_df), network), "total_cost = 1"
        )
        < 0.4
    )


def test_route_enumeration_avoids_skew_on_hub(spark):
    inbound_df = spark.range(2000).selectExpr(
        "string(id) AS src", "'hub' AS dst", "1D AS weight"
    )
    arcs_df = inbound_df.union(spark.range(1).selectExpr("'hub'", "'beyond'", "2D"))
    routes_df = enumerate_routes(
        inbound_df.selectExpr("src AS start_place"), arcs_df, max_hops=2
    )
    assert (
        max_partition_fraction(routes_df, "end_place = 'beyond' AND total_cost = 3")
        < 0.4
    )


def test_salted_lookup_salts_only_hot_keys(spark):
    skewed_df = spark.range(4000).selectExpr(
        "id", "int(if(id % 2 = 0, 0, id % 200)) AS key"
    )
    joined_df = salted_lookup(
        skewed_df,
        spark.range(200).selectExpr("id AS key", "-id AS value"),
        ["key"],
        ["id"],
        "inner",
    )
    key_partitions = to_tuples(joined_df.select("key", F.spark_partition_id()))
    assert len(key_partitions) == 4000
    assert (
        len({(key, partition_id) for key, partition_id in key_partitions if key}) == 100
    )
    assert max_partition_fraction(joined_df, "key = 0") < 0.4


def test_check_consistency_scans_arcs_once(spark):
    arcs_df = spark.range(50).selectExpr(
        "string(id + 1) AS src", "string(id) AS dst", "1D AS weight"
    )
    estimates_df = spark.range(51).selectExpr(
        "'0' AS goal", "string(id) AS place", "double(id) AS estimate"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    checked_rows = check_consistency(
        estimates_df, arcs_df.mapInArrow(count_rows, arcs_df.schema)
    ).collect()
    assert [row.is_consistent for row in checked_rows] == [True] * 51
    assert rows_read.value == 50


def test_unsplittable_key_is_not_replicated(spark):
    workload_df = spark.range(2000).selectExpr(
        "if(id < 1000, 'single', 'many') AS region", "greatest(id, 999) AS tree"
    )
    replicated_df = SaltBuckets(workload_df, "region", "tree", 100).copied(
        workload_df.select("region").distinct()
    )
    assert_rows_equal(
        replicated_df.groupBy("region").count(), [("single", 1), ("many", 10)]
    )


def test_salt_bucket_count_is_capped_at_partition_count_until_buckets_are_full(spark):
    workload_df = spark.range(5050).selectExpr(
        "if(id < 50, 'calm', if(id < 1050, 'busy', 'packed')) AS region", "id AS trip"
    )
    replicated_df = SaltBuckets(
        workload_df, "region", "trip", 10, max_rows_per_lane=100
    ).copied(workload_df.select("region").distinct())
    assert_rows_equal(
        replicated_df.groupBy("region").count(),
        [("calm", 5), ("busy", 16), ("packed", 40)],
    )
