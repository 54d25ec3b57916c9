"""Data skew tests: a hot key with a third of all rows is split across tasks."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from kerbflow.operators import ordering
from kerbflow.operators.frames import local_table
from kerbflow.plans.roads.mapping import route_trips
from kerbflow.plans.roads.network import RoadNetwork
from kerbflow.plans.trips.curation import located_trips
from kerbflow.plans.trips.scoring import compute_submission_scores
from kerbflow.session import setting
from kerbflow.sources.catalog import SCHEMAS, load
from kerbflow.workspace import checkpoint
from tests import made_up
from tests.comparing import collect_tuples


@pytest.fixture
def small_joins_count_as_large(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with ExitStack() as stack:
        for key, value in conf_overrides.items():
            stack.enter_context(setting(spark, key, value))
        yield


def has_skew_join(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("ranges", [1, 5, 100])
def test_range_buckets_are_ordered_and_balanced(spark, ranges):
    numbers_df = spark.range(-2000, 3000).selectExpr("id * id * id AS n")
    bucketed_df = numbers_df.selectExpr(
        "n", f"{ordering.range_bucket_expr(numbers_df, 'n', ranges)} AS block"
    )
    buckets = [bucket for _, bucket in collect_tuples(bucketed_df)]
    assert buckets == sorted(buckets)
    sizes = list(map(buckets.count, range(ranges)))
    assert sizes == pytest.approx([5000 / ranges] * ranges, rel=0.2)


def test_scoring_uses_skew_join_for_hot_trip_id(spark, small_joins_count_as_large):
    rows = [made_up.make_trip(str(i), [[1, 1]] * 3) for i in range(3000)]
    trips_df = located_trips(local_table(spark, rows, SCHEMAS["taxi_trips"]))
    estimates_df = spark.range(30_000, numPartitions=6).selectExpr(
        "string(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2999 END) AS trip_id",
        "'team' AS submission",
        "33D AS travel_sec",
        "id / 1000 AS dest_lon",
        "1D AS dest_lat",
    )
    scores_df = compute_submission_scores(estimates_df, trips_df)
    assert has_skew_join(scores_df)
    assert collect_tuples(scores_df, "estimates", "unknown_trips", "rmse_sec") == [
        (30_000, 10_000, 3.0)
    ]


def test_routing_uses_skew_join_for_hot_route(
    spark, town_dir, small_joins_count_as_large
):
    network = RoadNetwork(
        load(spark, town_dir, "road_nodes"), load(spark, town_dir, "road_edges")
    )
    trips_df = spark.range(9000, numPartitions=6).selectExpr(
        "md5(string(id)) AS trip_id",
        "IF(id % 3 = 0, 130, 120 + id % 29) AS origin_node",
        "IF(id % 3 = 0, 170, 150 + id % 7) AS dest_node",
        "string(NULL) AS skip_reason",
        "timestamp_seconds(0) AS event_time",
    )
    assert has_skew_join(route_trips(checkpoint(trips_df), network, drawn=True))
