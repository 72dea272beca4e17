"""Test that skew-aware joins match plain or brute-force joins and distribute hot keys across shards."""

import random
from collections import Counter, defaultdict
from itertools import product
from math import dist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from farelake.operators.asof import asof_join_forward
from farelake.operators.partners import find_matches as partners_of
from farelake.operators.partners import find_partial_matches
from farelake.operators.proximity import ProximityLimits, find_neighbours
from farelake.operators.skew import (
    SHARD_COLUMN,
    Lookup,
    find_heavy_hitters,
    join_by_group,
    salted_join,
    shard_hot_keys,
    repartition_small_scan,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.plans import get_query_plan


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def partners(spark):
    return spark.createDataFrame(
        [(7, "a"), (7, "b"), (11, "c"), (None, "d"), (-1, "e")], "key int, label string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, partners, how):
    assert_same_rows(
        salted_join(skewed, partners, ["key"], how), skewed.join(partners, "key", how)
    )


def test_hot_key_shard_count_is_proportional_to_row_count(skewed, partners):
    sharded_df, replicated_df = shard_hot_keys(skewed, partners, ["key"])
    assert (
        max(Counter(to_sorted_tuples(sharded_df, "key", SHARD_COLUMN)).values()) < 200
    )
    assert Counter(to_sorted_tuples(replicated_df, "label")) == {
        ("a",): 8,
        ("b",): 8,
        ("c",): 1,
        ("d",): 3,
        ("e",): 1,
    }


def test_finds_heavy_hitters_concentrated_in_few_partitions(spark):
    df = spark.range(200_000, numPartitions=100)
    total, counts = find_heavy_hitters(
        df, "CASE WHEN id < 2000 THEN -1 WHEN id % 50 = 0 THEN -2 ELSE id END", 0.01
    )
    assert total == 200_000
    assert counts == pytest.approx({-1: 2000, -2: 3960}, abs=200)


def test_lookup_is_broadcast_only_within_row_limit(skewed, partners, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    broadcast_join_df, shuffle_join_df = (
        Lookup(partners, ["key"], limit).join_to(skewed) for limit in (5, 4)
    )
    assert "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
    assert "Broadcast" not in get_query_plan(shuffle_join_df)
    assert_same_rows(broadcast_join_df, shuffle_join_df)


def test_repartitions_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_query_plan(
        repartition_small_scan(spark.range(100, numPartitions=2 * parallelism))
    )


@pytest.mark.parametrize("slot", [1, 25, 10_000])
def test_asof_join_finds_earliest_match_across_time_buckets(spark, slot):
    rng = random.Random(3)

    def sample_key_and_time():
        return rng.choice(["a", "a", "b", "c", None]), rng.choice(
            [40, None, *rng.sample(range(-99, 300), 3)]
        )

    rows = [(n, *sample_key_and_time()) for n in range(600)] + [(600, "lonely", 1)]
    candidates = [(*sample_key_and_time(), rng.choice("wxyz")) for _ in range(60)]
    joined_df = asof_join_forward(
        spark.createDataFrame(rows, "n int, key string, time long"),
        spark.createDataFrame(candidates, "key string, time long, label string"),
        ["key"],
        "time",
        "label",
        slot,
    )

    def find_earliest_match(key, time):
        matches = [
            (t, label)
            for k, t, label in candidates
            if None not in (key, time, t) and k == key and t >= time
        ]
        return min(matches, default=(None, None))

    assert to_sorted_tuples(joined_df) == [
        (*row, *find_earliest_match(*row[1:])) for row in rows
    ]


@pytest.mark.parametrize(
    ("block_cells", "crowd_size", "shard_rows"),
    [(2, 1000, 1000), (2, 8, 1000), (6, 3, 40)],
)
def test_neighbour_counts_are_exact_in_dense_clusters(
    spark, block_cells, crowd_size, shard_rows
):
    rng = random.Random(4)

    def sample_coord():
        return rng.choice(
            [0.0, 0.0, 1.0, -2.0, rng.uniform(-0.1, 0.1), rng.uniform(-3, 3)]
        )

    rides = [
        (
            n,
            rng.choice([0, 0, 3, -4, 9]),
            sample_coord(),
            sample_coord(),
            sample_coord(),
            sample_coord(),
            n % 2,
        )
        for n in range(900)
    ]
    rides += [
        (n, 0, *(rng.uniform(0, 0.69) for _ in range(4)), 0) for n in range(900, 1200)
    ]
    columns = ["id", "second", "start_x", "start_y", "end_x", "end_y", "kind"]
    limits = ProximityLimits(3, 1.0, 2.0, block_cells)
    neighbours_df = find_neighbours(
        spark.createDataFrame(rides, columns), limits, ["kind"], crowd_size, shard_rows
    )

    expected_neighbours = defaultdict(list)
    for a, b in product(rides, rides):
        if (
            a[6] == b[6]
            and abs(a[1] - b[1]) <= 3
            and dist(a[2:4], b[2:4]) <= 1
            and dist(a[4:6], b[4:6]) <= 2
        ):
            expected_neighbours[a[0], abs(a[1] - b[1])].append(b[0])
    actual = to_sorted_tuples(
        neighbours_df.groupBy("id", "gap").agg(F.sum("members"), F.min("first"))
    )
    assert actual == sorted(
        (*key, len(ids), min(ids)) for key, ids in expected_neighbours.items()
    )


def test_single_dense_cluster_yields_one_row_per_member(spark):
    coord_exprs = (
        f"0.3D + id / 1e7 AS {axis}"
        for axis in ("start_x", "start_y", "end_x", "end_y")
    )
    neighbours_df = find_neighbours(
        spark.range(50_000).selectExpr("id", "0L AS second", *coord_exprs),
        ProximityLimits(3, 1.0, 1.0),
    )
    assert to_sorted_tuples(neighbours_df.groupBy("members", "first").count()) == [
        (50_000, 0, 50_000)
    ]


def make_hotspot_rides(spark, num_rides: int):
    """Generate rides from two pickup points over 15 minutes, as a list of tuples and a DataFrame.

    Many dropoffs are identical or exactly one match radius apart.
    """
    rng = random.Random(5)

    def sample_coord():
        return rng.choice([0.0, 0.0, 0.5, rng.uniform(-1, 1)])

    rides = [
        (
            n,
            rng.randrange(900),
            rng.choice([0.0, 0.2]),
            0.0,
            sample_coord(),
            sample_coord(),
        )
        for n in range(num_rides)
    ]
    return rides, spark.createDataFrame(
        rides, ["id", "second", "start_x", "start_y", "end_x", "end_y"]
    )


@pytest.mark.parametrize(("busy_block", "shard_rows"), [(64, 20_000), (2, 300)])
def test_hotspot_matches_equal_brute_force(spark, busy_block, shard_rows):
    rides, rides_df = make_hotspot_rides(spark, 1500)
    matches_by_id = defaultdict(list)
    for a, b in product(rides, rides):
        if (
            a is not b
            and abs(a[1] - b[1]) <= 180
            and dist(a[2:4], b[2:4]) <= 0.2
            and dist(a[4:], b[4:]) <= 0.5
        ):
            matches_by_id[a[0]].append((abs(a[1] - b[1]), b[0]))
    matches_df = partners_of(
        rides_df, ProximityLimits(180, 0.2, 0.5), busy_block, shard_rows
    )
    expected = sorted(
        (ride_id, len(matches), *min(matches))
        for ride_id, matches in matches_by_id.items()
    )
    assert to_sorted_tuples(matches_df, "id", "partners", "gap", "nearest") == expected


def test_matches_are_counted_without_materializing_pairs(spark):
    partial_matches_df = find_partial_matches(
        make_hotspot_rides(spark, 10_000)[1], ProximityLimits(180, 0.2, 0.5), 64, 20_000
    )
    row_count, pair_count = partial_matches_df.agg(
        count("*"), F.sum("partners")
    ).first()
    assert pair_count > 10_000_000 and row_count < 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_by_group_matches_plain_join(spark, how):
    left_df = spark.range(200).selectExpr(
        "nullif(id % 4, 3) AS day", "nullif(id DIV 8, 0) AS key", "id"
    )
    right_df = left_df.filter(
        "day = 0 AND id < 150 OR day IS DISTINCT FROM 2 AND id < 16"
    ).withColumnRenamed("id", "label")
    assert_same_rows(
        join_by_group(left_df, right_df, "day", ["key"], how, limit=20),
        left_df.join(right_df, ["day", "key"], how),
    )
