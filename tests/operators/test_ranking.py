import random
import statistics
from collections import defaultdict
from math import ceil

from pyspark.sql.functions import expr

from farelake.operators.ranking import (
    top_n_per_group,
    latest_per_key,
    median,
    quantile,
    compute_cumulative_counts,
)
from farelake.operators.spans import merge_spans, build_spans
from tests.support.compare import to_sorted_tuples


def test_quantiles_are_exact_with_mixed_signs_and_null_keys(spark):
    rng = random.Random(5)
    values = [
        None,
        0.0,
        5.0,
        5.0,
        1e300,
        *(rng.uniform(-9, 9) for _ in range(40)),
        *(5 + n / 1e6 for n in range(9)),
    ]
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.choice(values)) for _ in range(2000)
    ] + [("one", 1.0)]
    groups = defaultdict(list)
    for key, value in sorted(
        (row for row in rows if row[1] is not None), key=lambda row: row[1]
    ):
        groups[key].append(value)

    cumulative_df = compute_cumulative_counts(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    actual = to_sorted_tuples(
        cumulative_df.groupBy("key").agg(
            quantile("x", 25), quantile("x", 95), median("x")
        )
    )
    assert {key: quantiles for key, *quantiles in actual} == {
        key: [
            xs[ceil(len(xs) / 4) - 1],
            xs[ceil(len(xs) * 95 / 100) - 1],
            statistics.median(xs),
        ]
        for key, xs in groups.items()
    }


def test_top_n_per_group_handles_cutoff_inside_band(spark):
    df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id % 100 > 0 THEN 'many' END AS key"
    )
    top_df = top_n_per_group(
        df, ["key"], "id", band=expr("id DIV 64"), quota=expr("total DIV 5")
    )
    large_group_rows = [(n, "many", 990) for n in range(200) if n % 100]
    assert to_sorted_tuples(top_df) == sorted(
        [*large_group_rows, (0, None, 10), (100, None, 10)]
    )


def test_latest_per_key_returns_entire_latest_row(spark):
    rows = [
        ("old", "a", 1),
        ("new", "a", 2),
        (None, "a", 2),
        ("x", None, 5),
        ("y", None, 4),
        ("z", "b", None),
    ]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, "note string, key string, time int"),
        ["key"],
        "time",
    )
    assert to_sorted_tuples(latest_df) == [
        ("new", "a", 2),
        ("x", None, 5),
        ("z", "b", None),
    ]


def test_late_event_merges_adjacent_spans(spark):
    def make_spans(*times):
        return build_spans(
            spark.createDataFrame([("a", time) for time in times], ["key", "time"]),
            ["key"],
            "time",
            10,
        )

    initial_df = merge_spans(make_spans(-5, 0, 0, 10, 30, 41), ["key"], 10)
    assert to_sorted_tuples(initial_df) == [
        ("a", -5, 10, 4),
        ("a", 30, 30, 1),
        ("a", 41, 41, 1),
    ]
    assert to_sorted_tuples(
        merge_spans(initial_df.unionByName(make_spans(20)), ["key"], 10)
    ) == [("a", -5, 30, 6), ("a", 41, 41, 1)]
