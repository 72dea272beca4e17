"""Approximate reports that use sketches and sampling to reduce shuffle volume with known accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    xxhash64,
)

from farelake.functions.geo import PICKUP
from farelake.functions.times import format_year_month
from farelake.models.base import normalize_columns
from farelake.models.gold import explode_ride_endpoints
from farelake.operators.ranking import top_n_per_group
from farelake.operators.skew import find_heavy_hitters

FARE_MEASURES = ("fare_amount", "trip_distance_km", "fare_per_km")
PERCENTILES = (5, 25, 50, 75, 95, 99)


def distinct_locations(facts: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count rides and estimate distinct endpoints per day, per month and overall (``ALL``).

    One HyperLogLog sketch is built per day, and the daily sketches are merged for longer periods.
    The default sketch size has a standard error of 0.8%.
    """
    daily_sketches = (
        explode_ride_endpoints(facts, "pickup_date")
        .groupBy("pickup_date")
        .agg(
            expr("count_if(endpoint = 'pickup') AS rides"),
            hll_sketch_agg(xxhash64("longitude", "latitude"), log2_registers).alias(
                "sketch"
            ),
        )
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        f"explode(array(string(pickup_date), {format_year_month('pickup_date')}, 'ALL')) AS period",
    )
    return period_sketches.groupBy("period").agg(
        F.sum("rides").alias("rides"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_locations"),
    )


def fare_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate fare, distance and fare-per-km percentiles by borough, with a rank error of at most ``1 / accuracy``."""
    values = facts.unpivot(
        "borough_approximation", list(FARE_MEASURES), "measure", "value"
    ).filter("value IS NOT NULL")
    sketches = values.groupBy("borough_approximation", "measure").agg(
        count("*").alias("value_count"),
        lit(list(percentiles)).alias("percentile"),
        percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("approx_value"),
    )
    exploded = sketches.selectExpr(
        "borough_approximation",
        "measure",
        "value_count",
        "inline(arrays_zip(percentile, approx_value))",
    )
    return exploded.select(
        "borough_approximation", "measure", "percentile", "value_count", "approx_value"
    )


def frequent_pickups(staging: DataFrame, share: float = 0.0025) -> DataFrame:
    """Find exact coordinates with at least ``share`` of raw pickups, such as cab stands and stuck GPS readings.

    Most points are unique, so counting them all would shuffle the whole table. A frequent-items sketch
    selects up to about ``2 / share`` candidates, and a second scan counts only those.
    """
    points = (
        staging.selectExpr(*normalize_columns(PICKUP))
        .toDF("longitude", "latitude")
        .dropna()
    )
    points = points.withColumn("point_hash", xxhash64("longitude", "latitude"))
    total_rows, candidate_hashes = find_heavy_hitters(points, "point_hash", share)
    is_candidate = (
        f"point_hash IN ({', '.join(map(str, candidate_hashes))})"
        if candidate_hashes
        else "false"
    )
    counts = (
        points.filter(is_candidate)
        .groupBy("longitude", "latitude")
        .agg(count("*").alias("approx_rows"))
    )
    return counts.filter(col("approx_rows") >= share * total_rows).withColumn(
        "total_rows", lit(total_rows).cast("bigint")
    )


def stratified_sample(facts: DataFrame, one_in: int = 100) -> DataFrame:
    """Sample one in ``one_in`` rides per month and borough, rounded up, with weights that sum to the stratum size.

    The rides with the smallest IDs are selected. IDs are hashes, so the sample is uniform and deterministic.
    ``facts`` is scanned twice.
    """
    rides = facts.selectExpr(
        "ride_id",
        f"{format_year_month('pickup_date')} AS pickup_month",
        "borough_approximation",
        "fare_amount",
    )
    stratum_keys = ["pickup_month", "borough_approximation"]
    sample_size = expr(f"(total + {one_in - 1:d}) DIV {one_in:d}")
    sampled = top_n_per_group(
        rides,
        stratum_keys,
        "ride_id",
        band=substring("ride_id", 1, 4),
        quota=sample_size,
    )
    return sampled.select(
        *rides.columns, (col("total") / sample_size).alias("sample_weight")
    )
