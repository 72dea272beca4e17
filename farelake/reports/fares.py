"""Fare reports: statistics by distance band, outlier detection and tariff regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from farelake.functions.geo import DROPOFF_IN_AREA
from farelake.operators.ranking import median, quantile, compute_cumulative_counts
from farelake.operators.skew import Lookup

DISTANCE_BANDS_KM = (0, 1, 2, 5, 10, 20, 50)


def fares_by_distance_band(
    facts: DataFrame, bands_km: Sequence[int] = DISTANCE_BANDS_KM
) -> DataFrame:
    """Compute the mean fare, exact median fare and fare per kilometre by borough and distance band."""
    when_clauses = " ".join(
        f"WHEN trip_distance_km >= {km:d} THEN {km:d}"
        for km in sorted(bands_km, reverse=True)
    )
    group_keys = ["borough_approximation", "band_from_km"]
    banded_rides = facts.withColumn("band_from_km", expr(f"CASE {when_clauses} END"))
    fare_counts = compute_cumulative_counts(
        banded_rides, group_keys, "fare_amount", F.sum("trip_distance_km").alias("km")
    )
    revenue = expr("sum(fare_amount * copies)")
    return fare_counts.groupBy(group_keys).agg(
        F.sum("copies").alias("rides"),
        (revenue / F.sum("copies")).alias("avg_fare"),
        median("fare_amount").alias("median_fare"),
        try_divide(revenue, F.sum("km")).alias("fare_per_km"),
    )


def fare_outliers(
    facts: DataFrame, spread: int = 3, least_rides: int = 20
) -> DataFrame:
    """Find rides whose fare is more than ``spread`` interquartile ranges below Q1 or above Q3 of their group.

    Rides are grouped by pickup borough and distance in whole kilometres. Groups with fewer than
    ``least_rides`` rides are skipped. ``facts`` is scanned twice.
    """
    group_keys = ["borough_approximation", "distance_band"]
    rides = facts.filter("fare_amount IS NOT NULL").selectExpr(
        "ride_id",
        "borough_approximation",
        "floor(trip_distance_km) AS distance_band",
        "fare_amount",
    )
    quartiles = (
        compute_cumulative_counts(rides, group_keys, "fare_amount")
        .filter(col("total") >= least_rides)
        .groupBy(group_keys)
        .agg(
            quantile("fare_amount", 25).alias("q1_fare"),
            quantile("fare_amount", 75).alias("q3_fare"),
        )
    )
    columns = ("fare_amount", "q1_fare", "q3_fare")
    # Fares exactly on an IQR fence are common and are not outliers, so compare as decimals whenever the values fit.
    decimal_label = _classify_iqr_outlier(
        *(f"try_cast({name} AS DECIMAL(32, 17))" for name in columns), spread
    )
    double_label = _classify_iqr_outlier(*columns, spread)
    return (
        Lookup(quartiles, group_keys)
        .join_to(rides)
        .filter("fare_amount NOT BETWEEN q1_fare AND q3_fare")
        .selectExpr(
            "ride_id",
            *group_keys,
            *columns,
            f"coalesce({decimal_label}, {double_label}) AS side",
        )
        .filter("side != 'inside'")
    )


def tariff_fit(facts: DataFrame) -> DataFrame:
    """Estimate each borough's base fare and rate per kilometre by least-squares regression of fare on distance."""
    rides = facts.filter(
        f"fare_amount IS NOT NULL AND trip_distance_km > 0 AND {DROPOFF_IN_AREA}"
    )
    fare = col("fare_amount")
    distance = col("trip_distance_km")
    has_distance_variance = F.min(distance) < F.max(distance)
    return rides.groupBy("borough_approximation").agg(
        count("*").alias("rides"),
        when(has_distance_variance, regr_intercept(fare, distance)).alias("base_fare"),
        when(has_distance_variance, regr_slope(fare, distance)).alias("per_km"),
        when(
            has_distance_variance & (F.min(fare) < F.max(fare)), regr_r2(fare, distance)
        ).alias("r_squared"),
    )


def _classify_iqr_outlier(fare: str, q1: str, q3: str, spread: int) -> str:
    margin = f"{spread:d} * ({q3} - {q1})"
    return f"""CASE
        WHEN {fare} < {q1} - {margin} THEN 'low'
        WHEN {fare} > {q3} + {margin} THEN 'high'
        WHEN {fare} <= {q3} + {margin} THEN 'inside'
    END"""
