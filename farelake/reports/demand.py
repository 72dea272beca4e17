"""Demand reports: hourly profiles, peak concurrent rides and wait times until the next pickup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from farelake.functions.geo import DROPOFF, DROPOFF_IN_AREA, PICKUP, cell
from farelake.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds_to_date,
    format_epoch_seconds,
    parse_epoch_seconds,
)
from farelake.models.silver import ASSUMED_TRIP_MINUTES
from farelake.operators.asof import asof_join_forward

_PICKUP_SECOND = parse_epoch_seconds("pickup_datetime")


def hourly_profile(facts: DataFrame) -> DataFrame:
    """Return rides, passengers, mean fare and ride share per borough for all 168 hours of the week, even if empty."""
    hourly_stats = facts.groupBy(
        "borough_approximation", expr("pickup_day_of_week * 24 + pickup_hour AS slot")
    ).agg(
        count("*").alias("rides"),
        F.sum("passenger_count").alias("passengers"),
        avg("fare_amount").alias("fare"),
    )
    borough_profiles = hourly_stats.groupBy("borough_approximation").agg(
        expr(
            "map_from_entries(collect_list((slot, (rides, passengers, fare)))) AS week"
        ),
        F.sum("rides").alias("borough_rides"),
    )
    return borough_profiles.selectExpr(
        "*", "explode(sequence(0, 167)) AS slot"
    ).selectExpr(
        "borough_approximation",
        "int(slot DIV 24) AS pickup_day_of_week",
        "slot % 24 AS pickup_hour",
        "coalesce(week[slot].rides, 0) AS rides",
        "coalesce(week[slot].passengers, 0) AS passengers",
        "week[slot].fare AS avg_fare",
        "coalesce(week[slot].rides, 0) / borough_rides AS borough_share",
    )


def peak_active_rides(
    facts: DataFrame, trip_minutes: int = ASSUMED_TRIP_MINUTES
) -> DataFrame:
    """Return peak concurrent rides per borough and day, measured at pickup times, and when the peak first occurred.

    Rides are pre-aggregated per second before sorting. The sweep line runs separately for each day
    and includes rides still in progress from the previous day.
    """
    pickup_counts = facts.groupBy(
        "borough_approximation", expr(f"{_PICKUP_SECOND} AS start")
    ).agg(count("*").alias("n"))
    end_expr = f"start + {60 * trip_minutes:d}"
    days_expr = f"explode(sequence(floor(start / {SECONDS_PER_DAY}), floor(({end_expr}) / {SECONDS_PER_DAY}))) AS day"
    deltas = pickup_counts.selectExpr("*", days_expr).selectExpr(
        "borough_approximation",
        "day",
        f"stack(2, start, n, {end_expr}, -n) AS (second, change)",
    )
    day_window = Window.partitionBy("borough_approximation", "day").orderBy("second")
    active_at_pickup = deltas.withColumn(
        "active", F.sum("change").over(day_window)
    ).filter(f"change > 0 AND floor(second / {SECONDS_PER_DAY}) = day")
    peaks = active_at_pickup.groupBy("borough_approximation", "day").agg(
        F.max("active").alias("peak_rides"),
        expr("max_by(second, (active, -second)) AS second"),
    )
    return peaks.selectExpr(
        "borough_approximation",
        f"{epoch_seconds_to_date('second')} AS pickup_date",
        "peak_rides",
        f"{format_epoch_seconds('second')} AS peak_time",
    )


def next_pickup_waits(facts: DataFrame) -> DataFrame:
    """Find the next pickup in the dropoff cell, and the wait time, for each ride ending in the service area."""
    pickups = facts.selectExpr(
        "ride_id", *cell("cell", PICKUP), f"{_PICKUP_SECOND} AS second"
    )
    dropoffs = facts.filter(DROPOFF_IN_AREA).selectExpr(
        "ride_id",
        *cell("cell", DROPOFF),
        f"{_PICKUP_SECOND} + 60 * trip_duration_minutes AS second",
    )
    matched = asof_join_forward(
        dropoffs,
        pickups,
        ["cell_x", "cell_y"],
        "second",
        "ride_id",
        slot=SECONDS_PER_DAY,
    )
    return matched.selectExpr(
        "ride_id",
        "cell_x",
        "cell_y",
        "next_label AS next_ride_id",
        "next_time - second AS wait_seconds",
    )
