"""Trip duration and speed reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farelake.functions.numbers import round2
from farelake.operators.ranking import quantile, compute_cumulative_counts


def distance_speeds(facts: DataFrame) -> DataFrame:
    """Compute each ride's speed in km/h from its distance and assumed duration."""
    speed_expr = round2("try_divide(trip_distance_km, trip_duration_minutes) * 60")
    return facts.selectExpr(
        "ride_id",
        "trip_distance_km",
        "trip_duration_minutes",
        f"{speed_expr} AS distance_speed_kmh",
    )


def measured_speeds(trips: DataFrame) -> DataFrame:
    """Aggregate the measured durations and speeds of timed trips by pickup borough and hour."""
    group_keys = ["borough_approximation", "pickup_hour"]
    duration_counts = compute_cumulative_counts(
        trips, group_keys, "duration_seconds", F.sum("trip_distance_km").alias("km")
    )
    total_seconds = expr("sum(duration_seconds * copies)")
    return duration_counts.groupBy(group_keys).agg(
        F.sum("copies").alias("trips"),
        quantile("duration_seconds", 50).alias("median_seconds"),
        (total_seconds / F.sum("copies") / 60).alias("avg_minutes"),
        (F.sum("km") / (total_seconds / 3600)).alias("speed_kmh"),
    )
