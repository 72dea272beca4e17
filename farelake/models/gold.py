"""The gold layer: ride facts, the location dimension and daily metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr

from farelake.functions.geo import DROPOFF, PICKUP, PICKUP_IN_AREA, assign_zone
from farelake.functions.keys import location_id
from farelake.functions.numbers import round2, rounded_mean, rounded_ratio, rounded_sum
from farelake.models.base import base_rides, aggregate_by_event
from farelake.models.silver import silver_rides

_DAILY_MEASURES = {
    # Facts are unique by ride_id, so a plain count equals the distinct count and avoids its shuffle.
    "total_rides": "count(*)",
    # The published definition is the number of distinct party sizes, not the number of people.
    "total_passengers": "count(DISTINCT passenger_count)",
    "total_fare_revenue": rounded_sum("fare_amount"),
    "avg_fare_amount": rounded_mean("fare_amount"),
    "min_fare_amount": "round(min(fare_amount), 2)",
    "max_fare_amount": "round(max(fare_amount), 2)",
    "avg_trip_distance_km": rounded_mean("trip_distance_km"),
    "total_trip_distance_km": rounded_sum("trip_distance_km"),
    "avg_passengers_per_ride": rounded_mean("passenger_count"),
    "avg_fare_per_km": rounded_ratio("fare_amount", "trip_distance_km"),
}


def fact_rides(silver: DataFrame) -> DataFrame:
    """Build the fact table: one row per ride, with the cleaned measures under the original column names.

    ``implied_speed_kmh`` keeps its published definition, whole passengers per minute times 60, for
    backward compatibility. ``reports.trips.distance_speeds`` gives the actual speed.
    """
    return silver.selectExpr(
        "ride_id",
        "pickup_datetime",
        "pickup_date",
        "pickup_hour",
        "pickup_day_of_week",
        "borough_approximation",
        *PICKUP,
        *DROPOFF,
        "passenger_count_clean AS passenger_count",
        "fare_amount_clean AS fare_amount",
        "trip_distance_km",
        "trip_duration_minutes",
        "(passenger_count_clean DIV nullif(trip_duration_minutes, 0)) * 60D AS implied_speed_kmh",
        f"{round2('try_divide(fare_amount_clean, trip_distance_km)')} AS fare_per_km",
        "ingestion_timestamp",
        "processed_at",
        "current_timestamp() AS gold_at",
    )


def build_facts_from_staging(staging: DataFrame, strict: bool = False) -> DataFrame:
    """Build base, silver and facts in a single plan with one shuffle."""
    # Filtering the stored columns pushes the bounding box down to the Parquet scan. Strict mode must check every row.
    candidates = staging if strict else staging.filter(PICKUP_IN_AREA)
    return fact_rides(silver_rides(base_rides(candidates), strict))


def build_facts_at_first_ingestion(staging: DataFrame) -> DataFrame:
    """The facts, with each ride's earliest ``ingestion_timestamp`` in place of its latest."""
    first_ingestion = F.min("ingestion_timestamp").alias("ingestion_timestamp")
    return fact_rides(
        silver_rides(
            aggregate_by_event(staging.filter(PICKUP_IN_AREA), first_ingestion)
        )
    )


def explode_ride_endpoints(rides: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot pickups and dropoffs in one scan into ``extra_columns``, ``endpoint``, ``longitude`` and ``latitude``."""
    stack_args = f"'pickup', {', '.join(PICKUP)}, 'dropoff', {', '.join(DROPOFF)}"
    return rides.selectExpr(
        *extra_columns, f"stack(2, {stack_args}) AS (endpoint, longitude, latitude)"
    )


def location_dimension(rides: DataFrame) -> DataFrame:
    """Build the location dimension from silver or fact rides: one row per distinct pickup or dropoff point."""
    points = explode_ride_endpoints(rides).select("longitude", "latitude").distinct()
    return build_location_rows(points.withColumn("loaded_at", current_timestamp()))


def build_location_rows(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Build dimension rows from distinct points and their ``loaded_at``, appending ``extra_columns``."""
    coords = ("longitude", "latitude")
    return points.selectExpr(
        f"{location_id(*coords)} AS location_id",
        *coords,
        f"{assign_zone(*coords)} AS borough_approximation",
        "loaded_at",
        *extra_columns,
    )


def daily_metrics(facts: DataFrame) -> DataFrame:
    """Aggregate ride counts, revenue, fares, distances and occupancy for each pickup date that has rides."""
    measures = [
        expr(f"{measure} AS {name}") for name, measure in _DAILY_MEASURES.items()
    ]
    aggregated_at = current_timestamp().alias("aggregated_at")
    return facts.groupBy("pickup_date", "pickup_day_of_week").agg(
        *measures, aggregated_at
    )
