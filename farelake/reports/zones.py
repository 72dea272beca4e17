"""Ride reports by location and zone.

Location IDs and zones are derived from coordinates. Computing them inline is equivalent to joining the
location dimension, but avoids shuffling the facts on a skewed join key dominated by a single cab stand.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, greatest, least, when

from farelake.functions.geo import (
    DROPOFF,
    DROPOFF_IN_AREA,
    MANHATTAN_ZONES,
    PICKUP,
    assign_zone,
)
from farelake.functions.keys import location_id
from farelake.models.gold import explode_ride_endpoints


def rides_with_locations(facts: DataFrame) -> DataFrame:
    """Return each ride with the location ID and zone of its pickup and dropoff."""
    return facts.selectExpr(
        "ride_id",
        "pickup_date",
        f"{location_id(*PICKUP)} AS pickup_location_id",
        f"{assign_zone(*PICKUP)} AS pickup_zone",
        f"{location_id(*DROPOFF)} AS dropoff_location_id",
        f"{assign_zone(*DROPOFF)} AS dropoff_zone",
        "fare_amount",
    )


def location_roles(facts: DataFrame) -> DataFrame:
    """Return each location with its pickup and dropoff counts and its ``role``: pickup, dropoff or both."""
    point_columns = ("longitude", "latitude")
    count_exprs = [
        count_if(col("endpoint") == endpoint).alias(f"{endpoint}s")
        for endpoint in ("pickup", "dropoff")
    ]
    role_expr = "CASE WHEN dropoffs = 0 THEN 'pickup' WHEN pickups = 0 THEN 'dropoff' ELSE 'both' END"
    point_counts = (
        explode_ride_endpoints(facts).groupBy(*point_columns).agg(*count_exprs)
    )
    return point_counts.selectExpr(
        f"{location_id(*point_columns)} AS location_id", "*", f"{role_expr} AS role"
    )


def zone_flows(facts: DataFrame) -> DataFrame:
    """Compute ride count, revenue and net flow per origin-destination zone pair for rides ending in the service area."""
    flows = (
        facts.filter(DROPOFF_IN_AREA)
        .groupBy(
            expr(f"{assign_zone(*PICKUP)} AS pickup_zone"),
            expr(f"{assign_zone(*DROPOFF)} AS dropoff_zone"),
        )
        .agg(
            count("*").alias("rides"),
            F.sum("fare_amount").alias("fare_revenue"),
            avg("trip_distance_km").alias("avg_distance_km"),
        )
    )
    pair_window = Window.partitionBy(
        least("pickup_zone", "dropoff_zone"), greatest("pickup_zone", "dropoff_zone")
    )
    net_rides = when(expr("pickup_zone = dropoff_zone"), 0).otherwise(
        2 * col("rides") - F.sum("rides").over(pair_window)
    )
    origin_share = col("rides") / F.sum("rides").over(Window.partitionBy("pickup_zone"))
    return flows.select(
        "pickup_zone",
        "dropoff_zone",
        "rides",
        net_rides.alias("net_rides"),
        "fare_revenue",
        "avg_distance_km",
        origin_share.alias("origin_share"),
    )


def borough_zone_agreement(facts: DataFrame) -> DataFrame:
    """Count rides and distinct pickup points per fact borough and dimension zone, and flag whether the two agree."""
    point_counts = facts.groupBy("borough_approximation", *PICKUP).agg(
        count("*").alias("rides")
    )
    pair_counts = point_counts.groupBy(
        expr("borough_approximation AS borough"),
        expr(f"{assign_zone(*PICKUP)} AS zone"),
    ).agg(F.sum("rides").alias("rides"), count("*").alias("pickup_points"))
    in_manhattan = (col("borough") == "Manhattan") & col("zone").isin(*MANHATTAN_ZONES)
    return pair_counts.withColumn(
        "agrees", (col("borough") == col("zone")) | in_manhattan
    )
