"""Extracts and business reports on ride data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.geo import PICKUP
from farelake.models.scope import BUSINESS_SCOPE, Scope
from farelake.models.trips import timed_trips
from farelake.queries._inputs import build_facts, read_staging, materialize_facts
from farelake.reports import (
    demand,
    estimates,
    fares,
    matching,
    network,
    revenue,
    trips,
    zones,
)
from farelake.schemas import COORDINATES


def date_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rides within the business date range."""
    rides = build_facts(spark, folder, replace(BUSINESS_SCOPE, box=None))
    return rides.select(
        "ride_id",
        "pickup_datetime",
        "pickup_date",
        "borough_approximation",
        "fare_amount",
        "trip_distance_km",
    )


def bbox_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rides with a pickup inside the business bounding box."""
    rides = build_facts(spark, folder, Scope(box=BUSINESS_SCOPE.box))
    return rides.select(
        "ride_id", "pickup_date", *PICKUP, "borough_approximation", "fare_amount"
    )


def borough_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ride count and mean fare per borough, sorted by ride count descending."""
    return revenue.borough_report(build_facts(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return ride counts and revenue by month and borough, with subtotals."""
    return revenue.revenue_rollup(build_facts(spark, folder))


def daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each borough's daily ride counts compared with the previous week, plus month-to-date revenue."""
    return revenue.daily_trends(build_facts(spark, folder))


def payment_tip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fares and tips by month and payment type."""
    return revenue.payment_tips(read_staging(spark, folder))


def charge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between total amounts and itemized charges per vendor."""
    return revenue.charge_reconciliation(read_staging(spark, folder))


def fare_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fares and price per kilometre by borough and distance band."""
    return fares.fares_by_distance_band(build_facts(spark, folder))


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rides whose fare is an outlier among similar rides."""
    columns = ("ride_id", "borough_approximation", "trip_distance_km", "fare_amount")
    return fares.fare_outliers(materialize_facts(spark, folder, *columns))


def fare_tariff_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a base fare and price per kilometre for each borough."""
    return fares.tariff_fit(build_facts(spark, folder))


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each borough's demand by weekday and hour."""
    return demand.hourly_profile(build_facts(spark, folder))


def peak_active_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent rides per day and borough."""
    return demand.peak_active_rides(build_facts(spark, folder))


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Report the wait time between a dropoff and the next pickup in the same area."""
    columns = ("ride_id", "pickup_datetime", "trip_duration_minutes", *COORDINATES)
    return demand.next_pickup_waits(materialize_facts(spark, folder, *columns))


def distance_speed_kmh(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ride's speed from its distance and assumed duration."""
    return trips.distance_speeds(build_facts(spark, folder))


def measured_trip_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize measured trip durations and speeds by borough and hour."""
    return trips.measured_speeds(timed_trips(read_staging(spark, folder)))


def ride_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each ride with the location ID and zone of its pickup and dropoff."""
    return zones.rides_with_locations(build_facts(spark, folder))


def location_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each location as used for pickups, dropoffs or both."""
    return zones.location_roles(build_facts(spark, folder))


def zone_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return ride counts, revenue and net flow between zones."""
    return zones.zone_flows(build_facts(spark, folder))


def borough_zone_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between fact table boroughs and location dimension zones."""
    return zones.borough_zone_agreement(build_facts(spark, folder))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten routes by ride count."""
    return network.top_routes(build_facts(spark, folder))


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster high-demand grid cells into hotspots of arbitrary shape."""
    return network.pickup_hotspots(build_facts(spark, folder))


def cell_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank grid cells by the steady-state distribution of cabs."""
    return network.flow_ranks(build_facts(spark, folder))


def travel_time_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest travel time from the busiest grid cell to every other cell."""
    return network.travel_times(timed_trips(read_staging(spark, folder)))


def mobility_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster grid cells into districts whose rides are mostly internal."""
    return network.mobility_districts(build_facts(spark, folder))


def pooling_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find rides that could have shared a cab."""
    return matching.pooling_matches(build_facts(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate facts that record the same ride with a different timestamp format or precision."""
    return matching.near_duplicate_groups(build_facts(spark, folder))


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct endpoints per day, per month and overall."""
    return estimates.distinct_locations(build_facts(spark, folder))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of fare, distance and fare per kilometre by borough."""
    return estimates.fare_quantiles(build_facts(spark, folder))


def approx_frequent_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent pickup points in the raw data."""
    return estimates.frequent_pickups(read_staging(spark, folder))


def stratified_ride_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 1% sample, stratified by month and borough."""
    columns = ("ride_id", "pickup_date", "borough_approximation", "fare_amount")
    return estimates.stratified_sample(materialize_facts(spark, folder, *columns))
