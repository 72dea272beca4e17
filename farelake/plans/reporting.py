"""Run reports against the published tables of a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.learning.anomalies import anomaly_scores
from farelake.learning.waiting_points import waiting_points
from farelake.models.trips import timed_trips
from farelake.operators.checks import profile
from farelake.plans.tables import BASE, FACTS, SESSION_PIECES, STAGING
from farelake.reports import (
    arrivals,
    cleaning,
    demand,
    estimates,
    fares,
    matching,
    network,
    revenue,
    trips,
    zones,
)
from farelake.sources.warehouse import Relation, Warehouse
from farelake.streaming.sessions import pickup_sessions

# Maps each report name to its source relation and report function.
REPORTS: dict[str, tuple[Relation, Callable[[DataFrame], DataFrame]]] = {
    "approx_distinct_locations": (FACTS, estimates.distinct_locations),
    "approx_fare_quantiles": (FACTS, estimates.fare_quantiles),
    "approx_frequent_pickups": (STAGING, estimates.frequent_pickups),
    "arrival_lag_report": (STAGING, arrivals.arrival_lags),
    "borough_report": (FACTS, revenue.borough_report),
    "borough_zone_agreement": (FACTS, zones.borough_zone_agreement),
    "cell_flow_rank": (FACTS, network.flow_ranks),
    "charge_reconciliation": (STAGING, revenue.charge_reconciliation),
    "cleaning_funnel": (STAGING, cleaning.cleaning_funnel),
    "coordinate_swap_repair": (BASE, cleaning.repair_swapped_coordinates),
    "daily_history": (STAGING, arrivals.daily_history),
    "daily_trends": (FACTS, revenue.daily_trends),
    "distance_speed_kmh": (FACTS, trips.distance_speeds),
    "fare_by_distance_band": (FACTS, fares.fares_by_distance_band),
    "fare_outliers": (FACTS, fares.fare_outliers),
    "fare_tariff_fit": (FACTS, fares.tariff_fit),
    "hourly_demand_profile": (FACTS, demand.hourly_profile),
    "latest_staged_records": (STAGING, cleaning.latest_records),
    "load_stats": (STAGING, arrivals.load_stats),
    "location_roles": (FACTS, zones.location_roles),
    "measured_trip_speed": (
        STAGING,
        lambda staging: trips.measured_speeds(timed_trips(staging)),
    ),
    "mobility_districts": (FACTS, network.mobility_districts),
    "near_duplicate_groups": (FACTS, matching.near_duplicate_groups),
    "next_pickup_wait": (FACTS, demand.next_pickup_waits),
    "not_null_check": (STAGING, cleaning.missing_fields),
    "payment_tip_report": (STAGING, revenue.payment_tips),
    "peak_active_rides": (FACTS, demand.peak_active_rides),
    "pickup_clusters": (FACTS, waiting_points),
    "pickup_hotspots": (FACTS, network.pickup_hotspots),
    "pickup_sessions": (SESSION_PIECES, pickup_sessions),
    "pooling_matches": (FACTS, matching.pooling_matches),
    "range_check": (STAGING, cleaning.stray_coordinates),
    "rejected_rides": (BASE, cleaning.rejected_rides),
    "revenue_rollup": (FACTS, revenue.revenue_rollup),
    "ride_anomaly_scores": (FACTS, anomaly_scores),
    "ride_lineage": (STAGING, arrivals.ride_lineage),
    "ride_star_join": (FACTS, zones.rides_with_locations),
    "staging_profile": (STAGING, profile),
    "stratified_ride_sample": (FACTS, estimates.stratified_sample),
    "top_routes": (FACTS, network.top_routes),
    "travel_time_reach": (
        STAGING,
        lambda staging: network.travel_times(timed_trips(staging)),
    ),
    "unique_check": (STAGING, cleaning.repeated_ids),
    "zone_flow_matrix": (FACTS, zones.zone_flows),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report against the currently published warehouse data."""
    relation, report_fn = REPORTS[name]
    return report_fn(warehouse.read(relation))
