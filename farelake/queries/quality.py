"""Data quality checks and audit reports for staged rows."""

from pyspark.sql import DataFrame, SparkSession

from farelake.models.base import base_rides
from farelake.models.gold import (
    build_facts_from_staging,
    location_dimension,
    explode_ride_endpoints,
)
from farelake.operators import checks
from farelake.plans.data_tests import require_passing, tested_rows
from farelake.plans.tables import BASE, FACTS, REJECTED_RIDES, SILVER
from farelake.queries._inputs import (
    build_facts,
    read_staging,
    materialize_facts,
    build_temp_warehouse,
)
from farelake.reports import arrivals, cleaning, drift
from farelake.sources.dataset import Dataset
from farelake.sources.scratch import materialize
from farelake.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the silver and fact models and return the result of each declared data test. Raise if any fail."""
    warehouse = build_temp_warehouse(spark, folder, BASE, SILVER, FACTS)
    return require_passing(tested_rows(warehouse))


def unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ride IDs that would violate uniqueness if staging were not deduplicated."""
    return cleaning.repeated_ids(read_staging(spark, folder))


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged files with nulls in required ride fields."""
    return cleaning.missing_fields(read_staging(spark, folder))


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged coordinates outside the service area's longitude or latitude range."""
    return cleaning.stray_coordinates(read_staging(spark, folder))


def relationship_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ride endpoints missing from the location dimension after the delta load is staged."""
    staging_with_delta = read_staging(spark, folder).unionByName(
        Dataset(spark, folder).delta()
    )
    endpoints = materialize(
        explode_ride_endpoints(build_facts_from_staging(staging_with_delta), "ride_id")
    )
    orphans = checks.find_orphans(
        endpoints,
        location_dimension(build_facts(spark, folder)),
        ["longitude", "latitude"],
    )
    return orphans.select(*endpoints.columns)


def load_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check for distribution drift between staged rides and the delta load's new rides, per borough and measure."""
    facts = materialize_facts(
        spark, folder, "ride_id", "borough_approximation", *drift.MEASURES
    )
    return drift.load_drift(
        facts, build_facts_from_staging(Dataset(spark, folder).delta())
    )


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each staging column: nulls, distinct values, numeric range and maximum string length."""
    return checks.profile(read_staging(spark, folder))


def latest_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staging, keeping the latest record for each event with all its columns."""
    return cleaning.latest_records(read_staging(spark, folder))


def rejected_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quarantine table of events dropped during cleaning, with their rejection reasons."""
    rejected = cleaning.rejected_rides(base_rides(read_staging(spark, folder)))
    return Warehouse.temporary(spark).replace(REJECTED_RIDES, rejected)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each load date's rows by cleaning outcome."""
    return cleaning.cleaning_funnel(read_staging(spark, folder))


def coordinate_swap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Correct and return the events with swapped longitude and latitude."""
    return cleaning.repair_swapped_coordinates(base_rides(read_staging(spark, folder)))


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count per staged file, along with the load totals."""
    return arrivals.load_stats(read_staging(spark, folder))


def ride_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each ride to its source files in the lake."""
    return arrivals.ride_lineage(read_staging(spark, folder))


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ingestion lag per pickup date."""
    return arrivals.arrival_lags(read_staging(spark, folder))


def daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point-in-time history of each day's totals."""
    return arrivals.daily_history(read_staging(spark, folder))
