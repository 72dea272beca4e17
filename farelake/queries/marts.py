"""Build, refresh and merge the five models. Results exclude audit timestamps, which vary between runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, unix_micros

from farelake.models import gold
from farelake.models.base import IN_AREA
from farelake.models.scope import BUSINESS_SCOPE
from farelake.plans import end_to_end, refresh, rollback
from farelake.plans.build import build_models
from farelake.plans.data_tests import check_models, row_counts
from farelake.plans.export import export_gold
from farelake.plans.merge import add_locations, merge_facts, restate_days
from farelake.plans.tables import (
    AUDIT_TIMESTAMP_COLUMNS,
    BASE,
    DAILY,
    FACTS,
    LOCATIONS,
    MODELS,
    SILVER,
    STAGING,
)
from farelake.queries._inputs import build_facts, build_temp_warehouse
from farelake.reports.revenue import borough_overview, borough_report
from farelake.schemas import STAGING_SCHEMA
from farelake.sources.dataset import Dataset
from farelake.sources.jdbc import Database
from farelake.sources.scratch import materialize, create_scratch_folder
from farelake.sources.topic import open_topic
from farelake.sources.warehouse import Warehouse


def base_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base view: deduplicated staging events with their latest ingestion timestamp."""
    return (
        build_temp_warehouse(spark, folder, BASE)
        .read(BASE)
        .drop(IN_AREA, *AUDIT_TIMESTAMP_COLUMNS)
    )


def silver_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver view: valid rides with ID, distance, calendar fields and borough."""
    return (
        build_temp_warehouse(spark, folder, BASE, SILVER)
        .read(SILVER)
        .drop(*AUDIT_TIMESTAMP_COLUMNS)
    )


def fact_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table, sorted by the ``pickup_datetime`` string descending."""
    facts = build_temp_warehouse(spark, folder, BASE, SILVER, FACTS).read(FACTS)
    return facts.drop(*AUDIT_TIMESTAMP_COLUMNS).orderBy(desc("pickup_datetime"))


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location dimension, sorted by latitude and longitude."""
    locations = build_temp_warehouse(spark, folder, BASE, SILVER, LOCATIONS).read(
        LOCATIONS
    )
    return locations.drop(*AUDIT_TIMESTAMP_COLUMNS).orderBy("latitude", "longitude")


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily metrics, newest first."""
    warehouse = build_temp_warehouse(spark, folder, BASE, SILVER)
    warehouse.replace(
        DAILY, gold.daily_metrics(gold.fact_rides(warehouse.read(SILVER)))
    )
    return read_daily_metrics(warehouse)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build all five models and return row counts for staging, silver and each mart."""
    return row_counts(build_temp_warehouse(spark, folder, *MODELS.values()))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the lake into a new warehouse and return its daily metrics."""
    warehouse = Warehouse.temporary(spark)
    refresh.full_refresh(Dataset(spark, folder).lake(), warehouse)
    return read_daily_metrics(warehouse)


def csv_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV exports through a new topic, lake and warehouse, and report rides per borough."""
    scratch_folder = create_scratch_folder(spark)
    warehouse = Warehouse.temporary(spark)
    topic = open_topic(spark, f"{scratch_folder}/topic")
    end_to_end.csv_to_marts(
        Dataset(spark, folder).exports(), topic, f"{scratch_folder}/lake", warehouse
    )
    return borough_report(
        warehouse.read(FACTS) if warehouse.has(FACTS) else _empty_facts(spark)
    )


def selective_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the delta load, rebuild only the facts within the business scope, and compare each model's row count."""
    warehouse = build_temp_warehouse(spark, folder, *MODELS.values())
    counts_before = materialize(row_counts(warehouse, MODELS.values())).toDF(
        "model_name", "rows_before"
    )
    layouts_before = {model: warehouse.layout_of(model) for model in MODELS.values()}
    with warehouse.change() as change:
        change.append(STAGING, Dataset(spark, folder).delta())
    build_models(warehouse, [FACTS], BUSINESS_SCOPE)
    check_models(warehouse, [FACTS])
    # Tables whose data files are unchanged do not need to be recounted.
    changed_models = [
        model
        for model, layout in layouts_before.items()
        if layout is None or layout != warehouse.layout_of(model)
    ]
    counts_after = row_counts(warehouse, changed_models).toDF(
        "model_name", "rows_after"
    )
    rebuilt = (col("model_name") == FACTS.name).alias("rebuilt")
    rows_after = coalesce("rows_after", "rows_before").alias("rows_after")
    return counts_before.join(counts_after, "model_name", "left").select(
        "model_name", rebuilt, "rows_before", rows_after
    )


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delta load into the fact table and return every ride with its ``merge_action``."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(FACTS, build_facts(spark, folder))
    with warehouse.change() as change:
        merge_result = merge_facts(change, Dataset(spark, folder).delta())
    rides = warehouse.read(FACTS).join(
        merge_result.changes.select("ride_id", "merge_action"), "ride_id", "left"
    )
    return rides.selectExpr(
        "ride_id",
        "pickup_date",
        "borough_approximation",
        "fare_amount",
        "trip_distance_km",
        "ingestion_timestamp",
        "coalesce(merge_action, 'unchanged') AS merge_action",
    )


def location_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the delta load's new endpoints into the location dimension and return it with an ``is_new`` flag."""
    warehouse = Warehouse.temporary(spark)
    existing_locations = warehouse.replace(
        LOCATIONS, gold.location_dimension(build_facts(spark, folder))
    )
    built_at = existing_locations.selectExpr(
        "coalesce(unix_micros(max(loaded_at)), 0)"
    ).first()[0]
    with warehouse.change() as change:
        add_locations(
            change, gold.build_facts_from_staging(Dataset(spark, folder).delta())
        )
    return (
        warehouse.read(LOCATIONS)
        .withColumn("is_new", unix_micros("loaded_at") != built_at)
        .drop(*AUDIT_TIMESTAMP_COLUMNS)
    )


def daily_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the daily metrics affected by the delta load and return them with their previous totals."""
    warehouse = build_temp_warehouse(spark, folder, BASE, SILVER, FACTS, DAILY)
    with warehouse.change() as change:
        restated = restate_days(
            change, merge_facts(change, Dataset(spark, folder).delta())
        )
    return read_daily_metrics(warehouse).join(restated, "pickup_date")


def load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the files loaded in the first half of February 2015 and return the changed gold rows."""
    warehouse = build_temp_warehouse(spark, folder, *MODELS.values())
    files = rollback.find_files_loaded_between(
        warehouse, date(2015, 2, 1), date(2015, 2, 14)
    )
    return rollback.roll_back_files(warehouse, files)


def gold_warehouse_export(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Export the marts to a database before and after the delta load, then summarize the exported tables.

    ``database`` defaults to an embedded database, which only works in local mode.
    """
    database = database or Database.embedded(spark)
    warehouse = build_temp_warehouse(spark, folder, *MODELS.values())
    export_gold(warehouse, database)
    with warehouse.change() as change:
        change.append(STAGING, Dataset(spark, folder).delta())
    build_models(warehouse)
    tables = export_gold(warehouse, database)
    return borough_overview(tables[FACTS], tables[LOCATIONS], tables[DAILY])


def read_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's daily metrics, newest first, or an empty DataFrame if none are published yet."""
    metrics = (
        warehouse.read(DAILY)
        if warehouse.has(DAILY)
        else gold.daily_metrics(_empty_facts(warehouse.spark))
    )
    # With one row per date the table is small, so sort in a single partition to avoid sampling and a shuffle.
    return (
        metrics.drop(*AUDIT_TIMESTAMP_COLUMNS).coalesce(1).orderBy(desc("pickup_date"))
    )


def _empty_facts(spark: SparkSession) -> DataFrame:
    return gold.build_facts_from_staging(spark.createDataFrame([], STAGING_SCHEMA))
