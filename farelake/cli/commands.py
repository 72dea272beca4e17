"""Handlers for the CLI commands."""

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelake.learning.forecast import forecast_week
from farelake.learning.trip_models import (
    TripModel,
    train_duration_model,
    train_fare_model,
)
from farelake.models.gold import build_facts_from_staging
from farelake.models.trips import timed_trips
from farelake.plans import end_to_end, lake_upkeep, rollback
from farelake.plans.build import build_models, select_models
from farelake.plans.data_tests import check_models, row_counts
from farelake.plans.export import export_gold, export_staging
from farelake.plans.publish import publish_csv
from farelake.plans.refresh import full_refresh
from farelake.plans.reporting import run_report
from farelake.plans.staging import reload_staging
from farelake.plans.tables import FACTS, SCREENED_LINES, STAGING
from farelake.reports import delivery
from farelake.reports.drift import load_drift
from farelake.schemas import STAGING_SCHEMA
from farelake.sources.jdbc import Database
from farelake.sources.lake import open_lake
from farelake.sources.topic import open_topic
from farelake.sources.warehouse import Warehouse
from farelake.streaming import events, monitors, sessions
from farelake.streaming.ingest import LakeConsumer
from farelake.streaming.latency import start_landing_latency
from farelake.streaming.refresh import start_loading, start_refreshing

STREAMING_JOBS = {
    "events": events.start_distinct_events,
    "facts": events.start_live_facts,
    "demand": monitors.start_hourly_demand,
    "health": monitors.start_topic_health,
    "sessions": sessions.start_pickup_sessions,
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send each row of the CSV exports to the topic as a keyed JSON message."""
    publish_csv(args.csv, open_topic(spark, args.topic), args.rejects)


def consume(spark: SparkSession, args: Namespace) -> None:
    """Ingest the topic into the lake as JSON lines, resuming from the last checkpoint."""
    consumer = LakeConsumer(
        open_topic(spark, args.topic),
        args.lake,
        args.lines_per_file,
        args.date_by_message,
    )
    consumer.start(args.every).awaitTermination()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the lake into the staging table."""
    lake = open_lake(spark, args.lake)
    warehouse = _get_warehouse(spark, args)
    if args.new_files:
        start_loading(lake, warehouse).awaitTermination()
    else:
        with warehouse.change() as transaction:
            reload_staging(transaction, lake.lines())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the lake, with a few large files per day."""
    lake_upkeep.compact_lake(open_lake(spark, args.lake), _get_warehouse(spark, args))


def screen(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the lake's invalid lines and write a loadable copy of the valid ones."""
    warehouse = _get_warehouse(spark, args)
    lake_upkeep.quarantine_invalid_lines(
        open_lake(spark, args.lake), warehouse, args.prefix
    )
    if args.load:
        with warehouse.change() as transaction:
            reload_staging(transaction, warehouse.read(SCREENED_LINES))


def export(spark: SparkSession, args: Namespace) -> None:
    """Mirror the staging table in a relational database."""
    export_staging(
        _get_warehouse(spark, args).read(STAGING),
        _get_database(spark, args),
        args.table,
    )


def export_marts(spark: SparkSession, args: Namespace) -> None:
    """Atomically replace the three gold tables in a relational database."""
    export_gold(_get_warehouse(spark, args), _get_database(spark, args), args.schema)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Reload staging from the whole lake, rebuild all models and test them."""
    full_refresh(open_lake(spark, args.lake), _get_warehouse(spark, args), args.strict)


def csv_to_marts(spark: SparkSession, args: Namespace) -> None:
    """Run publish, consume and refresh in sequence."""
    end_to_end.csv_to_marts(
        args.csv, open_topic(spark, args.topic), args.lake, _get_warehouse(spark, args)
    )


def topic_to_marts(spark: SparkSession, args: Namespace) -> None:
    """Run consume and refresh in sequence."""
    end_to_end.topic_to_marts(
        open_topic(spark, args.topic), args.lake, _get_warehouse(spark, args)
    )


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back lake files from staging and the marts, and list the gold rows that changed."""
    warehouse = _get_warehouse(spark, args)
    if args.files:
        files = spark.tvf.explode(lit(args.files)).toDF("source_file")
    else:
        files = rollback.find_files_loaded_between(warehouse, *args.loaded)
    _write_or_show(rollback.roll_back_files(warehouse, files), args)


def compact_facts(spark: SparkSession, args: Namespace) -> None:
    """Compact the fact table by rewriting it in full, including rows added by incremental merges."""
    warehouse = _get_warehouse(spark, args)
    with warehouse.change() as transaction:
        transaction.replace(FACTS, warehouse.read(FACTS))


def watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update staging and the marts as files arrive in the lake."""
    trigger_interval = None if args.once else args.every
    start_refreshing(
        open_lake(spark, args.lake), _get_warehouse(spark, args), trigger_interval
    ).awaitTermination()


def run(spark: SparkSession, args: Namespace) -> None:
    """Rebuild only the selected models from the published tables."""
    build_models(
        _get_warehouse(spark, args), select_models(args.select), args.vars, args.strict
    )


def test(spark: SparkSession, args: Namespace) -> None:
    """Run the data tests of the selected models."""
    check_models(_get_warehouse(spark, args), select_models(args.select))


def live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table directly from the topic."""
    STREAMING_JOBS[args.job](
        open_topic(spark, args.topic), _get_warehouse(spark, args), args.every
    ).awaitTermination()


def latency(spark: SparkSession, args: Namespace) -> None:
    """Track each message's ingestion latency from the topic to the lake."""
    topic = open_topic(spark, args.topic)
    lake = open_lake(spark, args.lake)
    start_landing_latency(
        topic, lake, _get_warehouse(spark, args), args.every
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the published tables."""
    _write_or_show(run_report(_get_warehouse(spark, args), args.name), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the published tables, such as gold.daily_metrics."""
    _write_or_show(_get_warehouse(spark, args).spark.sql(args.statement), args)


def counts(spark: SparkSession, args: Namespace) -> None:
    """Count the rows of staging, silver and each mart."""
    _write_or_show(row_counts(_get_warehouse(spark, args)), args)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List orphaned warehouse folders that no published table references. Nothing is deleted."""
    for folder in _get_warehouse(spark, args).unused_folders():
        print(folder)


def inventory(spark: SparkSession, args: Namespace) -> None:
    """Count the lake's files and report whether a refresh would run."""
    _write_or_show(
        delivery.lake_inventory(open_lake(spark, args.lake).raw_objects()), args
    )


def drift(spark: SparkSession, args: Namespace) -> None:
    """Report schema drift: the JSON keys and types ingested each day, and the values lost in staging."""
    _write_or_show(delivery.schema_drift(open_lake(spark, args.lake).lines()), args)


def compare_load(spark: SparkSession, args: Namespace) -> None:
    """Test a load's new rides for distribution drift against the published facts."""
    incoming_facts = build_facts_from_staging(
        spark.read.schema(STAGING_SCHEMA).parquet(args.staged)
    )
    _write_or_show(
        load_drift(_get_warehouse(spark, args).read(FACTS), incoming_facts), args
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the topic and the lake event by event."""
    messages = open_topic(spark, args.topic).read()
    lines = open_lake(spark, args.lake).lines()
    _write_or_show(delivery.delivery_reconciliation(messages, lines), args)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast each borough's hourly rides for a week."""
    _write_or_show(
        forecast_week(_get_warehouse(spark, args).read(FACTS), args.start), args
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model that predicts fares or trip durations in minutes."""
    warehouse = _get_warehouse(spark, args)
    if args.target == "fare":
        model = train_fare_model(warehouse.read(FACTS), args.before)
    else:
        model = train_duration_model(timed_trips(warehouse.read(STAGING)), args.before)
    model.save(args.model)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to every ride."""
    predictions = TripModel.load(args.model).predict(
        _get_warehouse(spark, args).read(FACTS), "prediction"
    )
    _write_or_show(predictions.select("ride_id", "pickup_date", "prediction"), args)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema_prefix)


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    return Database(spark, args.url, properties, args.connections, args.page_rows)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
