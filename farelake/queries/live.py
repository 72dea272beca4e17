"""Queries that run each streaming job until it has processed the topic's backlog."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.tables import (
    DISTINCT_EVENTS,
    FACTS,
    HOURLY_DEMAND,
    MESSAGE_LATENCY,
    SESSION_PIECES,
    TOPIC_HEALTH,
)
from farelake.schemas import EVENT_FIELDS
from farelake.sources.dataset import Dataset
from farelake.sources.warehouse import Warehouse
from farelake.streaming import events, latency, monitors, sessions


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's deduplicated events."""
    warehouse = Warehouse.temporary(spark)
    events.start_distinct_events(
        Dataset(spark, folder).topic(), warehouse
    ).awaitTermination()
    return warehouse.read(DISTINCT_EVENTS).select(*EVENT_FIELDS)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert rides directly from the topic and return the resulting fact table."""
    warehouse = Warehouse.temporary(spark)
    events.start_live_facts(
        Dataset(spark, folder).topic(), warehouse
    ).awaitTermination()
    return warehouse.read(FACTS).select(
        "ride_id",
        "pickup_datetime",
        "pickup_date",
        "borough_approximation",
        "passenger_count",
        "fare_amount",
        "trip_distance_km",
        "fare_per_km",
        "ingestion_timestamp",
    )


def stream_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stream into ride, passenger and revenue totals per hour and borough."""
    warehouse = Warehouse.temporary(spark)
    monitors.start_hourly_demand(
        Dataset(spark, folder).topic(), warehouse
    ).awaitTermination()
    return warehouse.read(HOURLY_DEMAND)


def stream_topic_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's volume and data quality metrics over a one-hour sliding window."""
    warehouse = Warehouse.temporary(spark)
    monitors.start_topic_health(
        Dataset(spark, folder).topic(), warehouse
    ).awaitTermination()
    return warehouse.read(TOPIC_HEALTH)


def stream_pickup_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions of continuous pickup activity per grid cell."""
    warehouse = Warehouse.temporary(spark)
    sessions.start_pickup_sessions(
        Dataset(spark, folder).topic(), warehouse
    ).awaitTermination()
    return sessions.pickup_sessions(warehouse.read(SESSION_PIECES))


def stream_landing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's topic-to-lake latency, with nulls if it did not land within a day."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.temporary(spark)
    latency.start_landing_latency(
        dataset.topic(), dataset.lake(), warehouse
    ).awaitTermination()
    messages = warehouse.read(MESSAGE_LATENCY)
    return messages.select(
        "msg_partition", "msg_offset", "object_key", "landed_at", "latency_ms"
    )
