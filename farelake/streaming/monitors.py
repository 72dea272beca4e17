"""Streaming aggregates for demand and topic health. Table size depends on the time range, not on ride volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window
from pyspark.sql.streaming import StreamingQuery

from farelake.models.silver import HAS_COORDINATES
from farelake.plans.tables import HOURLY_DEMAND, TOPIC_HEALTH
from farelake.schemas import COORDINATES, EVENT_TYPES
from farelake.sources import json_records
from farelake.sources.topic import MESSAGE_TEXT, Topic
from farelake.sources.warehouse import Change, Warehouse
from farelake.streaming.events import deduplicate_rides
from farelake.streaming.runner import start_warehouse_sink

_HOURLY_GROUP_KEYS = ("pickup_date", "pickup_hour", "borough_approximation")


def start_hourly_demand(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ride, passenger and revenue totals per pickup hour and borough from deduplicated rides."""
    rides = deduplicate_rides(topic.stream()).selectExpr(
        *_HOURLY_GROUP_KEYS,
        "1L AS rides",
        "coalesce(passenger_count, 0L) AS passengers",
        "coalesce(fare_amount, 0D) AS fare_revenue",
    )
    return start_warehouse_sink(
        warehouse, HOURLY_DEMAND.name, rides, _update_hourly_demand, every
    )


def start_topic_health(
    topic: Topic,
    warehouse: Warehouse,
    every: str | None = None,
    length: str = "60 minutes",
    slide: str = "10 minutes",
) -> StreamingQuery:
    """Track topic volume, rejected messages and incomplete events over sliding windows of message time."""
    required_fields = {
        name: EVENT_TYPES[name] for name in ("pickup_datetime", *COORDINATES)
    }
    messages = json_records.decode(topic.stream(), MESSAGE_TEXT, required_fields)
    window_metrics = messages.groupBy(
        window("msg_time", length, slide)["start"].alias("window_start")
    ).agg(
        count("*").alias("messages"),
        expr("sum(coalesce(length(msg_value), 0)) AS value_bytes"),
        count("fault").alias("rejected"),
        expr(
            f"count_if(fault IS NULL AND NOT (pickup_datetime IS NOT NULL AND {HAS_COORDINATES})) AS incomplete"
        ),
    )
    return start_warehouse_sink(
        warehouse, TOPIC_HEALTH.name, window_metrics, _upsert_health_windows, every
    )


def _update_hourly_demand(change: Change, rides: DataFrame) -> None:
    combined = change.warehouse.read_or_empty(HOURLY_DEMAND, rides).unionByName(rides)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in rides.columns
        if name not in _HOURLY_GROUP_KEYS
    ]
    change.replace(HOURLY_DEMAND, combined.groupBy(*_HOURLY_GROUP_KEYS).agg(*sum_exprs))


def _upsert_health_windows(change: Change, updated: DataFrame) -> None:
    unchanged = change.warehouse.read_or_empty(TOPIC_HEALTH, updated).join(
        updated, "window_start", "left_anti"
    )
    change.replace(TOPIC_HEALTH, unchanged.unionByName(updated).hint("rebalance"))
