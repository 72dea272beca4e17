"""Stream deduplicated events and ride facts directly from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from farelake.models.base import aggregate_by_event
from farelake.models.gold import fact_rides
from farelake.models.silver import silver_rides
from farelake.plans.merge import merge_facts
from farelake.plans.tables import DISTINCT_EVENTS
from farelake.schemas import EVENT_FIELDS, EVENT_TYPES
from farelake.sources import json_records
from farelake.sources.topic import MESSAGE_TEXT, Topic
from farelake.sources.warehouse import Change, Warehouse
from farelake.streaming.runner import start_warehouse_sink


def parse_events(messages: DataFrame) -> DataFrame:
    """The typed event of each good message, with the time of sending as its ``ingestion_timestamp``."""
    events = json_records.records(messages, MESSAGE_TEXT, EVENT_TYPES)
    return events.selectExpr(*EVENT_FIELDS, "msg_time AS ingestion_timestamp")


def deduplicate_events(messages: DataFrame) -> DataFrame:
    """Emit each distinct event once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of an event to one task. An aggregation combines
    duplicates before the shuffle, and an event is new exactly when its first batch is also its latest.
    """
    events = parse_events(messages).withColumn("batch_time", current_timestamp())
    first_sent_at = F.min("ingestion_timestamp").alias("ingestion_timestamp")
    aggregated = aggregate_by_event(
        events,
        first_sent_at,
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return aggregated.filter("is_new").drop("is_new")


def deduplicate_rides(messages: DataFrame) -> DataFrame:
    """Build ride fact rows from the output of ``deduplicate_events``."""
    return fact_rides(silver_rides(deduplicate_events(messages)))


def start_distinct_events(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each distinct event to ``DISTINCT_EVENTS`` once, no matter how late its duplicates arrive."""
    return start_warehouse_sink(
        warehouse,
        DISTINCT_EVENTS.name,
        deduplicate_events(topic.stream()),
        _append_events,
        every,
    )


def start_live_facts(
    topic: Topic, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the fact table. The table holds all state, so the query is stateless."""
    return start_warehouse_sink(
        warehouse, "live_facts", parse_events(topic.stream()), merge_facts, every
    )


def _append_events(change: Change, events: DataFrame) -> None:
    change.append(DISTINCT_EVENTS, events)
