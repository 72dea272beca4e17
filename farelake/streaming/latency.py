"""Measure the topic-to-lake ingestion latency of each message.

A stream-stream join would need a watermark to emit unmatched messages, and would match duplicates of
an event many-to-many. Instead, both sides are stored in date-partitioned tables, and each micro-batch
runs an as-of join for its own messages and for stored messages whose event keys appear in the batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.keys import event_key
from farelake.functions.times import utc_date
from farelake.models.base import normalize_columns
from farelake.operators.asof import asof_join_forward
from farelake.operators.skew import Lookup
from farelake.plans.tables import LANDINGS, MESSAGE_LATENCY
from farelake.schemas import EVENT_TYPES
from farelake.sources import json_records
from farelake.sources.lake import Lake
from farelake.sources.scratch import materialize
from farelake.sources.topic import MESSAGE_TEXT, Topic
from farelake.sources.warehouse import Change, Warehouse, collect_distinct_dates
from farelake.streaming.runner import start_warehouse_sink

_DAY = timedelta(days=1)
_MICROS_PER_HOUR = 3_600_000_000
_DEADLINE_MICROS = 24 * _MICROS_PER_HOUR
_MESSAGE_KEYS = ["msg_partition", "msg_offset"]
_NULL_MATCH_COLUMNS = ("bigint(NULL) AS next_time", "string(NULL) AS next_label")


def start_landing_latency(
    topic: Topic, lake: Lake, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Match each valid message to the first lake object containing its event within 24 hours of being sent."""
    sent = _extract_observations(
        topic.stream(), MESSAGE_TEXT, "msg_time", "msg_partition", "msg_offset"
    )
    line_stream = lake.line_stream(warehouse.checkpoint_of(MESSAGE_LATENCY.name))
    landed = _extract_observations(
        line_stream.rows, "line_text", "last_modified", "object_key"
    )
    observations = sent.unionByName(landed, allowMissingColumns=True)
    return start_warehouse_sink(
        warehouse,
        MESSAGE_LATENCY.name,
        observations,
        _update_matches,
        every,
        line_stream.poll,
    )


def _extract_observations(
    df: DataFrame, json_expr: str, time_column: str, *source_columns: str
) -> DataFrame:
    events = json_records.records(df, json_expr, EVENT_TYPES).selectExpr(
        *normalize_columns(), time_column, *source_columns
    )
    return events.selectExpr(
        f"{event_key()} AS event_key",
        f"unix_micros({time_column}) AS micros",
        f"{utc_date(time_column)} AS day",
        *source_columns,
    )


def _update_matches(change: Change, sightings: DataFrame) -> None:
    """Append the batch's observations, rewriting a message partition only if one of its existing matches changes."""
    read_or_empty = change.warehouse.read_or_empty
    sent = (
        sightings.filter("object_key IS NULL")
        .drop("object_key")
        .withColumnRenamed("day", "message_date")
    )
    landed = sightings.filter("object_key IS NOT NULL").withColumnRenamed(
        "day", "landing_date"
    )
    lookback_dates = {
        day - offset * _DAY
        for day in collect_distinct_dates(landed, "landing_date")
        for offset in (0, 1)
    }
    message_dates = {*collect_distinct_dates(sent, "message_date"), *lookback_dates}

    landed = landed.groupBy("event_key", "micros", "landing_date").agg(
        F.min("object_key").alias("object_key")
    )
    change.append(LANDINGS, landed)
    new_landings = change.written(LANDINGS)
    landings = read_or_empty(
        LANDINGS, landed, {*message_dates, *(day + _DAY for day in message_dates)}
    ).unionByName(new_landings)

    existing = read_or_empty(
        MESSAGE_LATENCY,
        _with_latency(sent.selectExpr("*", *_NULL_MATCH_COLUMNS), sent.columns),
        lookback_dates,
    )
    event_lookup = Lookup(sightings.select("event_key").distinct(), ["event_key"])
    messages = event_lookup.join_to(
        existing.select(*sent.columns), "left_semi"
    ).unionByName(sent)
    candidates = event_lookup.join_to(landings, "left_semi")
    joined = asof_join_forward(
        messages, candidates, ["event_key"], "micros", "object_key", _MICROS_PER_HOUR
    )
    matches = materialize(_with_latency(joined, sent.columns))

    previous_matches = existing.selectExpr(
        *_MESSAGE_KEYS, "(object_key, landed_at) AS before"
    )
    comparison = materialize(matches.join(previous_matches, _MESSAGE_KEYS, "left"))
    changed_dates = collect_distinct_dates(
        comparison.filter("before != (object_key, landed_at)"), "message_date"
    )
    is_changed_date = col("message_date").isin(changed_dates)
    change.append(
        MESSAGE_LATENCY,
        comparison.filter(isnull("before") & ~is_changed_date).select(*matches.columns),
    )
    if changed_dates:
        unchanged = existing.filter(is_changed_date).join(
            matches, _MESSAGE_KEYS, "left_anti"
        )
        change.replace_days(
            MESSAGE_LATENCY, matches.filter(is_changed_date).unionByName(unchanged)
        )


def _with_latency(matches: DataFrame, columns: list[str]) -> DataFrame:
    within_deadline = f"next_time - micros <= {_DEADLINE_MICROS}"
    return matches.selectExpr(
        *columns,
        f"IF({within_deadline}, next_label, NULL) AS object_key",
        f"IF({within_deadline}, timestamp_micros(next_time), NULL) AS landed_at",
        f"IF({within_deadline}, (next_time - micros) DIV 1000, NULL) AS latency_ms",
    )
