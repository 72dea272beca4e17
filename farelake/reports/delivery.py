"""Lake inventory, reconciliation against the topic, and schema drift against the staging schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from farelake.functions.times import utc_date
from farelake.models.base import aggregate_by_event
from farelake.models.silver import PICKUP_DATE
from farelake.schemas import EVENT_FIELDS, EVENT_TYPES, RECORD_TYPES
from farelake.sources import json_records
from farelake.sources.lake import DATA_SUFFIX
from farelake.sources.topic import MESSAGE_TEXT

_DELIVERY_STATUS = """CASE
    WHEN in_lake = 0 THEN 'topic_only'
    WHEN in_topic = 0 THEN 'lake_only'
    WHEN in_lake = in_topic THEN 'matched'
    WHEN in_lake < in_topic THEN 'fewer_in_lake'
    ELSE 'more_in_lake'
END"""


def lake_inventory(raw_objects: DataFrame) -> DataFrame:
    """Return one row with the raw object count, data file count and refresh decision (``load`` or ``skip``)."""
    return raw_objects.selectExpr(
        "count(*) AS raw_objects",
        f"count_if(endswith(object_key, '{DATA_SUFFIX}')) AS jsonl_files",
        "IF(count(*) > 0, 'load', 'skip') AS decision",
    )


def delivery_reconciliation(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile topic and lake record counts for each event, aggregated by pickup date and delivery status."""
    topic_records = json_records.records(
        messages, MESSAGE_TEXT, EVENT_TYPES
    ).selectExpr(*EVENT_FIELDS, "true AS is_message")
    lake_records = json_records.records(lines, "line_text", EVENT_TYPES)
    all_records = topic_records.unionByName(
        lake_records.selectExpr(*EVENT_FIELDS, "false AS is_message")
    )
    count_exprs = (
        expr("count_if(is_message) AS in_topic"),
        expr("count_if(NOT is_message) AS in_lake"),
    )
    events = aggregate_by_event(all_records, *count_exprs)
    return events.groupBy(
        expr(f"{PICKUP_DATE} AS pickup_date"), expr(f"{_DELIVERY_STATUS} AS status")
    ).agg(
        count("*").alias("distinct_events"),
        F.sum("in_topic").alias("topic_copies"),
        F.sum("in_lake").alias("lake_copies"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report the JSON keys and types seen per UTC landing date, with the number of values lost in staging."""
    records = json_records.records(lines, "line_text", RECORD_TYPES)
    # Evaluates to null for keys that are not in the staging schema.
    staged_expr = f"CASE field_name {' '.join(f'WHEN {name!r} THEN {name} IS NOT NULL' for name in RECORD_TYPES)} END"
    fields = json_records.top_level_fields(records, "line_text").selectExpr(
        f"{utc_date('last_modified')} AS landing_date",
        "field_name",
        "json_type",
        f"{staged_expr} AS staged",
    )
    return fields.groupBy(
        "landing_date", "field_name", "json_type", expr("staged IS NOT NULL AS known")
    ).agg(
        count("*").alias("line_count"),
        expr("count_if(json_type != 'null' AND staged IS NOT TRUE) AS values_lost"),
    )
