"""Sessionization using time spans that can be merged in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when


def build_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Aggregate events into spans (``first``, ``last``, ``events``), one per key and time bucket of width ``gap``.

    Events in the same bucket always share a session, so even a hot key yields few rows.
    """
    buckets = events.groupBy(*keys, floor(col(time_col) / gap).alias("_slot"))
    return buckets.agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("events"),
    ).drop("_slot")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first")
    max_prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_start = when(
        max_prev_end.isNull() | (col("first") - max_prev_end > gap), col("first")
    )
    sessions = spans.withColumn("_opening", session_start).withColumn(
        "first", F.max("_opening").over(window)
    )
    return sessions.groupBy(*keys, "first").agg(
        F.max("last").alias("last"), F.sum("events").alias("events")
    )
