"""Sessionize pickups into periods of continuous demand per grid cell.

Sessions are stored as segments split at midnight, so even a late-arriving ride changes only its own
date partition. ``pickup_sessions`` merges adjacent segments into complete sessions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.geo import PICKUP, cell
from farelake.functions.times import (
    SECONDS_PER_DAY,
    format_epoch_seconds,
    parse_epoch_seconds,
)
from farelake.operators.spans import merge_spans, build_spans
from farelake.plans.tables import SESSION_PIECES
from farelake.sources.topic import Topic
from farelake.sources.warehouse import Change, Warehouse, collect_distinct_dates
from farelake.streaming.events import deduplicate_rides
from farelake.streaming.runner import start_warehouse_sink

SESSION_GAP_SECONDS = 600

_CELLS_PER_DEGREE = 1000
_CELL_KEYS = ("cell_x", "cell_y")
_CELL_DAY_KEYS = (*_CELL_KEYS, "pickup_date")


def start_pickup_sessions(
    topic: Topic,
    warehouse: Warehouse,
    every: str | None = None,
    gap: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain daily session segments in which consecutive pickups are at most ``gap`` seconds apart."""
    pickups = deduplicate_rides(topic.stream()).selectExpr(
        *cell("cell", PICKUP, _CELLS_PER_DEGREE),
        "pickup_date",
        f"{parse_epoch_seconds('pickup_datetime')} AS second",
    )
    return start_warehouse_sink(
        warehouse,
        SESSION_PIECES.name,
        pickups,
        partial(_update_sessions, gap=gap),
        every,
    )


def pickup_sessions(pieces: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge daily segments into complete sessions with first and last pickup times and a ride count."""
    near_midnight = f"pmod(`first`, {SECONDS_PER_DAY}) < {gap:d} OR pmod(`last`, {SECONDS_PER_DAY}) >= {SECONDS_PER_DAY - gap}"
    merged_spans = merge_spans(pieces.filter(near_midnight), _CELL_KEYS, gap)
    return merged_spans.unionByName(
        pieces.filter(f"NOT ({near_midnight})").drop("pickup_date")
    ).selectExpr(
        *_CELL_KEYS,
        f"{format_epoch_seconds('`first`')} AS first_pickup",
        f"{format_epoch_seconds('`last`')} AS last_pickup",
        "events AS rides",
    )


def _update_sessions(change: Change, pickups: DataFrame, gap: int) -> None:
    new_spans = build_spans(pickups, _CELL_DAY_KEYS, "second", gap)
    existing = change.warehouse.read_or_empty(
        SESSION_PIECES, new_spans, collect_distinct_dates(pickups, "pickup_date")
    )
    change.replace_days(
        SESSION_PIECES,
        merge_spans(existing.unionByName(new_spans), _CELL_DAY_KEYS, gap),
    )
