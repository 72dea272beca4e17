"""The base layer: one row per distinct ride event, over all history."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farelake.functions.geo import PICKUP, PICKUP_IN_AREA
from farelake.functions.numbers import canonical
from farelake.schemas import EVENT_FIELDS, STAGING_TYPES

IN_AREA = "pickup_in_area"

_LATEST_INGESTION_AGGS = (
    "max(ingestion_timestamp) AS ingestion_timestamp",
    "current_timestamp() AS loaded_at",
)


def normalize_columns(columns: Iterable[str] = EVENT_FIELDS) -> list[str]:
    """Return expressions that normalize staging columns for deduplication: doubles are finite or null, and never -0."""
    return [
        f"{canonical(name)} AS {name}" if STAGING_TYPES.get(name) == "double" else name
        for name in columns
    ]


def aggregate_by_event(staging: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate over the duplicates of each event.

    Grouping, unlike a ranking window, partially aggregates before the shuffle, so an event that was
    replayed a billion times costs one row per task.
    """
    return (
        staging.selectExpr(*normalize_columns(staging.columns))
        .groupBy(*EVENT_FIELDS)
        .agg(*aggregates)
    )


def base_rides(staging: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the latest ingestion timestamp of each."""
    return aggregate_by_event(staging, *map(expr, _LATEST_INGESTION_AGGS))


def base_view(staging: str) -> str:
    """Return the view SQL equivalent to ``base_rides`` over the named table, with an extra ``IN_AREA`` column.

    A filter on the normalized coordinates cannot be pushed down to the Parquet scan, but one on that column can.
    """
    event_columns = ", ".join(EVENT_FIELDS)
    in_area = f"{' AND '.join(f'{name} IS NOT NULL' for name in PICKUP)} AND {PICKUP_IN_AREA} AS {IN_AREA}"
    subquery = f"SELECT {', '.join(normalize_columns())}, ingestion_timestamp, {in_area} FROM {staging}"
    return f"SELECT {event_columns}, {', '.join(_LATEST_INGESTION_AGGS)}, {IN_AREA} FROM ({subquery}) GROUP BY {event_columns}, {IN_AREA}"
