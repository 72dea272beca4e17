"""The silver layer: valid ride events, cleaned and enriched. It needs no shuffle."""

from pyspark.sql import DataFrame

from farelake.functions.geo import (
    PICKUP,
    PICKUP_IN_AREA,
    assign_borough,
    trip_distance_km,
)
from farelake.functions.keys import ride_id
from farelake.functions.numbers import positive_or_null
from farelake.functions.times import day_of_week, parse_timestamp_ntz
from farelake.models.base import IN_AREA
from farelake.schemas import COORDINATES, EVENT_FIELDS

# Events have no dropoff time, so every ride is assumed to last this long.
ASSUMED_TRIP_MINUTES = 15

PICKUP_TIME = parse_timestamp_ntz("pickup_datetime")
PICKUP_DATE = f"CAST({PICKUP_TIME} AS DATE)"
HAS_COORDINATES = " AND ".join(f"{name} IS NOT NULL" for name in COORDINATES)
IS_VALID_RIDE = f"{HAS_COORDINATES} AND {PICKUP_IN_AREA} AND {PICKUP_TIME} IS NOT NULL"

# The same predicate for the base view, where the area check is a column that supports pushdown to the scan.
IS_VALID_RIDE_IN_BASE_VIEW = (
    f"{IN_AREA} AND {HAS_COORDINATES} AND {PICKUP_TIME} IS NOT NULL"
)

# The reason an event is rejected, or null for a valid ride.
REJECTION_REASON = f"""CASE
    WHEN pickup_datetime IS NULL THEN 'missing_time'
    WHEN NOT ({HAS_COORDINATES}) THEN 'missing_coordinate'
    WHEN {PICKUP_TIME} IS NULL THEN 'unreadable_time'
    WHEN NOT {PICKUP_IN_AREA} THEN 'out_of_bounds'
END"""

_IS_VALID_RIDE_STRICT = f"""CASE
    WHEN {REJECTION_REASON} = 'unreadable_time' THEN raise_error(concat('unreadable pickup time: ', pickup_datetime))
    ELSE {IS_VALID_RIDE}
END"""


def silver_rides(
    base: DataFrame, strict: bool = False, trip_minutes: int = ASSUMED_TRIP_MINUTES
) -> DataFrame:
    """Clean and enrich the events that have all coordinates, a parseable time and a pickup in the service area.

    An invalid fare or passenger count is set to null, but the ride is kept. With ``strict``, an unparseable
    pickup time fails the job instead of dropping the event.
    """
    return base.filter(_IS_VALID_RIDE_STRICT if strict else IS_VALID_RIDE).selectExpr(
        *_silver_columns(trip_minutes)
    )


def silver_view(
    base: str, strict: bool = False, trip_minutes: int = ASSUMED_TRIP_MINUTES
) -> str:
    """Return the view SQL equivalent to ``silver_rides`` over the named base view."""
    condition = _IS_VALID_RIDE_STRICT if strict else IS_VALID_RIDE_IN_BASE_VIEW
    return f"SELECT {', '.join(_silver_columns(trip_minutes))} FROM {base} WHERE {condition}"


def _silver_columns(trip_minutes: int) -> list[str]:
    return [
        f"{ride_id()} AS ride_id",
        *EVENT_FIELDS,
        "ingestion_timestamp",
        f"{positive_or_null('passenger_count')} AS passenger_count_clean",
        f"{positive_or_null('fare_amount')} AS fare_amount_clean",
        f"{trip_distance_km()} AS trip_distance_km",
        f"{trip_minutes:d} AS trip_duration_minutes",
        f"{PICKUP_DATE} AS pickup_date",
        f"hour({PICKUP_TIME}) AS pickup_hour",
        f"{day_of_week(PICKUP_DATE)} AS pickup_day_of_week",
        f"{assign_borough(*PICKUP)} AS borough_approximation",
        f"IF({PICKUP_IN_AREA}, 'valid', 'out_of_bounds') AS location_validation",
        "current_timestamp() AS processed_at",
    ]
