"""Timed trips: the staging records that also have a dropoff time."""

from pyspark.sql import DataFrame

from farelake.functions.geo import (
    DROPOFF_IN_AREA,
    PICKUP,
    PICKUP_IN_AREA,
    assign_borough,
    trip_distance_km,
)
from farelake.functions.times import parse_epoch_seconds
from farelake.models.silver import PICKUP_DATE, PICKUP_TIME
from farelake.schemas import COORDINATES

TRIP_FIELDS = ("pickup_datetime", "dropoff_datetime", *COORDINATES)


def timed_trips(
    staging: DataFrame, min_seconds: int = 60, max_seconds: int = 10_800
) -> DataFrame:
    """Return the distinct trips in the service area whose measured duration is within the given bounds."""
    duration = f"{parse_epoch_seconds('dropoff_datetime')} - {parse_epoch_seconds('pickup_datetime')}"
    is_valid_duration = f"{duration} BETWEEN {min_seconds:d} AND {max_seconds:d}"
    trips = staging.filter(
        f"dropoff_datetime IS NOT NULL AND {PICKUP_IN_AREA} AND {DROPOFF_IN_AREA} AND {is_valid_duration}"
    )
    return (
        trips.select(*TRIP_FIELDS)
        .distinct()
        .selectExpr(
            *TRIP_FIELDS,
            f"{duration} AS duration_seconds",
            f"{trip_distance_km()} AS trip_distance_km",
            f"{PICKUP_DATE} AS pickup_date",
            f"hour({PICKUP_TIME}) AS pickup_hour",
            f"{assign_borough(*PICKUP)} AS borough_approximation",
        )
    )
