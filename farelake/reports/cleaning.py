"""Data quality reports for staged rides: validation failures, rejected rows and repairable records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from farelake.functions.geo import DROPOFF, PICKUP, SERVICE_AREA, BoundingBox
from farelake.functions.keys import ride_id
from farelake.functions.times import utc_date
from farelake.models.base import base_rides, normalize_columns
from farelake.models.silver import HAS_COORDINATES, REJECTION_REASON
from farelake.operators import checks
from farelake.operators.ranking import latest_per_key
from farelake.schemas import COORDINATES, EVENT_FIELDS

_OUTCOME_CONDITIONS = {
    "incomplete": "reason IN ('missing_time', 'missing_coordinate')",
    "unreadable_time": "reason = 'unreadable_time'",
    "out_of_bounds": "reason = 'out_of_bounds'",
    "kept": "reason IS NULL",
    "fares_nulled": "reason IS NULL AND fare_amount <= 0",
    "passengers_nulled": "reason IS NULL AND passenger_count <= 0",
}


def repeated_ids(staging: DataFrame) -> DataFrame:
    """Find duplicate ride IDs in staging before deduplication. Incomplete rows are also assigned an ID."""
    ride_ids = staging.selectExpr(*normalize_columns()).selectExpr(
        f"{ride_id()} AS ride_id"
    )
    return checks.find_duplicate_values(ride_ids, "ride_id")


def missing_fields(staging: DataFrame) -> DataFrame:
    """Count the nulls in each required field per source file."""
    null_counts = checks.count_nulls(
        staging, ["pickup_datetime", *COORDINATES], by=["source_file"]
    )
    return null_counts.withColumnRenamed("group_rows", "file_rows")


def stray_coordinates(
    staging: DataFrame, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Find staged longitudes and latitudes outside the bounds of ``area``."""
    longitude_range = (area.west, area.east)
    latitude_range = (area.south, area.north)
    bounds = {
        name: longitude_range if name.endswith("longitude") else latitude_range
        for name in COORDINATES
    }
    return checks.find_out_of_range(
        staging, bounds, keep=["source_file", "pickup_datetime"]
    )


def latest_records(staging: DataFrame) -> DataFrame:
    """Return the latest full record per event, including the source file and fleet fields that the base layer omits."""
    return latest_per_key(
        staging.selectExpr(*normalize_columns(staging.columns)),
        EVENT_FIELDS,
        "ingestion_timestamp",
    )


def rejected_rides(base: DataFrame) -> DataFrame:
    """Return the events rejected by the silver layer, each with its rejection ``reason``."""
    events = base.selectExpr(
        *EVENT_FIELDS, "ingestion_timestamp", f"{REJECTION_REASON} AS reason"
    )
    return events.filter("reason IS NOT NULL")


def cleaning_funnel(staging: DataFrame) -> DataFrame:
    """Count staged rows per UTC ingestion date by outcome: duplicate, rejected (by reason) or kept.

    Each event is counted on the date of its latest record. Its other records count as duplicates on their own dates.
    """
    ingestion_date = expr(f"{utc_date('ingestion_timestamp')} AS ingestion_date")
    staged_counts = staging.groupBy(ingestion_date).agg(count("*").alias("staged"))
    outcome_counts = (
        base_rides(staging)
        .withColumn("reason", expr(REJECTION_REASON))
        .groupBy(ingestion_date)
        .agg(
            count("*").alias("events"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _OUTCOME_CONDITIONS.items()
            ),
        )
    )
    funnel = staged_counts.join(outcome_counts, "ingestion_date", "left").fillna(0)
    return funnel.selectExpr(
        "ingestion_date",
        "staged",
        "staged - events AS duplicates",
        *_OUTCOME_CONDITIONS,
    )


def repair_swapped_coordinates(base: DataFrame) -> DataFrame:
    """Return events with an endpoint that falls in the service area when its longitude and latitude are swapped.

    The affected endpoints are corrected in the output, and ``repaired`` identifies them: pickup, dropoff or both.
    """
    pickup_swapped, dropoff_swapped = (
        SERVICE_AREA.holds(*reversed(point)) for point in (PICKUP, DROPOFF)
    )
    coordinate_exprs = [
        f"IF({is_swapped}, {other_column}, {column}) AS {column}"
        for point, is_swapped in ((PICKUP, pickup_swapped), (DROPOFF, dropoff_swapped))
        for column, other_column in zip(point, reversed(point))
    ]
    repaired_expr = f"CASE WHEN NOT {dropoff_swapped} THEN 'pickup' WHEN NOT {pickup_swapped} THEN 'dropoff' ELSE 'both' END"
    return base.filter(
        f"{HAS_COORDINATES} AND ({pickup_swapped} OR {dropoff_swapped})"
    ).selectExpr(
        "pickup_datetime",
        *coordinate_exprs,
        "passenger_count",
        "fare_amount",
        f"{repaired_expr} AS repaired",
    )
