"""Remove the rows of bad lake files from staging and roll back their changes to the marts."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit

from farelake.functions.geo import PICKUP_IN_AREA
from farelake.functions.keys import ride_id
from farelake.functions.times import utc_date, utc_midnight
from farelake.models.base import normalize_columns, aggregate_by_event
from farelake.models.gold import (
    daily_metrics,
    build_location_rows,
    explode_ride_endpoints,
)
from farelake.models.scope import filter_by_pickup_dates
from farelake.models.silver import IS_VALID_RIDE, PICKUP_DATE, silver_rides
from farelake.operators.skew import Lookup, join_by_group
from farelake.plans.merge import replace_daily_metrics
from farelake.plans.tables import DAILY, FACTS, LOCATIONS, STAGING
from farelake.schemas import COORDINATES
from farelake.sources.scratch import materialize
from farelake.sources.warehouse import (
    Change,
    Relation,
    Warehouse,
    collect_distinct_dates,
    filter_by_dates,
)

_POINT_COLUMNS = ["longitude", "latitude"]
_DETAIL_COLUMN_TYPES = {
    "ingestion_timestamp": "TIMESTAMP",
    "total_rides": "BIGINT",
    "total_fare_revenue": "DOUBLE",
}

# Bit flags for a point: stored in the dimension, endpoint of a deleted ride, endpoint of a remaining ride.
_STORED, _VACATED, _IN_USE = 1, 2, 4


def find_files_loaded_between(
    warehouse: Warehouse, first: date, last: date
) -> DataFrame:
    """Return the ``source_file`` of each staging row ingested between the given UTC dates, inclusive."""
    date_predicate = (
        f"{utc_date('ingestion_timestamp')} BETWEEN DATE '{first}' AND DATE '{last}'"
    )
    # The date predicate cannot be pushed down to the Parquet scan. These bounds can, skipping files from other loads.
    start = utc_midnight(f"DATE '{first}'")
    end = utc_midnight(f"DATE '{last}' + 1")
    candidates = warehouse.read(STAGING).filter(
        f"ingestion_timestamp BETWEEN {start} AND {end}"
    )
    return candidates.filter(date_predicate).select("source_file")


def roll_back_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Remove all rows of each ``source_file`` and return the gold rows that were ``deleted`` or ``updated``.

    A ride is deleted if it has no staging rows left; otherwise it reverts to its latest remaining row. Only
    the affected pickup dates are rebuilt. All four tables are published atomically, so an interrupted
    rollback changes nothing. The operation is idempotent. Incremental loads do not reload the files;
    a full refresh does, unless they have been removed from the lake.
    """
    with warehouse.change() as change:
        staging = warehouse.read(STAGING)
        facts = warehouse.read(FACTS)
        file_lookup = Lookup(
            files.select("source_file").distinct().withColumn("is_lost", lit(True)),
            ["source_file"],
        )
        removed_rows = change.sift(
            STAGING,
            file_lookup.join_to(staging, "left").select(*staging.columns, "is_lost"),
            "is_lost",
        )

        days = collect_distinct_dates(
            silver_rides(
                removed_rows.selectExpr(*normalize_columns(removed_rows.columns))
            ),
            "pickup_date",
        )
        affected_rides = materialize(
            _find_affected_rides(
                removed_rows, filter_by_pickup_dates(change.written(STAGING), days)
            )
        )
        rides = join_by_group(
            filter_by_dates(facts, "pickup_date", days),
            affected_rides,
            "pickup_date",
            ["ride_id"],
            "left",
        )
        change.replace_days(
            FACTS, _get_remaining_rides(rides).select(*facts.columns), days
        )

        result_columns = [
            "ride_id",
            "pickup_date",
            *COORDINATES,
            "ingestion_timestamp",
            "latest_left",
            "is_gone",
        ]
        affected_facts = materialize(
            rides.filter("is_gone IS NOT NULL").select(result_columns)
        )
        deleted = affected_facts.filter("is_gone")
        remaining = facts.filter(~facts["pickup_date"].isin(days)).unionByName(
            change.written(FACTS)
        )
        reports = [
            _build_ride_report(affected_facts),
            _delete_orphaned_locations(change, deleted, remaining),
            _restate_daily_metrics(
                change, collect_distinct_dates(deleted, "pickup_date")
            ),
        ]
    return reduce(DataFrame.unionByName, reports)


def _find_affected_rides(
    removed_rows: DataFrame, remaining_rows: DataFrame
) -> DataFrame:
    """Return the rides that had at least one staging row removed.

    ``is_gone`` is true if no rows remain; otherwise ``latest_left`` is the latest remaining ingestion timestamp.
    """
    flagged_rows = removed_rows.withColumn("is_lost", lit(True)).unionByName(
        remaining_rows.withColumn("is_lost", lit(False))
    )
    events = aggregate_by_event(
        flagged_rows.filter(PICKUP_IN_AREA),
        expr("bool_or(is_lost) AS is_affected"),
        expr("bool_and(is_lost) AS is_gone"),
        expr("max(IF(is_lost, NULL, ingestion_timestamp)) AS latest_left"),
    )
    return events.filter(f"is_affected AND {IS_VALID_RIDE}").selectExpr(
        f"{ride_id()} AS ride_id",
        f"{PICKUP_DATE} AS pickup_date",
        "is_gone",
        "latest_left",
    )


def _get_remaining_rides(rides: DataFrame) -> DataFrame:
    update_exprs = {"ingestion_timestamp": "latest_left"} | dict.fromkeys(
        ("processed_at", "gold_at"), "current_timestamp()"
    )
    columns = {
        name: expr(f"IF(is_gone IS NULL, {name}, {value})")
        for name, value in update_exprs.items()
    }
    return rides.filter("is_gone IS NOT TRUE").withColumns(columns)


def _build_ride_report(affected_facts: DataFrame) -> DataFrame:
    changed = affected_facts.filter("latest_left IS DISTINCT FROM ingestion_timestamp")
    rides = changed.selectExpr("ride_id", "latest_left AS ingestion_timestamp")
    return _build_change_report(rides, FACTS, "ride_id", "ingestion_timestamp")


def _delete_orphaned_locations(
    change: Change, deleted: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Delete the locations referenced only by deleted rides.

    Uses a single shuffle keyed on the coordinates. IDs and zones make up most of the table's size, so they
    are recomputed from the coordinates instead of being shuffled.
    """
    role_dfs = [
        change.warehouse.read(LOCATIONS).selectExpr(
            *_POINT_COLUMNS, f"{_STORED} AS role", "loaded_at"
        ),
        explode_ride_endpoints(deleted).selectExpr(
            *_POINT_COLUMNS, f"{_VACATED} AS role", "NULL AS loaded_at"
        ),
        explode_ride_endpoints(remaining).selectExpr(
            *_POINT_COLUMNS, f"{_IN_USE} AS role", "NULL AS loaded_at"
        ),
    ]
    by_point = reduce(DataFrame.unionByName, role_dfs).groupBy(_POINT_COLUMNS)
    points = by_point.agg(
        bit_or("role").alias("roles"), F.max("loaded_at").alias("loaded_at")
    )
    locations = build_location_rows(
        points.filter(f"roles & {_STORED} > 0"),
        f"roles = {_STORED | _VACATED} AS is_unused",
    )
    return _build_change_report(
        change.sift(LOCATIONS, locations, "is_unused"), LOCATIONS, "location_id"
    )


def _restate_daily_metrics(change: Change, days: list[date]) -> DataFrame:
    before = replace_daily_metrics(
        change,
        daily_metrics(filter_by_dates(change.written(FACTS), "pickup_date", days)),
        days,
    )
    after = before.select("pickup_date").join(
        change.written(DAILY), "pickup_date", "left"
    )
    return _build_change_report(
        after, DAILY, "pickup_date", "total_rides", "total_fare_revenue"
    )


def _build_change_report(
    rows: DataFrame, model: Relation, key: str, *detail_columns: str
) -> DataFrame:
    """Report each row as ``updated`` if its first detail column is non-null, otherwise as ``deleted``."""
    is_updated = f"{detail_columns[0]} IS NOT NULL" if detail_columns else "false"
    return rows.selectExpr(
        f"'{model.name}' AS model_name",
        f"string({key}) AS row_key",
        f"IF({is_updated}, 'updated', 'deleted') AS rollback_action",
        *(
            name if name in detail_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _DETAIL_COLUMN_TYPES.items()
        ),
    )
