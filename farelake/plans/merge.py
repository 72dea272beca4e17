"""Incrementally merge a new load into the marts. Write volume scales with the load, not the history.

Each step is idempotent and produces the same table as a full rebuild over all loads.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from farelake.models.gold import (
    daily_metrics,
    build_facts_from_staging,
    location_dimension,
)
from farelake.plans.build import record_marts_watermark
from farelake.plans.tables import DAILY, FACTS, LOCATIONS
from farelake.session import run_concurrently
from farelake.sources.scratch import materialize
from farelake.sources.warehouse import Change, collect_distinct_dates, filter_by_dates


@dataclass(frozen=True)
class FactMergeResult:
    """The inserted and updated rides with their ``merge_action``, and the affected pickup dates (``days``)."""

    changes: DataFrame
    days: list[date]

    def inserted(self) -> DataFrame:
        return self.changes.filter("merge_action = 'inserted'").drop("merge_action")


def merge_facts(change: Change, staged: DataFrame) -> FactMergeResult:
    """Upsert rides: append new ones and advance the ingestion time of existing ones, without rewriting stored rows.

    A ride's id determines its pickup date, so only the load's dates are read. The other marts are marked
    stale unless the caller also merges into them and then calls ``record_marts_watermark``.
    """
    incoming = materialize(build_facts_from_staging(staged))
    existing = change.warehouse.read_or_empty(
        FACTS, incoming, collect_distinct_dates(incoming, "pickup_date")
    )
    action = when(col("known_since").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        incoming.join(
            existing.selectExpr("ride_id", "ingestion_timestamp AS known_since"),
            "ride_id",
            "left",
        )
        .filter("known_since IS NULL OR ingestion_timestamp > known_since")
        .select(*incoming.columns, action.alias("merge_action"))
    )
    merge = FactMergeResult(changes, collect_distinct_dates(changes, "pickup_date"))
    change.append(FACTS, merge.inserted())
    updated = changes.filter("merge_action = 'updated'")
    change.advance(FACTS, updated, ["pickup_date", "ride_id"], "ingestion_timestamp")
    record_marts_watermark(change, None)
    return merge


def add_locations(change: Change, rides: DataFrame) -> None:
    """Append ride endpoints missing from the location dimension. Existing rows are never rewritten."""
    join_keys = ["longitude", "latitude"]
    incoming = materialize(location_dimension(rides))
    # A direct anti join can only broadcast the dimension. Semi-joining first avoids shuffling it for a small load.
    existing = change.warehouse.read_or_empty(LOCATIONS, incoming).join(
        incoming, join_keys, "left_semi"
    )
    change.append(
        LOCATIONS,
        incoming.join(existing, join_keys, "left_anti").select(*incoming.columns),
    )


def restate_days(change: Change, merge: FactMergeResult) -> DataFrame:
    """Recompute daily metrics for the dates with rides inserted by a merge in the same change.

    Return those dates with their previous totals, ``rides_before`` and ``revenue_before``.
    """
    inserted = merge.inserted()
    days = collect_distinct_dates(inserted, "pickup_date")
    restated = daily_metrics(
        change.warehouse.read_or_empty(FACTS, inserted, days).unionByName(inserted)
    )
    previous_metrics = replace_daily_metrics(change, restated, days)
    return (
        inserted.select("pickup_date")
        .distinct()
        .join(previous_metrics, "pickup_date", "left")
        .selectExpr(
            "pickup_date",
            "coalesce(total_rides, 0) AS rides_before",
            "total_fare_revenue AS revenue_before",
        )
    )


def replace_daily_metrics(
    change: Change, restated: DataFrame, days: list[date]
) -> DataFrame:
    """Overwrite the metrics for the given days with ``restated``, and return the replaced rows."""
    existing = change.warehouse.read_or_empty(DAILY, restated)
    change.replace(
        DAILY, existing.filter(~col("pickup_date").isin(days)).unionByName(restated)
    )
    return filter_by_dates(existing, "pickup_date", days)


def merge_marts(change: Change, staged: DataFrame) -> FactMergeResult:
    """Merge a load into all three marts, which must already reflect the same set of rides."""
    merge = merge_facts(change, staged)
    run_concurrently(
        change.warehouse.spark,
        partial(add_locations, change, merge.inserted()),
        partial(restate_days, change, merge),
    )
    return merge
