"""Business filters that restrict rides to a date range and a bounding box."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.functions.geo import BUSINESS_AREA, PICKUP, SERVICE_AREA, BoundingBox

_DATE_OVERRIDES = {"filter_start_date": "first_date", "filter_end_date": "last_date"}
_BOX_OVERRIDES = {
    "filter_min_lon": "west",
    "filter_max_lon": "east",
    "filter_min_lat": "south",
    "filter_max_lat": "north",
}


@dataclass(frozen=True)
class Scope:
    """A pickup date range and bounding box, both inclusive. A bound left as ``None`` is not applied."""

    first_date: date | None = None
    last_date: date | None = None
    box: BoundingBox | None = None

    def __post_init__(self) -> None:
        if self.first_date and self.last_date and self.first_date > self.last_date:
            raise ValueError(
                f"the window starts on {self.first_date}, after its end on {self.last_date}"
            )

    @classmethod
    def from_json(cls, text: str) -> "Scope":
        """Read overrides such as ``{"filter_start_date": "2015-01-01", "filter_min_lon": -74.05}``."""
        overrides = json.loads(text)
        if not isinstance(overrides, dict):
            raise ValueError("overrides must be a JSON object")
        if (
            unknown_keys := overrides.keys()
            - _DATE_OVERRIDES.keys()
            - _BOX_OVERRIDES.keys()
        ):
            raise ValueError(f"unknown overrides: {', '.join(sorted(unknown_keys))}")
        values = {key: str(value) for key, value in overrides.items()}
        dates = {
            field: date.fromisoformat(values[key])
            for key, field in _DATE_OVERRIDES.items()
            if key in values
        }
        bounds = {
            field: float(values[key])
            for key, field in _BOX_OVERRIDES.items()
            if key in values
        }
        return cls(**dates, box=replace(SERVICE_AREA, **bounds) if bounds else None)

    def narrow(self, rides: DataFrame) -> DataFrame:
        """Filter silver or fact rides to the scope. On the stored facts, the date filters prune partitions."""
        if self.first_date:
            rides = rides.filter(col("pickup_date") >= self.first_date)
        if self.last_date:
            rides = rides.filter(col("pickup_date") <= self.last_date)
        return self.candidates(rides)

    def candidates(self, staging: DataFrame) -> DataFrame:
        """Filter staging rows to the scope, using predicates that are pushed down to the Parquet scan.

        A parseable pickup time starts with its date, so string order matches date order.
        """
        if self.first_date:
            staging = staging.filter(col("pickup_datetime") >= f"{self.first_date}")
        if self.last_date:
            staging = staging.filter(col("pickup_datetime") < f"{self.last_date}~")
        return staging.filter(self.box.holds(*PICKUP)) if self.box else staging


def filter_by_pickup_dates(
    df: DataFrame, dates: Iterable[date], max_ranges: int = 16
) -> DataFrame:
    """Keep the rows whose pickup time starts with one of the dates, using predicate pushdown.

    The Parquet scan receives up to ``max_ranges`` string ranges, which skip the longest gaps between the dates.
    """
    dates = sorted(set(dates))
    if not dates:
        return df.limit(0)
    gaps = [(start, end) for start, end in pairwise(dates) if (end - start).days > 1]
    longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = [
        dates[0],
        *(day for gap in sorted(longest_gaps) for day in gap),
        dates[-1],
    ]
    range_predicates = map(
        "(pickup_datetime >= '{}' AND pickup_datetime < '{}~')".format,
        bounds[::2],
        bounds[1::2],
    )
    date_literals = ", ".join(f"'{day}'" for day in dates)
    return df.filter(
        f"({' OR '.join(range_predicates)}) AND left(pickup_datetime, 10) IN ({date_literals})"
    )


ALL_RIDES = Scope()
BUSINESS_SCOPE = Scope(date(2015, 1, 1), date(2015, 1, 31), BUSINESS_AREA)
