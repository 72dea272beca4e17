"""Check reports on small synthetic ride datasets against hand-computed results."""

from datetime import date, timedelta
from math import nan

import pytest

from farelake.models.gold import build_facts_from_staging
from farelake.reports import cleaning, demand, drift, fares, network
from tests.support.compare import to_sorted_tuples
from tests.support.samples import LOADED_AT, staged, make_staging_df

HOUR = timedelta(hours=1)
BROOKLYN = {"pickup_longitude": -73.95, "pickup_latitude": 40.68}


def make_distinct_rides(rides):
    """Append fractional seconds, which reports ignore, to pickup times so staging rows are not deduplicated."""
    return [
        row | {"pickup_datetime": f"{row['pickup_datetime']}.{n}"}
        for n, row in enumerate(rides)
    ]


def make_facts_df(spark, rides):
    return build_facts_from_staging(make_staging_df(spark, make_distinct_rides(rides)))


def test_fare_outliers_exclude_boundary_values_and_small_groups(spark):
    # Of the 20 valid fares, Q1 (5th) is 10.1 and Q3 (15th) is 10.3, so the IQR outlier bounds are 9.5 and 10.9.
    manhattan_fares = [
        9.49,
        9.5,
        10.0,
        10.0,
        10.1,
        *[10.2] * 9,
        10.3,
        10.4,
        10.4,
        10.4,
        10.9,
        10.91,
        None,
        -1.0,
    ]
    small_group_fares = [*[10.0] * 18, 500.0]
    rides = [staged(fare_amount=fare) for fare in manhattan_fares] + [
        staged(fare_amount=fare, **BROOKLYN) for fare in small_group_fares
    ]
    assert to_sorted_tuples(
        fares.fare_outliers(make_facts_df(spark, rides)).drop("ride_id")
    ) == [
        ("Manhattan", 3, 9.49, 10.1, 10.3, "low"),
        ("Manhattan", 3, 10.91, 10.1, 10.3, "high"),
    ]


def test_active_rides_span_midnight_with_exclusive_end_time(spark):
    times = [
        "20 23:50:00",
        "20 23:59:59",
        "21 00:04:59",
        "21 00:05:00",
        "21 12:00:00",
        "21 12:00:00",
        "21 12:14:59",
    ]
    rides = [staged(pickup_datetime=f"2015-01-{time}") for time in times]
    rides.append(staged(pickup_datetime="2015-01-21 00:05:00", **BROOKLYN))
    assert to_sorted_tuples(demand.peak_active_rides(make_facts_df(spark, rides))) == [
        ("Brooklyn", date(2015, 1, 21), 1, "2015-01-21 00:05:00"),
        ("Manhattan", date(2015, 1, 20), 2, "2015-01-20 23:59:59"),
        ("Manhattan", date(2015, 1, 21), 3, "2015-01-21 00:04:59"),
    ]


def test_hotspots_connect_diagonally_but_not_across_low_density_cells(spark):
    x, y = -36990, 20375
    pickup_counts = {
        (x, y): 2,
        (x + 1, y + 1): 3,
        (x + 2, y): 3,
        (x + 3, y): 1,
        (x + 4, y): 2,
    }
    rides = [
        staged(
            pickup_longitude=(cell_x + 0.5) / 500, pickup_latitude=(cell_y + 0.5) / 500
        )
        for (cell_x, cell_y), count in pickup_counts.items()
        for _ in range(count)
    ]
    assert to_sorted_tuples(network.pickup_hotspots(make_facts_df(spark, rides))) == [
        (x, y, 2, x + 1, y + 1, 3, 8),
        (x + 1, y + 1, 3, x + 1, y + 1, 3, 8),
        (x + 2, y, 3, x + 1, y + 1, 3, 8),
        (x + 4, y, 2, x + 4, y, 1, 2),
    ]


def test_cleaning_funnel_counts_events_by_latest_load_date_and_first_failed_check(
    spark,
):
    rows = [
        *(staged(ingestion_timestamp=LOADED_AT - 4 * HOUR), staged(), staged()),
        staged(pickup_datetime="soon", dropoff_latitude=nan),
        staged(pickup_datetime="soon", pickup_latitude=0.0),
        staged(pickup_latitude=0.0, fare_amount=0.0),
        staged(fare_amount=0.0, passenger_count=-1),
        staged(fare_amount=nan, passenger_count=None),
    ]
    assert to_sorted_tuples(cleaning.cleaning_funnel(make_staging_df(spark, rows))) == [
        (date(2015, 3, 1), 1, 1, 0, 0, 0, 0, 0, 0),
        (date(2015, 3, 2), 7, 1, 1, 1, 1, 3, 1, 1),
    ]


def test_drift_ignores_replays_and_requires_values_in_both_samples(spark):
    baseline_rides = [staged(fare_amount=float(fare)) for fare in range(1, 41)] + [
        staged(fare_amount=None, **BROOKLYN)
    ]
    new_rides = [
        staged(fare_amount=float(fare), passenger_count=None) for fare in range(31, 51)
    ]
    drift_df = drift.load_drift(
        make_facts_df(spark, baseline_rides),
        make_facts_df(spark, baseline_rides + new_rides),
        ["fare_amount", "passenger_count"],
    )
    assert to_sorted_tuples(drift_df) == [
        ("ALL", "fare_amount", 40, 20, pytest.approx(0.75), True),
        ("ALL", "passenger_count", 41, 0, None, None),
        ("Brooklyn", "fare_amount", 0, 0, None, None),
        ("Brooklyn", "passenger_count", 1, 0, None, None),
        ("Manhattan", "fare_amount", 40, 20, pytest.approx(0.75), True),
        ("Manhattan", "passenger_count", 40, 0, None, None),
    ]
