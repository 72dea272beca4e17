"""Model tests on eleven synthetic staging rows with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from farelake.models.base import base_rides
from farelake.models.gold import (
    daily_metrics,
    build_facts_from_staging,
    location_dimension,
)
from farelake.schemas import EVENT_FIELDS
from tests.support.compare import to_sorted_tuples
from tests.support.samples import LOADED_AT, staged, make_staging_df

EVENTS = [
    ("2015-01-10 14:32:00", -73.982, 40.764, -73.991, 40.75, 2, 12.5),
    ("2015-01-10 23:59:59 UTC", -74.0, 40.7, -74.0, 40.7, 2, 2.5),
    ("2015-01-10 08:00:00", -73.95, 40.68, -73.96, 40.82, 0, -5.0),
    ("2015-01-11 00:00:00", -73.9, 40.8, -73.9, 40.91, 208, 30.0),
    ("2015-01-11 09:15:00", -73.87, 40.77, -73.96, 40.87, 1, 20.25),
    ("2015-01-12 06:00:00", -74.15, 40.58, -74.1, 40.6, None, None),
    ("2015-01-13 12:00:00", -73.78, 40.64, 0.0, 0.0, 1, 52.0),
    ("2015-01-13 13:00:00", 0.0, 0.0, -73.98, 40.75, 1, 8.0),
    ("2015-01-13 14:00:00", -73.98, 40.75, -73.97, None, 1, 8.0),
    (None, -73.98, 40.75, -73.97, 40.76, 1, 8.0),
]
REPLAYED_AT = LOADED_AT + timedelta(hours=1)


@pytest.fixture(scope="module")
def staging(spark):
    rows = [staged(**dict(zip(EVENT_FIELDS, event))) for event in EVENTS]
    return make_staging_df(
        spark, [*rows, rows[0] | {"ingestion_timestamp": REPLAYED_AT}]
    )


@pytest.fixture(scope="module")
def facts(staging):
    return build_facts_from_staging(staging)


def test_deduplication_keeps_latest_ingestion_timestamp(staging):
    ingestion_times = to_sorted_tuples(
        base_rides(staging), "pickup_datetime", "ingestion_timestamp"
    )
    assert len(ingestion_times) == 10
    assert dict(ingestion_times)["2015-01-10 14:32:00"] == REPLAYED_AT


def test_ride_id_is_hash_of_raw_event(facts):
    assert [
        ride_id for _, ride_id in to_sorted_tuples(facts, "pickup_datetime", "ride_id")
    ] == [
        "7d2e9c4e75712817068e36b99c05a526",
        "7e4a80a7e60def7a126b952cdc2cf5c1",
        "1fe7ba195c305eb47c5db5e03b4ff2a5",
        "51fe5592e3da8aff607ca78a0887e53d",
        "6936416094cc25e046ffcdf0c6933a19",
        "ddf7f5d251d44b9540c0968abb8a93ed",
        "bbc45973584c0443e969304c79d3b5de",
    ]


def test_facts_include_borough_calendar_and_ratio_columns(facts):
    dimension_cols = ("pickup_day_of_week", "pickup_hour", "borough_approximation")
    assert to_sorted_tuples(
        facts, *dimension_cols, "trip_distance_km", "implied_speed_kmh", "fare_per_km"
    ) == [
        (0, 0, "Bronx", 12.21, 780.0, 2.46),
        (0, 9, "Queens", 13.43, 0.0, 1.51),
        (1, 6, "Staten Island", 4.76, None, None),
        (2, 12, "Unknown", 7679.07, 0.0, 0.01),
        (6, 8, "Brooklyn", 15.56, None, None),
        (6, 14, "Manhattan", 1.73, 0.0, 7.23),
        (6, 23, "Manhattan", 0.0, 0.0, None),
    ]


def test_daily_metrics_ignore_nulls_and_round_half_up(facts):
    assert to_sorted_tuples(daily_metrics(facts).drop("aggregated_at")) == [
        (date(2015, 1, 10), 6, 3, 1, 15.0, 7.5, 2.5, 12.5, 5.76, 17.29, 2.0, 0.87),
        (
            date(2015, 1, 11),
            0,
            2,
            2,
            50.25,
            25.13,
            20.25,
            30.0,
            12.82,
            25.64,
            104.5,
            1.96,
        ),
        (date(2015, 1, 12), 1, 1, 0, None, None, None, None, 4.76, 4.76, None, None),
        (
            date(2015, 1, 13),
            2,
            1,
            1,
            52.0,
            52.0,
            52.0,
            52.0,
            7679.07,
            7679.07,
            1.0,
            0.01,
        ),
    ]


def test_location_dimension_deduplicates_points_and_assigns_zones(facts):
    locations = to_sorted_tuples(
        location_dimension(facts),
        "longitude",
        "latitude",
        "location_id",
        "borough_approximation",
    )
    assert (
        -74.0,
        40.7,
        "a77faa7fb3f7e9cbdab0ca6b7a445d39",
        "Manhattan South",
    ) in locations
    assert Counter(zone for *_, zone in locations) == {
        "Manhattan South": 3,
        "Manhattan Midtown": 1,
        "Manhattan North": 1,
        "Bronx": 1,
        "Queens": 2,
        "Brooklyn": 5,
    }


def test_strict_mode_raises_only_on_unparseable_timestamp(spark, staging):
    assert build_facts_from_staging(staging, strict=True).count() == 7
    malformed_df = staging.union(
        make_staging_df(spark, [staged(pickup_datetime="20/01/2015")])
    )
    assert build_facts_from_staging(malformed_df).count() == 7
    with pytest.raises(PySparkException, match="unreadable pickup time: 20/01/2015"):
        build_facts_from_staging(malformed_df, strict=True).count()
