"""Timestamp strings are parsed as wall-clock times, regardless of their suffix or the session time zone."""

from datetime import UTC, date, datetime

from farelake.functions import times
from tests.support.compare import to_sorted_tuples

VALID_TIMESTAMPS = {
    "2015-01-20 09:10:00": "2015-01-20 09:10:00",
    "2015-01-31T23:59:59-05:00": "2015-01-31 23:59:59",
    "2015-01-20 09:10:00.999 UTC": "2015-01-20 09:10:00",
    "2015-03-08 02:30:00": "2015-03-08 02:30:00",
    "2014-11-02 01:30:00Z": "2014-11-02 01:30:00",
    "1969-12-31 23:59:59": "1969-12-31 23:59:59",
}
INVALID_TIMESTAMPS = [
    "",
    "nan",
    "2015-01-20",
    "20/01/2015 09:10:00",
    "2015-02-30 09:10:00",
    "2015-01-20 24:00:00",
    None,
]


def test_only_valid_timestamps_round_trip_through_epoch_seconds(spark):
    raw_df = spark.createDataFrame([*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS], "string")
    parsed_df = raw_df.selectExpr(
        "value",
        f"{times.format_epoch_seconds(times.parse_epoch_seconds('value'))} AS time",
    )
    assert dict(to_sorted_tuples(parsed_df)) == VALID_TIMESTAMPS | dict.fromkeys(
        INVALID_TIMESTAMPS
    )


def test_date_and_day_of_week_use_utc(spark):
    timestamps = [
        datetime(2015, 3, 2, 0, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    dates_df = spark.createDataFrame(timestamps, "timestamp").selectExpr(
        f"{times.utc_date('value')} AS day"
    )
    assert to_sorted_tuples(dates_df.selectExpr("day", times.day_of_week("day"))) == [
        (date(1969, 12, 31), 3),
        (date(2015, 3, 2), 1),
    ]
