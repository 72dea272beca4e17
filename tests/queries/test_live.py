"""Check each streaming query's final output against a brute-force batch computation over all messages."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import floor

from farelake.queries import live
from farelake.schemas import COORDINATES, EVENT_FIELDS
from tests.queries.cases import parametrize_queries
from tests.support import plain
from tests.support.compare import assert_same_rows, to_sorted_tuples


def staged(data):
    return plain.parse_topic_messages(data.rows("ride_messages"))


@parametrize_queries(live.stream_dedup_events)
def test_stream_deduplicates_events(result, data):
    expected = [
        dict(zip(EVENT_FIELDS, event))
        for event in set(map(plain.event_of, staged(data)))
    ]
    assert_same_rows(result, expected, tolerance=0)


@parametrize_queries(live.stream_fact_upsert)
def test_streaming_fact_upsert_matches_batch_build(result, data):
    assert_same_rows(
        result, data.sql_table("fact_rides", staged(data)).select(result.column_names)
    )


@parametrize_queries(live.stream_hourly_demand)
def test_hourly_demand_counts_each_ride_once(result, data):
    group_columns = ("pickup_date", "pickup_hour", "borough_approximation")
    hourly_totals = defaultdict(Counter)
    for ride in data.sql("rides", staged(data)):
        totals = hourly_totals[tuple(ride[name] for name in group_columns)]
        totals.update(
            rides=1,
            passengers=ride["passenger_count"] or 0,
            fare_revenue=ride["fare_amount"] or 0.0,
        )

    expected = [
        dict(zip(group_columns, group_key)) | totals
        for group_key, totals in hourly_totals.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(live.stream_topic_health)
def test_topic_health_counts_each_message_in_six_sliding_windows(result, data):
    window_totals = defaultdict(Counter)
    for message in data.rows("ride_messages"):
        parse_error, record = plain.parse(message["msg_value"])
        is_incomplete = not parse_error and any(
            plain.cast_staging_fields(record)[name] is None
            for name in ("pickup_datetime", *COORDINATES)
        )
        sent_at = message["msg_time"]
        latest_window_start = sent_at.replace(
            minute=sent_at.minute // 10 * 10, second=0, microsecond=0
        )
        for step in range(6):
            window_totals[latest_window_start - timedelta(minutes=10 * step)].update(
                messages=1,
                value_bytes=len(message["msg_value"] or b""),
                rejected=bool(parse_error),
                incomplete=is_incomplete,
            )

    expected = [
        {"window_start": start, **totals} for start, totals in window_totals.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(live.stream_pickup_sessions)
def test_sessions_split_when_gap_exceeds_ten_minutes(result, data):
    pickups = sorted(
        (
            floor(ride["pickup_longitude"] * 1000),
            floor(ride["pickup_latitude"] * 1000),
            ride["pickup_time"],
        )
        for ride in data.sql("rides", staged(data))
    )
    sessions = []
    for x, y, time in pickups:
        if (
            not sessions
            or sessions[-1][0] != (x, y)
            or time - sessions[-1][1][-1] > timedelta(minutes=10)
        ):
            sessions.append(((x, y), []))
        sessions[-1][1].append(time)

    expected = [
        (*cell, str(times[0]), str(times[-1]), len(times)) for cell, times in sessions
    ]
    assert to_sorted_tuples(result) == expected


@parametrize_queries(live.stream_landing_latency)
def test_joins_each_message_to_earliest_lake_record_within_one_day(result, data):
    ingestions_by_event = defaultdict(set)
    for row in plain.parse_lake_objects(data.rows("lake_objects")):
        ingestions_by_event[plain.event_of(row)].add(
            (row["ingestion_timestamp"], row["source_file"])
        )

    expected = []
    for row in staged(data):
        sent_at = row["msg_time"]
        matches = [
            (ingested_at, object_key)
            for ingested_at, object_key in ingestions_by_event[plain.event_of(row)]
            if sent_at <= ingested_at <= sent_at + timedelta(days=1)
        ]
        landed_at, object_key = min(matches, default=(None, None))
        latency_ms = landed_at and (landed_at - sent_at) // timedelta(milliseconds=1)
        message_position = {name: row[name] for name in ("msg_partition", "msg_offset")}
        expected.append(
            message_position
            | {
                "object_key": object_key,
                "landed_at": landed_at,
                "latency_ms": latency_ms,
            }
        )
    assert_same_rows(result, expected)
