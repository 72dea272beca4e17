"""Streaming results after incremental input, restarts and batch replays match a single run over the full input."""

import time
from functools import partial

import pytest

from farelake.plans import tables
from farelake.plans.build import build_models
from farelake.session import run_concurrently
from farelake.sources.lake import open_lake
from farelake.sources.topic import FolderTopic
from farelake.sources.warehouse import Warehouse
from farelake.streaming import events, latency, monitors, sessions
from farelake.streaming.refresh import start_loading, start_refreshing
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.marts import assert_marts_match_rebuild
from tests.support.samples import make_edge_case_tables, message, record, write_files
from tests.support.snapshot import write_table

SAMPLES = make_edge_case_tables()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse", prefix=f"{tmp_path.name}_")


def delete_last_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was published."""
    last_commit = max(tmp_path.glob("warehouse/_checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("start", "table", "varying"),
    [
        (events.start_distinct_events, tables.DISTINCT_EVENTS, ["ingestion_timestamp"]),
        (events.start_live_facts, tables.FACTS, tables.AUDIT_TIMESTAMP_COLUMNS),
        (monitors.start_hourly_demand, tables.HOURLY_DEMAND, []),
        (monitors.start_topic_health, tables.TOPIC_HEALTH, []),
        (sessions.start_pickup_sessions, tables.SESSION_PIECES, []),
    ],
)
def test_topic_jobs_match_single_run_after_restart(
    spark, warehouse, tmp_path, start, table, varying
):
    messages = SAMPLES["ride_messages"]
    baseline = Warehouse.temporary(spark)

    def run_stream(topic_name, target, batch_number, rows):
        write_table(
            tmp_path / f"{topic_name}/{batch_number}.parquet", "ride_messages", rows
        )
        start(FolderTopic(spark, f"{tmp_path}/{topic_name}"), target).awaitTermination()

    def run_with_restart():
        run_stream("pieces", warehouse, 1, messages[1::2])
        delete_last_commit(tmp_path)
        run_stream("pieces", warehouse, 2, messages[::2])

    run_concurrently(
        spark, run_with_restart, partial(run_stream, "whole", baseline, 1, messages)
    )
    assert_same_rows(
        warehouse.read(table).drop(*varying), baseline.read(table).drop(*varying)
    )


def test_landing_latency_is_independent_of_arrival_order(spark, warehouse, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    lake = open_lake(spark, f"{tmp_path}/lake.parquet")
    for part in (1, 0):
        write_table(
            tmp_path / f"topic/{part}.parquet",
            "ride_messages",
            SAMPLES["ride_messages"][part::2],
        )
        write_table(
            tmp_path / f"lake.parquet/{part}.parquet",
            "lake_objects",
            SAMPLES["lake_objects"][part::2],
        )
        latency.start_landing_latency(topic, lake, warehouse).awaitTermination()

    baseline = Warehouse.temporary(spark)
    latency.start_landing_latency(topic, lake, baseline).awaitTermination()
    assert_same_rows(
        warehouse.read(tables.MESSAGE_LATENCY), baseline.read(tables.MESSAGE_LATENCY)
    )


def test_each_lake_file_is_loaded_once(spark, warehouse, tmp_path):
    lake = open_lake(spark, f"{tmp_path}/lake")
    write_files(tmp_path, {"lake/raw/a.jsonl": f"{record()}\n{record()}"})
    start_loading(lake, warehouse).awaitTermination()
    delete_last_commit(tmp_path)
    write_files(tmp_path, {"lake/raw/depot/b.jsonl": record()})
    start_loading(lake, warehouse).awaitTermination()

    expected = [("raw/a.jsonl", 2), ("raw/depot/b.jsonl", 1)]
    assert (
        to_sorted_tuples(warehouse.read(tables.STAGING).groupBy("source_file").count())
        == expected
    )
    assert (
        to_sorted_tuples(warehouse.read(tables.LOADED_FILES), "source_file", "records")
        == expected
    )


def test_triggered_refreshes_restate_past_dates_and_process_backlog_in_one_batch(
    spark, warehouse, tmp_path
):
    lake = open_lake(spark, f"{tmp_path}/lake")
    write_files(tmp_path, {"lake/raw/blank.jsonl": "\n", "a.jsonl": record()})
    stream = start_refreshing(lake, warehouse, every="200 milliseconds")
    stream.processAllAvailable()
    assert not warehouse.has(tables.STAGING)
    (tmp_path / "a.jsonl").rename(tmp_path / "lake/raw/a.jsonl")
    while not warehouse.has(tables.DAILY):
        stream.processAllAvailable()
    stream.stop()

    later_ride = record(pickup_datetime="2015-03-01 10:00:00")
    write_files(
        tmp_path,
        {
            "lake/raw/b.jsonl": f"{record()}\n{later_ride}",
            "lake/raw/c.jsonl": record(fare_amount=20),
        },
    )
    stream = start_refreshing(lake, warehouse, every=None)
    stream.awaitTermination()

    assert [progress["batchId"] for progress in stream.recentProgress] == [2]
    assert [
        rides
        for _, rides in to_sorted_tuples(
            warehouse.read(tables.DAILY), "pickup_date", "total_rides"
        )
    ] == [2, 1]
    assert warehouse.read(tables.STAGING).count() == 4
    assert_marts_match_rebuild(warehouse.read(tables.STAGING), warehouse)


def test_hidden_files_added_before_or_during_a_run_are_loaded_once(
    spark, warehouse, tmp_path
):
    lake = open_lake(spark, f"{tmp_path}/lake")
    write_files(
        tmp_path,
        {
            "lake/raw/_b.jsonl": record(),
            "lake/raw/_fleet/d.jsonl": record(),
            "c": record(),
        },
    )
    stream = start_loading(lake, warehouse, every="1 second")
    stream.processAllAvailable()
    (tmp_path / "c").rename(tmp_path / "lake/raw/.c.jsonl")
    deadline = time.monotonic() + 120
    while (
        warehouse.read(tables.LOADED_FILES).count() < 3 and time.monotonic() < deadline
    ):
        stream.processAllAvailable()
    stream.stop()
    start_loading(lake, warehouse).awaitTermination()

    expected = [("raw/.c.jsonl",), ("raw/_b.jsonl",), ("raw/_fleet/d.jsonl",)]
    assert to_sorted_tuples(warehouse.read(tables.STAGING), "source_file") == expected


def test_refresh_updates_stale_marts_after_live_facts_are_written(
    spark, warehouse, tmp_path
):
    lake = open_lake(spark, f"{tmp_path}/lake")
    new_ride = record(dropoff_latitude=40.8)
    write_files(tmp_path, {"lake/raw/a.jsonl": record()})
    start_refreshing(lake, warehouse, every=None).awaitTermination()
    write_table(tmp_path / "topic/a.parquet", "ride_messages", [message(1, new_ride)])
    events.start_live_facts(
        FolderTopic(spark, f"{tmp_path}/topic"), warehouse
    ).awaitTermination()
    write_files(tmp_path, {"lake/raw/b.jsonl": new_ride})
    start_refreshing(lake, warehouse, every=None).awaitTermination()

    assert to_sorted_tuples(warehouse.read(tables.DAILY), "total_rides") == [(2,)]
    assert_marts_match_rebuild(warehouse.read(tables.STAGING), warehouse)
