"""Test which data a rollback shuffles, rewrites and preserves, using synthetic rides."""

import re
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from farelake.operators.skew import Lookup, join_by_group
from farelake.plans import rollback
from farelake.plans.build import build_from_rows
from farelake.plans.merge import merge_marts
from farelake.plans.tables import FACTS, LOCATIONS, STAGING
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.marts import assert_marts_match_rebuild
from tests.support.plans import get_query_plan
from tests.support.samples import LOADED_AT, staged, make_staging_df

BAD_FILE = {
    "source_file": "raw/bad.jsonl",
    "ingestion_timestamp": LOADED_AT + timedelta(hours=1),
}


def make_ride(day, latitude):
    return staged(pickup_datetime=f"2015-01-0{day} 08:00:00", dropoff_latitude=latitude)


GOOD_ROWS = [
    make_ride(1, 40.71),
    make_ride(1, 40.72),
    make_ride(2, 40.73),
    make_ride(3, 40.74),
]
BAD_ROWS = [
    row | BAD_FILE
    for row in (
        make_ride(1, 40.71),
        make_ride(2, 40.74),
        make_ride(2, 40.75),
        make_ride(2, 40.75),
    )
]


@pytest.fixture
def bad_files(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace(STAGING, make_staging_df(spark, GOOD_ROWS + BAD_ROWS))
        build_from_rows(txn, txn.written(STAGING))
    return make_staging_df(spark, BAD_ROWS)


def test_non_broadcast_joins_do_not_shuffle_full_rows(
    warehouse, bad_files, settings, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, *args, **options):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **options)

    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(rollback, "Lookup", partial(Lookup, limit=0))
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    plans.append(get_query_plan(rollback.roll_back_files(warehouse, bad_files)))

    shuffled_cols = " ".join(
        re.findall(
            r"\) Exchange\nInput (.*)\nArguments: .*ENSURE_REQUIREMENTS", "".join(plans)
        )
    )
    assert "longitude" in shuffled_cols
    assert "location_id" not in shuffled_cols and "fare_per_km" not in shuffled_cols


@pytest.mark.parametrize("limit", [0, 2])
def test_rollback_handles_skewed_dates_and_preserves_unaffected_audit_timestamps(
    spark, warehouse, bad_files, monkeypatch, limit
):
    facts_before, locations_before = (
        set(to_sorted_tuples(warehouse.read(table))) for table in (FACTS, LOCATIONS)
    )
    monkeypatch.setattr(rollback, "join_by_group", partial(join_by_group, limit=limit))

    assert to_sorted_tuples(
        rollback.roll_back_files(warehouse, bad_files), "model_name", "rollback_action"
    ) == [
        ("daily_metrics", "updated"),
        ("fact_rides", "deleted"),
        ("fact_rides", "deleted"),
        ("fact_rides", "updated"),
        ("location_dimension", "deleted"),
    ]
    assert_marts_match_rebuild(make_staging_df(spark, GOOD_ROWS), warehouse)
    assert len(facts_before & set(to_sorted_tuples(warehouse.read(FACTS)))) == 3
    assert set(to_sorted_tuples(warehouse.read(LOCATIONS))) < locations_before


def test_staging_and_locations_are_each_split_in_one_pass_without_sorting(
    warehouse, bad_files, settings, monkeypatch
):
    settings("spark.sql.shuffle.partitions", 5)
    writes = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, path, **options):
        conf_key = "spark.sql.maxConcurrentOutputFileWriters"
        conf = writer._df.sparkSession.conf
        assert (
            warehouse.spark.conf.get(conf_key, None) is None
        ), "other jobs in the session would see the setting"
        assert conf.get("spark.sql.shuffle.partitions") == "5"
        writes.append((path, get_query_plan(writer._df), conf.get(conf_key)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    rollback.roll_back_files(warehouse, bad_files)

    for table in (STAGING, LOCATIONS):
        [(path, max_writers)] = [
            (path, max_writers)
            for path, plan, max_writers in writes
            if f"._{table.name}_" in plan
        ]
        assert path.startswith(f"{warehouse.root}/{table.layer}/{table.name}/")
        assert int(max_writers) > 2


def test_rollback_handles_null_source_files_and_duplicate_or_null_rows(
    spark, warehouse
):
    null_row = dict.fromkeys(staged())
    retained_rows = [
        *GOOD_ROWS,
        *GOOD_ROWS,
        make_ride(2, 40.75) | {"source_file": None},
        null_row,
    ]
    with warehouse.change() as txn:
        txn.replace(
            STAGING,
            make_staging_df(
                spark, [*retained_rows, *BAD_ROWS, *BAD_ROWS, null_row | BAD_FILE]
            ),
        )
        build_from_rows(txn, txn.written(STAGING))

    report_df = rollback.roll_back_files(
        warehouse, make_staging_df(spark, [*BAD_ROWS, null_row])
    )
    assert to_sorted_tuples(report_df, "model_name", "rollback_action") == [
        ("daily_metrics", "updated"),
        ("fact_rides", "deleted"),
        ("fact_rides", "updated"),
        ("fact_rides", "updated"),
    ]
    assert_same_rows(warehouse.read(STAGING), make_staging_df(spark, retained_rows))
    assert_marts_match_rebuild(make_staging_df(spark, retained_rows), warehouse)


def test_load_succeeds_after_rolling_back_all_files(spark, warehouse, bad_files):
    rollback.roll_back_files(warehouse, make_staging_df(spark, GOOD_ROWS + BAD_ROWS))
    assert all(warehouse.read(table).isEmpty() for table in (STAGING, FACTS, LOCATIONS))

    batch_df = make_staging_df(spark, GOOD_ROWS)
    with warehouse.change() as txn:
        txn.append(STAGING, batch_df)
        merge_marts(txn, batch_df)
    assert_same_rows(warehouse.read(STAGING), batch_df)
    assert_marts_match_rebuild(batch_df, warehouse)


def test_load_date_filter_is_pushed_down_and_inclusive(spark, warehouse):
    start = datetime(2015, 2, 1, tzinfo=UTC)
    end = datetime(2015, 2, 3, tzinfo=UTC)
    epsilon = timedelta(microseconds=1)
    ingestion_times = {
        "early": start - epsilon,
        "first": start,
        "last": end - epsilon,
        "late": end,
        "unknown": None,
    }
    rows = [
        staged(source_file=name, ingestion_timestamp=time)
        for name, time in ingestion_times.items()
    ]
    warehouse.replace(STAGING, make_staging_df(spark, rows))

    files_df = rollback.find_files_loaded_between(
        warehouse, date(2015, 2, 1), date(2015, 2, 2)
    )
    assert to_sorted_tuples(files_df) == [("first",), ("last",)]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ingestion_timestamp",
        get_query_plan(files_df),
    )
    assert (
        rollback.find_files_loaded_between(warehouse, date.min, date.max).count() == 4
    )
