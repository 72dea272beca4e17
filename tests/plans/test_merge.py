from datetime import timedelta

import pytest

from farelake.plans.build import build_from_rows
from farelake.plans.merge import merge_marts
from farelake.plans.rollback import roll_back_files
from farelake.plans.tables import FACTS, STAGING
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.marts import assert_marts_match_rebuild
from tests.support.samples import LOADED_AT, staged, make_staging_df

HOUR = timedelta(hours=1)


def make_ride(day, loaded_at=LOADED_AT, **overrides):
    return staged(
        pickup_datetime=f"2015-01-0{day} 08:00:00",
        ingestion_timestamp=loaded_at,
        **overrides,
    )


def test_merge_is_idempotent_and_matches_full_rebuild(spark, warehouse):
    history_df = make_staging_df(
        spark, [make_ride(1), make_ride(2), make_ride(3), make_ride(4)]
    )
    replays = [
        make_ride(1, LOADED_AT - HOUR),
        make_ride(1),
        make_ride(2, LOADED_AT + HOUR),
        make_ride(2, LOADED_AT + 2 * HOUR),
    ]
    batch_df = make_staging_df(
        spark,
        [
            *replays,
            make_ride(3, dropoff_latitude=40.8),
            make_ride(5),
            staged(pickup_datetime=None),
        ],
    )
    with warehouse.change() as txn:
        txn.replace(STAGING, history_df)
        build_from_rows(txn, history_df)

    with pytest.raises(InterruptedError), warehouse.change() as txn:
        merge_marts(txn, batch_df)
        raise InterruptedError
    with warehouse.change() as txn:
        merge_result = merge_marts(txn, batch_df)
    actions = [
        (pickup_date.day, action)
        for pickup_date, action in to_sorted_tuples(
            merge_result.changes, "pickup_date", "merge_action"
        )
    ]
    assert actions == [(2, "updated"), (3, "inserted"), (5, "inserted")]
    assert_marts_match_rebuild(history_df.union(batch_df), warehouse)

    merged_rows = to_dicts(warehouse.read(FACTS))
    with warehouse.change() as txn:
        assert merge_marts(txn, batch_df).days == []
    assert_same_rows(warehouse.read(FACTS), merged_rows)
    assert_marts_match_rebuild(history_df.union(batch_df), warehouse)


def test_merge_spanning_all_dates_writes_only_upserted_rows(spark, warehouse):
    def count_stored_rows():
        return spark.read.parquet(
            f"{warehouse.root}/gold/fact_rides", recursiveFileLookup=True
        ).count()

    days = range(1, 10)
    history_df = make_staging_df(
        spark,
        [
            make_ride(day, fare_amount=float(fare))
            for day in days
            for fare in range(100)
        ],
    )
    late_and_replayed = [
        make_ride(day, LOADED_AT + HOUR, fare_amount=fare)
        for day in days
        for fare in (0.5, 1.0)
    ]
    batch_df = make_staging_df(spark, late_and_replayed)
    with warehouse.change() as txn:
        txn.replace(STAGING, history_df)
        build_from_rows(txn, history_df)
    for _ in range(2):
        with warehouse.change() as txn:
            merge_marts(txn, batch_df)
        assert count_stored_rows() == 900 + len(late_and_replayed)
    assert_marts_match_rebuild(history_df.union(batch_df), warehouse)


def test_file_rollback_reverts_merge_and_is_idempotent(spark, warehouse):
    history_df = make_staging_df(spark, [make_ride(1), make_ride(2)])
    bad_rows = [
        make_ride(1, LOADED_AT + HOUR),
        make_ride(2, fare_amount=30.0),
        make_ride(3, dropoff_latitude=40.8),
    ]
    batch_df = make_staging_df(
        spark, [row | {"source_file": "raw/bad.jsonl"} for row in bad_rows]
    )
    with warehouse.change() as txn:
        txn.replace(STAGING, history_df.union(batch_df))
        build_from_rows(txn, history_df)
    with warehouse.change() as txn:
        merge_marts(txn, batch_df)

    assert to_sorted_tuples(roll_back_files(warehouse, batch_df).drop("row_key")) == [
        ("daily_metrics", "deleted", None, None, None),
        ("daily_metrics", "updated", None, 1, 11.5),
        ("fact_rides", "deleted", None, None, None),
        ("fact_rides", "deleted", None, None, None),
        ("fact_rides", "updated", LOADED_AT, None, None),
        ("location_dimension", "deleted", None, None, None),
    ]
    assert roll_back_files(warehouse, batch_df).isEmpty()
    assert_same_rows(warehouse.read(STAGING), history_df)
    assert_marts_match_rebuild(history_df, warehouse)
