"""Test row counts for each warehouse layer, using synthetic rides."""

import re
from math import nan

import pytest

from farelake.plans.build import define_views
from farelake.plans.tables import FACTS, STAGING
from farelake.queries.marts import selective_refresh
from tests.support.compare import to_sorted_tuples
from tests.support.plans import get_query_plan
from tests.support.samples import staged, make_staging_df
from tests.support.snapshot import Snapshot

VALID_ROWS = [staged(), staged(), staged(fare_amount=None), staged(fare_amount=nan)]
INVALID_ROWS = [
    dict.fromkeys(staged()),
    staged(pickup_datetime=None),
    staged(pickup_datetime="2015-02-30 10:00:00"),
    staged(pickup_longitude=0.0),
    staged(pickup_latitude=nan),
    staged(dropoff_latitude=None),
]


def publish_views(warehouse, rows, strict=False):
    with warehouse.change() as txn:
        txn.replace(STAGING, make_staging_df(warehouse.spark, rows))
        define_views(txn, strict=strict)


def scanned_tables(df):
    return sorted(
        re.findall(
            r"^\(\d+\) Scan parquet \S+\._(\w+?)_\d{12}_",
            get_query_plan(df),
            re.MULTILINE,
        )
    )


def test_selective_refresh_recounts_only_affected_models(spark, tmp_path):
    delta_rows = [
        staged(),
        staged(pickup_datetime="2015-03-01 10:00:00", dropoff_latitude=40.8),
    ]
    snapshot = Snapshot.create(
        tmp_path, rides_staging=VALID_ROWS + INVALID_ROWS, staging_delta=delta_rows
    )
    result_df = selective_refresh(spark, snapshot.folder)

    # Staging is scanned twice because it now has two parts: the attached table and the appended batch.
    assert scanned_tables(result_df) == ["fact_rides", "rides_staging", "rides_staging"]
    assert to_sorted_tuples(result_df) == [
        ("base_rides", False, 8, 9),
        ("daily_metrics", False, 1, 1),
        ("fact_rides", True, 2, 2),
        ("location_dimension", False, 2, 2),
        ("silver_rides", False, 2, 3),
    ]
