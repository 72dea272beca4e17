"""Check CSV, topic and lake ingestion into staging and marts against a pure-Python reference implementation."""

import re
from datetime import date
from math import isfinite

import pytest
from farelake.queries import marts
from tests.queries.cases import parametrize_queries
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.samples import LOADED_AT

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@parametrize_queries(marts.full_refresh)
def test_full_refresh_publishes_daily_metrics_for_entire_lake(result, data):
    staging_rows = plain.parse_lake_objects(data.rows("lake_objects"))
    assert_same_rows(result, data.sql("daily_metrics", staging_rows))


@parametrize_queries(marts.csv_to_marts)
def test_builds_borough_report_from_csv_exports(result, data):
    staging_rows = [
        event | {"ingestion_timestamp": LOADED_AT}
        for event in plain.parse_csv_events(data.rows("ride_csv_lines"))
    ]
    assert_same_rows(result, data.sql("borough_report", staging_rows))
