"""Compare warehouse marts with a full rebuild from staging."""

from pyspark.sql import DataFrame

from farelake.models.gold import (
    daily_metrics,
    build_facts_from_staging,
    location_dimension,
)
from farelake.plans.tables import AUDIT_TIMESTAMP_COLUMNS, DAILY, FACTS, LOCATIONS
from farelake.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows


def assert_marts_match_rebuild(staging_df: DataFrame, warehouse: Warehouse) -> None:
    facts_df = build_facts_from_staging(staging_df)
    for table, expected_df in {
        FACTS: facts_df,
        LOCATIONS: location_dimension(facts_df),
        DAILY: daily_metrics(facts_df),
    }.items():
        assert_same_rows(
            warehouse.read(table).drop(*AUDIT_TIMESTAMP_COLUMNS),
            expected_df.drop(*AUDIT_TIMESTAMP_COLUMNS),
        )
