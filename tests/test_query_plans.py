"""Check the query plan properties that matter at scale: shuffles, predicate pushdown and pruning."""

import re
from datetime import date

import pytest

from farelake.models.gold import daily_metrics, build_facts_from_staging
from farelake.models.scope import BUSINESS_SCOPE
from farelake.plans.staging import parse_staging_rows
from farelake.plans.tables import FACTS
from farelake.queries import analytics, marts, quality
from farelake.sources.dataset import Dataset
from farelake.sources.lake import open_lake
from tests.support.plans import get_query_plan
from tests.support.samples import staged, make_staging_df, write_files


@pytest.fixture(scope="module")
def dataset(spark, data_dir):
    return Dataset(spark, str(data_dir / "sf0.001"))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_facts_use_one_shuffle_with_column_pruning_and_predicate_pushdown(dataset):
    plan = get_query_plan(build_facts_from_staging(dataset.staging()))
    assert count_shuffles(plan) == 1
    assert "partial_max(ingestion_timestamp" in plan
    assert "GreaterThanOrEqual(pickup_longitude,-74.3)" in plan
    assert "vendor_id" not in plan


def pushed_filters(plan: str) -> str:
    return " ".join(re.findall("PushedFilters: .*", plan))


def test_service_area_filter_is_pushed_down_through_published_views(spark, dataset):
    plan = get_query_plan(marts.silver_rides(spark, dataset.folder))
    assert count_shuffles(plan) == 1
    assert "GreaterThanOrEqual(pickup_longitude,-74.3)" in pushed_filters(plan)


def test_daily_metrics_avoid_id_hashing_expand_and_sort_aggregate(dataset):
    plan = get_query_plan(daily_metrics(build_facts_from_staging(dataset.staging())))
    assert not re.search("md5|Expand|SortAggregate", plan)


def test_line_parsing_avoids_shuffles_and_python_udfs(spark, tmp_path):
    write_files(tmp_path, {"raw/a.jsonl": "{}"})
    plan = get_query_plan(parse_staging_rows(open_lake(spark, str(tmp_path)).lines()))
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


def test_business_filters_are_pushed_down_to_staging_scan(spark, dataset):
    date_range_plan = get_query_plan(analytics.date_range_filter(spark, dataset.folder))
    bbox_plan = get_query_plan(analytics.bbox_filter(spark, dataset.folder))
    assert "GreaterThanOrEqual(pickup_datetime,2015-01-01)" in date_range_plan
    assert "GreaterThanOrEqual(pickup_longitude,-74.05)" in bbox_plan


def test_date_range_filter_prunes_fact_partitions(spark, warehouse):
    facts_df = warehouse.replace(
        FACTS, build_facts_from_staging(make_staging_df(spark, [staged()]))
    )
    assert re.search(
        r"PartitionFilters: .*pickup_date#\d+ >= 2015-01-01",
        get_query_plan(BUSINESS_SCOPE.narrow(facts_df)),
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.daily_trends,
        analytics.fare_by_distance_band,
        analytics.hourly_demand_profile,
        analytics.peak_active_rides,
        analytics.top_routes,
        quality.arrival_lag_report,
        quality.load_stats,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(dataset, query):
    plan = get_query_plan(query(dataset.spark, dataset.folder)).partition(
        "===== Subqueries"
    )[0]
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)
