"""Refresh tests on small data lakes with synthetic rides and malformed lines."""

import pytest

from farelake.models.scope import BUSINESS_SCOPE
from farelake.plans import build, lake_upkeep
from farelake.plans.end_to_end import topic_to_marts
from farelake.plans.refresh import full_refresh, incremental_refresh
from farelake.plans.staging import LoadError, append_new_files, reload_staging
from farelake.plans.tables import DAILY, FACTS, MODELS, SCREENED_LINES, STAGING
from farelake.reports.arrivals import row_counts_by_origin
from farelake.sources.lake import SMALL_FILES_CONF, open_lake
from farelake.sources.topic import open_topic
from farelake.sources.warehouse import Warehouse
from tests.support.compare import to_sorted_tuples
from tests.support.samples import message, record, write_files
from tests.support.snapshot import write_table


@pytest.fixture
def lake(spark, tmp_path):
    return open_lake(spark, str(tmp_path))


def test_full_refresh_skips_empty_lake_and_raises_when_files_have_no_records(
    lake, warehouse, tmp_path
):
    write_files(tmp_path, {"inbox/a.jsonl": record()})
    assert full_refresh(lake, warehouse) is None

    write_files(tmp_path, {"raw/notes.csv": "no rides"})
    with pytest.raises(LoadError, match="no record"):
        full_refresh(lake, warehouse)
    assert not any(warehouse.has(relation) for relation in (STAGING, *MODELS.values()))


@pytest.mark.parametrize("meanwhile", ["a load alone", "a narrowed build"])
def test_incremental_refresh_rebuilds_stale_marts_instead_of_merging(
    lake, warehouse, tmp_path, meanwhile
):
    write_files(
        tmp_path, {"raw/a.jsonl": record(pickup_datetime="2015-03-01 10:00:00")}
    )
    full_refresh(lake, warehouse)
    assert build.marts_are_up_to_date(warehouse)

    write_files(tmp_path, {"raw/b.jsonl": record()})
    if meanwhile == "a load alone":
        with warehouse.change() as txn:
            append_new_files(txn, lake.lines())
    else:
        build.build_models(warehouse, [FACTS], BUSINESS_SCOPE)
    incremental_refresh(lake.lines(), warehouse)

    assert (warehouse.read(STAGING).count(), warehouse.read(FACTS).count()) == (2, 2)
    assert build.marts_are_up_to_date(warehouse)


def test_topic_to_marts_supports_viewfs_and_is_idempotent(spark, tmp_path):
    write_files(
        tmp_path / "bucket/lake",
        {"raw/_fleet/a.jsonl": record(), "raw/b.jsonl": record(fare_amount=1)},
    )
    messages = [message(1, record()), message(2, record(fare_amount=2))]
    write_table(tmp_path / "topic/a.parquet", "ride_messages", messages)
    spark.conf.set(
        "fs.viewfs.mounttable.trial.link./bucket", f"file://{tmp_path}/bucket"
    )
    warehouse = Warehouse(spark, "viewfs://trial/bucket/warehouse", prefix="mounted_")
    for _ in range(2):
        topic_to_marts(
            open_topic(spark, f"{tmp_path}/topic"),
            "viewfs://trial/bucket/lake",
            warehouse,
        )
        daily_counts_df = row_counts_by_origin(
            warehouse.read(DAILY), warehouse.read(STAGING)
        )
        assert to_sorted_tuples(daily_counts_df.drop("pickup_date")) == [
            (3, 14.5, 2, 2)
        ]


def test_valid_lines_load_after_malformed_lines_are_quarantined(
    lake, warehouse, tmp_path
):
    write_files(
        tmp_path,
        {"raw/a.jsonl": f"{record()}\n\n[1]", "inbox/b.jsonl": f"{{\n{record()}"},
    )
    quarantine_df = lake_upkeep.quarantine_invalid_lines(lake, warehouse)
    assert to_sorted_tuples(quarantine_df) == [
        ("inbox/b.jsonl", 1, "not_json", "{"),
        ("raw/a.jsonl", 3, "not_object", "[1]"),
    ]

    with warehouse.change() as txn:
        reload_staging(txn, warehouse.read(SCREENED_LINES))
    assert to_sorted_tuples(warehouse.read(STAGING), "source_file") == [
        ("inbox/b.jsonl",),
        ("raw/a.jsonl",),
    ]


def test_compaction_is_idempotent(lake, warehouse, tmp_path):
    files = {
        f"raw/ingestion_date=2015-03-02/{n}.jsonl": record(fare_amount=n)
        for n in range(5)
    }
    write_files(tmp_path, files)
    lake_upkeep.compact_lake(lake, warehouse)
    compacted_df = lake_upkeep.compact_lake(lake, warehouse)

    assert len(compacted_df.inputFiles()) == 1
    for lines_df in (compacted_df, lake.lines()):
        assert to_sorted_tuples(lines_df, "object_key", "line_text") == sorted(
            files.items()
        )


def test_load_sizes_partitions_by_bytes_not_file_count(
    spark, lake, warehouse, tmp_path
):
    files = {f"raw/{n % 5}/{n}.jsonl": record() for n in range(400)}
    write_files(tmp_path, files)
    with warehouse.change() as txn:
        reload_staging(txn, lake.lines())

    assert to_sorted_tuples(warehouse.read(STAGING), "source_file") == [
        (key,) for key in sorted(files)
    ]
    assert (
        len(warehouse.read(STAGING).inputFiles())
        <= 2 * spark.sparkContext.defaultParallelism
    )
    assert all(spark.conf.get(key, None) is None for key in SMALL_FILES_CONF)
