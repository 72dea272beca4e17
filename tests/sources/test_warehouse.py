from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import input_file_name

from farelake.sources.scratch import materialize, create_scratch_folder, scratch_scope
from farelake.sources.storage import Storage
from farelake.sources.warehouse import ConcurrentChangeError, Relation, Warehouse
from tests.support.compare import to_sorted_tuples
from tests.support.plans import get_query_plan
from tests.support.samples import write_files

NUMBERS, OTHERS, DOUBLED = (
    Relation("raw", name) for name in ("numbers", "others", "doubled")
)
PARTITIONED_TABLE = Relation("gold", "days", day_column="day")
MONDAY = date(2015, 3, 2)
TUESDAY = date(2015, 3, 3)


def local(uri: str) -> Path:
    return Path(urlsplit(uri).path)


def test_transaction_is_isolated_until_commit_and_rolls_back_on_failure(
    spark, warehouse
):
    warehouse.replace(NUMBERS, spark.range(1))
    with pytest.raises(InterruptedError), warehouse.change() as txn:
        txn.append(NUMBERS, spark.range(5))
        txn.replace(OTHERS, spark.range(5))
        assert warehouse.read(NUMBERS).count() == 1
        raise InterruptedError

    warehouse.catch_up()
    assert warehouse.read(NUMBERS).count() == 1
    with pytest.raises(LookupError, match="not published"):
        warehouse.read(OTHERS)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    before_df = warehouse.replace(NUMBERS, spark.range(2))
    after_df = warehouse.replace(
        NUMBERS, spark.range(3).selectExpr("id", "'new' AS note")
    )
    assert (before_df.count(), after_df.count(), after_df.columns) == (
        2,
        3,
        ["id", "note"],
    )
    assert [local(folder) for folder in warehouse.unused_folders()] == [
        local(before_df.inputFiles()[0]).parent
    ]


def test_filtered_out_rows_can_be_deleted_without_affecting_table(spark, warehouse):
    with warehouse.change() as txn:
        removed_df = txn.sift(
            NUMBERS,
            spark.range(4).selectExpr("id", "nullif(id, 0) > 1 AS is_large"),
            "is_large",
        )
        assert to_sorted_tuples(txn.written(NUMBERS)) == [(0,), (1,)]
    assert to_sorted_tuples(removed_df) == [(2,), (3,)]

    [unused_folder] = map(local, warehouse.unused_folders())
    assert {local(file).parent for file in removed_df.inputFiles()} == {unused_folder}
    table_df = Warehouse(spark, warehouse.root, prefix="sifted_").read(NUMBERS)
    assert to_sorted_tuples(table_df) == [(0,), (1,)]
    assert not any(
        local(file).is_relative_to(unused_folder) for file in table_df.inputFiles()
    )


def test_new_catalog_discovers_published_tables_and_views(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(NUMBERS, spark.range(1))
        txn.append(NUMBERS, spark.range(1, 2))
        txn.define_view(
            DOUBLED, NUMBERS, lambda source: f"SELECT 2 * id AS id FROM {source}"
        )
    with warehouse.change() as txn:
        txn.append(NUMBERS, spark.range(2, 3))

    reopened = Warehouse(spark, warehouse.root, prefix="reopened_")
    assert (
        to_sorted_tuples(reopened.read(DOUBLED))
        == to_sorted_tuples(warehouse.read(DOUBLED))
        == [(0,), (2,), (4,)]
    )


def test_view_on_missing_table_is_rejected_before_publishing(spark, warehouse):
    with pytest.raises(LookupError, match="raw.numbers"), warehouse.change() as txn:
        txn.define_view(DOUBLED, NUMBERS, lambda source: f"SELECT * FROM {source}")
    assert not Warehouse(spark, warehouse.root).has(DOUBLED)


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    original_files = warehouse.replace(
        PARTITIONED_TABLE,
        spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2)], ["day", "n"]),
    ).inputFiles()
    with warehouse.change() as txn:
        txn.replace_days(
            PARTITIONED_TABLE, spark.createDataFrame([(TUESDAY, 3)], ["day", "n"])
        )

    assert to_sorted_tuples(warehouse.read(PARTITIONED_TABLE)) == [
        (MONDAY, 1),
        (TUESDAY, 3),
    ]
    assert set(original_files) & set(
        warehouse.read(PARTITIONED_TABLE).inputFiles()
    ) == {path for path in original_files if str(MONDAY) in path}


def test_append_does_not_modify_attached_external_data(spark, warehouse, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/theirs")
    with warehouse.change() as txn:
        txn.attach(NUMBERS, f"{tmp_path}/theirs", {"id": "bigint"})
    with warehouse.change() as txn:
        txn.append(NUMBERS, spark.range(3))
    assert (
        warehouse.read(NUMBERS).count(),
        spark.read.parquet(f"{tmp_path}/theirs").count(),
    ) == (5, 2)
    assert spark.read.parquet(f"{warehouse.root}/raw/numbers/*").count() == 3


@pytest.mark.parametrize("table", [NUMBERS, PARTITIONED_TABLE])
def test_repeated_appends_are_compacted(spark, warehouse, monkeypatch, table):
    monkeypatch.setattr("farelake.sources.warehouse.PARTS_PER_TIER", 2)
    for n in range(5):
        with warehouse.change() as txn:
            txn.append(table, spark.sql(f"SELECT DATE '{MONDAY}' AS day, {n} AS n"))
    assert to_sorted_tuples(warehouse.read(table)) == [(MONDAY, n) for n in range(5)]
    assert (
        len(warehouse.read(table).select(input_file_name()).distinct().collect()) == 2
    )
    assert (
        len(spark.catalog.listTables(warehouse.name_of(table).partition(".")[0], "_*"))
        == 2
    )


def test_monotonic_updates_are_visible_immediately_and_reset_by_partition_overwrite(
    spark, warehouse
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "day date, id int, n int")

    warehouse.replace(
        PARTITIONED_TABLE, make_df((MONDAY, 1, 5), (MONDAY, 2, 5), (TUESDAY, 3, 5))
    )
    with warehouse.change() as txn:
        txn.advance(
            PARTITIONED_TABLE,
            make_df((MONDAY, 1, 8), (TUESDAY, 3, 9)),
            ["day", "id"],
            "n",
        )
        txn.advance(PARTITIONED_TABLE, make_df((MONDAY, 1, 7)), ["day", "id"], "n")
    assert to_sorted_tuples(warehouse.read(PARTITIONED_TABLE), "id", "n") == [
        (1, 8),
        (2, 5),
        (3, 9),
    ]
    assert "Join" not in get_query_plan(
        warehouse.read(PARTITIONED_TABLE).select("day", "id")
    )
    with warehouse.change() as txn:
        txn.replace_days(PARTITIONED_TABLE, make_df((TUESDAY, 3, 1)))
    assert to_sorted_tuples(
        Warehouse(spark, warehouse.root, "advanced_").read(PARTITIONED_TABLE), "id", "n"
    ) == [(1, 8), (2, 5), (3, 1)]


def test_table_stays_available_to_concurrent_reader_during_republish(spark, warehouse):
    def publish(version):
        warehouse.replace(
            PARTITIONED_TABLE,
            spark.range(20).selectExpr(
                f"date_add(DATE '{MONDAY}', int(id)) AS day", f"{version} AS n"
            ),
        )

    publish(0)
    with ThreadPoolExecutor() as pool:
        publish_future = pool.submit(lambda: list(map(publish, range(1, 5))))
        while not publish_future.done():
            assert spark.table(warehouse.name_of(PARTITIONED_TABLE)).columns == [
                "day",
                "n",
            ]
        publish_future.result()
    assert to_sorted_tuples(warehouse.read(PARTITIONED_TABLE).groupBy("n").count()) == [
        (4, 20)
    ]


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace(NUMBERS, spark.range(1))
        warehouse.replace(OTHERS, spark.range(2))
    with pytest.raises(ConcurrentChangeError), warehouse.change() as txn:
        txn.replace(NUMBERS, spark.range(3))
        warehouse.replace(NUMBERS, spark.range(4))
    assert (warehouse.read(NUMBERS).count(), warehouse.read(OTHERS).count()) == (4, 2)


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    warehouse.replace(OTHERS, spark.range(1))
    spark.range(7).write.saveAsTable(warehouse.name_of(NUMBERS))
    with pytest.raises(ValueError, match="not this warehouse's"):
        warehouse.replace(NUMBERS, spark.range(1))
    assert spark.table(warehouse.name_of(NUMBERS)).count() == 7


def test_interrupted_move_can_be_resumed(spark, tmp_path):
    write_files(tmp_path, {"from/b": "b", "from/c": "c", "to/a": "a", "to/b": "b"})
    Storage(spark, str(tmp_path)).move_into_place(f"{tmp_path}/from", f"{tmp_path}/to")
    assert sorted(path.read_text() for path in (tmp_path / "to").iterdir()) == [
        "a",
        "b",
        "c",
    ]


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    outer_folder = local(create_scratch_folder(spark))
    with scratch_scope():
        scoped_file = local(materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_folder.exists()
    assert not scoped_file.exists()
