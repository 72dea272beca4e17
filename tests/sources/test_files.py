"""Tests for reading CSV exports and data lakes from disk, using synthetic files."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from farelake.plans.publish import PublishReport, publish_csv, from_messages
from farelake.reports.delivery import lake_inventory
from farelake.sources.csv_exports import read_lines
from farelake.sources.lake import open_lake
from farelake.sources.objects import ObjectFolder
from farelake.sources.storage import Storage
from farelake.sources.text_files import relative_path_expr
from farelake.sources.topic import open_topic
from tests.support import plain
from tests.support.compare import to_sorted_tuples
from tests.support.plans import get_query_plan
from tests.support.samples import make_edge_case_tables, make_lake_object, write_files
from tests.support.snapshot import write_table


def test_parses_each_csv_export_with_its_own_header(spark, tmp_path):
    exports = {
        "a.csv": "fare_amount,passenger_count\r\n7.5,2\r\n\r\n$9.50,1\r\n7.5,2\r\n",
        "depot/b.csv": '\ufeffremark,passenger_count,fare_amount\n"late, wet",3,8',
    }
    write_files(tmp_path / "exports", exports)
    topic = open_topic(spark, f"{tmp_path}/topic")

    assert publish_csv(
        f"{tmp_path}/exports", topic, f"{tmp_path}/rejects"
    ) == PublishReport(published=3, rejected=1)
    first, other, duplicate = to_sorted_tuples(
        from_messages(topic.read()),
        "line_no",
        "passenger_count",
        "fare_amount",
        "msg_key",
    )
    assert [row[:3] for row in (first, other, duplicate)] == [
        (2, 2, 7.5),
        (2, 3, 8.0),
        (5, 2, 7.5),
    ]
    assert first[3] == duplicate[3] != other[3]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rejects"), "line_no", "bad_field"
    ) == [(4, "fare_amount")]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 500)
    write_files(
        tmp_path,
        {name: "\n".join(map(str, range(1, 1001))) for name in ("a.csv", "b.csv")},
    )
    lines_df = read_lines(spark, str(tmp_path))
    assert to_sorted_tuples(lines_df, "line_no", "line_text") == [
        (n, str(n)) for n in range(1, 1001) for _ in "ab"
    ]


def test_folder_lake_reads_lines_from_data_files(spark, tmp_path):
    objects = [
        *make_edge_case_tables()["lake_objects"],
        {"object_key": "raw/a b+c%20é.jsonl", "body": "{}"},
    ]
    write_files(
        tmp_path / "my lake", {item["object_key"]: item["body"] for item in objects}
    )
    lake = open_lake(spark, f"{tmp_path}/my lake")

    expected_raw = sorted(
        (item["object_key"], line) for item, _, line in plain.lake_lines(objects)
    )
    assert to_sorted_tuples(lake.lines(), "object_key", "line_text") == expected_raw
    expected_numbered = sorted(
        (item["object_key"], line_no, line)
        for item, line_no, line in plain.lake_lines(objects, "")
    )
    assert (
        to_sorted_tuples(lake.numbered_lines(""), "object_key", "line_no", "line_text")
        == expected_numbered
    )
    assert to_sorted_tuples(lake_inventory(lake.raw_objects())) == [(10, 8, "load")]


def test_file_path_filter_avoids_per_row_regex(spark, tmp_path):
    keys = [
        "raw/a_b/c.d.jsonl",
        "raw/e._COPYING_/f.jsonl",
        "raw/g._COPYING_.jsonl",
        "raw/%5Fh.jsonl",
        "raw/_i=1.jsonl",
    ]
    write_files(
        tmp_path / "_lake", dict.fromkeys(keys, "{}\n\n{}\n") | {"raw/empty.jsonl": ""}
    )
    lines_df = open_lake(spark, f"{tmp_path}/_lake").lines()

    [condition] = re.findall("Condition : .*file_path.*", get_query_plan(lines_df))
    assert not re.search(r"regexp_replace|RLIKE\((?!value)", condition)
    assert condition.count("UrlCodec.decode") == 1
    assert to_sorted_tuples(lines_df, "object_key", "line_text") == sorted(
        2 * [(key, "{}") for key in keys]
    )


@pytest.mark.parametrize("root", ["/", "/my lake/é"])
def test_relative_path_strips_root_for_all_uri_formats(spark, root):
    uri_prefixes = ["file:", "file://", "s3a://bucket", "hdfs://host:8020"]
    decoded_names = {
        "a.csv": "a.csv",
        "b/c+d:é.csv": "b/c+d:é.csv",
        "e%20f+%2520.csv": "e f+%20.csv",
    }
    encoded_root = root.rstrip("/").replace(" ", "%20")
    paths = [
        (f"{prefix}{encoded_root}/{encoded_name}", name)
        for prefix in uri_prefixes
        for encoded_name, name in decoded_names.items()
    ]
    paths_df = spark.createDataFrame([*paths, (None, None)], "uri string, name string")

    assert to_sorted_tuples(
        paths_df.selectExpr(
            "uri", f"{relative_path_expr(Storage(spark, root), 'uri')} AS name"
        )
    ) == to_sorted_tuples(paths_df)


def test_lake_reads_hidden_files_that_spark_skips(spark, tmp_path):
    keys = [
        "a.jsonl",
        "_b.jsonl",
        ".c.jsonl",
        "_fleet/d.jsonl",
        "x=1/.e/f.jsonl",
        "_g=1/h.jsonl",
        "_SUCCESS",
    ]
    objects = [
        make_lake_object(f"raw/{key}", "é", " ", f"{key}\rlast", line_end="\r\n")
        for key in keys
    ]
    write_files(
        tmp_path / "my lake", {item["object_key"]: item["body"] for item in objects}
    )
    write_table(tmp_path / "lake.parquet", "lake_objects", objects)
    folder_lake, parquet_lake = (
        open_lake(spark, f"{tmp_path}/{name}") for name in ("my lake", "lake.parquet")
    )

    assert folder_lake.lines().count() == 18
    assert to_sorted_tuples(folder_lake.raw_objects()) == to_sorted_tuples(
        parquet_lake.raw_objects()
    )
    assert to_sorted_tuples(
        folder_lake.lines(), "object_key", "line_text"
    ) == to_sorted_tuples(parquet_lake.lines(), "object_key", "line_text")
    numbered_lines = [
        to_sorted_tuples(lake.numbered_lines(""), "object_key", "line_no", "line_text")
        for lake in (folder_lake, parquet_lake)
    ]
    assert numbered_lines[0] == numbered_lines[1]


def test_pickled_object_folder_works_without_farelake_installed(tmp_path):
    script = "import pickle, sys; sys.modules['farelake'] = None; pickle.load(sys.stdin.buffer).file_system()"
    folder = ObjectFolder("file", "", str(tmp_path))
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(folder), check=True
    )


def test_inventory_and_refresh_agree_when_lake_has_only_success_marker(spark, tmp_path):
    write_files(tmp_path, {"raw/_SUCCESS": ""})
    lake = open_lake(spark, str(tmp_path))
    assert lake.has_raw_objects()
    assert to_sorted_tuples(lake_inventory(lake.raw_objects())) == [(1, 0, "load")]


@pytest.mark.parametrize("name", ["lake", "lake.parquet"])
def test_missing_lake_reads_as_empty(spark, tmp_path, name):
    lake = open_lake(spark, f"{tmp_path}/{name}")
    assert lake.lines().isEmpty()
    assert lake.numbered_lines("").isEmpty()
    assert to_sorted_tuples(lake_inventory(lake.raw_objects())) == [(0, 0, "skip")]
