"""Test CLI commands in sequence against a small shared warehouse. All rides and malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from farelake.cli import main
from farelake.plans.reporting import REPORTS
from farelake.schemas import EVENT_FIELDS
from tests.support.compare import to_sorted_tuples
from tests.support.samples import staged, make_staging_df, write_files

CSV_EXPORT = f"""{','.join(EVENT_FIELDS)}
2015-01-20 09:10:00,-73.985,40.758,-73.968,40.785,2,11.5
2015-01-20 09:10:00,-73.985,40.758,-73.968,40.785,2,11.5
2015-02-03 18:00:00,-73.95,40.68,-73.968,40.785,1,30
2015-02-03 18:05:00,0,0,0,0,1,5
"""
EXPECTED_ROW_COUNTS = {
    "rides_staging": 4,
    "silver_rides": 2,
    "fact_rides": 2,
    "location_dimension": 3,
    "daily_metrics": 2,
}


class CliRunner:
    """Run CLI commands with all path options under one directory."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder

    def run(self, command: str, path_options: str, *extra_args: str) -> int:
        path_args = [
            f"--{option}={self.folder / option}" for option in path_options.split()
        ]
        return main(
            [
                "--schema-prefix",
                f"{self.folder.name}_",
                command,
                *path_args,
                *extra_args,
            ]
        )

    def result(self, command: str, path_options: str, *extra_args: str):
        output_path = f"{self.folder}/result-{len(list(self.folder.iterdir()))}"
        assert (
            self.run(command, path_options, *extra_args, "--output", output_path) == 0
        )
        return self.spark.read.parquet(output_path)

    def counts(self) -> dict[str, int]:
        return dict(to_sorted_tuples(self.result("counts", "warehouse")))


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory):
    project = CliRunner(spark, tmp_path_factory.mktemp("project"))
    write_files(project.folder, {"csv/rides.csv": CSV_EXPORT})
    assert project.run("publish", "csv topic rejects") == 0
    assert project.run("consume", "topic lake", "--lines-per-file", "100") == 0
    assert project.run("refresh", "lake warehouse") == 0
    return project


def test_csv_exports_are_queryable_via_reports_and_sql(project, capsys):
    report_df = project.result("report", "warehouse", "borough_report")
    assert to_sorted_tuples(report_df) == [
        ("Brooklyn", 1, 30.0),
        ("Manhattan", 1, 11.5),
    ]

    statement = (
        f"SELECT sum(total_fare_revenue) FROM {project.folder.name}_gold.daily_metrics"
    )
    assert project.run("sql", "warehouse", statement) == 0
    assert "41.5" in capsys.readouterr().out


def test_lake_matches_published_messages(project):
    assert to_sorted_tuples(project.result("inventory", "lake"), "decision") == [
        ("load",)
    ]
    assert set(
        to_sorted_tuples(project.result("reconcile", "topic lake"), "status")
    ) == {("matched",)}
    assert set(
        to_sorted_tuples(project.result("drift", "lake"), "known", "values_lost")
    ) == {(True, 0)}


def test_run_rebuilds_only_selected_models_with_overrides(project):
    january_vars = json.dumps({"filter_end_date": "2015-01-31"})
    assert (
        project.run("run", "warehouse", "--select", "fact_*", "--vars", january_vars)
        == 0
    )
    assert project.counts() == EXPECTED_ROW_COUNTS | {"fact_rides": 1}
    assert (
        project.run(
            "run", "warehouse", "--select", "daily_metrics", "location_dimension"
        )
        == 0
    )
    assert project.counts() == EXPECTED_ROW_COUNTS | {
        "fact_rides": 1,
        "daily_metrics": 1,
    }
    assert project.run("test", "warehouse", "--select", "fact_rides") == 0
    assert project.run("run", "warehouse") == 0
    assert project.counts() == EXPECTED_ROW_COUNTS


def test_compare_load_measures_drift_from_published_facts(spark, project):
    make_staging_df(spark, [staged(fare_amount=99.0)]).write.parquet(
        f"{project.folder}/staged"
    )
    drift_df = project.result("compare-load", "staged warehouse").filter(
        "measure = 'fare_amount' AND new_values > 0"
    )
    assert to_sorted_tuples(drift_df, "borough_approximation", "max_gap") == [
        ("ALL", 1.0),
        ("Manhattan", 1.0),
    ]


def test_predict_scores_rides_with_saved_model(project):
    assert (
        project.run("train", "warehouse model", "fare", "--before", "2015-03-01") == 0
    )
    predictions = to_sorted_tuples(
        project.result("predict", "warehouse model"), "pickup_date", "prediction"
    )
    assert [fare for _, fare in predictions] == pytest.approx([11.5, 30], abs=0.05)


def test_maintenance_and_streaming_jobs_publish_tables(project):
    assert project.run("compact", "lake warehouse") == 0
    assert project.run("live", "topic warehouse", "events") == 0
    assert project.run("latency", "topic lake warehouse") == 0
    tables = ("raw.compacted_lines", "live.distinct_events", "live.message_latency")
    assert [
        project.spark.table(f"{project.folder.name}_{table}").count()
        for table in tables
    ] == [4, 3, 4]
    assert (
        project.result("forecast", "warehouse", "--start", "2015-02-09").count()
        == 2 * 168
    )


def test_republishing_duplicates_staging_rows_but_not_mart_rows(
    spark, tmp_path, capsys
):
    project = CliRunner(spark, tmp_path)
    write_files(tmp_path, {"csv/rides.csv": CSV_EXPORT})
    assert project.run("csv-to-marts", "csv topic lake warehouse") == 0
    assert project.run("publish", "csv topic rejects") == 0
    assert project.run("consume", "topic lake") == 0
    assert project.run("watch", "lake warehouse", "--once") == 0
    assert project.run("load", "lake warehouse", "--new-files") == 0
    assert project.counts() == EXPECTED_ROW_COUNTS | {"rides_staging": 8}

    assert project.run("screen", "lake warehouse", "--load") == 0
    assert project.run("unused", "warehouse") == 0
    assert "raw/rides_staging/" in capsys.readouterr().out
    assert project.run("compact-facts", "warehouse") == 0
    assert project.counts() == EXPECTED_ROW_COUNTS | {"rides_staging": 8}

    assert (
        project.result(
            "withdraw", "warehouse", "--loaded", "2000-01-01", "2999-01-01"
        ).count()
        == 2 + 3 + 2
    )
    assert set(project.counts().values()) == {0}


def test_failures_return_nonzero_exit_code(spark, project, tmp_path, caplog):
    assert project.run("run", "warehouse", "--select", "no_such_model") == 1
    with pytest.raises(SystemExit, match="2"):
        project.run("run", "warehouse", "--vars", "{not json")

    write_files(tmp_path, {"lake/raw/cut.jsonl": "{"})
    assert CliRunner(spark, tmp_path).run("load", "lake warehouse") == 1
    assert "raw/cut.jsonl" in caplog.text


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in REPORTS)
