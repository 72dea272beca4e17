from functools import partial

from farelake.plans.build import build_models
from farelake.plans.reporting import REPORTS, run_report
from farelake.plans.tables import STAGING
from farelake.session import run_concurrently
from farelake.sources.topic import open_topic
from farelake.streaming.sessions import start_pickup_sessions
from tests.support.samples import (
    make_edge_case_tables,
    message,
    record,
    make_staging_df,
)
from tests.support.snapshot import write_table


def test_every_report_returns_rows_from_published_tables(spark, warehouse, tmp_path):
    warehouse.replace(
        STAGING, make_staging_df(spark, make_edge_case_tables()["rides_staging"])
    )
    build_models(warehouse)
    write_table(tmp_path / "messages.parquet", "ride_messages", [message(0, record())])
    start_pickup_sessions(
        open_topic(spark, str(tmp_path)), warehouse
    ).awaitTermination()

    def assert_report_not_empty(name):
        assert not run_report(warehouse, name).isEmpty(), name

    run_concurrently(
        spark, *(partial(assert_report_not_empty, name) for name in REPORTS)
    )
