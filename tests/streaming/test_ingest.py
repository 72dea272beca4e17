from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from farelake.sources.storage import Storage
from farelake.sources.topic import open_topic
from farelake.streaming.ingest import LakeConsumer
from tests.support.compare import to_sorted_tuples
from tests.support.plans import get_query_plan
from tests.support.samples import message, record, write_files
from tests.support.snapshot import write_table

RECORDS = sorted(record(fare_amount=n) for n in range(250))
# Synthetic payload that is not valid UTF-8.
MALFORMED_PAYLOAD = b"\xff{"


@pytest.fixture
def topic(spark, tmp_path):
    messages = [
        message(offset, value)
        for offset, value in enumerate(
            [*RECORDS[:100], MALFORMED_PAYLOAD, *RECORDS[100:]]
        )
    ]
    write_table(tmp_path / "topic/first.parquet", "ride_messages", messages)
    return open_topic(spark, f"{tmp_path}/topic")


def test_writes_date_partitioned_files_within_line_limit_and_preserves_existing_files(
    topic, tmp_path
):
    write_files(tmp_path, {"lake/raw/foreign.jsonl": "{}"})
    ingestion_dates = {datetime.now(UTC).date()}
    consumer = LakeConsumer(topic, f"{tmp_path}/lake", lines_per_file=20)
    consumer.start().awaitTermination()
    ingestion_dates.add(datetime.now(UTC).date())

    paths = [
        path
        for day in ingestion_dates
        for path in tmp_path.glob(f"lake/raw/ingestion_date={day}/**/*.jsonl")
    ]
    file_lines = [path.read_text().splitlines() for path in paths]
    assert max(map(len, file_lines)) <= 20
    assert sorted(line for lines in file_lines for line in lines) == RECORDS
    assert consumer.landed().count() == len(RECORDS) + 1
    assert to_sorted_tuples(
        consumer.rejected(), "msg_offset", "reason", "msg_value"
    ) == [(100, "bad_utf8", MALFORMED_PAYLOAD)]


def test_each_run_resumes_from_checkpoint(topic, tmp_path):
    LakeConsumer(topic, f"{tmp_path}/lake").start().awaitTermination()
    write_table(
        tmp_path / "topic/second.parquet",
        "ride_messages",
        [message(7, RECORDS[0], partition=1)],
    )
    for _ in range(2):
        consumer = LakeConsumer(topic, f"{tmp_path}/lake")
        consumer.start().awaitTermination()

    assert consumer.landed().count() == 251
    assert to_sorted_tuples(consumer.run_report()) == [
        (1, 0, 250, 1, 250),
        (1, 1, 0, 0, None),
        (2, 0, 0, 0, 250),
        (2, 1, 1, 0, 7),
        (3, 0, 0, 0, 250),
        (3, 1, 0, 0, 7),
    ]


@pytest.mark.parametrize(
    ("step", "target"),
    [("write_new_text", "/complete"), ("move_into_place", "/rejects")],
)
def test_interrupted_batch_is_written_exactly_once_after_restart(
    topic, tmp_path, monkeypatch, step, target
):
    original_method = getattr(Storage, step)

    def fail_on_target_path(storage, path, argument):
        if path.endswith(target):
            raise InterruptedError
        original_method(storage, path, argument)

    consumer = LakeConsumer(topic, f"{tmp_path}/lake")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Storage, step, fail_on_target_path)
        consumer.start().awaitTermination()
    consumer.start().awaitTermination()

    assert [
        payload for (payload,) in to_sorted_tuples(consumer.landed(), "payload")
    ] == RECORDS
    assert consumer.rejected().count() == 1
    assert to_sorted_tuples(
        consumer.run_report().groupBy().sum("landed", "rejected")
    ) == [(250, 1)]


def test_ledger_write_materializes_batch_cache_without_extra_action(
    spark, topic, tmp_path, monkeypatch
):
    edge_case_messages = [
        message(offset, value, partition=1)
        for offset, value in enumerate([None, "", RECORDS[0], RECORDS[0]])
    ]
    write_table(tmp_path / "topic/second.parquet", "ride_messages", edge_case_messages)
    actions = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, path):
        actions.append(
            (path.rpartition("/")[2], "InMemoryRelation" in get_query_plan(writer._df))
        )
        original_write(writer, path)

    consumer = LakeConsumer(topic, f"{tmp_path}/lake")
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_on_write)
        patch.setattr(
            type(spark.range(0)),
            "count",
            lambda df: actions.append(("count", df.is_cached)),
        )
        consumer.start().awaitTermination()

    assert actions == [("ledger", True), ("rejects", True)]
    assert to_sorted_tuples(consumer.run_report()) == [
        (1, 0, 250, 1, 250),
        (1, 1, 2, 2, 3),
    ]
    assert (consumer.landed().count(), consumer.rejected().count()) == (252, 3)
