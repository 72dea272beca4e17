"""Topic, database and object store connector tests that do not require a running server."""

import pytest

from farelake.schemas import MESSAGE_SCHEMA
from farelake.session import object_store_settings
from farelake.sources.topic import KafkaTopic, open_topic
from tests.support.compare import to_sorted_tuples
from tests.support.samples import LOADED_AT


def make_messages_df(spark):
    return spark.createDataFrame(
        [(3, 9, LOADED_AT, "42", b"{}", [("line_no", b"2")])], MESSAGE_SCHEMA
    )


def test_parses_servers_topic_and_options_from_kafka_uri(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/rides?kafka.retries=9")
    assert (
        topic.writer_options().items()
        >= {"topic": "rides", "kafka.acks": "all", "kafka.retries": "9"}.items()
    )
    assert (
        topic.reader_options().items()
        >= {"subscribe": "rides", "startingOffsets": "earliest"}.items()
    )
    assert topic.reader_options()["kafka.bootstrap.servers"] == "one:9092,two:9092"


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = KafkaTopic.to_records(make_messages_df(spark))
    broker_columns = (
        "3 AS `partition`",
        "9L AS `offset`",
        f"TIMESTAMP '{LOADED_AT}' AS `timestamp`",
    )
    received_df = sent_df.selectExpr(
        "binary(key) AS key", "value", "headers", *broker_columns
    )
    assert to_sorted_tuples(KafkaTopic.from_records(received_df)) == to_sorted_tuples(
        make_messages_df(spark)
    )


def test_folder_topic_routes_same_key_to_same_partition_with_increasing_offsets(
    spark, tmp_path
):
    topic = open_topic(spark, f"{tmp_path}/topic")
    for _ in range(2):
        topic.publish(make_messages_df(spark))
    first, second = to_sorted_tuples(
        topic.read(), "msg_time", "msg_partition", "msg_offset"
    )
    assert first[1] == second[1]
    assert first[2] < second[2]


def test_object_store_uses_tls_unless_endpoint_is_http():
    tls_config_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_settings("http://store.example:9000")[tls_config_key] == "false"
    assert object_store_settings("store.example")[tls_config_key] == "true"
