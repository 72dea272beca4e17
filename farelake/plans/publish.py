"""Publish CSV exports to the ride topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from farelake.schemas import EVENT_FIELDS, EVENT_SCHEMA
from farelake.sources import csv_exports
from farelake.sources.scratch import materialize_and_observe, scratch_scope
from farelake.sources.topic import MESSAGE_TEXT, Topic

logger = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("file_name", "line_no")


@dataclass(frozen=True)
class PublishReport:
    published: int
    rejected: int


def publish_csv(path: str, topic: Topic, rejects_path: str) -> PublishReport:
    """Publish each row of the exports at ``path`` as a JSON message, keyed by a hash of the row.

    Message headers record the source file and line number. Rows with a malformed numeric field
    are appended to the Parquet table at ``rejects_path`` instead.
    """
    rows = csv_exports.parse_rows(csv_exports.read_lines(topic.spark, path))
    rows = rows.withColumn("line_text", when(isnotnull("bad_field"), col("line_text")))
    with scratch_scope():
        rows, counts = materialize_and_observe(
            rows, expr("array(count_if(bad_field IS NULL), count(bad_field))")
        )
        # Write rejects first: if this fails, nothing has been published, so a retry sends no duplicates.
        rejects = rows.filter("bad_field IS NOT NULL").select(
            *_LINEAGE_COLUMNS, "bad_field", "line_text"
        )
        rejects.write.mode("append").parquet(rejects_path)
        topic.publish(to_messages(rows.filter("bad_field IS NULL")))
    report = PublishReport(*counts)
    logger.info("published %d rows and set %d aside", report.published, report.rejected)
    return report


def to_messages(rows: DataFrame) -> DataFrame:
    """Serialize parsed export rows as messages with exactly the seven event fields, including nulls."""
    headers = [
        struct(lit(name).alias("key"), expr(f"binary(string({name})) AS value"))
        for name in _LINEAGE_COLUMNS
    ]
    return rows.select(
        col("row_hash").cast("string").alias("msg_key"),
        to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        array(*headers).alias("msg_headers"),
    )


def from_messages(messages: DataFrame) -> DataFrame:
    """Deserialize each message into its lineage columns, key and event fields. Inverse of ``to_messages``."""
    parsed = messages.selectExpr(
        "map_from_entries(msg_headers) AS origin",
        "msg_key",
        f"from_json({MESSAGE_TEXT}, '{EVENT_SCHEMA}') AS event",
    )
    return parsed.selectExpr(
        "string(origin.file_name) AS file_name",
        "bigint(string(origin.line_no)) AS line_no",
        "msg_key",
        "event.*",
    )
