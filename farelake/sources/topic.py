"""The ride topic, backed by Kafka or by Parquet files when no broker is available.

Both backends return ``MESSAGE_SCHEMA`` rows and publish rows with ``msg_key``, ``msg_value`` and ``msg_headers``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)

from farelake.operators.skew import repartition_small_scan
from farelake.schemas import MESSAGE_SCHEMA
from farelake.sources.storage import Storage

# The message value as a string. The cast preserves invalid bytes so that validation can still detect them.
MESSAGE_TEXT = "string(msg_value)"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector. ``options`` override the default connector options."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the messages, blocking until all of them are acknowledged."""
        self.to_records(messages_df).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return self.from_records(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offsets, or resume from checkpointed offsets."""
        return self.from_records(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )

    def writer_options(self) -> dict[str, str]:
        producer_options = {
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.retry.backoff.ms": "100",
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **producer_options,
            **self.options,
        }

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": "100000000",
            # Split skewed partitions into offset ranges so that several tasks can read them in parallel.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    @staticmethod
    def to_records(messages_df: DataFrame) -> DataFrame:
        return messages_df.selectExpr(
            "msg_key AS key", "msg_value AS value", "msg_headers AS headers"
        )

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        return records_df.selectExpr(
            "`partition` AS msg_partition",
            "`offset` AS msg_offset",
            "`timestamp` AS msg_time",
            "string(key) AS msg_key",
            "value AS msg_value",
            "headers AS msg_headers",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used as an archive or a Kafka substitute. Supports one publisher at a time."""

    spark: SparkSession
    path: str
    partitions: int = 8
    files_per_batch: int = 1_000

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages, assigning partitions by key hash. Offsets increase across calls but have gaps."""
        Storage(self.spark, self.path).make_folder(self.path)
        next_offset = (
            self._scan().selectExpr("coalesce(max(msg_offset) + 1, 0)").first()[0]
        )
        messages_df.select(
            pmod(F.hash("msg_key"), lit(self.partitions)).alias("msg_partition"),
            (monotonically_increasing_id() + next_offset).alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "msg_key",
            "msg_value",
            "msg_headers",
        ).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return repartition_small_scan(self._scan())

    def stream(self) -> DataFrame:
        """Stream the topic from the beginning, or resume from a checkpoint."""
        source_path = Storage(self.spark, self.path).stream_source(self.path)
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return repartition_small_scan(reader.parquet(source_path), like=self._scan())

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name[?option=value]``, otherwise a ``FolderTopic``."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(spark, uri)
