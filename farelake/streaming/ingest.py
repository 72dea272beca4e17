"""Ingest the ride topic into the lake with exactly-once semantics."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.times import utc_date
from farelake.session import run_concurrently
from farelake.sources import json_records
from farelake.sources.lake import (
    CONSUMERS_PREFIX,
    DATA_SUFFIX,
    PARTITION_DATE_EXPR,
    RAW_PREFIX,
    FolderLake,
)
from farelake.sources.storage import Storage
from farelake.sources.topic import MESSAGE_TEXT, Topic
from farelake.streaming.runner import MicroBatch, start_foreach_batch

# About 100 MB of events per file.
DEFAULT_LINES_PER_FILE = 500_000

_REJECT_SCHEMA = "msg_partition int, msg_offset bigint, msg_time timestamp, reason string, msg_value binary"
_LEDGER_SCHEMA = (
    "run_no int, msg_partition int, landed bigint, rejected bigint, last_offset bigint"
)

# Only Spark's CSV writer supports a custom file extension. With quoting and trimming disabled, and a
# delimiter that cannot occur in JSON, it writes a single column verbatim.
_VERBATIM_WRITE_OPTIONS = {
    "extension": DATA_SUFFIX.lstrip("."),
    "sep": "\x01",
    "lineSep": "\n",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class LakeConsumer:
    """Appends a topic's records under ``raw/ingestion_date=YYYY-MM-DD/`` and all else under ``rejected/``.

    Records land as they were sent, with all their keys, in files of at most ``lines_per_file``
    lines. They are dated by the UTC day of landing, or with ``date_by_message`` by the day they
    were sent, which suits the replay of an archive. Progress is saved in the lake under ``name``.

    Other writers share the lake, so a reader must be able to trust a plain listing. Spark's file
    sink cannot offer that: it leaves the files of failed attempts behind and hides foreign ones.
    """

    def __init__(
        self,
        topic: Topic,
        lake_root: str,
        lines_per_file: int = DEFAULT_LINES_PER_FILE,
        date_by_message: bool = False,
        name: str = "rides",
    ) -> None:
        if lines_per_file < 1:
            raise ValueError("lines_per_file must be at least 1")
        self._topic = topic
        self._spark = topic.spark
        self._storage = Storage(topic.spark, lake_root)
        self._lines_per_file = lines_per_file
        self._clock = "msg_time" if date_by_message else "current_timestamp()"
        self._home = f"{self._storage.root}/{CONSUMERS_PREFIX}{name}"
        self._rejects = f"{self._storage.root}/rejected/{name}"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start a new run, resuming from the last checkpoint."""
        run_no = self._runs() + 1
        self._storage.write_new_text(f"{self._home}/runs/{run_no:09d}", "")
        messages = json_records.decode(
            self._topic.stream(), MESSAGE_TEXT, {}
        ).selectExpr(
            "msg_partition",
            "msg_offset",
            "msg_time",
            "fault AS reason",
            "msg_value",
            f"{utc_date(self._clock)} AS ingestion_date",
        )
        return start_foreach_batch(
            messages, partial(self._land, run_no), f"{self._home}/checkpoint", every
        )

    def landed(self) -> DataFrame:
        """Return the ``ingestion_date`` and ``payload`` of every line in the lake."""
        lines = FolderLake(self._spark, self._storage.root).lines()
        return lines.selectExpr(
            f"{PARTITION_DATE_EXPR} AS ingestion_date", "line_text AS payload"
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined messages with their rejection ``reason`` and original bytes."""
        return self._read(self._rejects, _REJECT_SCHEMA)

    def run_report(self) -> DataFrame:
        """Return landed and rejected counts per run and partition, with the highest offset consumed as of that run."""
        ledger = self._read(f"{self._home}/ledger", _LEDGER_SCHEMA)
        partitions = ledger.select("msg_partition").distinct()
        run_no_expr = f"explode(sequence(1, {self._runs()})) AS run_no"
        zero_counts = partitions.selectExpr(
            "msg_partition", run_no_expr, "0L AS landed", "0L AS rejected"
        )
        cumulative_window = Window.partitionBy("msg_partition").orderBy("run_no")
        return (
            ledger.unionByName(zero_counts, allowMissingColumns=True)
            .groupBy("run_no", "msg_partition")
            .agg(
                F.sum("landed").alias("landed"),
                F.sum("rejected").alias("rejected"),
                F.max("last_offset").alias("last_offset"),
            )
            .withColumn("last_offset", F.max("last_offset").over(cumulative_window))
        )

    def _land(self, run_no: int, batch: MicroBatch) -> None:
        """Stage a batch, write a commit marker, then move the files into place.

        Replaying a committed batch only completes the remaining moves.
        """
        storage = self._storage
        batch_name = f"{batch.stream_id}-{batch.number:09d}"
        batch_path = f"{self._home}/batches/{batch_name}"
        commit_marker = f"{batch_path}/complete"
        if not storage.exists(commit_marker):
            attempt_id = uuid4().hex
            try:
                self._write(batch.rows.persist(), run_no, f"{batch_path}/{attempt_id}")
            finally:
                batch.rows.unpersist()
            storage.write_new_text(commit_marker, attempt_id)
        staged_path = f"{batch_path}/{storage.read_text(commit_marker)}"
        for partition in storage.names(f"{staged_path}/lines"):
            if partition.startswith("ingestion_date="):
                storage.move_into_place(
                    f"{staged_path}/lines/{partition}",
                    f"{storage.root}/{RAW_PREFIX}{partition}/{batch_name}",
                )
        storage.move_into_place(
            f"{staged_path}/rejects", f"{self._rejects}/{batch_name}"
        )
        storage.move_into_place(
            f"{staged_path}/ledger", f"{self._home}/ledger/{batch_name}"
        )

    def _write(self, messages: DataFrame, run_no: int, folder: str) -> None:
        payload_expr = (
            f"replace(replace({MESSAGE_TEXT}, '\r', ' '), '\n', ' ') AS payload"
        )
        lines = messages.filter("reason IS NULL").selectExpr(
            "ingestion_date", payload_expr
        )
        writer = lines.write.partitionBy("ingestion_date").option(
            "maxRecordsPerFile", self._lines_per_file
        )
        rejects = messages.filter("reason IS NOT NULL").drop("ingestion_date")
        ledger = messages.groupBy("msg_partition").agg(
            lit(run_no).alias("run_no"),
            expr("count_if(reason IS NULL) AS landed"),
            count("reason").alias("rejected"),
            F.max("msg_offset").alias("last_offset"),
        )
        # Write the ledger first to populate the cache, so the two concurrent writes do not each decode the messages.
        ledger.write.parquet(f"{folder}/ledger")
        run_concurrently(
            self._spark,
            partial(writer.options(**_VERBATIM_WRITE_OPTIONS).csv, f"{folder}/lines"),
            partial(rejects.write.parquet, f"{folder}/rejects"),
        )

    def _runs(self) -> int:
        return int(self._storage.last_name(f"{self._home}/runs/[0-9]*") or 0)

    def _read(self, folder: str, schema: str) -> DataFrame:
        self._storage.make_folder(folder)
        return self._spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
