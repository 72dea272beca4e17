"""Start streaming queries with exactly-once micro-batch semantics."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock, Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.session import default_settings
from farelake.sources.scratch import materialize, scratch_scope
from farelake.sources.warehouse import Change, Warehouse

logger = logging.getLogger(__name__)

Poll = Callable[[], None] | None

# State without a watermark outgrows the heap, so store it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_conf_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, it is replayed with the same ``stream_id`` and ``number``."""

    rows: DataFrame
    stream_id: str
    number: int


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    every: str | None,
    poll: Poll = None,
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch, resuming from ``checkpoint``. Scratch space is released after each batch.

    ``poll`` is called before the first trigger, then once per trigger interval while the query is active.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(MicroBatch(batch_df, stream_id, batch_id))

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    if poll:
        poll()
    with _use_state_store_defaults(stream.sparkSession):
        query = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
    if poll and every:
        trigger = getattr(
            stream.sparkSession._jvm, "org.apache.spark.sql.streaming.Trigger"
        ).ProcessingTime(every)
        Thread(
            target=_poll_while_active,
            args=(query, poll, trigger.intervalMs() / 1000),
            daemon=True,
        ).start()
    return query


def start_warehouse_sink(
    warehouse: Warehouse,
    job: str,
    stream: DataFrame,
    apply_batch: Callable[[Change, DataFrame], object],
    every: str | None,
    poll: Poll = None,
) -> StreamingQuery:
    """Apply each micro-batch to the warehouse. The batch ID is committed with its writes, so replays are skipped."""

    def write_batch(batch: MicroBatch) -> None:
        # A stateful query commits its state only if the batch is fully evaluated, even on replay.
        # The streaming session also disables adaptive query execution, so read the rows back in the warehouse session.
        batch_df = materialize(batch.rows, warehouse.spark)
        with warehouse.change() as change:
            last_batch_id = warehouse.progress_of(batch.stream_id)
            if last_batch_id is None or batch.number > last_batch_id:
                apply_batch(change, batch_df)
                change.record_progress(batch.stream_id, batch.number)

    return start_foreach_batch(
        stream, write_batch, warehouse.checkpoint_of(job), every, poll
    )


def _poll_while_active(
    query: StreamingQuery, poll: Callable[[], None], seconds: float
) -> None:
    while True:
        time.sleep(seconds)
        if not query.isActive:
            return
        try:
            poll()
        except Exception:
            logger.exception(
                "could not look for new objects; the next poll will catch up"
            )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query needs them only at startup, when it copies the config."""
    with _conf_lock, default_settings(spark, _STATE_STORE_DEFAULTS):
        yield
