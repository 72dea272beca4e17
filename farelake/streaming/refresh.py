"""Incrementally refresh staging and the marts as files arrive in the lake."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from farelake.plans.data_tests import check_untested
from farelake.plans.refresh import incremental_refresh
from farelake.plans.staging import append_new_files
from farelake.sources.lake import Lake
from farelake.sources.warehouse import Warehouse
from farelake.streaming.runner import MicroBatch, start_foreach_batch

REFRESH_INTERVAL = "10 minutes"


def start_loading(
    lake: Lake, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each new lake file to staging exactly once, without rereading processed files."""

    def load_batch(batch: MicroBatch) -> None:
        with warehouse.change() as change:
            append_new_files(change, batch.rows)

    return _start_lake_stream(lake, load_batch, warehouse.checkpoint_of("load"), every)


def start_refreshing(
    lake: Lake, warehouse: Warehouse, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Refresh the warehouse for each non-empty micro-batch.

    Each trigger processes all pending files, so a restart catches up in a single refresh. The stream
    does not start unless all published dates have passed their data tests.
    """
    check_untested(warehouse)

    def refresh_batch(batch: MicroBatch) -> None:
        if not batch.rows.isEmpty():
            incremental_refresh(batch.rows, warehouse)

    return _start_lake_stream(
        lake, refresh_batch, warehouse.checkpoint_of("refresh"), every
    )


def _start_lake_stream(
    lake: Lake,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    line_stream = lake.line_stream(checkpoint)
    return start_foreach_batch(
        line_stream.rows, handler, checkpoint, every, line_stream.poll
    )
