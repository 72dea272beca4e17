"""Full and incremental refreshes of the marts from the lake, followed by data tests."""

import logging

from pyspark.sql import DataFrame

from farelake.plans.build import (
    build_from_rows,
    marts_are_up_to_date,
    record_marts_watermark,
)
from farelake.plans.data_tests import check_untested, note_untested
from farelake.plans.merge import merge_marts
from farelake.plans.staging import LoadResult, append_new_files, reload_staging
from farelake.plans.tables import STAGING
from farelake.sources.lake import Lake
from farelake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def full_refresh(
    lake: Lake, warehouse: Warehouse, strict: bool = False
) -> LoadResult | None:
    """Reload staging, then rebuild and test every model. Return the load result, or ``None`` if the lake is empty.

    Every run reads the whole lake, so late-arriving rides count on their pickup date and replays are
    deduplicated. Staging and the marts are published together: a failed load or build leaves the previous
    tables intact and can be retried without cleanup. A failed data test does not roll back the new tables.
    """
    if not lake.has_raw_objects():
        logger.info("the lake is empty; nothing to refresh")
        return None
    with warehouse.change() as change:
        load = reload_staging(change, lake.lines())
        build_from_rows(change, load.rows, strict)
        record_marts_watermark(change, load.run_no)
        note_untested(change)
    check_untested(warehouse)
    return load


def incremental_refresh(lines: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Load new lake lines incrementally, producing the same tables as a full refresh.

    After the merge, data tests run on the affected dates and on any that have not passed yet. Marts
    that are missing, stale or modified by another job are rebuilt instead.
    """
    with warehouse.change() as change:
        can_merge = marts_are_up_to_date(warehouse)
        load = append_new_files(change, lines)
        if can_merge:
            note_untested(change, merge_marts(change, load.rows).days)
        else:
            build_from_rows(
                change,
                warehouse.read_or_empty(STAGING, load.rows).unionByName(load.rows),
            )
            note_untested(change)
        record_marts_watermark(change, load.run_no)
    check_untested(warehouse)
    return load
