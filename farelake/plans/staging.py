"""Full and incremental loads from the lake into the staging table."""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr, lit

from farelake.operators.skew import Lookup
from farelake.plans.tables import LOADED_FILES, STAGING
from farelake.schemas import RECORD_TYPES
from farelake.session import default_settings
from farelake.sources import json_records
from farelake.sources.lake import SMALL_FILES_CONF
from farelake.sources.warehouse import Change, Relation, Warehouse

logger = logging.getLogger(__name__)

_JOB_NAME = "staging load"


class LoadError(RuntimeError):
    """Raised when the lake contains a malformed line or a full load finds no records. Nothing is published."""


@dataclass(frozen=True)
class LoadResult:
    """The rows staged by one load, with its record count and non-empty file count."""

    run_no: int
    rows: DataFrame
    records: int
    files: int


def parse_staging_rows(lines: DataFrame) -> DataFrame:
    """Parse each line into a staging row. A malformed line fails the job with an error naming its file."""
    error_message_expr = "concat('malformed line (', fault, ') in ', object_key)"
    decoded = json_records.decode(lines, "line_text", RECORD_TYPES)
    return decoded.filter(
        f"IF(fault IS NULL, true, raise_error({error_message_expr}))"
    ).selectExpr(
        "object_key AS source_file",
        *RECORD_TYPES,
        "current_timestamp() AS ingestion_timestamp",
    )


def get_last_run_no(warehouse: Warehouse) -> int:
    """Return the ``run_no`` of the last published load, or 0 if there is none."""
    return warehouse.progress_of(_JOB_NAME) or 0


def reload_staging(change: Change, lines: DataFrame) -> LoadResult:
    """Overwrite staging with the given lake lines. Raise ``LoadError`` if there are none."""
    with _translate_malformed_line_errors(), default_settings(
        lines.sparkSession, SMALL_FILES_CONF
    ):
        change.replace(STAGING, _sort_by_pickup(parse_staging_rows(lines)))
    result = _record_loaded_files(change, change.replace)
    if not result.records:
        raise LoadError("the lake holds no record to load")
    return result


def append_new_files(change: Change, lines: DataFrame) -> LoadResult:
    """Append the lines of files that have not been loaded yet.

    The rows and the list of loaded files are published atomically, so an interrupted run never leaves
    a file partially loaded and a retry never loads a file twice.
    """
    if change.warehouse.has(LOADED_FILES):
        loaded_files = change.warehouse.read(LOADED_FILES).selectExpr(
            "source_file AS object_key"
        )
        # The list of all loaded files grows with the lake, but its overlap with a single batch is small.
        already_loaded = loaded_files.join(
            lines.select("object_key").distinct(), "object_key", "left_semi"
        )
        lines = Lookup(already_loaded, ["object_key"]).join_to(lines, "left_anti")
    with _translate_malformed_line_errors(), default_settings(
        lines.sparkSession, SMALL_FILES_CONF
    ):
        change.append(STAGING, _sort_by_pickup(parse_staging_rows(lines)))
    return _record_loaded_files(change, change.append)


def _sort_by_pickup(df: DataFrame) -> DataFrame:
    """Sort each partition by pickup time so that date filters can skip data using Parquet statistics."""
    return df.sortWithinPartitions("pickup_datetime")


@contextmanager
def _translate_malformed_line_errors() -> Iterator[None]:
    """Re-raise a task failure from ``parse_staging_rows`` as a ``LoadError``.

    Matches on the error message because Spark wraps the failure in different exception types.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            r"malformed line \(\w+\) in .*?(?= SQLSTATE|$)", str(error), re.MULTILINE
        ):
            raise LoadError(match.group()) from error
        raise


def _record_loaded_files(
    change: Change, write: Callable[[Relation, DataFrame], None]
) -> LoadResult:
    """Record the source files of the newly staged rows in ``LOADED_FILES`` under the next run number."""
    run_no = get_last_run_no(change.warehouse) + 1
    change.record_progress(_JOB_NAME, run_no)
    rows = change.written(STAGING)
    observation = Observation()
    files = rows.groupBy("source_file").agg(
        lit(run_no).alias("run_no"), count("*").alias("records")
    )
    metrics = (expr("coalesce(sum(records), 0) AS records"), count("*").alias("files"))
    write(LOADED_FILES, files.observe(observation, *metrics))
    result = LoadResult(run_no, rows, **observation.get)
    logger.info("staged %d records from %d files", result.records, result.files)
    return result
