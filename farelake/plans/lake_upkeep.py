"""Compaction and quarantine jobs that make loads cheaper and safer. They write copies and never modify the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, input_file_name, octet_length

from farelake.functions.times import utc_date
from farelake.plans.tables import COMPACTED_LINES, QUARANTINED_LINES, SCREENED_LINES
from farelake.sources import json_records
from farelake.sources.lake import PARTITION_DATE_EXPR, Lake
from farelake.sources.scratch import materialize, scratch_scope
from farelake.sources.warehouse import Warehouse


def compact_lake(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Compact the raw lines and their object keys into a few large files per ingestion date.

    Objects outside a date partition use their UTC modification date. Return the compacted table.
    """
    ingestion_date = f"coalesce({PARTITION_DATE_EXPR}, {utc_date('last_modified')}) AS ingestion_date"
    return warehouse.replace(
        COMPACTED_LINES,
        lake.lines().selectExpr("object_key", "line_text", ingestion_date),
    )


def summarize_compaction(compacted: DataFrame) -> DataFrame:
    """Count the compacted table's source objects, lines, bytes and output files per ingestion date."""
    object_file_stats = (
        compacted.withColumn("output_file", input_file_name())
        .groupBy("ingestion_date", "object_key", "output_file")
        .agg(count("*").alias("lines"), F.sum(octet_length("line_text")).alias("bytes"))
    )
    return object_file_stats.groupBy("ingestion_date").agg(
        countDistinct("object_key").alias("source_objects"),
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("line_bytes"),
        countDistinct("output_file").alias("output_files"),
    )


def quarantine_invalid_lines(
    lake: Lake, warehouse: Warehouse, prefix: str = ""
) -> DataFrame:
    """Split the lines under a prefix into a quarantine table and valid lines that ``reload_staging`` accepts.

    The default prefix covers the whole lake, including unvalidated uploads. Return the quarantine table.
    """
    with scratch_scope(), warehouse.change() as change:
        lines = lake.numbered_lines(prefix).drop("last_modified")
        decoded = materialize(json_records.decode(lines, "line_text", {}))
        invalid_lines = decoded.filter("fault IS NOT NULL").selectExpr(
            "object_key", "line_no", "fault AS reason", "line_text"
        )
        valid_lines = decoded.filter("fault IS NULL").drop("fault")
        change.replace_all(
            {
                QUARANTINED_LINES: invalid_lines.hint("rebalance"),
                SCREENED_LINES: valid_lines,
            }
        )
    return warehouse.read(QUARANTINED_LINES)
