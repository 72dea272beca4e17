"""Helpers for tagging lines of text files with their source path and line number."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelake.operators.skew import Lookup
from farelake.sources.scratch import materialize
from farelake.sources.storage import Storage


def relative_path_expr(storage: Storage, uri: str) -> str:
    """Build SQL that converts the file URI expression ``uri`` to a path relative to the storage root.

    Spark evaluates this for every line, so it counts slashes and only decodes URIs that contain percent escapes.
    """
    slash_count = (
        f"{storage.root_path.count('/') + 1} + IF(contains({uri}, '://'), 2, 0)"
    )
    relative_path = (
        f"substr({uri}, length(substring_index({uri}, '/', {slash_count})) + 2)"
    )
    return f"IF(contains({uri}, '%'), url_decode(replace({relative_path}, '+', '%2B')), {relative_path})"


def numbered_lines(
    text_df: DataFrame, file_name_expr: str, *extra_exprs: str
) -> DataFrame:
    """Add 1-based, per-file line numbers to a text scan, even when a file is split across tasks.

    ``file_name_expr`` and ``extra_exprs`` are SQL expressions over the scan. Each task numbers its own lines,
    and those numbers are then offset using the line counts of the file's preceding splits.
    """
    lines_df = materialize(
        text_df.selectExpr(
            f"{file_name_expr} AS file_name",
            *extra_exprs,
            "value AS line_text",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
        )
    )
    split_keys = ["file_name", "split_start"]
    splits_df = lines_df.groupBy(split_keys).agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - col("last_position")).alias("shift")
    )
    numbered_df = (
        Lookup(offsets_df, split_keys)
        .join_to(lines_df)
        .withColumn("line_no", col("position") + col("shift"))
    )
    return numbered_df.drop("split_start", "position", "shift")
