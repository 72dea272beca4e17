"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    band_col: str,
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``weight`` per group, ordered by ``band_col`` then ``order_cols``.

    Each band is sorted within one task, and only the band totals go through a window over the whole group.
    The group and band columns must not be null. ``df`` is read twice.
    """
    band_totals = df.groupBy(*group_cols, band_col).agg(F.sum(weight).alias("total"))
    band_offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy(band_col)
    ) - col("total")
    joined = df.join(
        band_totals.select(*group_cols, band_col, band_offset.alias("earlier_bands")),
        [*group_cols, band_col],
    )
    window = (
        Window.partitionBy(*group_cols, band_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("earlier_bands") + F.sum(weight).over(window) - weight
    return joined.select(*df.columns, prefix_sum.alias("preceding"))
