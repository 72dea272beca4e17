"""Exact ranks and quantiles within groups that are too large to sort in one task.

Each group is range-partitioned into *bands* by an expression that is non-decreasing in the sort key.
Bands are sorted independently, and only their sizes pass through a window over the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    log1p,
    row_number,
    signum,
    struct,
)

from farelake.operators.skew import Lookup


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row per key by ``time_col``. Null keys compare equal, and the greatest row wins ties.

    Partial aggregation reduces each key's rows before the shuffle, even for hot keys.
    """
    other_cols = [name for name in df.columns if name not in (*keys, time_col)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(time_col, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str, band: Column, quota: Column
) -> DataFrame:
    """Return each group's first ``quota`` rows by ``order_col``, with its row count ``total``, which ``quota`` may use.

    Only bands that start within the quota are shuffled. ``df`` is read twice.
    """
    banded = _with_band(df, keys, band)
    candidate_bands = _band_offsets(banded, keys, count("*")).filter(
        col("_before") < quota
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy("_band").orderBy(order_col)
    )
    ranked = (
        Lookup(candidate_bands, ["_band"]).join_to(banded).withColumn("_rank", rank)
    )
    return ranked.filter(col("_rank") <= quota).select(*df.columns, "total")


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return each group's distinct non-null values with their frequency (``copies``), ``running`` count and group ``total``.

    Group the result by ``keys`` and aggregate it with ``quantile`` or ``median``.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"), *aggregates)
    )
    # Log-scale bands: values within a band differ by about 0.1%.
    banded = _with_band(
        counts, keys, floor(signum(value_col) * log1p(F.abs(value_col)) * 1000)
    )
    band_running_count = F.sum("copies").over(
        Window.partitionBy("_band").orderBy(value_col)
    )
    ranked = banded.withColumn("_within", band_running_count).join(
        _band_offsets(banded, keys, F.sum("copies")), "_band"
    )
    return ranked.selectExpr(*counts.columns, "_before + _within AS running", "total")


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate ``compute_cumulative_counts`` to the smallest value with at least ``percent`` of the group at or below it."""
    return expr(f"min({value_col}) FILTER (WHERE running * 100 >= total * {percent:d})")


def median(value_col: str) -> Column:
    """Aggregate ``compute_cumulative_counts`` to the middle value, or the mean of the two middle values."""
    return (
        quantile(value_col, 50) / 2
        + expr(f"min({value_col}) FILTER (WHERE running * 2 > total)") / 2
    )


def _with_band(df: DataFrame, keys: Sequence[str], band: Column) -> DataFrame:
    # Wrapping the keys in a struct makes joins on them null-safe.
    return df.withColumn("_band", struct(*keys, band.alias("_level")))


def _band_offsets(
    banded: DataFrame, keys: Sequence[str], size_expr: Column
) -> DataFrame:
    """Return each band's offset within its group (``_before``) and the group's ``total`` size."""
    group_window = Window.partitionBy(*(f"_band.{key}" for key in keys))
    sizes = banded.groupBy("_band").agg(size_expr.alias("_size"))
    offset = F.sum("_size").over(group_window.orderBy("_band._level")) - col("_size")
    return sizes.select(
        "_band",
        offset.alias("_before"),
        F.sum("_size").over(group_window).alias("total"),
    )
