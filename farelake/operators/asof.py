"""A forward as-of join that never pairs a row with more than one candidate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from farelake.operators.skew import SHARD_COLUMN, shard_hot_keys


def asof_join_forward(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_column: str,
    label_column: str,
    slot: int,
) -> DataFrame:
    """Add ``next_time`` and ``next_label`` from the earliest candidate with matching keys at or after each row's time.

    Times are integers, and ties are broken by the smallest label. Both columns are null if no candidate
    matches. Each key is split into time buckets of length ``slot`` that are processed independently, and
    the rows of a skewed bucket are sharded across all tasks. ``df`` is read more than once.
    """
    bucket = expr(f"{time_column} DIV {slot:d}").alias("_slot")
    left = df.select("*", bucket)
    right = (
        candidates.dropna(subset=[*keys, time_column])
        .groupBy(*keys, time_column)
        .agg(F.min(label_column).alias("next_label"))
        .select(
            *keys,
            bucket,
            struct(col(time_column).alias("next_time"), "next_label").alias("_offer"),
        )
    )
    right = right.unionByName(_next_bucket_candidates(left, right, keys))

    left, right = shard_hot_keys(
        left, right.withColumn(time_column, col("_offer.next_time")), [*keys, "_slot"]
    )
    descending_window = Window.partitionBy(*keys, "_slot", SHARD_COLUMN).orderBy(
        desc(time_column)
    )
    combined = left.unionByName(right, allowMissingColumns=True).withColumn(
        "_next", F.min("_offer").over(descending_window)
    )
    return combined.filter("_offer IS NULL").select(*df.columns, "_next.*")


def _next_bucket_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each bucket in ``left``, return the earliest candidate from later buckets. Sorts only one row per bucket."""
    buckets = (
        right.unionByName(
            left.select(*keys, "_slot").dropna(), allowMissingColumns=True
        )
        .groupBy(*keys, "_slot")
        .agg(F.min("_offer").alias("_first"), expr("any(_offer IS NULL) AS _has_rows"))
    )
    later_buckets = (
        Window.partitionBy(*keys)
        .orderBy(desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_candidates = buckets.withColumn("_offer", F.min("_first").over(later_buckets))
    return next_candidates.filter("_has_rows AND _offer IS NOT NULL").select(
        *right.columns
    )
