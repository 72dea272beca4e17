"""Skew handling for joins and scans where one key or one file holds a large share of the rows."""

from collections import Counter
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from farelake.sources.scratch import materialize_and_observe

# Lookup rows hold a key and a few numbers, so this limits a broadcast to tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000

SHARD_COLUMN = "_shard"

# Keys with a smaller share of the rows are left to adaptive query execution's skew handling.
_MIN_HOT_KEY_SHARE = 0.002
_SKETCH_GROUPS = 64


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(scan: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has so few splits that one could dominate.

    Larger scans already have enough parallelism and are not shuffled. For a stream, the split count
    is taken from ``like``, a batch scan of the same files.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_splits = (scan if like is None else like).rdd.getNumPartitions()
    return scan.repartition(num_cores) if num_splits < 2 * num_cores else scan


class Lookup:
    """A narrow, usually small lookup table, materialized and counted once for reuse across joins."""

    def __init__(
        self, table: DataFrame, keys: Sequence[str], limit: int = BROADCAST_ROW_LIMIT
    ) -> None:
        self._table, self.size = materialize_and_observe(table, F.count("*"))
        self._keys = list(keys)
        self._limit = limit

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Use a broadcast join if the table has at most ``limit`` rows, otherwise fall back to ``salted_join``."""
        if self.size <= self._limit:
            return rows.join(broadcast(self._table), self._keys, how)
        return salted_join(rows, self._table, self._keys, how)


def join_by_group(
    rows: DataFrame,
    other: DataFrame,
    group: str,
    keys: Sequence[str],
    how: str,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``group`` and ``keys``, shuffling only groups that are large in ``other``.

    The rest of ``other``, at most ``limit`` rows, is broadcast. ``group`` must have low cardinality, such as
    a date. Both sides are read more than once, so they should be materialized.
    """
    group_sizes = other.dropna(subset=group).groupBy(group).count().collect()
    is_large_group = col(group).isin(
        [value for value, size in group_sizes if size * len(group_sizes) > limit]
    )
    join_keys = [group, *keys]
    broadcast_joined = rows.filter(~is_large_group | isnull(group)).join(
        broadcast(other.filter(~is_large_group)), join_keys, how
    )
    return broadcast_joined.unionByName(
        rows.filter(is_large_group).join(
            other.filter(is_large_group).hint("merge"), join_keys, how
        )
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to spread them across tasks."""
    salted, replicated = shard_hot_keys(rows, other, keys)
    return salted.join(replicated, [*keys, SHARD_COLUMN], how).drop(SHARD_COLUMN)


def shard_hot_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SHARD_COLUMN`` salt to both sides, such that joining on keys and shard preserves every match.

    A first pass over ``rows`` detects hot keys. Each gets a shard count proportional to its frequency.
    Its rows are hashed across those shards, and its matches in ``other`` are replicated to all of them.
    """
    key_hash = f"xxhash64(`{'`, `'.join(keys)}`)"
    num_partitions = get_shuffle_partitions(rows)
    total, heavy_hitters = find_heavy_hitters(
        rows, key_hash, share=max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    )
    shard_counts = {
        key: min(num_partitions, ceil(4 * num_partitions * count / total))
        for key, count in heavy_hitters.items()
        if count > 1
    }
    if not shard_counts:
        return rows.withColumn(SHARD_COLUMN, lit(0)), other.withColumn(
            SHARD_COLUMN, lit(0)
        )
    hot_keys_sql = ", ".join(map(str, shard_counts))
    shard_counts_sql = ", ".join(
        f"{key}, {num_shards}" for key, num_shards in shard_counts.items()
    )
    num_shards = expr(
        f"IF({key_hash} IN ({hot_keys_sql}), map({shard_counts_sql})[{key_hash}], 1)"
    )
    # The partition id spreads out identical rows and, unlike a random salt, is stable across task retries.
    salted = rows.withColumn(
        SHARD_COLUMN, pmod(F.hash(*rows.columns, spark_partition_id()), num_shards)
    )
    aligned_other = other.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    return salted, aligned_other.withColumn(
        SHARD_COLUMN, explode(sequence(lit(0), num_shards - 1))
    )


def find_heavy_hitters(
    rows: DataFrame, value_expr: str, share: float
) -> tuple[int, dict[int, int]]:
    """Return the total row count and approximate counts for the frequent values of an integer expression.

    Every value with at least ``share`` of the rows is found, and values down to half that may be included.
    Only sketches are shuffled, and they are merged in several groups to scale to large task counts.
    """
    top_k = ceil(2 / share)
    sketches = rows.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        F.count("*").alias("size"),
        expr(f"approx_top_k({value_expr}, {top_k}, {6 * top_k}) AS leaders"),
    )
    heavy_hitters_expr = f"map_from_entries(filter(leaders, leader -> leader.count >= size * {share / 2}D))"
    total, counts = 0, Counter()
    for size, group_counts in sketches.selectExpr("size", heavy_hitters_expr).collect():
        total += size
        counts.update(group_counts)
    return total, {
        item: count for item, count in counts.items() if count >= total * share / 2
    }
