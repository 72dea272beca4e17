"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three stages: map-side within each task, by digest and salt, and finally across
salts. Every stage groups by the full text, so digest collisions affect only partitioning and never the result.
Even a hot text with a third of all rows is emitted once per batch and reaches its final task once per salt.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from farelake.llm.batches import Batches, sizes_to_offsets
from farelake.llm.documents import KEY_TYPE, filter_kept_documents, row_key, text
from farelake.operators.skew import get_shuffle_partitions


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the text ``digest`` and ``key`` for each document.

    Texts are compared after ASCII lowercasing, with null treated as empty. Exactly one row per group is kept:
    the one with the largest ID, with nulls ordered lowest. Identical rows count as duplicates, so at most
    one of them is kept. ``salts`` defaults to the number of shuffle partitions.
    """
    partials = docs.select(row_key(), text()).mapInArrow(
        _preaggregate_batches, f"content string, members array<{KEY_TYPE}>"
    )
    salted = partials.select(
        "content",
        sort_array("members", asc=False).alias("members"),
        digest(col("content")).alias("digest"),
        # The partition ID is stable across task retries, unlike a salt that depends on row order.
        (spark_partition_id() % (salts or get_shuffle_partitions(docs))).alias("salt"),
    )
    return _propagate_group_results(_aggregate_across_salts(_aggregate_by_salt(salted)))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _preaggregate_batches(batches: Batches) -> Batches:
    """Emit one row per distinct lowercased text in each batch, with the keys of its source rows."""
    for batch in batches:
        encoded = pc.ascii_lower(batch["text"]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        members = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(codes)), batch["key"].take(np.argsort(codes))
        )
        yield pa.record_batch({"content": encoded.dictionary, "members": members})


def _aggregate_by_salt(salted: DataFrame) -> DataFrame:
    """Find the largest key (``leader``) per text and salt, and emit one representative row (``is_envoy``) for each.

    The representative carries the text but no members, while member rows drop the text. All member rows of a
    text and salt are then partitioned together, so a retried task can safely batch them differently.
    """
    rank_window = Window.partitionBy("digest", "salt", "content").orderBy(desc("best"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregated = salted.withColumn("best", col("members")[0]).select(
        "*",
        F.max("best").over(group_window).alias("leader"),
        F.sum(size("members")).over(group_window).alias("salt_size"),
        (row_number().over(rank_window) == 1).alias("wins_salt"),
    )
    exploded = aggregated.selectExpr(
        "*", "explode(IF(wins_salt, array(true, false), array(false))) AS is_envoy"
    )
    return exploded.withColumns(
        {
            "content": expr("IF(is_envoy, content, NULL)"),
            "members": expr("IF(is_envoy, NULL, members)"),
        }
    )


def _aggregate_across_salts(salted: DataFrame) -> DataFrame:
    """Add each text's overall result (``verdict``) to its representative rows. Member rows stay partitioned by salt."""
    keyed = salted.withColumn("lane", expr("IF(is_envoy, NULL, salt)"))
    rank_window = Window.partitionBy("digest", "lane", "content").orderBy(
        desc("leader"), "salt"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_result = struct(
        F.max("leader.doc_id").over(group_window).alias("keep_id"),
        F.sum("salt_size").over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("wins_overall"),
    )
    return keyed.withColumn("verdict", when(col("is_envoy"), group_result)).drop(
        "content"
    )


def _propagate_group_results(aggregated: DataFrame) -> DataFrame:
    filled = aggregated.withColumn(
        "verdict", F.max("verdict").over(Window.partitionBy("digest", "salt", "leader"))
    )
    return filled.select(
        "digest", "wins_salt", "verdict.*", posexplode("members").alias("place", "key")
    ).selectExpr(
        "key.doc_id",
        "keep_id",
        "group_size",
        "place = 0 AND wins_salt AND wins_overall AS kept",
        "digest",
        "key",
    )
