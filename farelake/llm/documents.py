"""Document helpers shared by the operators: word tokenisation, row keys and filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from farelake.operators.skew import Lookup
from farelake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, content_hash: bigint>"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key(extra_columns: Sequence[str] = ()) -> Column:
    """Build a compact, non-null ``key`` that distinguishes rows even when IDs are null or duplicated.

    Rows share a key if they have the same ID, text and values in ``extra_columns``.
    """
    extra_values = [to_json(struct(*extra_columns))] if extra_columns else []
    return struct(
        doc_id(), xxhash64(text(), *extra_values).alias("content_hash")
    ).alias("key")


def uniform(key: str, seed: int) -> Column:
    """Return a pseudorandom number strictly between 0 and 1 that is independent of partitioning and retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / float(2**52)


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled ``doc_id``, ``good`` if any label is positive. Null IDs and labels are dropped."""
    valid_labels = labels.select(doc_id(), col("quality").cast("int")).dropna()
    return valid_labels.groupBy("doc_id").agg(bool_or(col("quality") > 0).alias("good"))


def filter_kept_documents(
    docs: DataFrame, flags: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Filter documents by ``flags``, which has one row per document with its ``key`` and ``kept`` flag.

    If only some rows of a key are marked as kept, that key is deduplicated to one row. Only keys with dropped
    rows are joined, so texts are not shuffled as long as those keys are few enough to broadcast.
    """
    by_key = flags.groupBy("key").agg(
        bool_or("kept").alias("any_kept"), bool_and("kept").alias("all_kept")
    )
    keys_with_drops = materialize(by_key.filter("NOT all_kept"))
    keyed_docs = docs.select(row_key(extra_columns), struct("*").alias("row"))
    filtered = Lookup(keys_with_drops.select("key"), ["key"]).join_to(
        keyed_docs, "left_anti"
    )
    duplicate_keys = Lookup(keys_with_drops.filter("any_kept").select("key"), ["key"])
    if duplicate_keys.size:
        deduped = (
            duplicate_keys.join_to(keyed_docs)
            .groupBy("key")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        filtered = filtered.unionByName(deduped)
    return filtered.select("row.*")
