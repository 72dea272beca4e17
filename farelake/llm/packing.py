"""Pack documents into training sequences by solving a cutting-stock problem.

Documents are split only if they exceed the sequence length. Spark counts the pieces by length,
``solve_cutting_stock`` turns that histogram into patterns, and each piece is assigned to a sequence by its rank
within its length class.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
)

from farelake.llm.batches import map_text_batches, sizes_to_offsets, positions_in_runs
from farelake.llm.cutting_stock import Pattern, solve_cutting_stock
from farelake.llm.documents import doc_id, text, uniform
from farelake.llm.offsets import with_prefix_sum
from farelake.llm.tokenizing import ID_TYPE, ids_to_binary_array, broadcast_encoder
from farelake.operators.skew import get_shuffle_partitions
from farelake.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# Each length class is one constraint of the linear program. At 2,048 tokens, lengths round up to multiples of 8.
LENGTH_CLASSES = 256

_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "first_sequence", "per_sequence")


def split_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, the document's total ``doc_tokens`` and ``ids`` for each piece.
    Texts are encoded with the ``tokenizer`` file and terminated with ``end_id``, so a null or empty text yields a
    single one-token piece. Every piece of a document except the last fills a whole sequence. Rows with null or
    duplicate ids are processed like any other.
    """
    tokenize = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def split_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = tokenize(batch["text"])
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // capacity)
        row = np.repeat(np.arange(len(batch)), piece_counts)
        start = positions_in_runs(piece_counts) * capacity
        length = np.minimum(doc_tokens[row] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(row),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row],
            "ids": ids_to_binary_array(ids, sizes_to_offsets(length)),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_text_batches(docs.select(doc_id(), text()), split_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    num_classes: int = LENGTH_CLASSES,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. ``length`` must be 1 to ``capacity``.

    Both start at 0, leave no gaps and overwrite existing columns of the same name. All other columns are preserved.
    Pieces in a length class are ranked by a hash of their columns, so the result is independent of partitioning
    and adjacent documents in the corpus are spread out. Duplicate rows each get their own position.
    """
    num_classes = min(num_classes, capacity)
    length_class = expr(
        f"IF(length BETWEEN 1 AND {capacity:d}, (length * {num_classes:d}L - 1) DIV {capacity:d} + 1, NULL)"
    )
    numbered = pieces.select(
        struct("*").alias("piece"),
        length_class.alias("size"),
        monotonically_increasing_id(),
    )
    materialized = materialize(
        numbered.toDF("piece", "size", "number").withColumn(
            "draw", uniform("piece", seed)
        )
    )
    histogram = dict(materialized.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    positions = _assign_sequence_positions(
        materialized.select("number", "size", "draw", "piece.length"),
        solve_cutting_stock(histogram, num_classes),
    )
    with_positions = materialized.join(positions.hint("shuffle_hash"), "number")
    piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return with_positions.select(piece.alias("piece")).select("piece.*")


def build_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed pieces into training sequences with ``sequence_id``, piece ``lengths`` and padded ``ids``."""
    parts = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return parts.select(
        "sequence_id", col("parts.length").alias("lengths"), padded.alias("ids")
    )


def _assign_sequence_positions(pieces: DataFrame, plan: Counter[Pattern]) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` for each piece ``number``. Only these narrow rows are ranked."""
    banded = pieces.withColumn(
        "band", floor(col("draw") * get_shuffle_partitions(pieces))
    )
    ranked = with_prefix_sum(banded, ["size"], "band", ["draw", "number"], lit(1))
    # Safe to broadcast: the plan has at most a few patterns per length class, regardless of the number of pieces.
    slots = broadcast(_build_slot_table(pieces.sparkSession, plan))
    with_slots = ranked.join(slots, "size").filter(
        "preceding >= first_rank AND preceding < end_rank"
    )
    assigned = with_slots.withColumn(
        "sequence_id",
        expr("first_sequence + (preceding - first_rank) DIV per_sequence"),
    )
    window = Window.partitionBy("sequence_id").orderBy(desc("size"), "preceding")
    return assigned.select(
        "number",
        "sequence_id",
        (F.sum("length").over(window) - col("length")).alias("offset"),
    )


def _build_slot_table(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table from piece rank ranges to sequences, with one row per pattern and length class."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, num_sequences in sorted(plan.items()):
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + num_sequences * per_sequence,
                    first_sequence,
                    per_sequence,
                )
            )
            next_rank[size] += num_sequences * per_sequence
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
