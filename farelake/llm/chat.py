"""Format conversations as training texts with a loss mask, and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one block and delimited by a separator::

    <|im_start|>user
    Hello<|im_sep|>Are you there?<|im_end|>

Escaping inserts a backslash between the two characters of every ``<|``, or one more if backslashes are already
there. This prevents marker injection, leaves all other text unchanged, and is reversed exactly by ``parse_turns``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from farelake.llm.arrays import slice_array
from farelake.llm.offsets import with_prefix_sum
from farelake.operators.skew import Lookup
from farelake.sources.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# About 250,000 tokens, and small enough for a task to hold many parts in memory.
PART_BYTES = 1 << 20

# F.aggregate copies its accumulator at every step, so long conversations are folded in chunks of this many turns.
_TURNS_PER_FOLD = 128


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to ``conv_id``, ``part``, ``formatted`` and ``mask``.

    The mask splits the formatted text into spans, each with its ``text`` and a ``loss`` flag that is set for the
    texts of ``loss_roles`` only. Null texts and roles are treated as empty, and rows with a null ``conv_id`` form
    one conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept.

    A conversation of up to ``part_bytes``, including markers, produces one row: part 0, with ``is_whole`` set.
    A longer one is split at turn boundaries into parts of about that size, numbered in ascending order and
    formatted by different tasks. Each part is well-formed on its own, and no turn is split or dropped.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    entry = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    entries = _assign_parts(
        turns.select(struct("conv_id").alias("talk"), entry.alias("entry")), part_bytes
    )
    ordered = entries.groupBy("talk", "part", "is_whole").agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    merged = ordered.withColumn("blocks", _merge_adjacent_turns(col("turns")))
    masked = merged.withColumn("mask", _render_blocks(col("blocks"), loss_roles))
    return masked.select(
        "talk.conv_id",
        "part",
        "is_whole",
        concat_ws("", "mask.text").alias("formatted"),
        "mask",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted text into its original turns, as an array of ``role`` and ``text`` structs."""

    def parse_block(block: Column) -> Column:
        texts = split(block[1], re.escape(SEPARATOR))
        return transform(
            texts,
            lambda text: struct(
                url_decode(block[0]).alias("role"), unescape(text).alias("text")
            ),
        )

    blocks = regexp_extract_all(
        formatted, lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    )
    return flatten(
        transform(transform(blocks, lambda block: split(block, "\n", 2)), parse_block)
    )


def extract_loss_text(mask: Column) -> Column:
    """Concatenate the unescaped text of all spans that contribute to the loss, without a separator."""
    loss_spans = F.filter(mask, lambda span: span["loss"])
    return concat_ws("", transform(loss_spans, lambda span: unescape(span["text"])))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _assign_parts(entries: DataFrame, part_bytes: int) -> DataFrame:
    """Assign a ``part`` to each ``entry``. Only oversized conversations are range-partitioned and sorted."""
    size = (
        octet_length("entry.text").cast("long")
        + octet_length("entry.role")
        + len(f"{START}\n{END}")
    )
    conv_sizes = entries.groupBy("talk").agg(F.sum(size).alias("bytes"))
    long_convs = Lookup(
        conv_sizes.filter(col("bytes") > part_bytes).select("talk"), ["talk"]
    )
    unsplit = long_convs.join_to(entries, "left_anti").selectExpr(
        "talk", "entry", "0L AS part", "true AS is_whole"
    )
    if not long_convs.size:
        return unsplit
    # Salt with the partition ID so that a heavily duplicated turn can spread over several range partitions.
    salted = long_convs.join_to(entries, "left_semi").withColumn(
        "origin", spark_partition_id()
    )
    partitioned = salted.repartitionByRange("talk", "entry", "origin")
    with_partition_ids = materialize(
        partitioned.select("talk", "entry", spark_partition_id().alias("band"))
    )
    with_offsets = with_prefix_sum(
        with_partition_ids, ["talk"], "band", ["entry"], size
    )
    return unsplit.union(
        with_offsets.selectExpr(
            "talk", "entry", f"preceding DIV {part_bytes:d}", "false"
        )
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns into ``role`` and ``texts`` blocks. A block may continue in the next chunk."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        new_block = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block)
        return when(last_block["role"] == turn["role"], merged).otherwise(
            array_append(blocks, new_block)
        )

    def fold_chunk(start: Column) -> Column:
        empty = array().cast("array<struct<role: string, texts: array<string>>>")
        return aggregate(
            slice_array(turns, start, least(start + _TURNS_PER_FOLD, F.size(turns))),
            empty,
            add_turn,
        )

    return flatten(
        transform(sequence(lit(0), F.size(turns) - 1, lit(_TURNS_PER_FOLD)), fold_chunk)
    )


def _render_blocks(blocks: Column, loss_roles: Sequence[str]) -> Column:
    def make_span(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    def render_block(block: Column, block_index: Column) -> Column:
        role = block["role"]
        header = concat(
            when(block_index > 0, END).otherwise(""),
            lit(START),
            url_encode(role),
            lit("\n"),
        )
        is_new_role = ~role.eqNullSafe(get(blocks, block_index - 1)["role"])

        def render_turn(text: Column, turn_index: Column) -> Column:
            marker = when(is_new_role & (turn_index == 0), header).otherwise(SEPARATOR)
            return array(
                make_span(marker, lit(False)),
                make_span(escape(text), role.isin(*loss_roles)),
            )

        return flatten(transform(block["texts"], render_turn))

    return array_append(
        flatten(transform(blocks, render_block)), make_span(lit(END), lit(False))
    )
