"""Line deduplication using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum
(Bjørner, Blass and Gurevich, 2010). A boundary therefore depends only on the few lines around it, so a passage
is split the same way wherever it appears. Candidate duplicates are found by hash and verified byte for byte.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farelake.llm.arrays import slice_array
from farelake.llm.documents import WORD_PATTERN, row_key, text
from farelake.operators.skew import Lookup, salted_join
from farelake.sources.scratch import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    The rolling hash covers ``window`` lines, and chunks average about ``2 * min_lines - 1`` lines. A span
    without a boundary, such as a run of identical lines, is split every ``max_lines`` lines.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self) -> None:
        if not (1 <= self.window <= 64 and 2 <= self.min_lines <= self.max_lines):
            raise ValueError(
                "window must be 1 to 64, and min_lines at least 2 and at most max_lines"
            )


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig(), keep_first: bool = True
) -> DataFrame:
    """Remove duplicate chunks of lines within and across documents.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed_lines`` and ``removed`` for each document.
    ``removed`` lists each removed chunk's zero-based ``first`` line and its number of ``lines``.

    Texts are split on line feeds. A chunk is removed if it is byte-identical to another chunk. With
    ``keep_first``, the first occurrence is retained, ordered by id (nulls first) and then by line. Chunks with
    fewer than ``min_lines`` non-blank lines are always retained, as are empty and single-line texts. Rows with
    the same id and text count as one document and get the same result.
    """
    chunks = split_into_chunks(docs, config).filter(
        col("filled_lines") >= config.min_lines
    )
    hashed = chunks.select(
        struct("key", "first", "lines").alias("place"),
        "chunk",
        xxhash64("chunk").alias("hash"),
    )
    spans = find_duplicate_chunks(hashed, keep_first).select("place.*").groupBy("key")
    removals = spans.agg(
        sort_array(collect_set(struct("first", "lines"))).alias("removed")
    )
    # Removal rows grow with document size, so never broadcast them. A shuffle hash join also avoids sorting the texts.
    with_removals = docs.select(row_key(), text()).join(
        materialize(removals).hint("shuffle_hash"), "key", "left"
    )
    with_lines = with_removals.withColumns(
        {"lines": split("text", "\n"), "removed": coalesce("removed", array())}
    )
    return with_lines.select(
        "key.doc_id",
        concat_ws("\n", _remove_line_ranges(col("lines"), col("removed"))).alias(
            "text"
        ),
        size("lines").cast("long").alias("n_lines"),
        expr(
            "aggregate(removed.lines, 0L, (total, more) -> total + more) AS n_removed_lines"
        ),
        "removed",
    )


def split_into_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split documents into content-defined chunks.

    Returns each ``chunk`` with its document ``key``, ``first`` line, line count (``lines``) and non-blank line
    count (``filled_lines``).
    """
    with_lines = docs.select(row_key(), split(text(), "\n").alias("all_lines"))
    hashed = with_lines.withColumn(
        "hashes", transform("all_lines", lambda line: xxhash64(line))
    )
    with_rolling = hashed.withColumn(
        "rolling", _rolling_hashes(col("hashes"), config.window)
    )
    with_boundaries = with_rolling.withColumn(
        "cuts", _find_chunk_boundaries(col("rolling"), config.min_lines)
    )

    def split_span(start: Column, index: Column) -> Column:
        end = coalesce(get("cuts", index + 1), size("all_lines"))

        def build_chunk(first_line: Column) -> Column:
            chunk_lines = slice_array(
                col("all_lines"), first_line, least(end, first_line + config.max_lines)
            )
            return struct(first_line.alias("first"), chunk_lines.alias("own"))

        return transform(sequence(start, end - 1, lit(config.max_lines)), build_chunk)

    return with_boundaries.select(
        "key", inline(flatten(transform("cuts", split_span)))
    ).select(
        "key",
        "first",
        size("own").alias("lines"),
        size(F.filter("own", lambda line: line.rlike(WORD_PATTERN))).alias(
            "filled_lines"
        ),
        concat_ws("\n", "own").alias("chunk"),
    )


def find_duplicate_chunks(chunks: DataFrame, keep_first: bool) -> DataFrame:
    """Return the location (``place``) of each duplicate ``chunk``. Only chunks with the same ``hash`` are compared."""
    duplicate_hashes = Lookup(
        chunks.groupBy("hash").count().filter("count > 1").select("hash"), ["hash"]
    )
    candidates = materialize(duplicate_hashes.join_to(chunks, "left_semi"))
    bounds = candidates.groupBy("hash", "chunk").agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")
    )
    duplicates = salted_join(
        candidates, bounds.filter("earliest != latest"), ["hash", "chunk"]
    )
    return (
        duplicates.filter("place != earliest") if keep_first else duplicates
    ).select("place")


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash of the ``window`` lines ending at each line, then rehash it with xxhash64."""

    def rotate_hash(index: Column, lag: int) -> Column:
        value = coalesce(get(hashes, index - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(_: Column, index: Column) -> Column:
        terms = (rotate_hash(index, lag) for lag in range(window))
        return xxhash64(reduce(lambda acc, term: acc.bitwiseXOR(term), terms))

    return transform(hashes, hash_window)


def _find_chunk_boundaries(hashes: Column, min_lines: int) -> Column:
    """Return the chunk start indices: line 0 and each line after a strict local minimum of the rolling hash.

    Minima that would leave fewer than ``min_lines`` lines at either end of the text are ignored.
    """

    def is_chunk_start(index: Column) -> Column:
        neighbour_offsets = (
            offset for offset in range(1 - min_lines, min_lines) if offset
        )
        is_local_min = reduce(
            and_,
            (
                hashes[index - 1] < hashes[index - 1 + offset]
                for offset in neighbour_offsets
            ),
        )
        return when(
            index.between(min_lines, size(hashes) - min_lines), is_local_min
        ).otherwise(index == 0)

    return F.filter(sequence(lit(0), size(hashes) - 1), is_chunk_start)


def _remove_line_ranges(lines: Column, removed_spans: Column) -> Column:
    starts = array_prepend(
        transform(removed_spans, lambda span: span["first"] + span["lines"]), 0
    )
    ends = array_append(removed_spans["first"], size(lines))
    return flatten(
        zip_with(starts, ends, lambda start, end: slice_array(lines, start, end))
    )
