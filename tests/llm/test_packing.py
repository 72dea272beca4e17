import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from farelake.llm import queries
from farelake.llm.cutting_stock import find_best_pattern, solve_cutting_stock
from farelake.llm.packing import split_documents, pack_pieces, build_sequences
from farelake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    to_multiset,
    make_documents_df,
    read_table,
    tokenize_whole_texts,
)

VOCABULARY = "byte_bpe_50k.json"


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting that IDs and offsets are contiguous and lengths fit the capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_query_packs_every_token_once_with_little_padding(spark, data_dir):
    docs = read_table(data_dir / "sf0.01")
    expected = Counter(
        (
            doc["doc_id"],
            start,
            len(ids[start:][:2048]),
            zlib.crc32(pack_token_ids(ids[start:][:2048])),
            len(ids),
        )
        for doc, ids in zip(
            docs, tokenize_whole_texts(VOCABULARY, (doc["text"] for doc in docs), 1)
        )
        for start in range(0, len(ids), 2048)
    )
    pieces = queries.packed_documents(spark, str(data_dir / "sf0.01")).collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    assert np.mean(get_sequence_lengths(pieces, 2048)) >= 0.99 * 2048


def test_packs_edge_case_rows_into_padded_sequences(spark):
    pieces_df = split_documents(
        make_documents_df(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(VOCABULARY),
        end_id=1,
        capacity=300,
    )
    packed_df = pack_pieces(pieces_df, capacity=300)
    rows = packed_df.orderBy("sequence_id", "offset").collect()
    tokenized_docs = zip(
        EDGE_CASE_ROWS,
        tokenize_whole_texts(VOCABULARY, (row[1] for row in EDGE_CASE_ROWS), 1),
    )
    expected = (
        (row[0], pack_token_ids(ids[start : start + 300]))
        for row, ids in tokenized_docs
        for start in range(0, len(ids), 300)
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(expected)
    lengths = get_sequence_lengths(rows, 300)
    for sequence in build_sequences(packed_df, pad_id=9, capacity=300).collect():
        piece_bytes = [
            row.ids for row in rows if row.sequence_id == sequence.sequence_id
        ]
        assert sequence.ids == b"".join(piece_bytes) + pack_token_ids(
            [9] * (300 - lengths[sequence.sequence_id])
        )


def test_packing_skewed_lengths_and_duplicates_does_not_depend_on_partitioning(
    spark, settings
):
    pieces_df = spark.range(3000).selectExpr(
        "id % 900 AS size", "IF(id % 3 = 0, 40, 30) AS length", "'own' AS offset"
    )
    baseline_df = pack_pieces(pieces_df, capacity=100)
    assert baseline_df.columns == ["size", "length", "offset", "sequence_id"]
    assert get_sequence_lengths(baseline_df.collect(), 100) == [100] * 1000
    settings("spark.sql.shuffle.partitions", 5)
    assert to_multiset(
        pack_pieces(pieces_df.repartition(7), capacity=100)
    ) == to_multiset(baseline_df)


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.sql("SELECT explode(array(0, 5, 11, NULL)) AS length"), capacity=10
        )


def test_handles_empty_input(spark):
    assert queries.packing_layout(make_documents_df(spark, [])).count() == 0


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 5, 7, 11])
    feasible_patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if sizes @ counts <= 23]
    )
    for prices in rng.normal(1, 1, (30, 4)):
        best_value, counts = find_best_pattern(sizes, prices, 23)
        assert sizes @ counts <= 23 and [best_value, prices @ counts] == pytest.approx(
            [(feasible_patterns @ prices).max()] * 2
        )


def test_plan_is_within_one_bin_of_optimal_on_first_fit_decreasing_worst_case():
    plan = solve_cutting_stock(
        {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}, 100
    )
    assert 9 * 10**9 <= plan.total() <= 9 * 10**9 + 1


@pytest.mark.parametrize("most", [3, 1000, 10**10])
def test_every_item_is_packed_exactly_once(most):
    rng = random.Random(most)
    histogram = {size: rng.randint(1, most) for size in rng.sample(range(1, 65), 40)}
    packed_counts = Counter()
    for pattern, num_bins in solve_cutting_stock(histogram, 64).items():
        assert sum(pattern) <= 64
        for size in pattern:
            packed_counts[size] += num_bins
    assert packed_counts == histogram
