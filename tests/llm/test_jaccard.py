import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import queries, sql
from farelake.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from farelake.llm.jaccard.segments import Placements, allocate_points, segment_count
from farelake.llm.jaccard.shingles import ShingleSets, factorize_windows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    run_duckdb_query,
    make_documents_df,
    lower_ascii,
    generate_text,
    read_table,
    split_words,
)


def shingles(text, width=5):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold_percent=80):
    pairs = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, n)
        for a, b, n in pairs
        if n and 100 * n >= threshold_percent * (len(sets[a]) + len(sets[b]) - n)
    ]


def brute_force_components(rows):
    """Compare all pairs of rows and return a Counter of (doc_id, n_shingles, component_id) tuples."""
    shingle_sets = [shingles(row[1]) for row in rows]
    labels = list(range(len(rows)))
    for left, right, _ in find_similar_pairs(shingle_sets):
        if (old_label := labels[right]) != (new_label := labels[left]):
            labels = [new_label if label == old_label else label for label in labels]
    ids_by_label = defaultdict(set)
    for row, label in zip(rows, labels):
        ids_by_label[label] |= {row[0]} - {None}
    return Counter(
        (row[0], len(shingle_set), min(ids_by_label[label], default=None))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def generate_near_duplicates(rng, num_words, count):
    """Yield variants of a text by replacing, inserting and truncating words, so many fall near the similarity threshold."""
    original = generate_text(rng.random(), num_words).split()
    for _ in range(count):
        words = original[: num_words - rng.randint(0, num_words // 5 + 1)]
        for _ in range(rng.randint(0, num_words // 30 + 1)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = [
                rng.choice(["so", "So", "and"])
            ]
        yield rng.choice([" ", "\n", " \t"]).join(words)


@pytest.fixture(scope="module")
def borderline():
    rng = random.Random(0)
    texts = [
        text
        for num_words in [*range(1, 40), 60, 90, 140, 300, 700]
        for text in generate_near_duplicates(rng, num_words, 8)
    ]
    large_clusters = [
        *generate_near_duplicates(rng, 120, 250),
        *[generate_text(7, 50)] * 100,
    ]
    chain = [
        " ".join(generate_text(8, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    return list(
        enumerate(
            rng.sample(
                texts + large_clusters + chain, len(texts + large_clusters + chain)
            ),
            100,
        )
    )


def test_query_matches_brute_force_and_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    expected = brute_force_components(
        [(doc["doc_id"], doc["text"]) for doc in read_table(folder)]
    )
    assert (
        to_multiset(queries.near_duplicates(spark, str(folder)))
        == expected
        == run_duckdb_query(folder, sql.NEAR_DUPLICATES)
    )


def test_borderline_and_edge_case_components_match_brute_force_across_blocks(
    spark, borderline
):
    rows = [
        *borderline,
        *EDGE_CASE_ROWS,
        (None, generate_text(3, 31)),
        (6, generate_text(5, 59_000)),
        (7, ""),
    ]
    components_df = jaccard_components(
        make_documents_df(spark, rows), block_bytes=14_000
    )
    assert to_multiset(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(rows)


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(words=2, percent=55)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, borderline, similarity):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(borderline) if text}
    ids = list(first_id_by_text.values())
    expected = find_similar_pairs(
        [shingles(text, similarity.words) for text in first_id_by_text],
        similarity.percent,
    )
    links_df, members_df = jaccard_links(
        make_documents_df(spark, borderline), similarity, block_bytes=50_000
    )
    assert to_multiset(links_df) == Counter(
        (*sorted([ids[left], ids[right]]), overlap) for left, right, overlap in expected
    )
    assert to_multiset(members_df, "doc_id", "text_id") == Counter(
        (doc_id, first_id_by_text.get(text, doc_id)) for doc_id, text in borderline
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (8, generate_text(3, 31))])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 8").distinct()
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_blank_texts_have_empty_shingle_sets():
    assert ShingleSets.of(pa.array(["", " \n"]), 5).sizes.tolist() == [0, 0]


@pytest.mark.parametrize("hashes", [[5, 9, 5, 7], [5, 5, 5, 5]])
def test_hash_collisions_do_not_merge_distinct_shingles(hashes):
    windows = np.array([[1, 2], [2, 1], [1, 2], [1, 3]], np.int32)
    codes = factorize_windows(
        windows, np.arange(4), np.array(hashes, np.uint64) << np.uint64(32)
    )
    assert codes[0] == codes[2] and len(set(codes)) == 3


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_compatible_set_sizes_are_assigned_to_band_of_larger_set(percent):
    similarity = Similarity(percent=percent)
    sizes = np.arange(400)
    placements = Placements.of(sizes, similarity)
    primary_band = dict(
        zip(
            placements.row[placements.guest == 0],
            placements.largest[placements.guest == 0],
        )
    )
    allowed_differences = dict(
        zip(zip(placements.row, placements.largest), placements.allowance)
    )
    for small, large in product(sizes[1:], repeat=2):
        if small <= large and similarity.links(small, small, large):
            max_differences = similarity.most_differences(small, large)
            assert max_differences <= min(
                allowed_differences[small, primary_band[large]],
                allowed_differences[large, primary_band[large]],
            )
            assert max_differences < segment_count(primary_band[large], similarity)


def test_allocates_points_to_lowest_cost_segments():
    costs = np.array([[900, 5], [0, 0], [2, 700], [6, 0], [50, 50]])
    assert allocate_points(costs, 5).tolist() == [0, 2, 1, 2, 0]
