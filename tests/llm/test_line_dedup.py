from collections import Counter, defaultdict

from farelake.llm import queries
from farelake.llm.line_dedup import (
    ChunkingConfig,
    split_into_chunks,
    remove_repeated_chunks,
    find_duplicate_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    read_table,
)


def lines(seed, count):
    return [generate_text(1000 * seed + i, 6) for i in range(count)]


def test_query_keeps_only_first_occurrence_of_each_chunk(spark, data_dir):
    folder = data_dir / "sf0.01"
    all_chunks = defaultdict(list)
    expected_chunks = defaultdict(list)
    seen = set()
    for row in (
        split_into_chunks(queries.table(spark, str(folder), "documents"))
        .orderBy("key", "first")
        .collect()
    ):
        all_chunks[row.key.doc_id].append(row.chunk)
        if row.filled_lines < 2 or row.chunk not in seen:
            expected_chunks[row.key.doc_id].append(row.chunk)
        seen.add(row.chunk)
    assert all(
        "\n".join(all_chunks[doc["doc_id"]]) == doc["text"]
        for doc in read_table(folder)
    )
    assert expected_chunks != all_chunks
    cleaned_df = queries.repeated_chunks_removed(spark, str(folder))
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(
        (doc_id, "\n".join(expected_chunks[doc_id])) for doc_id in all_chunks
    )


def test_removes_duplicate_passage_at_any_offset_and_preserves_other_lines(spark):
    passage = lines(99, 40)
    texts = {
        offset: lines(offset, offset) + passage + lines(50 + offset, 3)
        for offset in range(12)
    }
    docs_df = make_documents_df(
        spark, [(offset, "\n".join(text)) for offset, text in texts.items()]
    )
    for row in remove_repeated_chunks(docs_df).collect():
        removed_lines = set(texts[row.doc_id]) - set(row.text.split("\n"))
        assert (
            removed_lines <= set(passage) and len(removed_lines) == row.n_removed_lines
        )
        assert len(removed_lines) >= 30 if row.doc_id else not removed_lines


def test_chunks_respect_min_and_max_lines(spark):
    docs_df = make_documents_df(
        spark, [(1, "\n".join(lines(1, 300))), (2, "\n".join(["again"] * 300))]
    )
    sizes = to_multiset(
        split_into_chunks(docs_df, ChunkingConfig(window=3, min_lines=3, max_lines=50)),
        "key.doc_id",
        "lines",
    )
    assert min(size for doc_id, size in sizes if doc_id == 1) >= 3
    assert max(size for _, size in sizes) == 50


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    chunks_df = spark.createDataFrame(
        [(1, "a", 0), (2, "b", 0), (3, "a", 0)], "place int, chunk string, hash long"
    )
    assert to_multiset(find_duplicate_chunks(chunks_df, keep_first=True)) == Counter(
        [(3,)]
    )
    assert to_multiset(find_duplicate_chunks(chunks_df, keep_first=False)) == Counter(
        [(1,), (3,)]
    )


def test_handles_edge_case_rows_and_heavily_duplicated_chunk(spark):
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (10, "\n\n\n"),
        (11, "\n\n\n"),
        (None, "a\nb"),
        (None, "a\nb"),
        (12, "a\nB"),
    ]
    duplicate_rows = [(doc_id, "a\nb") for doc_id in range(100, 400)]
    cleaned_df = remove_repeated_chunks(
        make_documents_df(spark, unchanged_rows + duplicate_rows)
    )
    expected = [(row[0], row[1] or "", 0) for row in unchanged_rows] + [
        (doc_id, "", 2) for doc_id, _ in duplicate_rows
    ]
    assert to_multiset(cleaned_df, "doc_id", "text", "n_removed_lines") == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).count() == 0
