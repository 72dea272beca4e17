from collections import Counter

from pyspark.sql.functions import length

from farelake.llm import queries, sql
from farelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    run_duckdb_query,
    make_documents_df,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert to_multiset(
        queries.exact_duplicates(spark, str(folder))
    ) == run_duckdb_query(folder, sql.EXACT_DUPLICATES)


def test_case_folding_is_ascii_only(spark):
    docs_df = make_documents_df(
        spark, [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, "ab É ")]
    )
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)]
    assert to_multiset(find_exact_duplicates(docs_df), *RESULT_COLUMNS) == Counter(
        expected
    )


def test_hash_collisions_do_not_merge_distinct_texts_in_skewed_group(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {doc_id % 3}") for doc_id in range(900)], partitions=7
    )
    result_df = find_exact_duplicates(docs_df, salts=3, digest=length)
    assert to_multiset(result_df, *RESULT_COLUMNS) == Counter(
        (doc_id, 897 + doc_id % 3, 300, doc_id >= 897) for doc_id in range(900)
    )


def test_handles_edge_case_rows(spark):
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, None, None, 4, 5, -6)]
    duplicate_rows = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (4, 4, 2, True),
        (4, 4, 2, False),
    ]
    assert to_multiset(
        find_exact_duplicates(make_documents_df(spark, [*EDGE_CASE_ROWS, (None, "")])),
        *RESULT_COLUMNS,
    ) == Counter(unique_rows + duplicate_rows)


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.filter("text IS NOT NULL").distinct()
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
