import random
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import queries
from farelake.llm.importance import (
    ImportanceModel,
    hash_ngrams,
    find_kth_largest,
    resample,
    resample_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_labels_df,
    read_table,
)


def get_ngram_buckets(text, num_buckets):
    return hash_ngrams(pa.array([text]), num_buckets)[1].tolist()


def test_selection_agrees_with_held_out_labels(spark, data_dir):
    folder = data_dir / "sf0.1"
    docs_df, labels_df = (
        queries.table(spark, str(folder), name) for name in ("documents", "labels")
    )
    kept_by_id = dict(
        resample_by_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
        .select("doc_id", "kept")
        .collect()
    )
    confusion_matrix = Counter(
        (row["quality"], kept_by_id[row["doc_id"]])
        for row in read_table(folder, "labels")
        if row["doc_id"] % 2
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_query_keeps_top_fraction_matching_positive_label_rate(spark, data_dir):
    folder = data_dir / "sf0.01"
    labels = [row["quality"] for row in read_table(folder, "labels")]
    kept_flags = [
        row.kept
        for row in queries.importance_sample(spark, str(folder))
        .orderBy("score")
        .collect()
    ]
    assert len(kept_flags) == len(read_table(folder)) and kept_flags == sorted(
        kept_flags
    )
    assert sum(kept_flags) == round(len(kept_flags) * sum(labels) / len(labels))


def test_weights_equal_target_to_raw_likelihood_ratio(spark):
    texts = ["a b, c", "a a a b", "c d e f!!", "b c"]
    raw_counts = Counter(
        bucket for text in texts for bucket in get_ngram_buckets(text, 16)
    ) + Counter(range(16))
    target_counts = Counter(get_ngram_buckets(texts[0], 16))
    docs_df = make_documents_df(spark, enumerate(texts))
    for row in (
        ImportanceModel.fit(
            docs_df, docs_df.filter("doc_id = 0"), buckets=16, prior=0.5
        )
        .weigh(docs_df)
        .collect()
    ):
        doc_buckets = get_ngram_buckets(texts[row.key.doc_id], 16)
        ratios = [
            (target_counts[bucket] * raw_counts.total() / raw_counts[bucket] + 8)
            / (target_counts.total() + 8)
            for bucket in doc_buckets
        ]
        assert (row.n_ngrams, row.log_weight) == (
            len(doc_buckets),
            pytest.approx(sum(map(log, ratios))),
        )


def test_small_sample_is_proportional_to_weights(spark):
    log_ratios = np.zeros(1024)
    log_ratios[get_ngram_buckets("heavy", 1024)] = log(3)
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'heavy', 'light') AS text"
    )
    sample_counts = to_multiset(
        resample(docs_df, ImportanceModel(log_ratios), share=0.05)
        .filter("kept")
        .selectExpr("doc_id % 2")
    )
    assert sample_counts.total() == 2000 and sample_counts[0,] == pytest.approx(
        1500, abs=70
    )


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    rng = random.Random(0)
    values = [-1e12, 1e12, *[0.5] * 300, *(rng.random() for _ in range(300))]
    scores_df = spark.createDataFrame(pa.table({"score": values}))
    for rank in (1, 40, 300, 602):
        assert find_kth_largest(scores_df, "score", rank) == sorted(values)[-rank]


def test_handles_edge_case_rows(spark):
    labels_df = make_labels_df(spark, [(4, 1), (4, 1), (2, 0), (None, 1), (5, None)])
    baseline_df, repartitioned_df = (
        resample_by_quality(
            make_documents_df(spark, EDGE_CASE_ROWS, partitions), labels_df
        )
        for partitions in (1, 12)
    )
    assert to_multiset(baseline_df) == to_multiset(repartitioned_df) and to_multiset(
        baseline_df, "doc_id"
    ) == Counter((row[0],) for row in EDGE_CASE_ROWS)
    assert to_multiset(
        baseline_df.filter("doc_id BETWEEN 1 AND 3"), "n_ngrams", "log_weight"
    ) == Counter({(0, 0.0): 3})


def test_handles_empty_documents_and_labels(spark):
    assert (
        resample_by_quality(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).count()
        == 0
    )
    assert (
        resample_by_quality(
            make_documents_df(spark, [(1, "a")]), make_labels_df(spark, [])
        )
        .first()
        .kept
    )
