import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import lit

from farelake.llm import queries
from farelake.llm.quality_rules import (
    RiskControl,
    binomial_cdf,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_table,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_noisy_text(seed, interval):
    """Generate intentionally corrupted text by appending "#" to one word in every `interval`."""
    return " ".join(
        word + "#" * (i % interval == 0)
        for i, word in enumerate(generate_text(seed, 40).split())
    )


def test_query_matches_brute_force_counts_and_keeps_high_quality_documents(
    spark, data_dir
):
    folder = data_dir / "sf0.01"
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, str(folder)).collect()
    }
    docs = read_table(folder)
    assert [results_by_id[doc["doc_id"]][:7] for doc in docs] == [
        base_counts(doc["doc_id"], doc["text"]) for doc in docs
    ]
    valid_english_ids = {
        doc["doc_id"]
        for doc in docs
        if doc["lang"] == "en" and not results_by_id[doc["doc_id"]].base_failed
    }
    labels = [
        label
        for label in read_table(folder, "labels")
        if label["doc_id"] in valid_english_ids
    ]
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]].kept) for label in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_counts_match_brute_force_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "# "], k=size))
        for size in range(60)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(repetitive_texts, 100), (99, "x " * 30_000)]
    result_df = evaluate_quality(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(None, 1), (4, None), (5, 1), (5, 0)]),
    )
    expected = (base_counts(*row[:2]) for row in rows)
    assert to_multiset(result_df, *BASE_COLUMNS, "kept") == Counter(
        (*counts, not counts[-1]) for counts in expected
    )


def test_calibrates_cutoffs_only_for_strata_with_enough_labels(spark):
    def make_stratum_rows(start_id, lang, generate_good_text, num_good):
        texts = [(generate_good_text(i), 1) for i in range(num_good)] + [
            (generate_noisy_text(i, 1), 0) for i in range(20)
        ]
        return [
            (start_id + offset, text, lang, quality)
            for offset, (text, quality) in enumerate(texts)
        ]

    corpus = [
        *make_stratum_rows(0, None, lambda seed: generate_text(seed, 40), 300),
        *make_stratum_rows(
            1000, "markup", lambda seed: generate_noisy_text(seed, 2), 300
        ),
        *make_stratum_rows(2000, "rare", lambda seed: generate_text(seed, 40), 220),
    ]
    docs_df = make_documents_df(
        spark, [row[:3] for row in corpus] + [(5000, generate_noisy_text(0, 2), None)]
    )
    labels_df = make_labels_df(spark, [(row[0], row[3]) for row in corpus[::2]])
    # Zero errors in 110 labels is significant for one stratum, but not after Bonferroni correction for three.
    assert 0.05 / 3 < 0.97**110 < 0.05
    cutoffs = {
        row.stratum[0]: row for row in calibrate_cutoffs(docs_df, labels_df).collect()
    }
    assert cutoffs.keys() == {None, "markup"}
    assert (
        cutoffs[None].cutoffs["symbols"]
        < 0.5
        < cutoffs["markup"].cutoffs["symbols"]
        < 1
    )
    assert cutoffs[None].p_value == pytest.approx(0.97**150)
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id") == Counter(
        (row[0],) for row in corpus if row[3] or row[2] == "rare"
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 10), (3, 100), (10, 10), (40, 3000)]
    cdf_df = spark.range(1).select(
        *(
            binomial_cdf(lit(max_successes), lit(trials), 1 / 32)
            for max_successes, trials in cases
        )
    )
    for (max_successes, trials), actual in zip(cases, cdf_df.first()):
        expected = Fraction(
            sum(comb(trials, k) * 31 ** (trials - k) for k in range(max_successes + 1)),
            32**trials,
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_handles_empty_input(spark):
    assert (
        drop_low_quality(
            make_documents_df(spark, []),
            make_labels_df(spark, []),
            RiskControl(strata=()),
        ).count()
        == 0
    )
