import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farelake.llm import queries
from farelake.llm.mixing import (
    MixtureConfig,
    TemperatureWeights,
    compute_marginals,
    mix_documents,
    rake,
    sample_mixture,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents_df, split_words


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus with one dominant source whose language distribution differs from the other sources."""
    rng = random.Random(0)
    rows = []
    for doc_id, source in enumerate(
        rng.choices(["crawl", "books", None], [6, 2, 2], k=6000)
    ):
        lang = "en" if rng.random() < (0.8 if source == "crawl" else 0.5) else "de"
        rows.append((doc_id, "word " * rng.randint(5, 40), lang, source))
    return make_documents_df(spark, rows).withColumn(
        "subject", expr("IF(doc_id % 3 = 0, 'law', 'news')")
    )


def test_sample_matches_all_target_marginals(skewed):
    targets = {
        "source": {"crawl": 0.4, "books": 0.3, None: 0.3, "absent": 9},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"law": 0.45, "news": 0.55},
    }
    mixed_df = mix_documents(
        skewed, MixtureConfig(targets, token_share=0.3), topic="subject"
    )
    token_budget = 0.3 * mixed_df.agg(F.sum("n_tokens")).first()[0]
    marginals = compute_marginals(mixed_df).collect()
    assert len(marginals) == 7
    for row in marginals:
        assert row.expected == pytest.approx(
            token_budget * targets[row.dimension][row.value], rel=1e-3
        )
        assert row.drawn == pytest.approx(row.expected, rel=0.12)


@pytest.mark.parametrize("cells_for_one_task", [4, 3])
def test_single_task_and_distributed_raking_give_same_probabilities(
    spark, cells_for_one_task
):
    rows = list(zip(product("ab", ["en", None], ["any"]), [9, 3, 3, 1]))
    cells_df = spark.createDataFrame(
        rows, "cell struct<source: string, lang: string, topic: string>, tokens long"
    )
    uniform_config = MixtureConfig(
        {"source": TemperatureWeights(0), "lang": TemperatureWeights(0)},
        token_share=0.225,
        tolerance=1,
    )
    probabilities = dict(
        rake(cells_df, uniform_config, cells_for_one_task)
        .select("tokens", "probability")
        .collect()
    )
    assert probabilities == pytest.approx({9: 0.1, 3: 0.3, 1: 0.9})


def test_fully_samples_undersized_source_and_excludes_unlisted_sources(skewed):
    sample_df = sample_mixture(
        skewed, MixtureConfig({"source": {"books": 1}}, token_share=0.9)
    )
    assert to_multiset(sample_df) == to_multiset(skewed.filter("source = 'books'"))


def test_query_applies_temperature_weights_to_each_dimension(spark, data_dir):
    config = MixtureConfig()
    marginals = compute_marginals(
        queries.source_mixture(spark, str(data_dir / "sf0.01"))
    ).collect()
    for dimension, target in config.targets.items():
        dimension_rows = [row for row in marginals if row.dimension == dimension]
        token_budget = config.token_share * sum(row.available for row in dimension_rows)
        weights = [row.available**target.exponent for row in dimension_rows]
        assert [row.expected for row in dimension_rows] == pytest.approx(
            [token_budget * w / sum(weights) for w in weights], rel=0.01
        )


def test_sampling_edge_case_rows_does_not_depend_on_partitioning(spark):
    baseline_df, repartitioned_df = (
        mix_documents(make_documents_df(spark, EDGE_CASE_ROWS, partitions))
        for partitions in (1, 4)
    )
    assert to_multiset(baseline_df, "doc_id", "n_tokens") == Counter(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert to_multiset(baseline_df, "key", "kept") == to_multiset(
        repartitioned_df, "key", "kept"
    )
    assert baseline_df.filter("probability BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    assert sample_mixture(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "fault",
    [
        {"token_share": 0},
        {"targets": {"colour": {}}},
        {"targets": {"lang": {"en": -1}}},
    ],
)
def test_rejects_invalid_mixture_config(fault):
    with pytest.raises(ValueError):
        MixtureConfig(**fault)
