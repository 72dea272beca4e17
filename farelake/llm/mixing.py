"""Mix sources to target weights by iterative proportional fitting, using only native Spark expressions.

Token counts are aggregated into a contingency table with one cell per combination of source, language and topic.
Raking (Deming and Stephan, 1940) then scales the cells' sampling probabilities, one dimension at a time,
until the expected token counts match all target marginals. The iteration runs on the cell table only.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from farelake.llm.arrays import let
from farelake.llm.documents import (
    WORD_PATTERN,
    filter_kept_documents,
    row_key,
    text,
    uniform,
)
from farelake.operators.skew import Lookup
from farelake.sources.scratch import materialize, materialize_and_observe

DIMENSIONS = ("source", "lang", "topic")

_KEY_COLUMNS = ("source", "lang")
_SWEEPS_PER_TEST, _MOST_TESTS = 4, 100


@dataclass(frozen=True)
class TemperatureWeights:
    """Target weights of each value's token count raised to ``exponent``. 1 keeps the corpus mix, and 0 is uniform."""

    exponent: float


Target = TemperatureWeights | Mapping[str | None, float]


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``token_share`` of all tokens, with target weights for some or all ``DIMENSIONS``.

    A mapping gives a weight per value, normalized to sum to 1 over the values present in the data. Omitted values
    get zero weight. Raking converges when no probability changes by more than ``tolerance`` over several sweeps.
    """

    targets: Mapping[str, Target] = field(
        default_factory=lambda: {
            "topic": TemperatureWeights(0.7),
            "lang": TemperatureWeights(0.7),
            "source": TemperatureWeights(0.5),
        }
    )
    token_share: float = 0.6
    seed: int = 0
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1")
        if unknown := set(self.targets) - set(DIMENSIONS):
            raise ValueError(f"no such dimension: {', '.join(sorted(unknown))}")
        weights = (
            target.values()
            for target in self.targets.values()
            if isinstance(target, Mapping)
        )
        if any(min(values, default=0) < 0 for values in weights):
            raise ValueError("target weights must not be negative")


def assign_lexical_topic(content: Column, num_topics: int = 8) -> Column:
    """Derive a topic for unlabelled text by hashing long words into ``num_topics`` buckets and taking the mode.

    Ties resolve to the lowest bucket, and a text without long words gets bucket 0.
    """
    long_words = regexp_extract_all(content, lit(r"\p{L}{7,}"), 0)
    word_buckets = transform(
        long_words, lambda word: pmod(F.hash(word), lit(num_topics))
    )

    def find_most_frequent(buckets: Column) -> Column:
        other_counts = (
            struct(size(array_remove(buckets, i)), lit(i).alias("group"))
            for i in range(num_topics)
        )
        return array_min(array(*other_counts))["group"]

    return let(word_buckets, find_most_frequent)


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    topic: str | None = None,
    tokens: str | None = None,
) -> DataFrame:
    """Compute each document's sampling probability and flag whether it is sampled.

    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability``, ``kept`` and ``key``.
    ``topic`` and ``tokens`` name columns to use instead of ``assign_lexical_topic`` and the word count.

    Sampling is without replacement, so a value with fewer tokens than its target falls short, as reported by
    ``compute_marginals``. If targets conflict, the last one takes precedence. Null is treated as a regular value
    in every dimension. Texts without tokens are sampled at the same rate as the rest of their cell. Sampling is
    deterministic in the id (null or not) and the content, so duplicate rows each count towards the totals but
    are kept or dropped together.
    """
    n_tokens = (
        greatest(tokens, lit(0)) if tokens else regexp_count(text(), lit(WORD_PATTERN))
    )
    values = (
        col("source"),
        col("lang"),
        col(topic) if topic else assign_lexical_topic(text()),
    )
    cell = struct(
        *(value.cast("string").alias(name) for name, value in zip(DIMENSIONS, values))
    )
    profile = materialize(
        docs.select(
            row_key(_key_columns(topic)),
            cell.alias("cell"),
            n_tokens.cast("long").alias("n_tokens"),
        )
    )
    cells = rake(profile.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), config)
    with_probability = Lookup(cells.select("cell", "probability"), ["cell"]).join_to(
        profile
    )
    is_sampled = uniform("key", config.seed) < col("probability")
    return with_probability.select(
        "key.doc_id",
        "cell.*",
        "n_tokens",
        "probability",
        is_sampled.alias("kept"),
        "key",
    )


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    topic: str | None = None,
    tokens: str | None = None,
) -> DataFrame:
    """Return the documents sampled by ``mix_documents``, with all their columns."""
    return filter_kept_documents(
        docs, mix_documents(docs, config, topic, tokens), _key_columns(topic)
    )


def compute_marginals(mixed: DataFrame) -> DataFrame:
    """Sum ``mix_documents`` output into ``available``, ``expected`` and ``drawn`` tokens per dimension and value."""
    unpivoted = mixed.unpivot(
        ["n_tokens", "probability", "kept"], list(DIMENSIONS), "dimension", "value"
    )
    return unpivoted.groupBy("dimension", "value").agg(
        expr("sum(n_tokens) AS available"),
        expr("sum(n_tokens * probability) AS expected"),
        expr("sum(IF(kept, n_tokens, 0)) AS drawn"),
    )


def rake(
    cells: DataFrame, config: MixtureConfig, max_single_partition_cells: int = 100_000
) -> DataFrame:
    """Add the calibrated sampling ``probability`` to a table of ``cell`` and ``tokens``.

    Small tables are raked in a single partition to avoid shuffles. Larger ones use an aggregation and a join
    for each marginal.
    """
    cells, totals = materialize_and_observe(
        cells, struct(count("*").alias("cells"), F.sum("tokens").alias("tokens"))
    )
    with_margin = (
        _with_margin_single_partition
        if totals.cells <= max_single_partition_cells
        else _with_margin_by_join
    )
    for dimension, target in config.targets.items():
        available = with_margin(cells, dimension, col("tokens"))
        cells = _with_quota(
            available, dimension, target, config.token_share * (totals.tokens or 0)
        )
    cells = cells.withColumn("probability", lit(float(config.token_share)))
    for _ in range(_MOST_TESTS):
        cells = cells.withColumn("before", col("probability"))
        for dimension in [*config.targets] * _SWEEPS_PER_TEST:
            expected = with_margin(cells, dimension, col("tokens") * col("probability"))
            rescale_expr = f"least(1, probability * coalesce(try_divide({dimension}_quota, margin), 1))"
            cells = expected.withColumn("probability", expr(rescale_expr)).drop(
                "margin"
            )
        cells, max_delta = materialize_and_observe(
            cells, expr("coalesce(max(abs(probability - before)), 0)")
        )
        if max_delta <= config.tolerance:
            break
    else:
        warnings.warn(
            f"the targets conflict: probabilities still move by {max_delta:.2g}",
            stacklevel=2,
        )
    return cells.select("cell", "tokens", "probability")


def _key_columns(topic: str | None) -> list[str]:
    return [*_KEY_COLUMNS, *([topic] if topic else [])]


def _to_decimal(amount: Column) -> Column:
    """Cast to decimal for deterministic sums. Sums of doubles depend on the order in which tasks deliver rows."""
    return amount.cast("decimal(38, 18)")


def _with_margin_single_partition(
    cells: DataFrame, dimension: str, amount: Column
) -> DataFrame:
    """Add ``margin``, the sum of ``amount`` over all cells with the same value of ``dimension``."""
    margin = F.sum(_to_decimal(amount)).over(Window.partitionBy(f"cell.{dimension}"))
    return cells.coalesce(1).withColumn("margin", margin.cast("double"))


def _with_margin_by_join(cells: DataFrame, dimension: str, amount: Column) -> DataFrame:
    """Add ``margin`` with an aggregation and a join, so that a value's cells need not share a partition."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed = materialize(cells).withColumn("value", struct(f"cell.{dimension}"))
    margins = Lookup(
        keyed.groupBy("value").agg(
            F.sum(_to_decimal(amount)).cast("double").alias("margin")
        ),
        ["value"],
    )
    return margins.join_to(keyed).drop("value")


def _with_quota(
    cells: DataFrame, dimension: str, target: Target, token_budget: float
) -> DataFrame:
    """Replace ``margin``, the tokens available for a cell's dimension value, with that value's target token count."""
    value = col("cell")[dimension]
    if isinstance(target, TemperatureWeights):
        weight = F.pow("margin", target.exponent)
    else:
        weights = {
            name: float(share) for name, share in target.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(weights)), lit(list(weights.values()))
        ).cast("map<string, double>")
        weight = when(value.isNull(), float(target.get(None, 0))).otherwise(
            try_element_at(weight_map, value)
        )
    weighted, max_weight = materialize_and_observe(
        cells.withColumn("weight", when(col("margin") > 0, weight)), F.max("weight")
    )
    relative_weight = coalesce("weight", lit(0)) / (max_weight or 1)
    [total_weight] = weighted.agg(
        F.sum(_to_decimal(relative_weight * try_divide("tokens", "margin")))
    ).first()
    quota = relative_weight * (token_budget / float(total_weight or 1))
    return weighted.withColumn(f"{dimension}_quota", quota).drop("weight", "margin")
