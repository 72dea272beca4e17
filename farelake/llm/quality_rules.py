"""Quality rules with risk-controlled cutoffs, implemented entirely as native Spark expressions.

Each rule sets an upper bound on one text signal. Its cutoff in a stratum is its nominal limit times that stratum's
*tolerance*, which is calibrated with learn-then-test (Angelopoulos et al., 2021). For each tolerance on a fixed
grid, the null hypothesis "rejects more than ``risk`` of the good documents" is checked with an exact binomial test
on the labelled holdout. A tolerance is certified if the null is rejected, which is equivalent to a Clopper-Pearson
upper bound below ``risk``. Tests within a stratum are nested, so fixed-sequence testing applies; a Bonferroni
correction is applied across strata.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_remove,
    ceil,
    col,
    concat_ws,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    percentile_approx,
    rank,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from farelake.llm.arrays import let
from farelake.llm.documents import (
    WORD_PATTERN,
    filter_kept_documents,
    aggregate_quality_labels,
    row_key,
    text,
)
from farelake.operators.skew import Lookup
from farelake.sources.scratch import materialize

WINDOW_WORDS = 5
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Grid step s corresponds to a tolerance of 2 ** (s / 8), so tolerances range from 0.25 to 32.
_STEPS_PER_DOUBLING = 8
_FIRST_STEP = -16
_LAST_STEP = 40


@dataclass(frozen=True)
class QualityRule:
    """A SQL expression over ``compute_text_stats`` columns (higher is worse) and its positive nominal limit."""

    name: str
    signal: str
    limit: float


RULES = (
    QualityRule("symbols", "n_symbols / n_words", 0.1),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.3),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.2),
    QualityRule("long_words", "word_chars / n_words", 10),
    QualityRule("short_words", "n_words / word_chars", 1 / 3),
    QualityRule("capitals", "n_capitals / word_chars", 0.2),
    QualityRule("non_letters", "n_non_letters / word_chars", 0.25),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: with probability ``confidence``, no stratum's false rejection rate exceeds ``risk``.

    The guarantee covers good documents that pass the base rules and assumes the labelled ones are a random sample.
    """

    risk: float = 0.03
    confidence: float = 0.95
    strata: Sequence[str] = ("lang",)
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "risk must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, risk_control: RiskControl = RiskControl()
) -> DataFrame:
    """Return each document's ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``failed_rule`` (if any).

    ``labels`` has columns ``doc_id`` and ``quality`` (1 for good). Null and empty texts fail the base rules. Null
    is treated as its own stratum. If a stratum has too few labels to certify a cutoff, only the base rules apply.
    A signal equal to its cutoff passes. Duplicate rows get the same result and count once in the holdout.
    Rows with a null id are evaluated but never matched to a label.
    """
    stats_df = compute_text_stats(docs, risk_control.strata).withColumn(
        "base_failed", expr(BASE_FAILED)
    )
    scored_df = materialize(
        stats_df.withColumn(
            "worst", when(~col("base_failed"), _worst_rule(risk_control.rules))
        )
    )
    step_lookup = Lookup(
        _select_certified_step(scored_df, labels, risk_control).select(
            "stratum", "step"
        ),
        ["stratum"],
    )
    failed_rule = expr(
        "CASE WHEN base_failed THEN 'base' WHEN worst.step > step THEN worst.rule END"
    )
    return step_lookup.join_to(scored_df, "left").select(
        "key.doc_id",
        *stats_df.columns,
        failed_rule.isNull().alias("kept"),
        failed_rule.alias("failed_rule"),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, risk_control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    return filter_kept_documents(
        docs, evaluate_quality(docs, labels, risk_control), risk_control.strata
    )


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, risk_control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the per-rule ``cutoffs`` that ``evaluate_quality`` applies in each ``stratum``, with test statistics."""
    passing_df = materialize(compute_text_stats(docs, risk_control.strata)).filter(
        f"NOT ({BASE_FAILED})"
    )
    certified_df = _select_certified_step(
        passing_df.withColumn("worst", _worst_rule(risk_control.rules)),
        labels,
        risk_control,
    )
    tolerance = F.pow(2, col("step") / _STEPS_PER_DOUBLING)
    cutoffs = array(
        *(struct(lit(rule.name), tolerance * rule.limit) for rule in risk_control.rules)
    )
    return certified_df.withColumn("cutoffs", map_from_entries(cutoffs)).drop("step")


def compute_text_stats(docs: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Return each document's ``key``, ``stratum``, and word, line and character-class counts."""
    stratum = array(*(col(name).cast("string") for name in strata)).cast(
        "array<string>"
    )
    tokenized_df = docs.select(
        row_key(strata), stratum.alias("stratum"), text()
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\s\p{M}]")),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized_df.withColumn("windows", _sliding_windows(col("words"))).select(
        "key", "stratum", *count_cols
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability of at most ``successes``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + (log(probability) - log1p(-probability))
        )
        log_total = greatest(log_term, acc["total"]) + F.log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * log1p(-probability)
    k_values = array_remove(sequence(lit(0), successes), 0)
    return exp(
        aggregate(
            k_values,
            struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
            add_term,
        )["total"]
    )


def _sliding_windows(words: Column) -> Column:
    def build_window(first_word: Column, start: Column) -> Column:
        return concat_ws(
            " ",
            first_word,
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        )

    return transform(
        F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0))),
        build_window,
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, index - 1)["window"],
                get(sorted_entries, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def add_coverage(acc: Column, start: Column) -> Column:
        n_new_words = least(start - acc["last"], lit(WINDOW_WORDS))
        return struct(start.alias("last"), (acc["words"] + n_new_words).alias("words"))

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    starts = let(sort_array(entries), find_duplicate_starts)
    coverage = aggregate(
        starts,
        struct(lit(-WINDOW_WORDS).alias("last"), lit(0).alias("words")),
        add_coverage,
    )
    return when(
        size(array_distinct(windows)) < size(windows), coverage["words"]
    ).otherwise(0)


def _worst_rule(rules: Sequence[QualityRule]) -> Column:
    """Return the ``rule`` needing the highest tolerance and the lowest grid ``step`` at which the document passes."""

    def compute_required_step(rule: QualityRule) -> Column:
        step = ceil(log2(expr(rule.signal) / rule.limit) * _STEPS_PER_DOUBLING)
        return struct(
            greatest(step, lit(_FIRST_STEP)).alias("step"), lit(rule.name).alias("rule")
        )

    return array_max(array(*map(compute_required_step, rules)))


def _select_certified_step(
    scored_df: DataFrame, labels: DataFrame, risk_control: RiskControl
) -> DataFrame:
    """Select the certified step with the fewest holdout misclassifications per stratum, using the median on ties.

    The guarantee holds for all certified steps simultaneously, so choosing among them needs no further
    correction. Extra false rejections are accepted only where the stricter cutoff filters out bad documents.
    """
    passing_df = (
        scored_df.filter("worst IS NOT NULL")
        .selectExpr("key.*", "stratum", "worst.step AS needed")
        .distinct()
    )
    holdout_df = materialize(
        passing_df.join(aggregate_quality_labels(labels), "doc_id")
        .groupBy("stratum", "needed", "good")
        .count()
    )
    alpha = (1 - risk_control.confidence) / max(
        holdout_df.select("stratum").distinct().count(), 1
    )
    grid_df = (
        holdout_df.withColumn(
            "step", explode(sequence(lit(_FIRST_STEP), lit(_LAST_STEP)))
        )
        .groupBy("stratum", "step")
        .agg(
            expr("sum(IF(good, count, 0)) AS good_labels"),
            expr("sum(IF(good AND needed > step, count, 0)) AS false_rejections"),
            expr("sum(IF(NOT good AND needed <= step, count, 0)) AS missed"),
        )
    )
    # At or above the expected count the p-value is at least 0.5, so skip computing the CDF.
    is_below_expected = col("false_rejections") < col("good_labels") * risk_control.risk
    p_value = when(
        is_below_expected,
        binomial_cdf(col("false_rejections"), col("good_labels"), risk_control.risk),
    )
    certified_df = grid_df.withColumn("p_value", p_value).filter(
        col("p_value") <= alpha
    )
    stratum_window = Window.partitionBy("stratum")
    ranked_df = certified_df.withColumn(
        "rank", rank().over(stratum_window.orderBy(expr("false_rejections + missed")))
    )
    best_df = ranked_df.filter("rank = 1").withColumn(
        "middle", percentile_approx("step", 0.5).over(stratum_window)
    )
    return best_df.filter("step = middle").select(*certified_df.columns)
