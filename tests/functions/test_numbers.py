"""Test formatting, rounding and summation of doubles against Python's shortest representations and exact fractions."""

import random
from decimal import Decimal
from fractions import Fraction
from math import copysign, floor, inf, nan

import numpy as np
from pyspark.sql.functions import expr

from farelake.functions import numbers
from tests.support.compare import to_sorted_tuples


def evaluate_expr(spark, build_expr, values):
    df = spark.createDataFrame(list(enumerate(values)), "n int, x double")
    return [
        result
        for _, result in to_sorted_tuples(
            df.selectExpr("n", f"{build_expr('x')} AS result")
        )
    ]


def shortest(value: float) -> str:
    # Python's repr does not switch to scientific notation until 1e16.
    return (
        np.format_float_scientific(value, trim="-")
        if abs(value) >= 1e15
        else repr(value + 0.0).removesuffix(".0")
    )


def round_half_up(value: Fraction) -> float:
    return floor(value * 100 + Fraction(1, 2)) / 100


def test_canonical_nulls_non_finite_values_and_normalizes_negative_zero(spark):
    values = evaluate_expr(spark, numbers.canonical, [nan, inf, -inf, None, -0.0, -1.5])
    assert values == [None, None, None, None, 0.0, -1.5]
    assert copysign(1, values[4]) == 1


def test_float_text_uses_shortest_representation(spark):
    rng = random.Random(1)
    values = [0.0, -74.0, 40.7, 1e-4, 9.99e-5, 3.3e-5, 0.001, 1e7, 12345678.9]
    values += [1e15 - 1, 1e15, 1e16, 1e23, 2e23, 1.5e300]
    values += [round(rng.uniform(-75, 75), rng.randrange(1, 16)) for _ in range(5000)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-30, 30) for _ in range(5000)]
    assert evaluate_expr(spark, numbers.float_text, values) == list(
        map(shortest, values)
    )


def test_rounding_ignores_floating_point_error(spark):
    values = [
        fare / 100 / (km / 100) for fare in range(5, 2000, 25) for km in range(1, 200)
    ] + [1.005, 2.675, 1e12 / 3]
    assert evaluate_expr(spark, numbers.round2, values) == [
        round_half_up(Fraction(Decimal(f"{value:.14e}"))) for value in values
    ]
    assert evaluate_expr(spark, numbers.round2, [0.3 / 0.8, -0.125, None]) == [
        0.38,
        -0.13,
        None,
    ]


def test_sums_means_and_ratios_are_exact(spark):
    rng = random.Random(2)
    amounts = [0.1, 0.005, 1.005, 20.25, 30.0, 8.1, 1 / 3, 10_000.01, 123456789.125]
    groups = [
        [
            (rng.choice(amounts), rng.randrange(1, 300) / 100)
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [(n, *row) for n, group in enumerate(groups) for row in group], ["n", "x", "km"]
    )
    agg_exprs = (
        numbers.rounded_sum("x"),
        numbers.rounded_mean("x"),
        numbers.rounded_ratio("x", "km"),
    )

    expected = []
    for n, group in enumerate(groups):
        total, km = (
            sum(Fraction(str(value)) for value in column) for column in zip(*group)
        )
        expected.append(
            (
                n,
                round_half_up(total),
                round_half_up(total / len(group)),
                round_half_up(total / km),
            )
        )
    assert to_sorted_tuples(df.groupBy("n").agg(*map(expr, agg_exprs))) == expected


def test_aggregates_return_null_for_all_null_input_and_do_not_overflow(spark):
    df = spark.createDataFrame(
        [(1, None, 1.0), (2, 1e300, 0.0), (2, 3e300, 0.0)], "n int, x double, km double"
    )
    agg_exprs = (numbers.rounded_mean("x"), numbers.rounded_ratio("x", "km"))
    assert to_sorted_tuples(df.groupBy("n").agg(*map(expr, agg_exprs))) == [
        (1, None, None),
        (2, 2e300, None),
    ]
