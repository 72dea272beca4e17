from math import inf, nan

import pytest

from farelake.operators import checks
from tests.support.compare import to_sorted_tuples


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        ("a", 1, 0.0),
        ("a", 1, -0.0),
        ("A", 2, nan),
        (None, 2, inf),
        (None, None, 5.0),
        ("", 3, None),
    ]
    return spark.createDataFrame(rows, "code string, meter int, reading double")


def test_duplicate_check_matches_exactly_and_ignores_nulls(readings):
    assert to_sorted_tuples(checks.find_duplicate_values(readings, "code")) == [
        ("a", 2)
    ]


def test_non_finite_numbers_count_as_null(readings):
    assert to_sorted_tuples(checks.count_nulls(readings, ["code", "reading"])) == [
        ("code", 2, 6),
        ("reading", 3, 6),
    ]


def test_range_check_is_inclusive_and_ignores_non_finite_numbers(readings):
    violations_df = checks.find_out_of_range(
        readings, {"reading": (1, 5), "meter": (1, 2)}, keep=["code"]
    )
    assert to_sorted_tuples(violations_df) == [
        ("", "meter", 3.0),
        ("a", "reading", 0.0),
        ("a", "reading", 0.0),
    ]


def test_orphan_check_ignores_null_foreign_keys(spark, readings):
    parent_df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "meter int")
    assert to_sorted_tuples(
        checks.find_orphans(readings, parent_df, ["meter"]), "code", "meter"
    ) == [(None, 2), ("A", 2)]


def test_profile_covers_every_column(readings):
    assert to_sorted_tuples(checks.profile(readings)) == [
        ("code", 2, 0, 3, None, None, 1),
        ("meter", 1, 0, 3, 1.0, 3.0, None),
        ("reading", 1, 2, 2, 0.0, 5.0, None),
    ]


def test_checks_support_column_names_with_spaces(readings):
    df = readings.withColumnRenamed("reading", "meter reading")
    assert checks.count_nulls(df, ["meter reading"]).count() == 1
    assert checks.find_out_of_range(df, {"meter reading": (0, 1)}).count() == 1
    assert checks.find_orphans(df, df, ["meter reading"]).isEmpty()
    assert checks.profile(df).count() == 3
