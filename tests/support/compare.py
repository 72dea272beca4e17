"""Compare results as multisets of rows, ignoring row order."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from math import isclose, isnan

import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[Mapping]


def to_dicts(rows: Rows) -> list[dict]:
    """Convert rows to dicts with timezone-aware timestamps, preserving row order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def to_sorted_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in to_dicts(rows)),
        key=_row_sort_key,
    )


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns match in order and rows match in any order. Doubles may differ by the relative tolerance."""
    actual = to_dicts(actual)
    expected = to_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if expected:
        assert list(actual[0]) == list(expected[0])
    for row, expected_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert all(
            _values_equal(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(0,) if value is None else _value_sort_key(value) for value in row]


def _value_sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if isnan(value) else (1, value)
    return (1, value.astimezone(UTC)) if isinstance(value, datetime) else (1, value)


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000) or (
            isnan(a) and isnan(b)
        )
    return _row_sort_key((a,)) == _row_sort_key((b,))
