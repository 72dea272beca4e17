"""Array expression helpers for higher-order function lambdas, which Spark interprets instead of compiling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sequence, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(F.array(value), body)[0]


def slice_array(array: Column, start: Column, end: Column) -> Column:
    """Return the elements in the zero-based range ``[start, end)``. An interpreted ``slice`` copies the whole array."""
    return when(
        start < end, transform(sequence(start, end - 1), lambda i: array[i])
    ).otherwise(F.array())
