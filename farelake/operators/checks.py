"""Data quality checks for any table. Each returns its violations, so an empty result means that it passed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    stack,
    struct,
    unix_micros,
    when,
)

from farelake.functions.numbers import canonical
from farelake.operators.skew import salted_join

_FLOAT_TYPES = ("float", "double")
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their ``occurrences``."""
    counts = (
        rows.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )
    return counts.filter("occurrences > 1")


def count_nulls(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``null_rows`` and ``group_rows`` for each group and column with nulls. NaN and infinities count as null."""
    null_counts = [
        count_if(_finite_or_null(rows, name).isNull()).alias(name) for name in columns
    ]
    groups = rows.groupBy(*by).agg(count("*").alias("group_rows"), *null_counts)
    counts = groups.unpivot(
        [*by, "group_rows"], list(columns), "column_name", "null_rows"
    )
    return counts.filter("null_rows > 0").select(
        *by, "column_name", "null_rows", "group_rows"
    )


def find_out_of_range(
    rows: DataFrame, bounds: Mapping[str, tuple[float, float]], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each finite value that is outside its column's inclusive bounds."""
    conditions = {
        name: (col(name) < low) | (col(name) > high)
        for name, (low, high) in bounds.items()
    }
    bad_values = [
        when(is_bad, _finite_or_null(rows, name).cast("double")).alias(name)
        for name, is_bad in conditions.items()
    ]
    out_of_range = rows.filter(reduce(or_, conditions.values()))
    return out_of_range.unpivot(
        list(keep), bad_values, "column_name", "bad_value"
    ).filter("bad_value IS NOT NULL")


def find_orphans(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the child rows whose foreign key has no nulls and matches no parent. ``children`` is read twice."""
    return salted_join(
        children.dropna(subset=list(keys)), parents.select(*keys), keys, "left_anti"
    )


def profile(rows: DataFrame) -> DataFrame:
    """Profile each column: null and non-finite counts, and the exact distinct count, range and max length of the rest.

    All columns share one scan and one shuffle of their distinct values.
    """
    stack_args = [
        arg
        for index, column in enumerate(rows.dtypes)
        for arg in (lit(index), *_typed_value_columns(*column))
    ]
    unpivoted = rows.select(
        stack(lit(len(rows.columns)), *stack_args).alias(
            "index", "text", "whole", "fraction"
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("n"))
    stats = (
        value_counts.withColumn(
            "number",
            coalesce(
                col("whole").cast("double"), _finite_or_null(value_counts, "fraction")
            ),
        )
        .groupBy("index")
        .agg(
            expr(
                "sum(n) FILTER (WHERE text IS NULL AND whole IS NULL AND fraction IS NULL) AS null_rows"
            ),
            expr(
                "sum(n) FILTER (WHERE fraction IS NOT NULL AND number IS NULL) AS non_finite_rows"
            ),
            (count("text") + count("number")).alias("distinct_values"),
            F.min("number").alias("least"),
            F.max("number").alias("greatest"),
            F.max(length("text")).alias("longest"),
        )
    )
    # An empty table has no values, but its columns are still listed.
    fields = [
        struct(lit(name).alias("name"), lit(dtype).alias("kind"))
        for name, dtype in rows.dtypes
    ]
    columns = rows.sparkSession.tvf.posexplode(array(*fields)).toDF("index", "column")
    dtype = col("column.kind")
    return columns.join(stats, "index", "left").select(
        col("column.name").alias("column_name"),
        *(
            coalesce(metric, lit(0)).alias(metric)
            for metric in ("null_rows", "non_finite_rows", "distinct_values")
        ),
        when(dtype.isin(*_FLOAT_TYPES, *_INTEGER_TYPES), col("least")).alias(
            "min_value"
        ),
        when(dtype.isin(*_FLOAT_TYPES, *_INTEGER_TYPES), col("greatest")).alias(
            "max_value"
        ),
        when(dtype == "string", col("longest")).alias("max_length"),
    )


def _finite_or_null(rows: DataFrame, column: str) -> Column:
    return (
        expr(canonical(f"`{column}`"))
        if dict(rows.dtypes)[column] in _FLOAT_TYPES
        else col(column)
    )


def _typed_value_columns(column: str, dtype: str) -> list[Column]:
    """Return string, bigint and double columns, with only the one for ``dtype`` populated. Numbers stay numeric."""
    value = unix_micros(column) if dtype == "timestamp" else col(column)
    target_type = (
        "double"
        if dtype in _FLOAT_TYPES
        else "bigint" if dtype in (*_INTEGER_TYPES, "timestamp") else "string"
    )
    return [
        (value if sql_type == target_type else lit(None)).cast(sql_type)
        for sql_type in ("string", "bigint", "double")
    ]
