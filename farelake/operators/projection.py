"""A projection that prevents expensive column expressions from being re-evaluated."""

from pyspark.sql import DataFrame


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions that are evaluated exactly once per row.

    Catalyst pushes a downstream filter below a plain projection by inlining the expressions into it,
    which would parse a line once for every field the filter references. It never does so for the
    output of a generator, so the columns pass through one that yields a single row.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    computed = rows.selectExpr("*", f"named_struct({fields}) AS _computed")
    return computed.selectExpr(*rows.columns, "inline(array(_computed))")
