"""Inspect Spark query plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
