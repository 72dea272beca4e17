"""Reader for CSV ride exports, with one header per file, one record per line and columns in any order.

Spark's CSV reader applies the first file's column order to every file and coerces malformed numbers
to null, so exports are read as text lines and parsed against each file's own header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from farelake.functions.numbers import finite_or_null
from farelake.functions.text import is_not_blank, parse_double, to_sql_literal
from farelake.operators.projection import with_columns_evaluated_once
from farelake.operators.skew import Lookup, repartition_small_scan
from farelake.schemas import CSV_LINE_SCHEMA, EVENT_FIELDS, EVENT_TYPES
from farelake.sources.text_files import numbered_lines

_NUMBER_FIELDS = [
    name for name, data_type in EVENT_TYPES.items() if data_type != "string"
]

_FIELD_AFTER_COMMA = to_sql_literal(r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)')
_OUTER_QUOTES = to_sql_literal(r'^"((?:[^"]++|"")*+)"?')
_MISSING_NUMBER_PATTERN = to_sql_literal(r"(?i)^\s*(?:[+-]?(?:nan|inf|infinity))?\s*$")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory or archive as rows of ``file_name``, ``line_no`` and ``line_text``.

    An archive is a Parquet table with those three columns, at a path ending in ``.parquet``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(CSV_LINE_SCHEMA).parquet(path)
    return numbered_lines(
        spark.read.text(path, recursiveFileLookup=True), "_metadata.file_path"
    )


def parse_rows(lines: DataFrame) -> DataFrame:
    """Parse CSV data rows into the seven typed event fields.

    ``row_hash`` covers all fields in the row. ``bad_field`` names the first numeric field that fails to
    parse, or is null for a valid row. Blanks, NaN and infinities are treated as missing rather than malformed.
    """
    lines = lines.filter(is_not_blank("line_text"))
    data_rows = (
        Lookup(_parse_headers(lines), ["file_name"])
        .join_to(repartition_small_scan(lines))
        .filter("line_no > header_line")
    )
    parsed_rows = (
        data_rows.selectExpr("*", f"{_split_fields('line_text')} AS fields")
        .selectExpr(
            "*",
            *(
                f"{_unquote(f'get(fields, {name}_at)')} AS {name}_text"
                for name in EVENT_FIELDS
            ),
        )
        .selectExpr(
            "*",
            *(f"{parse_double(f'{name}_text')} AS {name}" for name in _NUMBER_FIELDS),
        )
    )
    malformed_clauses = [
        f"WHEN {name} IS NULL AND {name}_text NOT RLIKE {_MISSING_NUMBER_PATTERN} THEN '{name}'"
        for name in _NUMBER_FIELDS
    ]
    return with_columns_evaluated_once(
        parsed_rows, bad_field=f"CASE {' '.join(malformed_clauses)} END"
    ).selectExpr(
        *lines.columns,
        "xxhash64(fields) AS row_hash",
        "bad_field",
        "nullif(pickup_datetime_text, '') AS pickup_datetime",
        *(
            f"try_cast({finite_or_null(name)} AS {EVENT_TYPES[name]}) AS {name}"
            for name in _NUMBER_FIELDS
        ),
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number and the column index of each event field (-1 if absent)."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        min_by("line_text", "line_no").alias("header"),
    )
    parsed_headers = headers.selectExpr(
        "*",
        f"transform({_split_fields('header')}, name -> {_unquote('name')}) AS names",
    )
    index_exprs = [
        f"int(array_position(names, '{name}')) - 1 AS {name}_at"
        for name in EVENT_FIELDS
    ]
    return parsed_headers.selectExpr("file_name", "header_line", *index_exprs)


def _split_fields(line: str) -> str:
    quote_aware_split = f"regexp_extract_all(concat(',', {line}), {_FIELD_AFTER_COMMA})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def _unquote(field: str) -> str:
    unquoted = f"""replace(regexp_replace({field}, {_OUTER_QUOTES}, '$1'), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""
