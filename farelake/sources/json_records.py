"""Strict validation and lenient type coercion of JSON ride records, run entirely on the JVM.

A valid record is exactly one standard JSON object, except that unquoted NaN and infinities are allowed.
Field types are not enforced: values that cannot be cast become null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farelake.functions.numbers import finite_or_null
from farelake.functions.text import parse_double, to_sql_literal
from farelake.operators.projection import with_columns_evaluated_once
from farelake.schemas import to_ddl

_JSON_STRING = to_sql_literal(r'"((?:[^"\\]++|\\.)*+)"')

# One number of over 1,000 digits makes the parser reject the whole document. Match the next one outside strings.
_LONGEST_NUMBER = 1000
_UP_TO_OVERLONG_NUMBER = to_sql_literal(
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?![-+.eE0-9]{{{_LONGEST_NUMBER + 1}}})[^"])*+)'
    r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?(?:[eE][+-]?[0-9]++)?"
)


def decode(df: DataFrame, text: str, schema: Mapping[str, str]) -> DataFrame:
    """Parse the JSON in the SQL expression ``text``, adding ``fault`` and one typed column per ``schema`` field.

    ``fault`` is null for a valid record, otherwise ``empty``, ``bad_utf8``, ``not_json`` or ``not_object``.
    Double fields accept numbers, decimal strings and booleans. Integer fields accept numbers (truncated),
    integer strings and booleans. String fields keep values of other types as JSON text. Numbers longer than
    1,000 characters are treated as null.
    """
    sanitized_df, text = (
        df.selectExpr("*", f"{_replace_overlong_numbers('null', text)} AS _text"),
        "_text",
    )
    # Nearly every record matches the schema and is parsed once. The rest are reparsed as variants,
    # which cost several times as much but distinguish the number 2.7 from the string "2.7".
    variant_schema = {
        name: dtype if dtype == "string" else "variant"
        for name, dtype in schema.items()
    }
    strict = _parse_object(text, schema, allow_nan=False)
    lenient = _parse_object(text, variant_schema, allow_nan=True)
    parsed_df = sanitized_df.selectExpr("*", f"{strict} AS _plain")
    parsed_df = parsed_df.selectExpr(
        "*", f"CASE WHEN _plain.unparsed IS NOT NULL THEN {lenient} END AS _loose"
    )
    parsed_df = parsed_df.selectExpr(
        "*", f"{_parse_lenient_record(text, variant_schema)} AS _record"
    )
    field_exprs = {
        name: _extract_typed_field(text, name, dtype) for name, dtype in schema.items()
    }
    return with_columns_evaluated_once(
        parsed_df, fault=_rejection_reason(text), **field_exprs
    ).selectExpr(
        *df.columns,
        "fault",
        *(
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in schema.items()
        ),
    )


def records(df: DataFrame, text: str, schema: Mapping[str, str]) -> DataFrame:
    """Return the rows that contain a valid record, with its fields as typed columns."""
    return decode(df, text, schema).filter("fault IS NULL").drop("fault")


def top_level_fields(df: DataFrame, text: str) -> DataFrame:
    """Return one row per top-level key, with ``field_name`` and ``json_type``. Duplicate keys use the last value."""
    marked_json = _mark_strings(_replace_overlong_numbers("0", text))
    fields_df = with_columns_evaluated_once(
        df, _fields=f"map_entries(from_json({marked_json}, 'map<string, string>'))"
    )
    is_last = "NOT array_contains(slice(_fields.key, i + 2, size(_fields)), field.key)"
    has_duplicates = "size(array_distinct(_fields.key)) < size(_fields)"
    deduped = f"inline(IF({has_duplicates}, filter(_fields, (field, i) -> {is_last}), _fields)) AS (_key, _value)"
    json_type = """CASE coalesce(left(_value, 1), 'n')
        WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN 's' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number'
    END"""
    return fields_df.selectExpr(*df.columns, deduped).selectExpr(
        *df.columns, "substr(_key, 2) AS field_name", f"{json_type} AS json_type"
    )


def _replace_overlong_numbers(replacement: str, text: str) -> str:
    replaced = f"regexp_replace({text}, {_UP_TO_OVERLONG_NUMBER}, '$1 {replacement}')"
    return f"IF(octet_length({text}) > {_LONGEST_NUMBER} AND is_valid_utf8({text}), {replaced}, {text})"


def _mark_strings(text: str) -> str:
    """Prefix every JSON string with ``s`` so that "[1]" and [1] stay distinct when both are parsed as strings."""
    return f"""regexp_replace({text}, {_JSON_STRING}, '"s$1"')"""


def _parse_lenient_record(text: str, variant_schema: Mapping[str, str]) -> str:
    """Build SQL for the leniently parsed record, with a fallback for duplicate keys, which break variant parsing.

    The fallback reparses the record with every field as a string, then converts each value to a variant separately.
    """
    if "variant" not in variant_schema.values():
        return "get(_loose._items, 0)"
    string_fields = (
        f"from_json({text}, '{to_ddl(dict.fromkeys(variant_schema, 'string'))}')"
    )
    marked_fields = f"from_json({_mark_strings(text)}, '{to_ddl({f's{name}': 'string' for name in variant_schema})}')"
    as_variant = (
        "IF(startswith({0}, 's'), CAST(substr({0}, 2) AS VARIANT), try_parse_json({0}))"
    )
    fields = ", ".join(
        f"'{name}', {f'read.texts.{name}' if dtype == 'string' else as_variant.format(f'read.marks.s{name}')}"
        for name, dtype in variant_schema.items()
    )
    record = f"named_struct({fields}, '_seal', '')"
    fallback = f"transform(array(named_struct('texts', {string_fields}, 'marks', {marked_fields})), read -> {record})[0]"
    return f"IF(_loose.unparsed IS NULL, get(_loose._items, 0), {fallback})"


def _checksum_sentinel(text: str) -> str:
    """Build SQL for a sentinel JSON object containing the checksum of ``text``."""
    return f"""concat('{{"_seal":"', crc32({text}), '"}}')"""


def _parse_with_checksum(text: str, item_type: str, allow_nan: bool) -> str:
    # from_json ignores anything after the first value. To detect trailing content, wrap the input in an array
    # followed by its checksum: it is exactly one value if the checksum parses as the second of two elements.
    wrapped = (
        f"""concat('{{"_items":[', {text}, ',', {_checksum_sentinel(text)}, ']}}')"""
    )
    options = f"""map(
        'allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{allow_nan}', 'columnNameOfCorruptRecord', 'unparsed'
    )"""
    return (
        f"from_json({wrapped}, '_items array<{item_type}>, unparsed string', {options})"
    )


def _parse_object(text: str, schema: Mapping[str, str], allow_nan: bool) -> str:
    return _parse_with_checksum(
        text, f"struct<{to_ddl({**schema, '_seal': 'string'})}>", allow_nan
    )


def _is_object(text: str, parsed_col: str) -> str:
    return f"""{parsed_col}.unparsed IS NULL AND size({parsed_col}._items) = 2 AND get({parsed_col}._items, 0) IS NOT NULL
        AND get({parsed_col}._items, 1)._seal = string(crc32({text}))"""


def _extract_typed_field(text: str, name: str, dtype: str) -> str:
    strict = f"get(_plain._items, 0).{name}"
    lenient = f"_record.{name}"
    coerced = f"try_cast({lenient} AS {dtype})"
    if dtype == "double":
        coerced = f"IF(schema_of_variant({lenient}) = 'STRING', {parse_double(f'string({lenient})')}, {coerced})"
    value = f"IF(_loose IS NULL, {strict}, {coerced})"
    if dtype == "string":
        # Spark adds quotes to an unquoted NaN when parsing it as a string, but not when parsing it as a variant.
        unquoted = f"string(from_json({text}, '{name} variant').{name})"
        return f"""IF({value} IN ('"NaN"', '"Infinity"', '"-Infinity"'), {unquoted}, {value})"""
    return value


def _rejection_reason(text: str) -> str:
    # This extra parse accepts any JSON value and only runs for lines that fail to parse as an object.
    parsed = _parse_with_checksum(text, "string", allow_nan=True)
    is_valid_json = f"{parsed}.unparsed IS NULL AND slice({parsed}._items, 2, 2) <=> array({_checksum_sentinel(text)})"
    # Spark also accepts INF and +Infinity as numbers, so reject them explicitly.
    has_unsupported_number = f"""(contains({text}, 'INF') OR contains({text}, '+I'))
        AND regexp_replace({text}, {_JSON_STRING}, '') RLIKE 'INF|[+]I'"""
    return f"""CASE
        WHEN {text} IS NULL OR {text} = '' THEN 'empty'
        WHEN NOT is_valid_utf8({text}) THEN 'bad_utf8'
        WHEN {_is_object(text, '_plain')} THEN NULL
        WHEN {has_unsupported_number} THEN 'not_json'
        WHEN {_is_object(text, '_loose')} THEN NULL
        WHEN NOT ({is_valid_json}) THEN 'not_json'
        WHEN {text} NOT RLIKE '^[ \t\r\n]*[{{]' THEN 'not_object'
    END"""
