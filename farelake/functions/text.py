"""String helpers for SQL literals, blank checks and number parsing."""

_DECIMAL_PATTERN = (
    r"^\s*[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\s*$"
)
_NON_WHITESPACE_PATTERN = r"(?U)\S"


def to_sql_literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_not_blank(text: str) -> str:
    """Check whether the string contains a non-whitespace character."""
    return f"{text} RLIKE {to_sql_literal(_NON_WHITESPACE_PATTERN)}"


def parse_double(text: str) -> str:
    """Parse an optionally padded decimal string, or return null. A plain cast would also accept ``9f`` or ``0x1p3``."""
    return f"CASE WHEN {text} RLIKE {to_sql_literal(_DECIMAL_PATTERN)} THEN try_cast({text} AS DOUBLE) END"
