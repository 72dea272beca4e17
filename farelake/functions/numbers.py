"""Cleaning, formatting and decimal rounding of doubles."""


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({value}) < double('infinity') THEN {value} END"


def canonical(value: str) -> str:
    """Normalize non-finite values to null and negative zero to zero, so equal values are bitwise identical."""
    return f"({finite_or_null(value)} + 0D)"


def positive_or_null(value: str) -> str:
    """Return the value if it is positive, otherwise null."""
    return f"CASE WHEN {value} > 0 THEN {value} END"


def float_text(value: str) -> str:
    """Format a double as its shortest round-trip string: -74, 40.7, 0.0001, 3.3e-05, 1e+15.

    Ids are hashes of this string. Spark's built-in cast keeps a trailing ``.0`` and switches to
    scientific notation sooner, so it is used only for magnitudes where the two formats match.
    """
    return f"""CASE
        WHEN abs({value}) >= 1e15 OR (abs({value}) < 1e-4 AND {value} != 0) THEN {_to_scientific_notation(value)}
        WHEN {value} = rint({value}) THEN string(bigint({value}))
        WHEN abs({value}) >= 1e-3 AND abs({value}) < 1e7 THEN string({value})
        ELSE trim(TRAILING '0' FROM string(CAST({value} AS DECIMAL(38, 22))))
    END"""


def round2(value: str) -> str:
    """Round a computed double to 15 significant digits, then to two decimal places, with ties away from zero.

    The first step removes floating-point error, so that 0.3 / 0.8 gives 0.38 and not 0.37. It needs a
    string conversion, so it is applied only near a tie, where it can change the result.
    """
    hundredths = f"({value}) * 100D"
    return f"""CASE
        WHEN abs({hundredths} - rint({hundredths})) > 0.499D OR abs({hundredths}) >= 1e11
            THEN round(try_cast(format_string('%.14e', {value}) AS DOUBLE), 2)
        ELSE rint({hundredths}) / 100D
    END"""


def exact_sum(value: str) -> str:
    """Sum the values' shortest decimal representations, so the aggregate is independent of row order.

    High-precision decimals are slow, so whole-cent amounts (nearly all values) are summed as integers.
    """
    cents = f"rint({value} * 100D)"
    is_whole_cents = f"{value} BETWEEN 0 AND 1e4 AND {cents} / 100D = {value}"
    decimal_sum = f"try_sum(try_cast({value} AS DECIMAL(38, 18))) FILTER (WHERE NOT ({is_whole_cents}))"
    return f"(sum(IF({is_whole_cents}, bigint({cents}), 0)) * 0.01 + coalesce(try_cast({decimal_sum} AS DECIMAL(37, 18)), 0))"


def rounded_sum(value: str) -> str:
    """Aggregate non-negative values to their exact sum, rounded half up to two decimal places."""
    return _rounded_quotient(value, "1", "0.001")


def rounded_mean(value: str) -> str:
    """Aggregate non-negative values to their exact mean, rounded half up to two decimal places."""
    return _rounded_quotient(value, f"count({value})", f"count({value}) * 0.001")


def rounded_ratio(value: str, denominator: str) -> str:
    """Divide the exact sum of ``value`` by that of ``denominator`` (a two-decimal measure), rounding half up."""
    return _rounded_quotient(
        value,
        f"sum({denominator})",
        f"try_cast({exact_sum(denominator)} AS DECIMAL(22, 2)) * 0.001",
    )


def _to_scientific_notation(value: str) -> str:
    """Format the value in scientific notation, using the first of 14, 15 or 16 decimal places that round-trips."""
    magnitude, limb_base = f"abs({value})", 2**62
    # Java 17 can get the last digit of a large integer wrong, so compute its digits with decimal arithmetic.
    exact_integer = f"CAST(bigint({magnitude} / {limb_base}D) AS DECIMAL(19)) * {limb_base} + bigint({magnitude} % {limb_base}D)"
    rounded = f"(bigint(left(concat({exact_integer}, '0'), places + 2)) + 5) DIV 10"
    fraction_digits = f"IF({magnitude} BETWEEN 1e16 AND 1e37, substr(string({rounded}), 2, places), '')"
    formatted = f"overlay(format_string(concat('%.', places, 'e'), {magnitude}), {fraction_digits}, 3)"
    # The lambdas also stop codegen from fusing a wide projection into one method too large for the JVM to compile.
    candidates = f"filter(transform(array(14, 15, 16), places -> {formatted}), form -> double(form) = {magnitude})"
    return f"concat(IF({value} < 0, '-', ''), regexp_replace(get({candidates}, 0), '[.]?0*e', 'e'))"


def _rounded_quotient(value: str, divisor: str, thousandth_of_divisor: str) -> str:
    # Spark's decimal division rounds, and double rounding can be off by a cent, so use integer thousandths.
    # These fit a bigint for quotients up to 9.2e15; above 2 ** 53, just below that, a double has no cents anyway.
    estimate = f"try_divide(sum({value}), {divisor})"
    return f"""CASE
        WHEN {estimate} < 9.1e15 AND sum({value}) < 1e19 AND {divisor} < 1e19
            THEN double((({exact_sum(value)} DIV nullif({thousandth_of_divisor}, 0) + 5) DIV 10) * 0.01)
        ELSE round({estimate}, 2)
    END"""
