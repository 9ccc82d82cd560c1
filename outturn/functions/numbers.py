"""Strict numeric parsing. Malformed and non-finite values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's cast is too permissive for monetary amounts: it accepts 'NaN', '15d' and hexadecimal
# floats. With these characters excluded, it accepts exactly the decimal numbers.
NON_DECIMAL_CHAR_PATTERN = "[^-+.0-9eE ]"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
VERSION_PATTERN = r"\A[vV][0-9]{1,9}\z"

# Modulo infinity leaves finite numbers unchanged and turns the rest into NaN.
# Unlike a range check, it references the expression only once, so strings are not parsed twice.
_FINITE_OR_NULL_SQL = "nanvl({} % double('Infinity'), NULL)"


def finite(number: str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return expr(_FINITE_OR_NULL_SQL.format(f"double({number})"))


def parse_decimal(text: str) -> Column:
    """Parse text like ' 45.10 ', '.75' or '1.25e3' as double; null for '87,5', 'n/a' or '1e999'."""
    value = _FINITE_OR_NULL_SQL.format(f"try_cast({text} AS double)")
    return expr(
        f"CASE WHEN {text} NOT RLIKE '{NON_DECIMAL_CHAR_PATTERN}' THEN {value} END"
    )


def parse_integer(text: str) -> Column:
    """Parse text as a 64-bit integer; null if it is malformed or out of range."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS bigint) END"
    )


def version_number(version: str) -> Column:
    """Extract the number from a budget version such as 'v2' or 'V10'; 0 for 'draft', null, etc."""
    return expr(
        f"CASE WHEN {version} RLIKE r'{VERSION_PATTERN}' THEN int(substr({version}, 2)) ELSE 0 END"
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or null unless the denominator is positive."""
    return expr(
        f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) END"
    )
