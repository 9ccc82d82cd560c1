"""Accounting periods. A period is a calendar month and is represented by its last day."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, expr, lit

from outturn.functions.dates import date_attribute

VALID_MONTH_STRINGS = (*(f"{month:02d}" for month in range(1, 13)), *"123456789")

# SQL template for the UTC date of the timestamp `{}`. A plain cast would use the session time zone.
UTC_DATE = "date_from_unix_date(int(floor(unix_seconds({}) / 86400)))"


def period_end(year: str = "year", month: str = "month") -> Column:
    """Return the month-end date for a raw year and month, or null if the period is invalid.

    Values are not trimmed or coerced: ' 3', '1.0', '13' and 'FY25' are all invalid, so that
    source data errors stay visible instead of being silently assigned to a month.
    """
    year = f"string({year})"
    month = f"string({month})"
    # A four-byte string that casts to 1000 or more must be all digits. This check runs on every
    # row and is much faster than a regular expression.
    return expr(
        f"""CASE WHEN octet_length({year}) = 4 AND {year} >= '1000' AND {year} <= '9999'
                  AND try_cast({year} AS int) >= 1000 AND {month} IN {VALID_MONTH_STRINGS}
                 THEN last_day(make_date(int({year}), int({month}), 1)) END"""
    )


def period_text(year: str = "year", month: str = "month") -> Column:
    """Format the period as 'YYYY-MM-01', unvalidated. The month is zero-padded, never truncated."""
    padded_month = f"lpad(string({month}), greatest(length(string({month})), 2), '0')"
    return expr(f"concat(string({year}), '-', {padded_month}, '-01')")


def parse_date(text: str, strict: bool = False) -> Column:
    """Parse a 'YYYY-MM-DD' date. Invalid text gives null, or fails the job when `strict`."""
    parsed = (
        rf"CASE WHEN {text} RLIKE r'\A[1-9][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}\z'"
        f" THEN try_cast({text} AS date) END"
    )
    if not strict:
        return expr(parsed)
    error_sql = f"raise_error(concat('not a date: ', {text}))"
    return expr(
        f"CASE WHEN {text} IS NOT NULL THEN coalesce({parsed}, {error_sql}) END"
    )


def month_index(day: str) -> Column:
    """Return months since year 0, so consecutive months differ by one across year boundaries."""
    return expr(f"year({day}) * 12 + month({day}) - 1")


def month_ends(start: str, end: str) -> Column:
    """Return an array of month-end dates from `start` through `end`; null if either is null."""
    months = f"int(months_between(last_day({end}), last_day({start})))"
    candidates = (
        f"transform(sequence(0, {months}), step -> last_day(add_months({start}, step)))"
    )
    return expr(
        f"filter({candidates}, month_end -> month_end BETWEEN {start} AND {end})"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(UTC_DATE.format(timestamp))


def days_after(day: str, timestamp: str) -> Column:
    """Count the days from `day` to the UTC date of `timestamp`; negative if that is earlier."""
    return datediff(utc_date(timestamp), day)


def arrival_sort_key(timestamp: str = "received_at", row_id: str = "id") -> Column:
    """Build a numeric sort key that orders rows by timestamp, then by 64-bit id with nulls last.

    Spark can use hash aggregation for the minimum of a number, whereas a struct would need a sort.
    """
    micros = f"cast(unix_micros({timestamp}) AS decimal(18))"
    return expr(f"{micros} * {2**64 + 1} + coalesce({row_id}, {2**63})")


def quarter_name(day: str) -> Column:
    """Return the quarter partition value for a date, such as '2024-Q3', or 'undated' for null."""
    return coalesce(date_attribute(day, "year_quarter"), lit("undated"))
