"""Test column expressions against Python's number, date and JSON semantics."""

import calendar
import math
import re
from datetime import date, timedelta
from itertools import product

import pytest

from outturn.functions import numbers, periods
from outturn.functions.dates import ATTRIBUTES, date_attribute
from outturn.functions.text import normalize_id, normalize_label
from outturn.rates.responses import get_latest_quotes, parse_response_rates
from outturn.schemas import RATE_RESPONSES
from outturn.session import scoped_settings
from tests.odd_rows import AMOUNTS, PERIODS, DEFAULT_RECEIVED_AT, parse_utc
from tests.plain_reading import DECIMAL_PATTERN
from tests.support import table, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    """Yield a function that evaluates an expression over rows, with ANSI mode on or off."""

    def evaluate_expression(schema, rows, expression):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in collect_tuples(
                table(spark, schema, rows).select(expression)
            )
        ]

    with scoped_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_parse_decimal_accepts_only_finite_decimals(evaluate):
    def get_expected_decimal(text):
        is_decimal = DECIMAL_PATTERN.fullmatch(text or "")
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    texts = [
        *AMOUNTS,
        "1.7976931348623157e308",
        *map("".join, product("7.e-+ d", repeat=4)),
    ]
    assert evaluate("x string", texts, numbers.parse_decimal("x")) == list(
        map(get_expected_decimal, texts)
    )


def test_parse_integer_accepts_only_64_bit_integers(evaluate):
    cases = {
        "7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.0": None,
    }
    assert evaluate("x string", cases, numbers.parse_integer("x")) == list(
        cases.values()
    )


def test_version_number_defaults_to_zero_when_malformed(evaluate):
    cases = {
        "v10": 10,
        "V2": 2,
        "v007": 7,
        "v1 ": 0,
        "v1\n": 0,
        "v1234567890": 0,
        "": 0,
        None: 0,
    }
    assert evaluate("x string", cases, numbers.version_number("x")) == list(
        cases.values()
    )


def test_period_end_returns_last_day_of_month_or_null(evaluate):
    def get_expected_period_end(year, month):
        if (
            re.fullmatch("[1-9][0-9]{3}-[0-9]{1,2}", f"{year}-{month}")
            and 1 <= int(month) <= 12
        ):
            return date(
                int(year), int(month), calendar.monthrange(int(year), int(month))[1]
            )
        return None

    years = ("1900", "2000", "9999", "FY25")
    months = ("2", "02", "002", " 2", "+2", "12", "00")
    fuzzed_years = map("".join, product("019 .e+\n\x7fé", repeat=4))
    cases = [*PERIODS, *product(years, months), *product([*fuzzed_years, "20é"], ["3"])]
    actual = evaluate("year string, month string", cases, periods.period_end())
    assert actual == [get_expected_period_end(*case) for case in cases]


def test_period_text_pads_month_without_truncating(evaluate):
    actual = evaluate(
        "year int, month int", [(2024, 3), (2024, 123)], periods.period_text()
    )
    assert actual == ["2024-03-01", "2024-123-01"]


def test_invalid_date_returns_null_or_raises_in_strict_mode(evaluate):
    texts = ["2024-02-29", None, "2023-02-29"]
    assert evaluate("x string", texts, periods.parse_date("x")) == [
        date(2024, 2, 29),
        None,
        None,
    ]
    with pytest.raises(Exception, match="not a date: 2023-02-29"):
        evaluate("x string", texts, periods.parse_date("x", strict=True))


def test_month_ends_do_not_drift_after_february(evaluate):
    date_ranges = [(date(2023, 2, 28), date(2023, 5, 30)), (None, None)]
    actual = evaluate("a date, b date", date_ranges, periods.month_ends("a", "b"))
    assert actual == [[date(2023, 2, 28), date(2023, 3, 31), date(2023, 4, 30)], None]


def test_utc_date_uses_utc_day_boundaries(evaluate):
    timestamps = [
        parse_utc("2024-03-31 23:59:59.999999"),
        parse_utc("2024-04-01"),
        parse_utc("1969-12-31 23:59:59.5"),
    ]
    assert evaluate("x timestamp", timestamps, periods.utc_date("x")) == [
        x.date() for x in timestamps
    ]


def test_arrival_sort_key_orders_by_time_then_id_with_nulls_last(evaluate):
    timestamps = (
        parse_utc("1900-01-01"),
        DEFAULT_RECEIVED_AT,
        DEFAULT_RECEIVED_AT + timedelta(microseconds=1),
        parse_utc("9999-12-31"),
    )
    ordered_rows = list(product(timestamps, (-(2**63), 0, 2**63 - 1, None)))
    sort_keys = evaluate(
        "received_at timestamp, id bigint", ordered_rows, periods.arrival_sort_key()
    )
    assert sort_keys == sorted(set(sort_keys))


def test_calendar_attributes(spark):
    def get_expected_attributes(day):
        quarter = (day.month + 2) // 3
        return {
            "date": day,
            "day_key": int(f"{day:%Y%m%d}"),
            "month_key": int(f"{day:%Y%m}"),
            "year": day.year,
            "quarter": quarter,
            "year_quarter": f"{day.year}-Q{quarter}",
            "month": day.month,
            "month_name": f"{day:%B}",
            "short_month_name": f"{day:%b}",
            "iso_week": day.isocalendar().week,
            "day": day.day,
            "day_name": f"{day:%A}",
            "days_since_monday": day.weekday(),
            "is_weekend": day.weekday() > 4,
        }

    days = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(400)]
    columns = [date_attribute("x", name).alias(name) for name in ATTRIBUTES]
    actual = table(spark, "x date", zip(days)).select(columns).toArrow().to_pylist()
    assert actual == list(map(get_expected_attributes, days))


def test_normalization_changes_only_ascii_case_and_spaces(evaluate):
    assert evaluate("x string", [" é\xa0 \xa0Ab\t "], normalize_label("x")) == [
        "é ab\t"
    ]
    assert evaluate("x string", [" é ab\t "], normalize_id("x")) == ["é AB\t"]


def test_parse_response_rates_returns_rate_or_error(spark):
    # These payloads are synthetic test data.
    cases = {
        '{"result":"success","conversion_rates":{"EUR":0.0077}}': (0.0077, None),
        '{"result":"success","conversion_rates":{"USD":0.008}}': (
            None,
            "missing-target",
        ),
        '{"result":"success","conversion_rates":{"EUR":"0.0077"}}': (
            None,
            "missing-target",
        ),
        '{"result":"error","error-type":"invalid-key"}': (None, "invalid-key"),
        '{"result":"error"}': (None, "Unknown error"),
        '{"result":"error"} and more': (None, "malformed-json"),
        "<html>": (None, "malformed-json"),
        None: (None, "no-response"),
    }
    responses_df = table(
        spark,
        RATE_RESPONSES,
        [(1, "TWO", DEFAULT_RECEIVED_AT, payload) for payload in cases],
    )
    assert collect_tuples(
        parse_response_rates(responses_df).select("rate", "error")
    ) == list(cases.values())


def test_duplicate_json_keys_use_last_value(spark):
    payloads = [
        '{"result":"success","note":{"a":1,"a":2},"note":2,"conversion_rates":{"EUR":0.5}}',
        '{"result":"error","result":"success","conversion_rates":{"EUR":1,"X":7,"EUR":2}}',
        '{"result":"success","conversion_rates":{"EUR":3,"EUR":"n/a","Y":{"a":1,"a":2},"Z":4}}',
    ]
    responses_df = table(
        spark,
        RATE_RESPONSES,
        [(n, "B", DEFAULT_RECEIVED_AT, p) for n, p in enumerate(payloads)],
    )
    rates = collect_tuples(parse_response_rates(responses_df).select("rate", "error"))
    assert rates == [(0.5, None), (2.0, None), (None, "missing-target")]
    quotes_df = get_latest_quotes(responses_df).select(
        "target_currency", "rate", "quote_count"
    )
    assert sorted(collect_tuples(quotes_df)) == [
        ("EUR", 2.0, 2),
        ("X", 7.0, 1),
        ("Z", 4.0, 1),
    ]
