"""Synthetic test rows covering the malformed values and edge cases found in deliveries."""

from datetime import UTC, datetime, timedelta
from itertools import product

INF, NAN = float("inf"), float("nan")


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DEFAULT_RECEIVED_AT = parse_utc("2024-04-02 09:00")

REGISTRY = [
    ("T1", "Testland", "EUR"),
    ("T2", "Testland", "TWO"),
    ("T3", 'Far, "North"', "NAN"),
    ("T4", "", "NEW"),
    ("", "Testland", "CHA"),
    ("T5", "Testland", "eur"),
    ("RENAMED", "Oldland", "TWO"),
    ("T6", "Testland", "LOO"),
]
ALIASES = [
    ("TI", "T1"),
    ("T2", "T2"),
    ("RENAMED", "T2"),
    ("TWICE", "TI"),
    ("NOWHERE", "GONE"),
    ("SELF", "SELF"),
    ("LOOP-A", "LOOP-B"),
    ("LOOP-B", "LOOP-A"),
    ("INTO-LOOP", "LOOP-A"),
    *[(f"CHAIN-{n}", f"CHAIN-{n + 1}" if n < 18 else "T1") for n in range(19)],
]
PINNED_RATES = [("TWO", 2.0), ("NAN", NAN), ("CHA", INF)]

LABELS = [
    None,
    "",
    " ",
    "NA",
    " Fuel ",
    " ",
    "Café",
    "Café",
    'a,"b"\\',
    "two\r\nlines\n",
    "#\rx",
    "～",
    "\U0001f69a",
    "long " * 30_000,
]
PERIODS = [
    ("2024", "2"),
    ("2024", "02"),
    ("2024", "12"),
    ("2021", "11"),
    ("2026", "2"),
    ("2025", "06"),
    ("2025", "07"),
    ("2025", "7"),
    ("2024", "13"),
    ("2024", "123"),
    ("2024", "0"),
    ("2024", "3\n"),
    ("2024", "７"),
    ("2024\n", "3"),
    ("0224", "3"),
    ("+224", "3"),
    (None, None),
]
AMOUNTS = [
    *("1", "-1", "0", "-0", "200", "2E2", ".75", "19.", " 45.10 ", "+7e-1"),
    *(
        None,
        "",
        " ",
        ".",
        "1e",
        "e1",
        "1e999",
        "NaN",
        "Infinity",
        "15d",
        "87,5",
        "0x10",
    ),
    *("4 500", "1_000", "5\n", "\t5", "５", "--1"),
]
VERSIONS = ["v1", "V2", "v10", "v3", "v1 ", "v007", "v1234567890", "draft", "", None]
BOUNDARY_TIMESTAMPS = [
    parse_utc(day) - offset
    for day in ("2024-01-01", "2025-01-01", "2025-07-01", "2024-03-31")
    for offset in (timedelta(0), timedelta(microseconds=1))
]
PROJECT_IDS = [
    *(project for project, _, _ in REGISTRY),
    "TI",
    "TWICE",
    "t1",
    "T1 ",
    "SELF",
]


def budget_row(
    project="T1",
    period=("2024", "02"),
    department="Ops",
    category="Fuel",
    amount=100.0,
    version="v1",
    received=DEFAULT_RECEIVED_AT,
    row_id=1,
) -> tuple:
    return (project, row_id, *period, department, category, amount, version, received)


def expense_row(
    project="T1",
    period=("2024", "02"),
    department="Ops",
    category="Fuel",
    amount="10",
    received=DEFAULT_RECEIVED_AT,
    row_id=1,
    stated=(None, "EUR"),
) -> tuple:
    return (project, row_id, *period, department, category, amount, *stated, received)


BUDGET_ROWS = [
    *[budget_row(project, amount=101.0 + n) for n, project in enumerate(PROJECT_IDS)],
    *[budget_row(period=period, row_id=None) for period in PERIODS],
    *[budget_row(department=label, category=label) for label in LABELS],
    *[
        budget_row(category="Odd", amount=amount)
        for amount in (None, NAN, INF, -5.0, 0.0, -0.0)
    ],
    budget_row(department="Cancelled", amount=50.0),
    budget_row(department="Cancelled", amount=-50.0),
    *[
        budget_row(
            "T2",
            version=version,
            amount=amount,
            received=DEFAULT_RECEIVED_AT + timedelta(days=n // 3),
        )
        for n, (version, amount) in enumerate(product(VERSIONS, (None, 7.0)))
    ],
    *[
        budget_row("T2", category="Edge", amount=float(n % 3), received=timestamp)
        for n, timestamp in enumerate(BOUNDARY_TIMESTAMPS)
    ],
]
EXPENSE_ROWS = [
    *[expense_row(project, amount=str(11 + n)) for n, project in enumerate(PROJECT_IDS)]
    * 2,
    *[expense_row(period=period, row_id=10 + n) for n, period in enumerate(PERIODS)],
    *[expense_row("T2", period, row_id=None) for period in PERIODS],
    *[expense_row(department=label, category=label, row_id=40) for label in LABELS],
    *[
        expense_row(category="Odd", amount=text, row_id=50 + n)
        for n, text in enumerate(AMOUNTS)
    ],
    *[
        expense_row(category="Undo", amount=text, row_id=None)
        for text in ("3", "-3", "-4", "-4")
    ],
    *[
        expense_row("T2", row_id=row_id)
        for row_id in (-65, -5, 0, 63, 64, 2**32, 2**63 - 1)
    ],
    *[
        expense_row("T2", stated=stated, row_id=7)
        for stated in product((None, NAN, 21.0), (None, "two", "TWO"))
    ],
    *[
        expense_row(
            "T2", category="Edge", amount="64", received=timestamp, row_id=100 + n % 3
        )
        for n, timestamp in enumerate(BOUNDARY_TIMESTAMPS)
    ],
    *[
        expense_row(category="Spread", amount=str(amount), row_id=200 + n)
        for n, amount in enumerate([1, 1, 1, 2, 2, 4, 4, 4, 30, 31])
    ],
]

# One third of these rows are exact duplicates; the rest vary in ID, amount and arrival time.
HOT_KEY_ROWS = [
    *[expense_row(amount="0.015625", row_id=999)] * 2000,
    *[
        expense_row(
            amount=str((n % 97 - 3) / 64),
            received=DEFAULT_RECEIVED_AT + timedelta(hours=n),
            row_id=n,
        )
        for n in range(1000, 5100)
        if n % 41
    ],
]

PAYLOADS = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    '"success"',
    '{"result":"success","conversion_rates":{"EUR":1.5}',
    '{"result":"success","conversion_rates":{"EUR":1.5}} trailing',
    '{"result":"success","conversion_rates":{"EUR":1.5}},{}',
    '{"result":"success","conversion_rates":{"EUR":1.5}}]',
    '[{"result":"success","conversion_rates":{"EUR":1.5}}]',
    "{'result':'success','conversion_rates':{'EUR':1.5}}",
    '{"Result":"success","conversion_rates":{"EUR":1.5}}',
    '{"result":"Success","conversion_rates":{"EUR":1.5}}',
    '{"result":"error","error-type":7}',
    '{"result":"error","error-type":""}',
    '{"result":true,"error-type":"quota \\"reached\\""}',
    '{"result":"success"}',
    '{"result":"success","conversion_rates":[1.5]}',
    '{"result":"success","conversion_rates":"EUR"}',
    '{"result":"success","conversion_rates":{"eur":1.5,"EUR":"1.5","X":true,"Y":{"EUR":2}}}',
    '{"result":"success","conversion_rates":{"EUR":0,"X":-1,"Y":null}}',
    ' \n{"conversion_rates": {"EUR": 25e-1}, "result": "success", "error-type": "none"}\n',
    '{"result":"success","note":1,"note":2,"conversion_rates":{"EUR":0.5}}',
    '{"result":"success","conversion_rates":"{\\"EUR\\":0.5}"}',
    '{"result":"success","conversion_rates":{"EUR":-2}}',
]


def make_rate_payload(**rates: float) -> str:
    rates_json = ",".join(f'"{currency}":{rate}' for currency, rate in rates.items())
    return f'{{"result":"success","conversion_rates":{{{rates_json}}}}}'


_RESPONSES = [
    *[("TWO", parse_utc("2024-01-10"), payload) for payload in PAYLOADS],
    ("TWO", parse_utc("2024-02-29 23:59:59.999999"), make_rate_payload(EUR=3)),
    ("TWO", parse_utc("2024-03-01"), make_rate_payload(EUR=4)),
    ("TWO", parse_utc("2024-03-01"), make_rate_payload(EUR=5)),
    ("TWO", parse_utc("2024-03-02"), None),
    ("CHA", DEFAULT_RECEIVED_AT, make_rate_payload(CHC=7, CHB=3)),
    ("CHB", DEFAULT_RECEIVED_AT, make_rate_payload(TWO=2, CHA=0.3)),
    ("CHC", DEFAULT_RECEIVED_AT, make_rate_payload(TWO=9)),
    ("LOO", DEFAULT_RECEIVED_AT, make_rate_payload(LOP=2)),
    ("LOP", DEFAULT_RECEIVED_AT, make_rate_payload(LOO=0.5)),
    ("eur", DEFAULT_RECEIVED_AT, make_rate_payload(EUR=0.5)),
    ("EUR", parse_utc("2025-08-15"), "<html>"),
]
RATE_RESPONSES = [(10**9 + n, *response) for n, response in enumerate(_RESPONSES)]
