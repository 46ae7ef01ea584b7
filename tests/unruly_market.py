"""Synthetic market data for fuzz tests, deliberately including every known data quality issue.

Values are sampled from short lists so that ties and exact boundary values occur frequently.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.markets import (
    BAR_HEADER,
    make_bar,
    daily,
    make_lines,
    local_datetime,
    lookup,
    make_corporate_action,
    make_trade,
)

SYMBOLS = [
    "ZORVEXAQ",
    "A",
    "a",
    " A",
    "007",
    "B&C",
    "D/E=%",
    "Ünï",
    "ｚ",
    "😀",
    "TWIN",
    "TWIN2",
]
TICKERS = [f"{symbol}.NS" for symbol in SYMBOLS] + ["UNLISTED.NS", "", "X.XV"]

# On the first date, the test session time zone skips from 02:00 to 03:00 for daylight saving.
DATES = [date(2024, 3, 10)] + [
    date(2024, 9, 25) + timedelta(days=n) for n in range(101)
]
BUSY_DATES = [
    date(2024, 3, 10),
    date(2024, 11, 14),
    date(2024, 12, 27),
    date(2025, 1, 1),
]

CLOCKS = (
    """00:00 02:30 05:29:59 09:10 09:15 09:15:00.000001 09:17:30 09:20 09:25 09:30 09:45
    09:59:59.999999 10:00 10:15 11:00 12:00 12:00:01 12:15 12:15:00.500000 12:25 12:29:59 12:30
    13:00 15:25 15:29:59 15:30 23:59:59""".split()
)
BAD_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -100.0, 1000.0]
OPENS = [
    80.0,
    91.99,
    92.0,
    95.0,
    95.0,
    96.0,
    97.3,
    98.0,
    98.01,
    100.0,
    102.0,
    105.0,
    108.0,
    -95.0,
]
CLOSES = [
    94.0,
    97.0,
    98.0,
    98.4,
    99.0,
    99.0000001,
    99.2,
    99.5,
    99.6,
    100.0,
    100.4,
    101.0,
    103.0,
]
VOLUMES = [None, 0, -5, 10, 10, 20, 1000, 2**40]
SECTORS = [
    None,
    "",
    " ",
    "Power",
    "POWER ",
    "Unknown",
    "*",
    'Food, "Drink"',
    "\tÉnergie",
]
QUOTE_TIMES = [
    *(
        None,
        "",
        " ",
        "2024-12-31 20:00:00",
        "2024-03-09 21:00:00",
        "2024-03-10 02:30:00",
    ),
    *(
        "2024-02-30 10:00:00",
        "2024-12-27 24:00:00",
        "2024-12-27 10:00:60",
        "2024-1-2 3:04:05",
    ),
    *(
        " 2024-12-27 10:00:00",
        "2024-12-27 10:00:00\n",
        "2024-12-27T10:00:00",
        "2024-12-27",
    ),
]
NUMBER_TEXTS = [
    *(
        "",
        "nan",
        "inf",
        "N/A",
        "-",
        "1200.0",
        "1200.00",
        '"1,200"',
        "1e2",
        "1e999",
        " 99",
        "99d",
    ),
    *(
        ".5",
        "5.",
        "+7",
        "-0",
        "0x10",
        "9223372036854775807",
        "9223372036854775808",
        '"98.5"',
    ),
]


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all raw tables, including duplicate and out-of-order records."""
    rng = random.Random(seed)
    tables = {
        "equity_list": _random_equities(rng),
        "ticker_info": _random_lookups(rng),
        "daily_bars": _random_daily_bars(rng),
        "intraday_bars": _random_intraday_bars(rng),
        "trade_ticks": _random_trades(rng),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 5) for name, rows in tables.items()
    }
    tables["bar_csv_lines"] = _random_lines(rng)
    tables = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return {**tables, "corporate_actions": _random_corporate_actions(rng) * 2}


def _price(rng: random.Random, typical_prices: list[float]) -> float | None:
    return rng.choice(BAD_PRICES if rng.random() < 0.1 else typical_prices)


def _random_fetch_times(rng: random.Random, day: date) -> list[datetime]:
    delays = rng.sample([0, 1, 2, 20], rng.choice([1, 1, 2, 3]))
    return [local_datetime("00:00", day) + timedelta(days=delay) for delay in delays]


def _random_equities(rng: random.Random) -> list[dict]:
    names = [
        None,
        "",
        " padded ",
        'Quote "Q", Ltd',
        "two\nlines",
        "back\\slash",
        "जोरवे",
        "#1",
    ]
    names += ["one\rline", "two\r\nlines", "end\r", '"', '""', '\\"', "a\0b"]
    edge_case_symbols = [
        None,
        "",
        "  ",
        "\t",
        "NOBARS",
        "A.NS",
        "null",
        "symbol",
        *names[2:],
    ]
    return [
        {
            "symbol": symbol,
            "company_name": rng.choice(names),
            "series": rng.choice([None, "EQ", "BE"]),
            "face_value": rng.choice([None, 0.1, 10.0, 1e-9, math.nan, math.inf]),
            "security_code": rng.choice(names),
        }
        for symbol in [*SYMBOLS, *SYMBOLS[:3], *edge_case_symbols]
    ]


def _random_lookups(rng: random.Random) -> list[dict]:
    times_of_day = ["00:00", "03:44:59.999999", "03:45", "12:00", "18:30"]
    fetch_times = [
        local_datetime(time_of_day, day)
        for day in DATES[40:46]
        for time_of_day in times_of_day
    ]
    return [
        lookup(
            ticker,
            fetched_at,
            market_cap=rng.choice([None, 0, -1, 9, 10, 999_999_999_999_999_999]),
            sector=rng.choice(sectors),
            short_name=rng.choice(["Name"] * 8 + [None, ""]),
            quote_time_utc=rng.choice(QUOTE_TIMES),
            fetch_error=rng.choice([None] * 8 + ["timed out", ""]),
        )
        for ticker in [*TICKERS[:1], *TICKERS[2:], "ONLYINFO.NS"]
        for sectors in [rng.sample(SECTORS, rng.choice([1, 2]))]
        for fetched_at in rng.sample(fetch_times, rng.choice([1, 3, 25]))
    ]


def _random_daily_bars(rng: random.Random) -> list[dict]:
    rows = [
        daily(
            ticker,
            day,
            open_price=_price(rng, OPENS),
            close=_price(rng, [100.0]),
            volume=rng.choice(VOLUMES if ticker != "A.NS" else [None] * 30 + [0]),
            fetched=fetched_at,
            high_price=_price(rng, [96.0, 97.0, 98.0, 99.0, 100.0]),
            low_price=_price(rng, [79.0, 98.0]),
        )
        for ticker in TICKERS
        if not ticker.startswith("TWIN")
        for day in DATES
        if rng.random() < 0.9
        for fetched_at in _random_fetch_times(rng, day)
    ]
    source_rows = [row for row in rows if row["ticker"] == "007.NS"]
    duplicate_rows = [{**row, "ticker": "TWIN.NS"} for row in source_rows]
    near_duplicate_rows = [
        {**row, "ticker": "TWIN2.NS"}
        for row in source_rows
        if row["trade_date"] > DATES[15]
    ]
    return rows + duplicate_rows + near_duplicate_rows


def _random_intraday_bars(rng: random.Random) -> list[dict]:
    return [
        make_bar(
            ticker,
            bar_time,
            _price(rng, closes),
            day,
            rng.choice(VOLUMES),
            fetched_at,
            **{
                f"{name}_price": _price(rng, CLOSES) for name in ["open", "high", "low"]
            },
        )
        for ticker in [*TICKERS[:-1], "ONLYBARS.NS"]
        for day in sorted({*BUSY_DATES, *rng.sample(DATES[30::3], 16)})
        for closes in [rng.sample(CLOSES, rng.choice([1, 2, 5]))]
        for fetched_at in _random_fetch_times(rng, day)
        for bar_time in rng.sample(CLOCKS, rng.choice([1, 3, 12]))
    ]


def _random_trades(rng: random.Random) -> list[dict]:
    rows = []
    for trade_id in rng.sample(range(-500, 5000), 1500):
        row = make_trade(
            trade_id,
            rng.choice([TICKERS[0]] * 7 + TICKERS),
            rng.choice(CLOCKS),
            _price(rng, CLOSES[:6] * 3 + CLOSES),
            rng.choice(VOLUMES + [1] * 10),
            rng.choice(BUSY_DATES + DATES[-3:]),
        )
        delay = rng.choice([0, 1, 600, 900, 901, 200_000, -90_000])
        row["received_at"] += timedelta(seconds=delay)
        rows.append(row)
    return rows


def _random_corporate_actions(rng: random.Random) -> list[dict]:
    return [
        make_corporate_action(
            action_id,
            rng.choice([*TICKERS, "ONLYNOTICES.NS"]),
            rng.choice([None, date(2020, 1, 1), date(2030, 1, 1), *DATES[:40]]),
            announced_at,
            action_type=rng.choice(
                ["dividend"] * 4 + ["split"] * 2 + ["Dividend", None]
            ),
            status=rng.choice(["confirmed"] * 6 + ["proposed", "withdrawn", None]),
            shares_before=rng.choice([None, 0, 1, 1, 2]),
            shares_after=rng.choice([None, 0, 1, 2, 3]),
            cash_per_share=_price(rng, [0.5, 1.0, 3.0]),
        )
        for action_id in range(600)
        for announced_at in _random_fetch_times(rng, DATES[1])
    ]


def _random_lines(rng: random.Random) -> list[dict]:
    rows = []
    for ticker in TICKERS:
        days = rng.sample(DATES, 12) + BUSY_DATES[:1]
        for run_dir in ["runs/2024-10-01", "runs/2024-10-02", "runs/ｚ", "runs/😀"]:
            lines = [_random_line(rng, ticker, rng.choice(days)) for _ in range(30)]
            rows += make_lines(
                f"{run_dir}/{ticker}.csv", rng.choice([BAR_HEADER, lines.pop()]), *lines
            )
    return rows + make_lines("runs/only-a-header.csv", BAR_HEADER)


def _random_line(rng: random.Random, ticker: str, day: date) -> str:
    def random_numeric_field(typical_values: list) -> str:
        return (
            rng.choice(NUMBER_TEXTS)
            if rng.random() < 0.2
            else str(rng.choice(typical_values))
        )

    timestamp_str = (
        f"{local_datetime(rng.choice(CLOCKS), day)}{rng.choice(['', '+00:00', 'Z'])}"
    )
    if rng.random() < 0.1:
        timestamp_str = rng.choice(
            [text for text in QUOTE_TIMES if text and "\n" not in text]
        )
    names = [
        "",
        '""',
        " Power ",
        '"Food, Drink"',
        '"A ""B"" C"',
        '""""',
        "back\\",
        "#1",
        "जोरवे",
    ]
    fields = [
        ticker,
        timestamp_str,
        random_numeric_field(CLOSES),
        random_numeric_field(CLOSES),
        random_numeric_field([10]),
        random_numeric_field([5000]),
    ]
    line = ",".join([*fields, rng.choice(names), rng.choice(names)])
    malformed_lines = [
        "",
        "   ",
        "\t",
        BAR_HEADER,
        "Ticker,Date",
        f"{line},",
        ",".join(fields),
        ",,,,,,,",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.1 else line
