"""Builders for small raw test tables. All tickers, names and prices are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bellgap.settings import UTC_OFFSET
from bellgap.sources.raw import RAW_TABLES, raw_schema

DAY = date(2024, 12, 27)
DAY_BEFORE = date(2024, 12, 26)
FETCHED_AT = datetime(2024, 12, 28)
BAR_HEADER = "Ticker,Date,Open,Close,Volume,Market Cap,Sector,Company Short Name"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write raw table rows to a Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table, rows), path)


def make_raw_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from rows using the raw table's schema."""
    return spark.createDataFrame(_arrow_table(table, rows), raw_schema(table))


def write_market(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables, leaving unspecified ones empty."""
    for table in RAW_TABLES:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def local_datetime(local_time: str, day: date = DAY) -> datetime:
    """Combine a local time string, such as "09:15", with `day` into a datetime."""
    return datetime.fromisoformat(f"{day} {local_time}")


def daily(
    ticker, day, open_price=100.0, close=100.0, volume=1000, fetched=FETCHED_AT, **other
) -> dict:
    values = _bar_values(open_price, close, volume, fetched)
    return {"ticker": ticker, "trade_date": day, **values, **other}


def make_daily_history(ticker: str, **columns: Sequence) -> list[dict]:
    """Build daily bars for consecutive dates from 2024-10-01, given lists of `daily` arguments."""
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [daily(ticker, october(index + 1), **row) for index, row in enumerate(rows)]


def october(day: int) -> date:
    return date(2024, 9, 30) + timedelta(days=day)


def make_gap_day(
    ticker: str, open_price: float = 95.0, previous_close: float = 100.0
) -> list[dict]:
    """Build two daily bars with an opening gap on `DAY` (default: -5 percent, target 99)."""
    return [
        daily(ticker, DAY_BEFORE, close=previous_close),
        daily(ticker, DAY, open_price),
    ]


def make_bar(
    ticker, local_time, close, day=DAY, volume=10, fetched=FETCHED_AT, **other
) -> dict:
    values = _bar_values(close, close, volume, fetched)
    return {
        "ticker": ticker,
        "bar_time_utc": local_datetime(local_time, day) - UTC_OFFSET,
        **values,
        **other,
    }


def make_trade(
    trade_id, ticker, local_time, price, quantity=1, day=DAY, received=None
) -> dict:
    """Build a trade row. `received` is the local arrival time and defaults to the trade time."""
    return {
        "trade_id": trade_id,
        "ticker": ticker,
        "traded_at": local_datetime(local_time, day) - UTC_OFFSET,
        "price": price,
        "quantity": quantity,
        "received_at": local_datetime(received or local_time, day) - UTC_OFFSET,
    }


def lookup(ticker, fetched=FETCHED_AT, **values) -> dict:
    return {"ticker": ticker, "fetched_at": fetched, **values}


def make_corporate_action(
    action_id, ticker, ex_date, announced=FETCHED_AT, **values
) -> dict:
    """Build a confirmed action: a split if `shares_after` is given, otherwise a dividend."""
    action_type = "split" if "shares_after" in values else "dividend"
    base_fields = {"action_id": action_id, "announced_at": announced, "ticker": ticker}
    return {
        **base_fields,
        "action_type": action_type,
        "status": "confirmed",
        "ex_date": ex_date,
        **values,
    }


def make_lines(file_path: str, *lines: str) -> list[dict]:
    return [
        {"file_path": file_path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_equity_list(*symbols: str | None) -> list[dict]:
    return [{"symbol": symbol} for symbol in symbols]


def _arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in RAW_TABLES[table].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def _bar_values(open_price, close, volume, fetched) -> dict:
    non_null_prices = [price for price in (open_price, close) if price is not None]
    return {
        "open_price": open_price,
        "high_price": max(non_null_prices, default=None),
        "low_price": min(non_null_prices, default=None),
        "close_price": close,
        "volume": volume,
        "fetched_at": fetched,
    }
