"""The equity list, daily and five-minute jobs, and their logs of skipped data.

When `list_csv` is given, a job processes the symbols in that file instead of the full equity list.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellgap.functions.clock import is_in_local_date_range
from bellgap.operators import attributes, bar_lines, daily_lines, fetches, universe
from bellgap.plans.downloads.backfill import (
    DAYS_PER_RANGE,
    backfill_bars,
    open_backfill_table,
)
from bellgap.plans.downloads.skipped import log_skipped
from bellgap.plans.inputs import Inputs, recent_metrics
from bellgap.settings import HISTORY_MONTHS, STANDARD_RULE, GapRule
from bellgap.sources import csv_files
from bellgap.sources.journal import report_metrics
from bellgap.sources.locations import Location, job_folder, materialize
from bellgap.sources.parquet import write_table

# Default local date range for the five-minute job; the end date is exclusive.
EXPORT_START = date(2024, 12, 27)
EXPORT_END = date(2024, 12, 28)


def equity_list_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the exchange's equity list to CSV and return the data read back from it.

    Duplicates and malformed symbols are preserved, so the export records exactly what the other
    jobs received. Only empty strings change, because CSV cannot distinguish them from null.
    """
    equities = Inputs(spark, data_dir).raw("equity_list")
    csv_path = job_folder(spark, output_dir, "equity_list_export") / "csv"
    csv_files.write_equity_list(equities, csv_path)
    return csv_files.read_equity_list(csv_path)


def ticker_universe(
    spark: SparkSession,
    data_dir: str,
    *,
    list_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the ticker universe for the download jobs from a saved equity list.

    Reads the CSV file or directory `list_csv`. If omitted, the list in `data_dir` is saved first.
    """
    job_dir = job_folder(spark, output_dir, "ticker_universe")
    list_path = (
        job_dir / "equity_list" if list_csv is None else Location(spark, list_csv)
    )
    if list_csv is None:
        csv_files.write_equity_list(
            Inputs(spark, data_dir).raw("equity_list", "symbol"), list_path
        )
    symbols = csv_files.read_symbols(list_path)
    listed = write_table(universe.listed_tickers(symbols), job_dir / "tickers")
    report_metrics(job_dir, {"tickers": listed.count()})
    return listed


def daily_gap_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    months: int = HISTORY_MONTHS,
    list_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the gap, target and average volume for every listed ticker's recent daily bars.

    Each ticker's rows overwrite its previous CSV output. Listed tickers without bars are logged.
    `list_csv` is the path of a saved list to use instead of the equity list.
    """
    inputs = Inputs(spark, data_dir)
    listed = inputs.listed_tickers(list_csv)
    raw_daily = inputs.raw("daily_bars")
    job_dir = job_folder(spark, output_dir, "daily_gap_metrics")
    metrics = materialize(recent_metrics(raw_daily, listed, rule, months))
    csv_files.write_per_ticker(
        metrics, job_dir / "csv", csv_files.DAILY_LAYOUT, "trade_date"
    )
    log_skipped(universe.tickers_without_bars(listed, metrics), job_dir)
    return metrics


def intraday_bars_export(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = EXPORT_START,
    end_date: date = EXPORT_END,
    list_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export listed tickers' five-minute bars in local time, enriched with company attributes.

    Covers local dates from `start_date` (inclusive) to `end_date` (exclusive). Each ticker's rows
    overwrite its previous CSV output. Tickers with no bars or a failed lookup are logged and
    skipped.
    """
    inputs = Inputs(spark, data_dir)
    listed = inputs.listed_tickers(list_csv)
    ticker_info = inputs.raw("ticker_info")
    in_range = is_in_local_date_range(col("bar_time_utc"), start_date, end_date)
    raw_bars = inputs.raw("intraday_bars").filter(in_range)
    job_dir = job_folder(spark, output_dir, "intraday_bars_export")
    ticker_lookups = materialize(universe.with_latest_lookup(listed, ticker_info))
    bars = universe.bars_with_attributes(
        fetches.get_latest_intraday_bars(raw_bars), ticker_lookups
    )
    bars = materialize(bars.drop("trade_date"))
    csv_files.write_per_ticker(bars, job_dir / "csv", csv_files.BAR_LAYOUT, "bar_time")
    log_skipped(universe.skipped_tickers(ticker_lookups, raw_bars), job_dir)
    return bars


def intraday_bars_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    days_per_range: int = DAYS_PER_RANGE,
    redo: Sequence[date] = (),
    list_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill five-minute bars for all dates into one table, one batch of dates at a time.

    A rerun with the same `output_dir` processes only the dates not yet completed, plus those in
    `redo`.
    """
    inputs = Inputs(spark, data_dir)
    tables = inputs.listed_tickers(list_csv), *map(
        inputs.raw, ["intraday_bars", "ticker_info"]
    )
    job_dir = job_folder(spark, output_dir, "intraday_bars_backfill")
    backfill_bars(*tables, job_dir, days_per_range, redo, f"list={list_csv}")
    return open_backfill_table(job_dir).read()


def download_error_log(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = EXPORT_START,
    end_date: date = EXPORT_END,
    months: int = HISTORY_MONTHS,
    list_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report tickers that the download jobs cannot process, and those missing from the list."""
    inputs = Inputs(spark, data_dir)
    errors = universe.find_download_problems(
        inputs.listed_tickers(list_csv),
        inputs.raw("daily_bars"),
        inputs.raw("intraday_bars"),
        inputs.raw("ticker_info"),
        in_range=is_in_local_date_range(col("bar_time_utc"), start_date, end_date),
        months=months,
    )
    return write_table(
        errors, job_folder(spark, output_dir, "download_error_log") / "errors"
    )


def bar_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest five-minute CSV files into a table of typed bars, quarantining invalid lines.

    Reads the files under `csv_dir` if given, otherwise the table of raw CSV lines in `data_dir`.
    Bars are deduplicated by keeping the one from the file whose path sorts last. When reading
    files, a quoted field may span lines, and `line_no` counts records.
    """
    if csv_dir is None:
        parsed = materialize(Inputs(spark, data_dir).parsed_lines())
    else:
        records = csv_files.read_bar_records(Location(spark, csv_dir))
        parsed = bar_lines.renumber_lines(materialize(bar_lines.parse_records(records)))
    job_dir = job_folder(spark, output_dir, "bar_csv_ingest")
    write_table(bar_lines.get_rejected_lines(parsed), job_dir / "rejected")
    return write_table(bar_lines.deduplicate_saved_bars(parsed), job_dir / "bars")


def daily_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest daily CSV files into one typed table, matching columns by header name in any order.

    Reads the files under `csv_dir`, defaulting to `data_dir`. Records with a missing ticker, an
    invalid date or a field count that differs from the header are quarantined with their file path.
    """
    files = csv_files.read_files(Location(spark, str(csv_dir or data_dir)))
    parsed = materialize(daily_lines.parse_files(files))
    job_dir = job_folder(spark, output_dir, "daily_csv_ingest")
    write_table(daily_lines.get_rejected_records(parsed), job_dir / "rejected")
    return write_table(daily_lines.get_accepted_records(parsed), job_dir / "metrics")


def quote_time_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each lookup's UTC quote time to a local time string, flagging unparseable values."""
    return attributes.parse_local_quote_times(
        Inputs(spark, data_dir).raw("ticker_info")
    )
