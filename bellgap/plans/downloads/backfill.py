"""Resumable backfill of five-minute bars over all dates, processed in batches."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bellgap.columns import BAR_KEY, SERVED_BARS_SCHEMA
from bellgap.functions.clock import is_in_local_date_range
from bellgap.operators import fetches, universe
from bellgap.plans.downloads.skipped import log_skipped
from bellgap.sources.journal import Journal
from bellgap.sources.locations import Location, materialize
from bellgap.sources.store import StoredTable, date_partition

log = logging.getLogger(__name__)

# Trading days written per batch; an interruption loses at most one batch of work.
DAYS_PER_RANGE = 25


def backfill_bars(
    listed: DataFrame,
    raw_bars: DataFrame,
    ticker_info: DataFrame,
    job_dir: Location,
    days_per_range: int = DAYS_PER_RANGE,
    reprocess_dates: Sequence[date] = (),
    settings: str = "",
) -> None:
    """Write the pending date partitions of the five-minute table in `job_dir`.

    The journal maps each completed date to the `settings` it was written with; a date is pending
    again if the settings change. Each batch is recorded only after it is written, and writes
    overwrite whole partitions, so an interruption neither loses nor duplicates bars. A reprocessed
    date that no longer has any bars ends up empty.
    """
    ticker_lookups = materialize(universe.with_latest_lookup(listed, ticker_info))
    journal = Journal(job_dir / "finished_ranges")
    if reprocess_dates:
        journal.update(dict.fromkeys(map(str, reprocess_dates)))
    table = open_backfill_table(job_dir)
    settings_by_date = journal.read()
    all_dates = {*_local_dates(raw_bars), *map(date.fromisoformat, table.parts())}
    pending_dates = sorted(
        day for day in all_dates if settings_by_date.get(str(day)) != settings
    )

    for start in range(0, len(pending_dates), days_per_range):
        batch_dates = pending_dates[start : start + days_per_range]
        bars = universe.bars_with_attributes(
            _bars_for_dates(raw_bars, batch_dates), ticker_lookups
        )
        table.replace_parts(list(map(str, batch_dates)), bars)
        journal.update(dict.fromkeys(map(str, batch_dates), settings))
        log.info(
            "finished the five-minute bars of %s to %s", batch_dates[0], batch_dates[-1]
        )

    log_skipped(universe.skipped_tickers(ticker_lookups, raw_bars), job_dir)


def open_backfill_table(job_dir: Location) -> StoredTable:
    """Return the table that `backfill_bars` writes in `job_dir`."""
    return StoredTable(job_dir / "bars", SERVED_BARS_SCHEMA, date_partition(), BAR_KEY)


def _local_dates(raw_bars: DataFrame) -> list[date]:
    """Return the distinct local trade dates. One row per date is small enough to collect."""
    dates = fetches.with_local_time(raw_bars).select("trade_date").distinct()
    return [row.trade_date for row in dates.collect()]


def _bars_for_dates(raw_bars: DataFrame, dates: list[date]) -> DataFrame:
    in_range = is_in_local_date_range(
        col("bar_time_utc"), dates[0], dates[-1] + timedelta(days=1)
    )
    bars = fetches.get_latest_intraday_bars(raw_bars.filter(in_range))
    return bars.filter(col("trade_date").isin(dates))
