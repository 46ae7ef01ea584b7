"""Jobs that build and update stored tables.

The merge jobs replay a table of recorded downloads in arrival order. They are idempotent, and
the result does not depend on how the input is batched or on the order of the batches.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellgap.columns import BAR_KEY
from bellgap.functions.clock import timestamp_ntz_literal
from bellgap.operators import attributes, bar_lines, fetches, outcomes
from bellgap.plans.inputs import Inputs
from bellgap.plans.stores.tables import (
    AttributeTable,
    DailyBarTable,
    DailyMetricsTable,
    IntradayDayTable,
    OutcomeTable,
)
from bellgap.settings import HISTORY_MONTHS, STANDARD_RULE, GapRule
from bellgap.sources.deliveries import DELIVERIES, split_by_arrival_time
from bellgap.sources.locations import job_folder
from bellgap.sources.parquet import write_by_date, write_table

# Default UTC cutoff between the initial load and the incremental run.
NEW_SINCE = datetime(2024, 12, 1)


def daily_bars_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert duplicate, late and corrected daily downloads into one table of current bars."""
    table = DailyBarTable(job_folder(spark, output_dir, "daily_bars_upsert"))
    for batch in split_by_arrival_time(
        Inputs(spark, data_dir).raw("daily_bars"), "fetched_at", batches
    ):
        table.load(batch)
    return table.read()


def intraday_days_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a five-minute bar table in which a new download replaces its whole ticker-day.

    Unlike a row-level upsert, this also deletes bars that the provider has withdrawn.
    """
    table = IntradayDayTable(job_folder(spark, output_dir, "intraday_days_replace"))
    for batch in split_by_arrival_time(
        Inputs(spark, data_dir).raw("intraday_bars"), "fetched_at", batches
    ):
        table.load(batch)
    return table.read()


def ticker_attributes_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert company attributes by ticker, preserving existing values when a lookup fails."""
    table = AttributeTable(job_folder(spark, output_dir, "ticker_attributes_upsert"))
    for batch in split_by_arrival_time(
        Inputs(spark, data_dir).raw("ticker_info"), "fetched_at", batches
    ):
        table.load(batch)
    return table.read()


def ticker_attribute_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each company's sector and name history with validity periods (SCD Type 2)."""
    versions = attributes.build_attribute_history(
        Inputs(spark, data_dir).raw("ticker_info")
    )
    folder = job_folder(spark, output_dir, "ticker_attribute_history")
    return write_table(versions, folder / "versions")


def bar_archive_compaction(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the small CSV files and the newer downloads into one date-partitioned table."""
    inputs = Inputs(spark, data_dir)
    saved_bars = bar_lines.deduplicate_saved_bars(inputs.parsed_lines())
    downloaded_bars = fetches.get_latest_intraday_bars(inputs.raw("intraday_bars"))
    archive = bar_lines.merge_saved_and_downloaded_bars(saved_bars, downloaded_bars)
    folder = job_folder(spark, output_dir, "bar_archive_compaction")
    return write_by_date(archive, folder / "bars", BAR_KEY)


def daily_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    months: int = HISTORY_MONTHS,
    list_csv: str | None = None,
    new_since: datetime = NEW_SINCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the daily metrics as of `new_since`, then refresh the tickers downloaded since.

    The second run replaces all rows of those tickers, which drops dates that have fallen out of
    the history window (three months by default). All other tickers keep their first-run rows.
    """
    inputs = Inputs(spark, data_dir)
    listed_tickers = inputs.listed_tickers(list_csv)
    daily = inputs.raw("daily_bars")
    table = DailyMetricsTable(
        job_folder(spark, output_dir, "daily_metrics_refresh"), rule, months
    )
    table.build(
        daily.filter(col("fetched_at") < timestamp_ntz_literal(new_since)),
        listed_tickers,
    )
    table.refresh(daily, listed_tickers, new_since, run_no=2)
    return table.read()


def gap_outcomes_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    new_since: datetime = NEW_SINCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the day outcomes as of `new_since`, refresh them incrementally and return the diff."""
    inputs = Inputs(spark, data_dir)
    daily = inputs.raw("daily_bars")
    intraday = inputs.raw("intraday_bars")
    is_old = col("fetched_at") < timestamp_ntz_literal(new_since)
    table = OutcomeTable(
        job_folder(spark, output_dir, "gap_outcomes_incremental"), rule
    )
    table.build(daily.filter(is_old), intraday.filter(is_old))
    previous_outcomes = table.read()
    table.refresh(daily, intraday, new_since)
    return outcomes.diff_outcomes(previous_outcomes, table.read())
