"""Shared views of the raw tables, used as input by most jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bellgap.operators import bar_lines, fetches, gaps, outcomes, ticks, universe
from bellgap.settings import HISTORY_MONTHS, STANDARD_RULE, GapRule
from bellgap.sources import csv_files
from bellgap.sources.locations import Location
from bellgap.sources.raw import raw_location, read_raw


@dataclass(frozen=True)
class Inputs:
    """Reader for the raw tables in `data_dir` and the views derived from them using `rule`."""

    spark: SparkSession
    data_dir: str
    rule: GapRule = STANDARD_RULE

    def has(self, table: str) -> bool:
        """Return whether the raw table exists in `data_dir`."""
        return raw_location(self.spark, self.data_dir, table).exists()

    def raw(self, table: str, *columns: str) -> DataFrame:
        """Read a raw table, optionally selecting only `columns`."""
        return read_raw(self.spark, self.data_dir, table, *columns)

    def listed_tickers(self, list_csv: str | None = None) -> DataFrame:
        """Return tickers from the symbol column of `list_csv`, defaulting to the equity list."""
        if list_csv is None:
            return universe.listed_tickers(self.raw("equity_list", "symbol"))
        return universe.listed_tickers(
            csv_files.read_symbols(Location(self.spark, str(list_csv)))
        )

    def daily_bars(self) -> DataFrame:
        """Return the latest fetch of each daily bar."""
        return fetches.get_latest_daily_bars(self.raw("daily_bars")).drop("raw_rows")

    def all_days(self) -> DataFrame:
        """Return the full history of daily bars with their gap, target and average volume."""
        return gaps.with_average_volume(gaps.with_gap(self.daily_bars(), self.rule))

    def gap_days(self) -> DataFrame:
        """Return the days whose gap is within the rule's band."""
        return gaps.filter_gap_downs(self.all_days(), self.rule)

    def intraday_bars(self) -> DataFrame:
        """Return the latest fetch of each five-minute bar."""
        return fetches.get_latest_intraday_bars(self.raw("intraday_bars")).drop(
            "raw_rows"
        )

    def intraday_fetches(self) -> DataFrame:
        """Return all fetches of each five-minute bar, for `outcomes` to join to daily rows."""
        return fetches.localize_fetches(self.raw("intraday_bars"))

    def morning_fetches(self) -> DataFrame:
        """Return all fetches of the five-minute bars before the rule's cutoff."""
        return outcomes.morning_bars(self.intraday_fetches(), self.rule)

    def trades(self) -> DataFrame:
        """Return valid, deduplicated trades."""
        return ticks.deduplicate_trades(self.raw("trade_ticks"))

    def scored_days(self) -> DataFrame:
        """Return all gap days, flagging whether each has a morning bar and hit its target."""
        return outcomes.with_hits(self.gap_days(), self.morning_fetches(), "left")

    def observed_days(self) -> DataFrame:
        """Return the scored days that have at least one morning bar."""
        return outcomes.with_hits(self.gap_days(), self.morning_fetches())

    def parsed_lines(self) -> DataFrame:
        """Parse and validate the lines of the saved five-minute CSV files."""
        return bar_lines.parse_lines(self.raw("bar_csv_lines"))


def recent_metrics(
    daily_fetches: DataFrame,
    listed: DataFrame,
    rule: GapRule = STANDARD_RULE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Compute daily metrics for listed tickers over the last `months` months.

    The history is filtered first so that older bars cannot affect the metrics.
    """
    bars = fetches.get_latest_daily_bars(
        daily_fetches.filter(universe.is_recent(daily_fetches, months))
    )
    return gaps.daily_metrics(universe.filter_listed(bars, listed), rule)
