"""Tables maintained by the batch merge jobs. Instantiate one to read it or merge in a batch."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from bellgap.columns import BAR_KEY, DAILY_METRICS_SCHEMA, DAY_KEY, PRICE_COLUMNS
from bellgap.functions.clock import timestamp_ntz_literal
from bellgap.operators import attributes, fetches, gaps, outcomes
from bellgap.plans.inputs import recent_metrics
from bellgap.settings import HISTORY_MONTHS, STANDARD_RULE, GapRule
from bellgap.sources.locations import Location, materialize
from bellgap.sources.store import (
    StoredTable,
    date_partition,
    month_partition,
    ticker_partition,
)

_BAR_VALUES_SCHEMA = (
    ", ".join(f"{price_col} double" for price_col in PRICE_COLUMNS) + ", volume bigint"
)


class DailyBarTable(StoredTable):
    """The latest version of each daily bar, with its first and last fetch timestamps."""

    def __init__(self, folder: Location) -> None:
        schema = f"""ticker string, trade_date date, {_BAR_VALUES_SCHEMA},
            first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz"""
        super().__init__(folder, schema, month_partition(), DAY_KEY, spread=8)

    def load(self, downloads: DataFrame) -> None:
        """Upsert `daily_bars` rows. An older fetch never overwrites a newer one."""
        self.merge(fetches.with_fetch_span(downloads), fetches.merge_daily_bars)


class IntradayDayTable(StoredTable):
    """Five-minute bars from the latest download of each ticker-day."""

    def __init__(self, folder: Location) -> None:
        schema = f"""ticker string, bar_time timestamp_ntz, trade_date date, {_BAR_VALUES_SCHEMA},
            fetched_at timestamp_ntz"""
        super().__init__(folder, schema, date_partition(), BAR_KEY)

    def load(self, downloads: DataFrame) -> None:
        """Merge `intraday_bars` rows. A newer download replaces its whole ticker-day."""
        self.merge(fetches.localize_fetches(downloads), fetches.latest_day_downloads)


class AttributeTable(StoredTable):
    """Attributes from each ticker's last successful lookup, plus its latest lookup status."""

    def __init__(self, folder: Location) -> None:
        schema = """ticker string, market_cap bigint, sector string, short_name string,
            attributes_at timestamp_ntz, checked_at timestamp_ntz, last_error string"""
        super().__init__(folder, schema, ticker_partition(), ["ticker"])

    def load(self, lookups: DataFrame) -> None:
        """Upsert `ticker_info` rows. A failed lookup never overwrites existing attributes."""
        self.merge(
            attributes.to_current_attributes(lookups), attributes.merge_attributes
        )


class DailyMetricsTable(StoredTable):
    """Daily metrics for each ticker, from the latest run that processed it."""

    def __init__(
        self,
        folder: Location,
        rule: GapRule = STANDARD_RULE,
        months: int = HISTORY_MONTHS,
    ) -> None:
        super().__init__(
            folder, f"{DAILY_METRICS_SCHEMA}, run_no int", ticker_partition(), DAY_KEY
        )
        self._metrics = partial(recent_metrics, rule=rule, months=months)

    def build(self, daily: DataFrame, listed_tickers: DataFrame) -> None:
        """Rebuild the table for all listed tickers as run 1."""
        self.overwrite(
            self._metrics(daily, listed_tickers).withColumn("run_no", lit(1))
        )

    def refresh(
        self, daily: DataFrame, listed_tickers: DataFrame, since: datetime, run_no: int
    ) -> None:
        """Replace all rows of tickers that were fetched at or after `since` and have recent bars."""
        updated_tickers = (
            daily.filter(_fetched_since(since)).select("ticker").distinct()
        )
        metrics = self._metrics(daily, listed_tickers.join(updated_tickers, "ticker"))
        metrics = materialize(metrics.withColumn("run_no", lit(run_no)))
        self.replace_keys(metrics.select("ticker"), metrics)


class OutcomeTable(StoredTable):
    """The outcome label and bar counts of each gap day with at least one morning bar."""

    def __init__(self, folder: Location, rule: GapRule = STANDARD_RULE) -> None:
        schema = """ticker string, trade_date date, win_bars bigint, lose_bars bigint,
            final_outcome string"""
        super().__init__(folder, schema, month_partition(), DAY_KEY)
        self._rule = rule

    def build(self, daily: DataFrame, intraday: DataFrame) -> None:
        """Rebuild the table from `daily_bars` and `intraday_bars` rows."""
        days = gaps.with_gap(fetches.get_latest_daily_bars(daily), self._rule)
        self.overwrite(
            self._outcomes(gaps.filter_gap_downs(days, self._rule), intraday)
        )

    def refresh(self, daily: DataFrame, intraday: DataFrame, since: datetime) -> None:
        """Recompute only the days that fetches at or after `since` can affect."""
        is_new = _fetched_since(since)
        new_bars = fetches.with_local_time(intraday.filter(is_new))
        new_morning_bars = outcomes.morning_bars(new_bars, self._rule)
        tickers = (
            daily.filter(is_new)
            .select("ticker")
            .union(new_bars.select("ticker"))
            .distinct()
        )
        bars = fetches.get_latest_daily_bars(daily).join(tickers, "ticker", "left_semi")
        affected_days = outcomes.find_affected_days(
            gaps.with_gap(bars, self._rule), is_new, new_morning_bars
        )
        affected_days = materialize(
            affected_days.select(*DAY_KEY, "gap_percent", "gap_target")
        )

        gap_days = gaps.filter_gap_downs(affected_days, self._rule)
        self.replace_keys(
            affected_days.select(*DAY_KEY), self._outcomes(gap_days, intraday)
        )

    def _outcomes(self, gap_days: DataFrame, intraday: DataFrame) -> DataFrame:
        morning_fetches = outcomes.morning_bars(
            fetches.localize_fetches(intraday), self._rule
        )
        return outcomes.day_outcomes(gap_days, morning_fetches)


def _fetched_since(since: datetime) -> Column:
    return col("fetched_at") >= timestamp_ntz_literal(since)
