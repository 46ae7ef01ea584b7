"""Streaming jobs that consume downloaded daily and five-minute bars."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    concat_ws,
    dayofmonth,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from bellgap.columns import BAR_KEY, DAILY_METRIC_COLUMNS, DAY_KEY
from bellgap.operators import fetches, gaps, outcomes
from bellgap.operators.skew import salted_join
from bellgap.plans.stores.tables import OutcomeTable
from bellgap.settings import STANDARD_RULE, VOLUME_BARS, GapRule
from bellgap.sources.locations import Location, materialize, release_materialized
from bellgap.sources.raw import raw_schema
from bellgap.sources.store import (
    TICKER_BUCKETS,
    StoredTable,
    date_partition,
    month_partition,
    ticker_partition,
)
from bellgap.streaming.feed import FeedJob

_MONTH_KEY = ["ticker", "month"]


class LiveDailyMetrics(FeedJob):
    """Maintains the gap, target and average volume of every daily bar.

    A correction may arrive weeks late and also affects the next 29 bars. The bars are therefore
    stored in the metrics table, partitioned by month and into `buckets` ticker buckets. A small
    per-ticker session calendar identifies the partitions a batch affects and those in their
    lookback window.
    """

    source = "daily_bars"

    def __init__(
        self,
        folder: Location,
        rule: GapRule = STANDARD_RULE,
        buckets: int = TICKER_BUCKETS,
    ) -> None:
        super().__init__(folder)
        self._rule = rule
        metrics_schema = f"""{raw_schema(self.source)}, month date, pre_close_price double,
            gap_percent double, gap_target double, avg_volume_30 double"""
        self._part = concat_ws("_", "month", ticker_partition(buckets))
        self.metrics = StoredTable(
            folder / "metrics", metrics_schema, self._part, DAY_KEY
        )
        calendar_schema = "ticker string, month date, day_bits bigint"
        self.calendar = StoredTable(
            folder / "calendar", calendar_schema, ticker_partition(buckets), _MONTH_KEY
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        bars = fetches.get_latest_daily_bars(batch).select(*batch.columns)
        return bars.withColumn("month", month_partition())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        day_bit = call_function(
            "shiftleft", lit(1).cast("bigint"), dayofmonth("trade_date")
        )
        sessions = batch.select(*_MONTH_KEY, day_bit.alias("day_bits"))
        buckets = self.calendar.merge(sessions, _merge_session_bitmaps, batch_id)
        batch_months = batch.select(*_MONTH_KEY).distinct()
        required_months, partitions = self._needed_months(
            self.calendar.read(buckets), batch_months
        )
        affected_months = required_months.filter("is_changed").select(*_MONTH_KEY)

        existing = self.metrics.read(partitions["needed"]).join(
            required_months, _MONTH_KEY
        )
        # Bars are unique on each side, so one shuffle can serve the deduplication and the windows.
        combined = (
            existing.select(*batch.columns).unionByName(batch).repartition("ticker")
        )
        metrics = gaps.with_average_volume(
            gaps.with_gap(fetches.get_latest_daily_bars(combined), self._rule)
        )
        recomputed = metrics.withColumn("month", month_partition()).join(
            affected_months, _MONTH_KEY
        )
        self.metrics.replace_keys(
            affected_months, recomputed, batch_id, partitions["changed"]
        )
        release_materialized(required_months)

    def result(self) -> DataFrame:
        return self.metrics.read().select(*DAY_KEY, *DAILY_METRIC_COLUMNS)

    def _needed_months(
        self, calendar: DataFrame, batch_months: DataFrame
    ) -> tuple[DataFrame, dict[str, list[str]]]:
        """Materialize the affected and lookback months and collect their partitions in one pass."""
        observation = Observation()
        months = _affected_and_lookback_months(calendar, batch_months).observe(
            observation,
            collect_set(self._part).alias("needed"),
            collect_set(when(col("is_changed"), self._part)).alias("changed"),
        )
        return materialize(months), observation.get


class GapMorningJob(FeedJob):
    """Base class for jobs on the morning bars of gap days. The days are fixed at construction."""

    source = "intraday_bars"

    def __init__(
        self, folder: Location, gap_days: DataFrame, rule: GapRule = STANDARD_RULE
    ) -> None:
        super().__init__(folder)
        self._rule = rule
        self._targets = materialize(gap_days.select(*DAY_KEY, "gap_target"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        morning_bars = outcomes.morning_bars(
            fetches.localize_fetches(stream), self._rule
        )
        return morning_bars.select(*DAY_KEY, "bar_time", "close_price", "fetched_at")

    def condense(self, batch: DataFrame) -> DataFrame:
        return salted_join(batch, self._targets, DAY_KEY, "bar_time")


class TargetAlerts(GapMorningJob):
    """Alerts once per gap day, on the first received bar above the target, with no retractions."""

    def __init__(
        self, folder: Location, gap_days: DataFrame, rule: GapRule = STANDARD_RULE
    ) -> None:
        super().__init__(folder, gap_days, rule)
        schema = """ticker string, trade_date date, gap_target double, alerted_at timestamp_ntz,
            bar_time timestamp_ntz, bar_close double"""
        self.alerts = StoredTable(folder / "alerts", schema, month_partition(), DAY_KEY)

    def condense(self, batch: DataFrame) -> DataFrame:
        hits = super().condense(batch).filter(col("close_price") > col("gap_target"))
        alert = struct(
            col("fetched_at").alias("alerted_at"),
            "bar_time",
            col("close_price").alias("bar_close"),
            "gap_target",
        )
        return (
            hits.groupBy(*DAY_KEY)
            .agg(F.min(alert).alias("hit"))
            .select(*DAY_KEY, "hit.*")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        existing_alerts = self.alerts.read(self.alerts.parts_of(batch))
        self.alerts.append(batch.join(existing_alerts, DAY_KEY, "left_anti"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveOutcomes(GapMorningJob):
    """Recomputes a gap day's label whenever one of its bars arrives or is corrected."""

    def __init__(
        self, folder: Location, gap_days: DataFrame, rule: GapRule = STANDARD_RULE
    ) -> None:
        super().__init__(folder, gap_days, rule)
        schema = """ticker string, trade_date date, bar_time timestamp_ntz, close_price double,
            fetched_at timestamp_ntz"""
        self.closes = StoredTable(folder / "closes", schema, date_partition(), BAR_KEY)
        self.outcomes = OutcomeTable(folder / "outcomes")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        dates = self.closes.merge(batch.drop("gap_target"), _latest_closes, batch_id)
        affected_days = batch.select(*DAY_KEY, "gap_target").distinct()
        labels = outcomes.day_outcomes(
            affected_days, self.closes.read(dates).drop("fetched_at")
        )
        self.outcomes.replace_keys(batch.select(*DAY_KEY), labels, batch_id)

    def result(self) -> DataFrame:
        return self.outcomes.read()


def _latest_closes(closes: DataFrame) -> DataFrame:
    return closes.groupBy(*BAR_KEY, "trade_date").agg(
        max_by("close_price", "fetched_at").alias("close_price"),
        F.max("fetched_at").alias("fetched_at"),
    )


def _merge_session_bitmaps(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*_MONTH_KEY).agg(bit_or("day_bits").alias("day_bits"))


def _affected_and_lookback_months(
    calendar: DataFrame, batch_months: DataFrame
) -> DataFrame:
    """Return the ticker-months affected by new bars (`is_changed`) and their lookback months."""
    asc_window = Window.partitionBy("ticker").orderBy("month")
    desc_window = Window.partitionBy("ticker").orderBy(desc("month"))
    start = col("start")
    end = col("end")
    lookback_bars = VOLUME_BARS - 1
    months_by_ticker = batch_months.groupBy("ticker").agg(
        collect_list("month").alias("touched")
    )
    is_in_batch = array_contains("touched", col("month"))
    bars_since_update = start - F.max(when(is_in_batch, end)).over(asc_window)
    bars_until_affected = F.min(when(col("is_changed"), start)).over(desc_window) - end
    return (
        calendar.join(months_by_ticker, "ticker")
        .withColumn("end", F.sum(bit_count("day_bits")).over(asc_window))
        .withColumn("start", end - bit_count("day_bits"))
        .withColumn("is_changed", bars_since_update < lookback_bars)
        .withColumn("is_needed", bars_until_affected < lookback_bars)
        .filter("is_needed")
        .select(*_MONTH_KEY, "is_changed")
    )
