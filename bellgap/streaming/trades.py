"""Streaming jobs that consume the live feed of trade ticks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lead, lit, when

from bellgap.columns import BAR_KEY, DAY_KEY
from bellgap.functions.clock import epoch_seconds, floor_timestamp
from bellgap.operators import feed_health, gaps, ticks
from bellgap.operators.asof import asof_join
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.locations import Location, materialize, release_materialized
from bellgap.sources.raw import raw_schema
from bellgap.sources.store import StoredTable, date_partition
from bellgap.streaming.feed import FeedJob

# A trade is late if it is received more than this long after the start of its bar.
LATE_AFTER_MINUTES = 15

# An interval between consecutive trades is reported as a feed silence if it exceeds this.
MAX_PAUSE_MINUTES = 30

_TRADE_SCHEMA = "struct<trade_time: timestamp_ntz, trade_id: bigint, price: double>"


class TradeFeedJob(FeedJob):
    """Base class for jobs that consume the trade feed."""

    source = "trade_ticks"
    arrival = "received_at"


class LiveBars(TradeFeedJob):
    """Aggregates on-time trades into five-minute bars and routes late trades to a separate table.

    There is no watermark, so out-of-order trades are never dropped. Trades are deduplicated against
    a table of trade IDs. Duplicates share their `received_at`, so a micro-batch reads only the
    matching hourly partitions of that table.
    """

    def __init__(
        self, folder: Location, late_after_minutes: int = LATE_AFTER_MINUTES
    ) -> None:
        super().__init__(folder)
        self._deadline = timedelta(minutes=late_after_minutes)
        bars_schema = f"""ticker string, bar_time timestamp_ntz, open_price double, high_price double,
            low_price double, close_price double, volume bigint, trades bigint,
            first_trade {_TRADE_SCHEMA}, last_trade {_TRADE_SCHEMA}"""
        self.bars = StoredTable(
            folder / "bars", bars_schema, _hour_partition("bar_time"), BAR_KEY
        )
        self.late_trades = StoredTable(
            folder / "late_trades",
            raw_schema(self.source),
            col("received_at").cast("date"),
            ["ticker", "traded_at"],
        )
        seen_schema = raw_schema(self.source, "trade_id", "received_at")
        self.seen = StoredTable(
            folder / "seen", seen_schema, _hour_partition("received_at"), ["trade_id"]
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        trades = ticks.filter_valid_ticks(batch)
        arrival_hours = self.seen.parts_of(trades) if self.seen.parts() else []
        return trades.distinct().join(
            self.seen.read(arrival_hours), "trade_id", "left_anti"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_late = feed_health.arrival_delay() > lit(self._deadline)
        trades = ticks.with_trade_time(batch).withColumn("is_late", is_late)
        late_trades, bar_hours = _late_trades_and_bar_hours(trades)
        self.late_trades.append(late_trades, batch_id)
        on_time_trades = trades.filter(~col("is_late"))
        self.bars.merge(
            ticks.five_minute_bars(on_time_trades),
            ticks.merge_bars,
            batch_id,
            bar_hours,
        )
        # Commit the IDs last, so a batch retried after a failure processes the same trades.
        self.seen.append(batch, batch_id)
        release_materialized(late_trades)

    def result(self) -> DataFrame:
        return self.bars.read().select(*ticks.TICK_BAR_COLUMNS)


class OpeningGapScan(TradeFeedJob):
    """Maintains a watch list of ticker-days whose first trade is within the gap band.

    An earlier trade updates or retracts a signal however late it arrives. The earliest trades are
    therefore stored in a date-partitioned table. Each micro-batch reads only its own dates, and the
    streaming query is stateless.
    """

    def __init__(
        self, folder: Location, daily: DataFrame, rule: GapRule = STANDARD_RULE
    ) -> None:
        super().__init__(folder)
        self._rule = rule
        closes = daily.select(
            *DAY_KEY,
            col("close_price").alias("pre_close_price"),
            lead("trade_date").over(gaps.ticker_window()).alias("next_date"),
        )
        self._closes = materialize(closes)
        watch_list_schema = """ticker string, trade_date date, open_time timestamp_ntz, open_price double,
            pre_close_price double, gap_percent double, gap_target double"""
        self.watch_list = StoredTable(
            folder / "watch_list", watch_list_schema, date_partition(), DAY_KEY
        )
        openings_schema = f"ticker string, trade_date date, opening {_TRADE_SCHEMA}"
        self.openings = StoredTable(
            folder / "openings", openings_schema, date_partition(), DAY_KEY
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        trades = ticks.with_trade_time(ticks.filter_valid_ticks(batch))
        return _earliest_openings(trades.withColumn("opening", ticks.trade_sort_key()))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        dates = self.openings.merge(batch, _earliest_openings, batch_id)
        join_keys = [*DAY_KEY, "opening"]
        updated_openings = (
            self.openings.read(dates)
            .join(batch, join_keys, "left_semi")
            .select(
                *DAY_KEY,
                col("opening.trade_time").alias("open_time"),
                col("opening.price").alias("open_price"),
            )
        )
        # A close superseded before the batch's first date cannot match in the as-of join.
        is_current = col("next_date").isNull() | (col("next_date") >= min(dates))
        closes = self._closes.filter(is_current & (col("trade_date") < max(dates)))
        closes = closes.join(batch, "ticker", "left_semi")
        opening_gaps = gaps.with_gap_from_previous_close(
            asof_join(updated_openings, closes), self._rule
        )
        signals = gaps.filter_gap_downs(opening_gaps, self._rule)
        self.watch_list.replace_keys(
            updated_openings.select(*DAY_KEY), signals, batch_id, dates
        )

    def result(self) -> DataFrame:
        return self.watch_list.read()


class FeedPauseMonitor(TradeFeedJob):
    """Tracks intraday feed silences per ticker, splitting or removing them as late trades arrive.

    Only each ticker's first and last trade per tumbling window of `pause_minutes` is stored. That
    is enough to detect every silence, and the state does not grow with the number of trades.
    """

    def __init__(
        self, folder: Location, pause_minutes: int = MAX_PAUSE_MINUTES
    ) -> None:
        super().__init__(folder)
        self._longest_pause = timedelta(minutes=pause_minutes)
        key_schema = "ticker string, trade_date date"
        edges_schema = f"{key_schema}, stretch bigint, first_trade {_TRADE_SCHEMA}, last_trade {_TRADE_SCHEMA}"
        silences_schema = f"""{key_schema}, silent_from timestamp_ntz, silent_until timestamp_ntz,
            price_before double, price_after double"""
        self.edges = StoredTable(
            folder / "edges", edges_schema, date_partition(), ["ticker", "stretch"]
        )
        self.silences = StoredTable(
            folder / "silences", silences_schema, date_partition(), ["ticker"]
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return feed_health.get_window_boundary_trades(batch, self._longest_pause)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        dates = self.edges.merge(batch, feed_health.merge_edges, batch_id)
        silences = feed_health.silences(self.edges.read(dates), self._longest_pause)
        self.silences.replace_parts(dates, silences, batch_id)

    def result(self) -> DataFrame:
        return self.silences.read().drop("trade_date")


def _hour_partition(time_column: str) -> Column:
    return floor(epoch_seconds(col(time_column)) / 3600)


def _late_trades_and_bar_hours(trades: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize late trades and collect the hourly bar partitions of the rest in one pass."""
    bar_hours = collect_set(when(~col("is_late"), _hour_partition("bar_time"))).alias(
        "hours"
    )
    observation = Observation()
    trades = trades.withColumn("bar_time", floor_timestamp(col("trade_time"))).observe(
        observation, bar_hours
    )
    late_trades = materialize(trades.filter("is_late"))
    return late_trades, [str(hour) for hour in observation.get["hours"]]


def _earliest_openings(openings: DataFrame) -> DataFrame:
    return openings.groupBy(*DAY_KEY).agg(F.min("opening").alias("opening"))
