"""Tests for physical plan structure, which determines whether a job scales to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from bellgap import plans
from bellgap.operators import fetches
from bellgap.plans.inputs import Inputs, recent_metrics
from bellgap.sources.raw import read_raw
from tests.markets import make_bar, make_gap_day


@pytest.fixture(scope="module")
def lopsided_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write a skewed copy of the sample, with a third of the bars and trades on one ticker."""
    skewed_dir = tmp_path_factory.mktemp("lopsided")
    ticker = when(xxhash64("ticker") % 3 == 0, "HOT.NS").otherwise(col("ticker"))
    for table in ["daily_bars", "intraday_bars", "trade_ticks"]:
        df = read_raw(spark, sample_dir, table).withColumn("ticker", ticker)
        df.write.parquet(f"{skewed_dir}/{table}.parquet")
    return str(skewed_dir)


@pytest.fixture
def plan_of(spark, lopsided_dir, without_broadcast, capsys):
    """Explain a job or DataFrame with auto-broadcast disabled, to simulate large inputs."""

    def explain(query) -> str:
        (query if isinstance(query, DataFrame) else query(spark, lopsided_dir)).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


@pytest.fixture
def executed_plan_of(plan_of):
    """Execute a DataFrame and return its final adaptive plan."""

    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        return plan_of(df).split("== Initial Plan ==")[0]

    return get_executed_plan


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        plans.days_to_gap_close,
        plans.gap_day_indicators,
        plans.gap_down_days,
        plans.gap_down_streaks,
        plans.gap_outlier_clipping,
        plans.gap_swing_positions,
        plans.intraday_grid_fill,
        plans.intraday_resample,
        plans.midday_highs_by_day,
        plans.relative_volume,
        plans.split_adjusted_gaps,
        plans.weekly_gap_metrics,
    ],
)
def test_single_table_jobs_partially_aggregate_fetches_before_shuffle(plan_of, job):
    plan = plan_of(job)
    assert count_plan_nodes(plan, "Scan") == 1
    assert count_plan_nodes(plan, "Exchange") == (
        3 if job is plans.weekly_gap_metrics else 2
    )
    assert (
        "partial_max_by"
        in plan[: re.search(r"^\(\d+\) Exchange", plan, re.MULTILINE).start()]
    )
    assert not re.search("Join|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "job", [plans.gap_day_outcomes, plans.gap_trade_returns, plans.unreported_gap_days]
)
def test_shuffles_all_bars_once_and_reshuffles_only_gap_days(plan_of, job):
    plan = plan_of(job)
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, r"\w+Join"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 1, 6)
    after_join, _, bar_side, _ = re.split(r"Join|Scan", plan[: plan.index("\n\n")])
    assert (bar_side.count("Exchange"), after_join.count("Exchange")) == (1, 2)


def test_skew_join_splits_hot_ticker_day_in_new_session(
    spark, market, executed_plan_of
):
    hot_bars = [make_bar("A.NS", f"09:15:00.{i:06d}", i / 7) for i in range(20_000)]
    data_dir = market(daily_bars=make_gap_day("A.NS"), intraday_bars=hot_bars)
    for table in ["daily_bars", "intraday_bars"]:
        df = read_raw(spark, data_dir, table).repartition(4)
        df.write.parquet(f"{data_dir}/spread/{table}.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    assert "skew=true" in executed_plan_of(
        plans.gap_day_outcomes(session, f"{data_dir}/spread")
    )


def test_drops_stale_downloads_and_duplicates_in_one_bar_shuffle(
    spark, lopsided_dir, plan_of
):
    bars = fetches.localize_fetches(read_raw(spark, lopsided_dir, "intraday_bars"))
    plan = plan_of(fetches.latest_day_downloads(bars))
    [shuffle_keys] = re.findall(
        r"\) Exchange\nInput.*close_price.*\nArguments: (.*)", plan
    )
    assert "salt" in shuffle_keys and count_plan_nodes(plan, "Sort") == 0


@pytest.mark.parametrize("job", [plans.intraday_bar_metrics, plans.market_gap_breadth])
def test_branches_share_one_scan_and_reuse_exchange(
    spark, lopsided_dir, executed_plan_of, job
):
    plan = executed_plan_of(job(spark, lopsided_dir))
    assert (plan.count("Scan"), plan.count("ReusedExchange")) == (1, 1)
    assert plan.count(" Exchange") == (4 if job is plans.intraday_bar_metrics else 6)


def test_recent_metrics_pushes_down_start_date_filter(spark, sample_dir, plan_of):
    inputs = Inputs(spark, sample_dir)
    plan = plan_of(recent_metrics(inputs.raw("daily_bars"), inputs.listed_tickers()))
    assert re.search(r"PushedFilters.*GreaterThanOrEqual\(trade_date,2024-09-30", plan)


def test_afternoon_bars_are_filtered_out_before_shuffle(plan_of):
    plan = plan_of(plans.gap_day_outcomes)
    from_scan = plan[plan.index("intraday_bars.parquet") :]
    assert "12:30:00" in from_scan[: from_scan.index("Exchange")]


def test_unused_columns_are_pruned(plan_of):
    assert not re.search(
        "ReadSchema.*(high|low|volume)", plan_of(plans.gap_day_outcomes)
    )


def test_lookup_filters_are_pushed_down_to_both_scans(plan_of):
    daily, intraday = re.findall("PushedFilters.*", plan_of(plans.ticker_day_lookup))
    assert "EqualTo(ticker" in daily and "LessThanOrEqual(trade_date" in daily
    assert (
        "EqualTo(ticker" in intraday and "GreaterThanOrEqual(bar_time_utc" in intraday
    )


def test_deepest_gaps_applies_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(plans.deepest_gaps_per_day)


def test_order_fills_limits_window_rows_to_order_quantity(plan_of):
    assert "row_number(), 100, Partial" in plan_of(plans.gap_order_fills)


def test_trades_are_fully_shuffled_once_by_ticker_and_time_bucket(plan_of):
    plan = plan_of(plans.tick_price_jumps)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        2,
    )
    _, between_shuffles, _ = re.split(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE)
    assert re.search(r"hashpartitioning\(ticker#\d+, stretch", between_shuffles)
    assert re.search("Condition.*is_last", between_shuffles)
