"""Jobs that backtest trades on gap-down days. Transaction costs and slippage are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bellgap.operators import trading
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule


def gap_trade_returns(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compute the return from buying each gap-down open and selling at the target or cutoff."""
    inputs = Inputs(spark, data_dir, rule)
    return trading.morning_trades(inputs.gap_days(), inputs.morning_fetches())


def gap_stop_loss_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    stop_percents: Sequence[int] = trading.STOP_PERCENTS,
) -> DataFrame:
    """Compare losses avoided with target hits missed on the gap trades, per stop-loss level."""
    inputs = Inputs(spark, data_dir, rule)
    return trading.stop_loss_results(
        inputs.gap_days(), inputs.morning_fetches(), stop_percents
    )


def gap_equity_curve(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compound equal-weighted daily gap trade returns into an equity curve with a running peak."""
    return trading.equity_curve(gap_trade_returns(spark, data_dir, rule=rule))


def gap_forward_returns(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Compare 1-, 5- and 10-session forward returns of gaps that hit and missed the target."""
    inputs = Inputs(spark, data_dir, rule)
    return trading.forward_returns(inputs.all_days(), inputs.morning_fetches(), rule)


def walk_forward_target_choice(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Select each week's target fraction from prior weeks only and evaluate it out of sample."""
    inputs = Inputs(spark, data_dir, rule)
    return trading.walk_forward(inputs.gap_days(), inputs.morning_fetches())


def gap_swing_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    max_sessions: int = 10,
) -> DataFrame:
    """Hold each gap trade until its target or `max_sessions`, ignoring signals while it is open."""
    return trading.swing_positions(
        Inputs(spark, data_dir, rule).all_days(), rule, max_sessions
    )
