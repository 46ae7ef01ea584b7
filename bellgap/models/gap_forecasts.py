"""Gap-fill forecasts made 15 minutes into the trading session."""

from datetime import date, time

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log,
    log10,
    percentile_approx,
    try_divide,
    when,
)

from bellgap.columns import DAY_KEY
from bellgap.functions.clock import is_before_time
from bellgap.functions.picks import last_value_by
from bellgap.functions.prices import clip, is_gap_down
from bellgap.models.fitting import (
    SCORE_DECIMALS,
    TEST_START_DATE,
    build_feature_vector,
    fit_with_prior,
    train_test_split_by_date,
)
from bellgap.operators import attributes, gaps, outcomes
from bellgap.operators.shapes import gap_recovery_fraction
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.journal import report_metrics
from bellgap.sources.locations import job_folder

# Same-day features use only the open and the bars timestamped before this cutoff.
FORECAST_TIME = time(9, 30)

_REG_PARAM = 0.01


def gap_fill_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    test_from: date = TEST_START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability, as of 09:30, that a gap-down day exceeds its target in time.

    A logistic regression is trained on the days before `test_from` and saved. The test set is
    scored with the reloaded model, and its ROC AUC is reported.
    """
    inputs = Inputs(spark, data_dir, rule)
    days_df = build_forecast_examples(inputs.all_days(), inputs.morning_fetches(), rule)
    days_df = attributes.with_attributes_asof(
        days_df, inputs.raw("ticker_info"), at=time.min
    )
    features = {**_build_features(), **_build_company_features()}
    label = col("was_hit").cast("double").alias("label")
    examples_df = days_df.select(
        *DAY_KEY, "was_hit", label, build_feature_vector(features)
    )
    train_df, test_df = train_test_split_by_date(examples_df, test_from)

    job_dir = job_folder(spark, output_dir, "gap_fill_classifier")
    model_uri = (job_dir / "model").uri
    estimator = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
    fit_with_prior(
        estimator, train_df, len(features), [0.0, 1.0]
    ).write().overwrite().save(model_uri)

    probability = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    scored_df = LogisticRegressionModel.load(model_uri).transform(test_df)
    scored_df = scored_df.withColumn("hit_probability", probability)
    report_metrics(job_dir, {"area_under_roc": _area_under_roc(scored_df)})
    return scored_df.select(*DAY_KEY, "was_hit", "hit_probability")


def gap_recovery_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    test_from: date = TEST_START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict at 09:30 the gap fraction recovered at the highest morning close, to set a target.

    A ridge regression is trained on the days before `test_from`. Its mean absolute error on the
    test set is reported alongside that of a baseline that always predicts the training median.
    """
    inputs = Inputs(spark, data_dir, rule)
    days_df = build_forecast_examples(inputs.all_days(), inputs.morning_fetches(), rule)
    features = _build_features()
    examples_df = days_df.filter(col("best_close").isNotNull()).select(
        *DAY_KEY,
        clip(gap_recovery_fraction(col("best_close")), 0.0, 1.0).alias("label"),
        features["best_so_far"].alias("best_so_far"),
        build_feature_vector(features),
    )
    train_df, test_df = train_test_split_by_date(examples_df, test_from)

    estimator = LinearRegression(regParam=_REG_PARAM, solver="normal")
    model = fit_with_prior(estimator, train_df, len(features), [0.0, 1.0])
    # The recovery observed so far is a lower bound on the morning's maximum recovery.
    prediction = clip(greatest("prediction", "best_so_far"), 0.0, 1.0)
    scored_df = model.transform(test_df).select(
        *DAY_KEY,
        col("label").alias("recovered_share"),
        F.round(prediction, SCORE_DECIMALS).alias("predicted_share"),
    )

    median = train_df.agg(percentile_approx("label", 0.5)).first()[0]
    actual = col("recovered_share")
    metrics_df = scored_df.agg(
        avg(F.abs(col("predicted_share") - actual)).alias("model_error"),
        avg(F.abs(lit(median) - actual)).alias("baseline_error"),
    )
    job_dir = job_folder(spark, output_dir, "gap_recovery_regression")
    report_metrics(job_dir, metrics_df.first().asDict())
    return scored_df


def build_forecast_examples(
    all_days_df: DataFrame, mornings_df: DataFrame, rule: GapRule
) -> DataFrame:
    """Return each observed gap day with its inputs as of the forecast time and its outcome.

    Only `was_hit` and `best_close` contain the outcome. The same-day high, low, close and volume
    are dropped here to prevent target leakage.
    """
    window = gaps.ticker_window()
    close_recovery = when(
        is_gap_down(col("gap_percent"), rule), gap_recovery_fraction(col("close_price"))
    )
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    days_df = all_days_df.select(
        *DAY_KEY,
        "open_price",
        "pre_close_price",
        "gap_percent",
        "gap_target",
        lag("avg_volume_30").over(window).alias("normal_volume"),
        (
            F.sum(close_recovery).over(prior_window)
            / (count(close_recovery).over(prior_window) + 1)
        ).alias("record"),
    )
    close = col("bar_close")
    is_early = is_before_time(col("bar_time"), FORECAST_TIME)
    return outcomes.summarize_bars(
        gaps.filter_gap_downs(days_df, rule),
        mornings_df,
        early_close=last_value_by("bar_close", "bar_time", is_early & (close > 0)),
        early_best_close=F.max(when(is_early, close)),
        early_volume=avg(when(is_early, col("bar_volume"))),
        was_hit=count_if(outcomes.is_hit()) > 0,
        best_close=F.max(close),
    )


def _build_features() -> dict[str, Column]:
    log_relative_volume = log(try_divide("early_volume", "normal_volume"))
    return {
        "gap": col("gap_percent"),
        "earlier_recoveries": col("record"),
        "has_early_close": col("early_close").isNotNull(),
        "recovered_so_far": gap_recovery_fraction(col("early_close")),
        "best_so_far": gap_recovery_fraction(col("early_best_close")),
        "already_hit": col("early_best_close") > col("gap_target"),
        "has_pace": log_relative_volume.isNotNull(),
        "pace": clip(log_relative_volume, -8.0, 2.0),
    }


def _build_company_features() -> dict[str, Column]:
    log_market_cap = log10("market_cap")
    return {"has_size": log_market_cap.isNotNull(), "size": log_market_cap - 10}


def _area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC, or None unless both classes are present."""
    if scored_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="hit_probability").evaluate(
        scored_df
    )
