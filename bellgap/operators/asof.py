"""As-of join between two DataFrames keyed by ticker and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct

from bellgap.columns import DAY_KEY


def asof_join(days: DataFrame, history: DataFrame) -> DataFrame:
    """Join each ticker-day to the ticker's latest `history` row with a strictly earlier date.

    Both inputs must have at most one row per ticker and date. They are unioned into one sorted
    timeline and forward-filled, so the work is linear. The `history` columns are null where there
    is no earlier row.
    """
    values = struct(*(name for name in history.columns if name not in DAY_KEY))
    history_rows = history.select(
        *DAY_KEY, lit(True).alias("is_history"), values.alias("row")
    )
    timeline = days.withColumn("is_history", lit(False)).unionByName(
        history_rows, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_date", "is_history")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("row", last("row", ignorenulls=True).over(fill_window))
        .filter(~col("is_history"))
        .select(*days.columns, "row.*")
    )
