"""Replay recorded tables as batches in arrival order."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad

from bellgap.functions.clock import timestamp_ntz_literal
from bellgap.sources.journal import ProgressTracker
from bellgap.sources.locations import Location
from bellgap.sources.parquet import write_table

DELIVERIES = 3


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int = DELIVERIES
) -> list[DataFrame]:
    """Split `df` into batches covering equal time intervals of `arrival_col`, earliest first."""
    batches = []
    for boundary in _delivery_boundaries(df, arrival_col, num_batches):
        batches.append(df.filter(col(arrival_col) < timestamp_ntz_literal(boundary)))
        df = df.filter(col(arrival_col) >= timestamp_ntz_literal(boundary))
    return [*batches, df]


def delivery_index(
    df: DataFrame, arrival_col: str, num_batches: int = DELIVERIES
) -> Column:
    """Return the zero-based index of the `split_by_arrival_time` batch that each row falls in."""
    boundary_checks = (
        col(arrival_col) >= timestamp_ntz_literal(ts)
        for ts in _delivery_boundaries(df, arrival_col, num_batches)
    )
    return sum((check.cast("int") for check in boundary_checks), lit(0))


def land_deliveries(
    df: DataFrame, batch_index: Column, job_folder: Location, landing_folder: Location
) -> Iterator[Location]:
    """Write `df` to `landing_folder` as Parquet files, landing one batch per iteration.

    The input is read once. After an interruption, only batches that have not landed are yielded.
    """
    staging_folder = job_folder / "waiting"
    indexed_df = df.withColumn("delivery", lpad(batch_index.cast("string"), 6, "0"))
    ProgressTracker(job_folder).run(
        "split", lambda: write_table(indexed_df, staging_folder, ["delivery"])
    )
    for name in staging_folder.names("delivery=*"):
        batch_folder = landing_folder / name.replace("=", "-")
        (staging_folder / name).move_to(batch_folder)
        yield batch_folder


def _delivery_boundaries(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[datetime]:
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts is None or min_ts == max_ts:
        return []
    return [min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)]
