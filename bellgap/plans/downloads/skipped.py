"""Logging for tickers skipped by a download job."""

import logging

from pyspark.sql import DataFrame

from bellgap.sources.locations import Location
from bellgap.sources.parquet import write_table

log = logging.getLogger(__name__)


def log_skipped(skipped_tickers: DataFrame, job_dir: Location) -> None:
    """Write skipped tickers and their reasons to a table, and log its path if it is not empty."""
    table_path = job_dir / "skipped_tickers"
    count = write_table(skipped_tickers, table_path).count()
    if count:
        log.warning(
            "listed tickers were skipped; see the %d entries of %s",
            count,
            table_path.uri,
        )
