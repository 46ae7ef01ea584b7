"""SparkSession builders for the jobs, which also work with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split a skewed join partition even when an aggregation on the join keys follows it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many stages, so keep generated code cached, including across stream restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # No stream relies on the watermark to emit rows, so state eviction can wait for new data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session whose master, sizing and shared folder come from `spark-submit`."""
    builder = SparkSession.builder.appName("bellgap")
    return builder.config(map={**_SETTINGS, **(extra_conf or {})}).getOrCreate()


def local_session(
    cores: int, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Task overhead is low in local mode, so let small shuffles use all cores too.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # List per-ticker folders with one task per core instead of one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return build_session({**local_conf, **(extra_conf or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions.

    AQE coalesces small partitions. Stages that are expensive relative to their data size
    repartition to this number explicitly to preserve parallelism.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
