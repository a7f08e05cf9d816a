"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an externally built session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    enable_hive: bool = False,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("vidlake")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if enable_hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
