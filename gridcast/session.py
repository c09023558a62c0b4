"""Recommended Spark session configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Joins on area or station rely on adaptive query execution (AQE) to handle hot keys. It must be
# allowed to split skewed partitions even when that adds a shuffle downstream.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Boosting on a long series runs thousands of queries. Spark keeps their history in memory even with the UI off.
    "spark.sql.ui.retainedExecutions": "100",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # One refresh generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few years of monthly partitions on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "160",
}

# AQE starts a thread and a job for every shuffle, and adds each new plan to the query's history.
SMALL_QUERY_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("gridcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    enable_skew_handling(spark)
    return spark


def build_small_query_session(
    spark: SparkSession, shuffle_partitions: int
) -> SparkSession:
    """Return a copy of the session tuned for thousands of small queries, with the given shuffle partition count."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {
        **inherited_conf,
        **SMALL_QUERY_SETTINGS,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }.items():
        session.conf.set(key, value)
    return session


def enable_skew_handling(spark: SparkSession) -> None:
    """Apply ``SKEW_SETTINGS`` without overriding values explicitly set on the session."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
