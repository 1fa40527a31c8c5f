"""A SparkSession tuned for these jobs. The library works with any session; these settings only improve speed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Jobs consist of many short queries, so per-query overhead matters. Artifact isolation is safe to
# disable because no query ships code that must be hidden from another.
_LOW_OVERHEAD_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources are set by ``spark-submit``."""
    return (
        SparkSession.builder.appName("hireledger")
        .config(map=_LOW_OVERHEAD_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
