"""Spark session setup and recommended configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM won't JIT-compile methods above this size, which codegen easily exceeds on wide rows.
WIDE_ROW_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Tasks that write only a few output partitions keep a writer open for each, avoiding a sort.
CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs many similar queries in one session, so cache their compiled code. Disable
    # artifact isolation to skip compiler lookups of per-session class files, as there are none.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    **WIDE_ROW_CONFIG,
    # Recording a Python call site for every expression slows query planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution resends the full plan description to listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when ``spark-submit`` sets it.

    Results don't depend on these settings, so the library also runs in any other session.
    """
    builder = SparkSession.builder.appName("lading")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``config`` without overriding keys already set on the session."""
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, config[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
