"""Create a Spark session tuned for this library. Any other session also works."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing a call site for every column takes longer than executing a calendar's query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse the calendar's generated code, which does not fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A streaming query runs in its own session, which would otherwise recompile that code.
    "spark.sql.artifact.isolation.enabled": "false",
}
_DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Date rows compress very well, so a small shuffle partition can still be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous session configuration on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("daywright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_defaults(spark, _DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark
