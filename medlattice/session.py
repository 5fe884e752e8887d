"""SparkSession setup for the CLI, and session config helpers for operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "medlattice") -> SparkSession:
    """Get or create a session; master, memory and partition count come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Ids compress very well, so Spark would otherwise underestimate the size of large tables.
        .config("spark.sql.sources.fileCompressionFactor", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def new_session_with_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the current config plus overrides, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if value != defaults.get(key) and new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
