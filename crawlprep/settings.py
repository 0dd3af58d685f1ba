"""Context managers that temporarily override Spark session settings."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: object | None
) -> Iterator[None]:
    """Override a session setting within the block; None keeps the current value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, original_value if value is None else value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> AbstractContextManager[None]:
    """Override the shuffle partition count within the block; None keeps the current value."""
    return session_setting(spark, "spark.sql.shuffle.partitions", partitions or None)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each action in the block as soon as the action completes."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )
