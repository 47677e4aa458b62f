"""Checkpoint a job step and clean up its shuffle files to free disk space for the next step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)
