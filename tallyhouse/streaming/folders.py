"""Streaming file sources that read landing folders into the schemas the streaming jobs expect.

Files must appear atomically, for example by being written under a hidden name and then renamed. Each file becomes
one row, so files too large for a task's memory should go through the batch loads, which split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import from_epoch_seconds
from tallyhouse.sources.landing import DELIVERY_PREFIX, relative_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream ``(path, landed_at, content)`` for the files under ``folder``, with paths relative to it."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    # With the default maxFileAge, Spark ignores files more than a week older than the newest file seen.
    files = reader.option("maxFileAge", "36500d").load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA
    )
    landed_at = from_epoch_seconds(F.unix_seconds("modificationTime"))
    return files.select(
        relative_path(spark, folder).alias("path"),
        landed_at.alias("landed_at"),
        "content",
    )


def watch_deliveries(
    spark: SparkSession, feed_folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream ``(path, load_no, body)`` for a feed's text files. Files outside ``load_<n>`` default to load 0."""
    load_no = F.regexp_extract("path", rf"\A{DELIVERY_PREFIX}(-?\d+)/", 1).try_cast(
        "int"
    )
    return watch_files(spark, feed_folder, files_per_batch).select(
        "path",
        F.coalesce(load_no, F.lit(0)).alias("load_no"),
        F.col("content").cast("string").alias("body"),
    )
