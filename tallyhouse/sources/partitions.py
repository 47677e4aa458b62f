"""Write and filter Hive-style ``name=value`` table partitions, in any file format."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.text import column

Partition = tuple[str | None, ...]

# Spark's placeholder for null partition values, and the folder name length limit on common file systems.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_FOLDER_NAME_LENGTH = 255


def encode_partition_value(name: str, value: Column) -> Column:
    """Encode a partition value so that it is safe to use in a folder name.

    Ordinary values are unchanged. Values that are too long, contain NUL or equal Spark's null placeholder are hashed,
    so a malformed record gets its own partition instead of failing the load. Rows retain the original value.
    """
    escaped_length = F.octet_length(value) + 2 * F.regexp_count(
        value, F.lit(r"[\x00-\x7f&&[^\w .,-]]")
    )
    is_short = F.octet_length(value) * 3 < _MAX_FOLDER_NAME_LENGTH - len(name)
    is_valid = (is_short | (escaped_length < _MAX_FOLDER_NAME_LENGTH - len(name))) & (
        value != _HIVE_DEFAULT_PARTITION
    )
    return F.when(is_valid & ~value.contains("\0"), value).otherwise(
        F.concat(F.lit("~"), F.sha2(value, 256))
    )


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance unclustered rows so that small partitions produce one file and large ones are split across tasks."""
    return df.hint("rebalance", *map(column, partition_by))


def overwrite_partitions(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    file_format: str,
    gathered: bool = False,
) -> None:
    """Overwrite only the partitions present in ``df``. Existing files are deleted only after the job succeeds.

    Set ``gathered`` to skip the shuffle when rows are already clustered by partition, such as when they were read
    from the same partitions.
    """
    if not partition_by:
        raise ValueError(
            "partition columns are required; publish an unpartitioned table as a VersionedTable"
        )
    df = df if gathered else rebalance_partitions(df, partition_by)
    writer = df.write.partitionBy(*partition_by).options(
        partitionOverwriteMode="dynamic", ignoreNullFields=False
    )
    writer.save(folder, file_format, "overwrite")


def overwrite_and_list_partitions(
    df: DataFrame, folder: str, partition_by: Sequence[str], file_format: str
) -> tuple[list[Partition], int]:
    """Run :func:`overwrite_partitions` and return the partition values (one tuple per folder) and the row count."""
    observation = Observation()
    partitions = F.collect_set(F.struct(*map(column, partition_by))).alias("written")
    observed_df = rebalance_partitions(df, partition_by).observe(
        observation, partitions, F.count("*").alias("n_rows")
    )
    overwrite_partitions(observed_df, folder, partition_by, file_format, gathered=True)
    return [
        tuple(partition) for partition in observation.get["written"]
    ], observation.get["n_rows"]


def build_partition_filter(
    partition_by: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a null-safe predicate that matches exactly the given partitions and supports partition pruning."""
    values = [F.coalesce(column(name), F.lit("")) for name in partition_by]
    key = F.concat(*(F.concat(F.length(value), F.lit(":"), value) for value in values))
    return key.isin(
        [
            "".join(f"{len(value or '')}:{value or ''}" for value in partition)
            for partition in partitions
        ]
    )
