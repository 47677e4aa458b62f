"""Tables exchanged with other warehouse tools: headerless Ctrl-A-delimited text and JSON Lines.

Each row has a ``prt_path`` column that holds its partition path, such as ``p_date=2016-03-01``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.paths import PARTITION_PATH, parse_partition_path
from tallyhouse.functions.text import (
    column,
    join_fields,
    fields_to_columns,
    split_fields,
)
from tallyhouse.sources.partitions import (
    encode_partition_value,
    rebalance_partitions,
    overwrite_partitions,
)

# The field separator of Hive text tables, Ctrl-A.
SEPARATOR = "\x01"


def with_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add the partition values parsed from each row's ``prt_path``."""
    return df.withColumns(parse_partition_path(F.col(PARTITION_PATH), partition_by))


def with_partition_columns(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add the partition columns, with values encoded for use in folder names."""
    parsed_df = with_partition_values(df, partition_by)
    return parsed_df.withColumns(
        {name: encode_partition_value(name, column(name)) for name in partition_by}
    )


def write_delimited(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    allow_carriage_return: bool = False,
) -> DataFrame:
    """Write Ctrl-A-delimited text with no header, quoting or escaping, and return the rejected rows.

    A partitioned write overwrites the partitions present in ``df``; an unpartitioned write requires a new folder.
    Nulls and empty strings are both written as empty fields. Rows containing the separator or a line feed are
    rejected. Carriage returns are also rejected by default, as many tools treat them as line terminators, although
    :func:`read_delimited` does not.
    """
    values = [column(name).cast("string") for name in df.columns]
    content = F.concat_ws("", *values)
    invalid_chars = (
        [SEPARATOR, "\n"] if allow_carriage_return else [SEPARATOR, "\n", "\r"]
    )
    is_invalid = reduce(or_, map(content.contains, invalid_chars))
    observation = Observation()
    partition_columns = list(map(column, partition_by))
    line = F.when(~is_invalid, join_fields(values, SEPARATOR)).alias("_line")
    lines_df = with_partition_columns(df, partition_by).select(line, *partition_columns)
    lines_df = (
        rebalance_partitions(lines_df, partition_by) if partition_by else lines_df
    )
    lines_df = lines_df.observe(
        observation, F.bool_or(F.isnull("_line")).alias("any")
    ).filter("_line IS NOT NULL")
    if partition_by:
        overwrite_partitions(lines_df, folder, partition_by, "text", gathered=True)
    else:
        lines_df.write.text(folder)
    return df.filter(is_invalid) if observation.get.get("any") else df.limit(0)


def read_delimited(
    spark: SparkSession, folder: str, names: Sequence[str], subfolders: bool = True
) -> DataFrame:
    """Read Ctrl-A-delimited text under ``folder`` into string columns, assigning ``names`` by position.

    Empty and missing fields are null.
    """
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=subfolders)
    fields_df = lines_df.select(split_fields(F.col("value"), SEPARATOR).alias("fields"))
    return fields_df.select(*fields_to_columns(F.col("fields"), names))


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read partitioned JSON Lines, returning the ``schema`` fields followed by the partition columns as strings."""
    full_schema = StructType(
        [*schema.fields, *(StructField(name, StringType()) for name in partition_by)]
    )
    return spark.read.json(folder, full_schema, mode="FAILFAST")
