"""File formats for warehouse tables: encoding, reading and catalog DDL."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.text import column, join_fields
from tallyhouse.sources.text_tables import SEPARATOR, read_delimited

FormatName = Literal["parquet", "text"]


class ParquetFormat:
    """The default format. Partition values are stored unchanged in the data; folders use a separate key column."""

    declaration = "parquet"

    def folder_column(self, name: str) -> str:
        """Return the physical partition column name for a logical partition column."""
        return f"{name}_key"

    def encode(self, df: DataFrame, folder_columns: Sequence[str] = ()) -> DataFrame:
        """Prepare a DataFrame for writing. Parquet needs no conversion."""
        return df

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read the files directly under ``folder``."""
        return spark.read.schema(schema).parquet(folder)


class HiveTextFormat:
    """Hive text format, for tables shared with other tools. Partition values are stored only in folder names."""

    declaration = r"csv OPTIONS (sep '\u0001', quote '', escape '', lineSep '\n')"

    def folder_column(self, name: str) -> str:
        return name

    def encode(self, df: DataFrame, folder_columns: Sequence[str] = ()) -> DataFrame:
        values = [
            column(name).cast("string")
            for name in df.columns
            if name not in folder_columns
        ]
        error = F.raise_error("a text table cannot hold Ctrl-A or a line feed")
        line = F.when(F.concat_ws("", *values).rlike(r"[\x01\n]"), error).otherwise(
            join_fields(values, SEPARATOR)
        )
        return df.select(line.alias("_line"), *map(column, folder_columns))

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        raw_df = read_delimited(spark, folder, schema.names, subfolders=False)
        return raw_df.select(
            *(column(field.name).cast(field.dataType) for field in schema)
        )


FORMATS = {"parquet": ParquetFormat(), "text": HiveTextFormat()}
