"""Manage warehouse tables: addressed by qualified name, stored under one root and registered in Spark's catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.formats import FormatName
from tallyhouse.sources.tables import PartitionedTable, VersionedTable, register_table


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``. Table ``a.b.c`` is stored in ``a.db/b/c`` and registered as ``a.b__c``.

    ``prefix`` is prepended to each database name so that multiple warehouses can share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    def __post_init__(self) -> None:
        # The catalog would resolve a relative location against its own folder, not the working directory.
        object.__setattr__(self, "root", Folder(self.spark, self.root).full_path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's scratch folder."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"w{uuid.uuid4().hex[:12]}_"
        )

    def folder(self, name: str) -> str:
        """Return the table's storage location."""
        database, *parts = _split_table_name(name)
        return "/".join([self.root, f"{database}.db", *parts])

    def catalog_name(self, name: str) -> str:
        """Return the table's quoted identifier in Spark's catalog."""
        database, *parts = _split_table_name(name)
        return f"`{self.prefix}{database}`.`{'__'.join(parts)}`"

    def create_database(self, database: str) -> None:
        """Create a database in the catalog if it does not exist."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {
                "name": f"`{self.prefix}{database}`",
                "folder": f"{self.root}/{database}.db",
            },
        )

    def table(
        self,
        name: str,
        initial: DataFrame | None = None,
        file_format: FormatName = "parquet",
    ) -> VersionedTable:
        """Return a versioned table that is overwritten in full."""
        self.create_database(_split_table_name(name)[0])
        return VersionedTable(
            self.spark, self.folder(name), self.catalog_name(name), initial, file_format
        )

    def partitioned_table(
        self,
        name: str,
        partition_by: Sequence[str],
        file_format: FormatName = "parquet",
    ) -> PartitionedTable:
        """Return a table whose partitions are overwritten independently."""
        self.create_database(_split_table_name(name)[0])
        return PartitionedTable(
            self.spark,
            self.folder(name),
            self.catalog_name(name),
            partition_by,
            file_format,
        )

    def register(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: FormatName = "parquet",
    ) -> None:
        """Register existing files in the table's folder as an external table, if not already registered."""
        self.create_database(_split_table_name(name)[0])
        register_table(
            self.spark,
            self.catalog_name(name),
            self.folder(name),
            schema,
            partition_by,
            file_format,
        )

    def attach(self, name: str) -> bool:
        """Register a table written by an earlier session, if needed, and return whether the table exists."""
        if not self.has_table(name):
            partition_by = PartitionedTable.stored_partitioning(
                self.spark, self.folder(name)
            )
            (
                self.partitioned_table(name, partition_by)
                if partition_by
                else self.table(name)
            ).register()
        return self.has_table(name)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(name))

    def read(self, name: str) -> DataFrame:
        """Read a registered table."""
        return self.spark.table(self.catalog_name(name))

    def describe(self, name: str) -> DataFrame:
        """Return ``(position, name, type, comment)`` for each column of a registered table."""
        fields = self.read(name).schema.fields
        column_metadata = {
            "position": pa.array(range(1, len(fields) + 1), pa.int32()),
            "name": [field.name for field in fields],
            "type": [field.dataType.simpleString() for field in fields],
            "comment": pa.array(
                [field.metadata.get("comment") for field in fields], pa.string()
            ),
        }
        return self.spark.createDataFrame(pa.table(column_metadata))


def _split_table_name(name: str) -> list[str]:
    if not re.fullmatch(r"\w+(\.\w+)+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a table name like 'ods.orders'")
    return name.split(".")


def preview(df: DataFrame, n_rows: int = 100) -> DataFrame:
    """Return up to ``n_rows`` rows in no guaranteed order. Spark stops reading once the limit is reached."""
    return df.limit(n_rows)


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run a parameterized SQL statement and return its full result.

    ``:name`` markers take their values from ``parameters``, which Spark binds as literals to prevent SQL injection.
    In addition to catalog tables, the statement can reference each DataFrame in ``tables`` as ``{name}``.
    """
    for name, table in tables.items():
        if not isinstance(table, DataFrame):
            raise TypeError(f"{name} is not a DataFrame; pass values as parameters")
    return spark.sql(statement, dict(parameters or {}), **tables)
