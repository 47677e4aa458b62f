"""Tables that support safe full or per-partition overwrites. Each assumes a single writer at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.text import column, null_if_empty, quote_name
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.formats import FORMATS, FormatName
from tallyhouse.sources.partitions import (
    Partition,
    encode_partition_value,
    build_partition_filter,
    overwrite_and_list_partitions,
)

_PARTITIONS_PER_STATEMENT = 500


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: FormatName = "parquet",
) -> None:
    """Create an external table over ``folder`` if it does not exist, and recover its partitions."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toNullable().toDDL()}) "
        f"USING {FORMATS[file_format].declaration} {partition_clause} LOCATION :folder",
        {"name": name, "folder": folder},
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def _conform_to_schema(df: DataFrame, schema: StructType, folder: str) -> DataFrame:
    """Validate ``df`` against the table schema and reorder its columns to match. Schema evolution is not supported."""
    if dict(df.dtypes) != {
        field.name: field.dataType.simpleString() for field in schema
    }:
        raise ValueError(
            f"{folder} holds {schema.simpleString()}, not {df.schema.simpleString()}"
        )
    return df if df.columns == schema.names else df.select(*map(column, schema.names))


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a :class:`VersionedTable`."""

    folder: str
    schema: StructType
    notes: Mapping[str, Any]
    file_format: FormatName

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this snapshot, which is unaffected by later versions."""
        return FORMATS[self.file_format].read(spark, self.folder, self.schema)


class VersionedTable:
    """A table that is overwritten in full, possibly with data derived from its current contents.

    Each version is written to a new ``v<n>`` folder and committed by writing a marker file. Readers see the previous
    version until the commit, and an interrupted run needs no recovery. Superseded versions are retained for active
    readers; expiring them is left to the storage retention policy.

    If ``catalog_name`` is set, the table is registered and points to the latest version. ``initial`` provides the
    contents until the first version is published, which avoids copying existing data. The first version determines
    the file format.
    """

    _MARKER = "_version.json"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog_name: str | None = None,
        initial: DataFrame | None = None,
        file_format: FormatName = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.catalog_name = catalog_name
        self.initial = initial
        self.file_format = file_format

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self.folder.numbered("v").values()):
            marker = self.folder.read_note(f"{name}/{self._MARKER}")
            if marker:
                schema = StructType.fromJson(marker["schema"])
                file_format = marker.get("format", "parquet")
                yield Version(
                    f"{self.folder.path}/{name}", schema, marker["notes"], file_format
                )

    def unversioned(self, schema: StructType) -> DataFrame | None:
        """Read files that another tool wrote directly to the table folder, or return None if there are none."""
        if all(re.fullmatch(r"v\d+|[_.].*", name) for name in self.folder.names()):
            return None
        return FORMATS[self.file_format].read(self.spark, self.folder.path, schema)

    def live(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.versions(), None)

    def current(self) -> DataFrame | None:
        """Return the current contents, or None if there is no published version or initial data."""
        latest = self.live()
        return latest.read(self.spark) if latest else self.initial

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._rows_of(self.live())

    def read_before(self, key: str, value: Any) -> DataFrame:
        """Read the latest version whose ``notes`` do not map ``key`` to ``value``, falling back to ``initial``."""
        return self._rows_of(
            next(
                (
                    version
                    for version in self.versions()
                    if version.notes.get(key) != value
                ),
                None,
            )
        )

    def _rows_of(self, version: Version | None) -> DataFrame:
        if version is None and self.initial is None:
            raise FileNotFoundError(
                f"no table has been published in {self.folder.path}"
            )
        return version.read(self.spark) if version else self.initial

    def publish(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Commit ``df`` and its ``notes`` metadata together as a new version, and return the stored data."""
        latest = self.live()
        if latest:
            df = _conform_to_schema(df, latest.schema, self.folder.path)
        name = f"v{max(self.folder.numbered('v'), default=0) + 1:06d}"
        file_format = latest.file_format if latest else self.file_format
        version = Version(f"{self.folder.path}/{name}", df.schema, notes, file_format)
        FORMATS[file_format].encode(df).write.save(version.folder, file_format)
        marker = {
            "schema": version.schema.jsonValue(),
            "notes": notes,
            "format": file_format,
        }
        self.folder.write_note(f"{name}/{self._MARKER}", marker)
        self._point_catalog_at(version)
        return version.read(self.spark)

    def register(self) -> None:
        """Sync the catalog with storage, for example after an interrupted run or in a new session."""
        latest = self.live()
        if latest:
            self._point_catalog_at(latest)

    def _point_catalog_at(self, version: Version) -> None:
        if self.catalog_name is None:
            return
        if self.spark.catalog.tableExists(self.catalog_name):
            set_location_sql = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder"
            self.spark.sql(
                set_location_sql, {"name": self.catalog_name, "folder": version.folder}
            )
        else:
            register_table(
                self.spark,
                self.catalog_name,
                version.folder,
                version.schema,
                (),
                version.file_format,
            )


class PartitionedTable:
    """A registered table whose partitions are overwritten independently.

    The schema is stored alongside the data, so type inference never alters partition values such as ``01``. In
    Parquet, a partition column ``p`` is stored unchanged and ``p_key`` is used in the folder name. The two are equal
    unless the value is invalid in a folder name. Filtering on ``p_key`` prunes partitions, while filtering on ``p``
    skips files using their statistics.
    """

    _LAYOUT = "_layout.json"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog_name: str,
        partition_by: Sequence[str],
        file_format: FormatName = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.catalog_name = catalog_name
        self.partition_by = list(partition_by)
        layout = self.folder.read_note(self._LAYOUT)
        self.file_format = layout.get("format", "parquet") if layout else file_format
        default_columns = list(
            map(FORMATS[self.file_format].folder_column, partition_by)
        )
        self.folder_columns = (
            layout.get("folder_columns", self.partition_by)
            if layout
            else default_columns
        )

    @classmethod
    def stored_partitioning(cls, spark: SparkSession, folder: str) -> list[str] | None:
        """Return the partition columns of the table in ``folder``, or None if there is no partitioned table."""
        layout = Folder(spark, folder).read_note(cls._LAYOUT)
        return layout and layout["partition_by"]

    def schema(self) -> StructType | None:
        """Return the schema, including partition columns but not their derived keys, or None before the first write."""
        layout = self.folder.read_note(self._LAYOUT)
        if layout and layout["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.folder.path} is partitioned by {layout['partition_by']}, not {self.partition_by}"
            )
        return layout and StructType.fromJson(layout["schema"])

    def declare(self, schema: StructType) -> StructType:
        """Persist ``schema`` unless the table already has one, and return the effective schema."""
        if stored_schema := self.schema():
            return stored_schema
        layout = {
            "partition_by": self.partition_by,
            "folder_columns": self.folder_columns,
        }
        self.folder.write_note(
            self._LAYOUT,
            {"schema": schema.jsonValue(), "format": self.file_format, **layout},
        )
        return schema

    def replace_partitions(self, df: DataFrame) -> tuple[list[Partition], int]:
        """Overwrite the partitions present in ``df`` and register new ones in the catalog.

        Returns the keys of those partitions and the number of rows written.
        """
        schema = self.declare(df.schema)
        keys = {
            key: encode_partition_value(key, null_if_empty(column(name).cast("string")))
            for name, key in zip(self.partition_by, self.folder_columns)
        }
        keyed_df = _conform_to_schema(df, schema, self.folder.path).withColumns(keys)
        encoded_df = FORMATS[self.file_format].encode(keyed_df, self.folder_columns)
        partitions, n_rows = overwrite_and_list_partitions(
            encoded_df, self.folder.path, list(keys), self.file_format
        )
        if self.spark.catalog.tableExists(self.catalog_name):
            for offset in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
                self._add_to_catalog(
                    partitions[offset : offset + _PARTITIONS_PER_STATEMENT]
                )
        else:
            self.register()
        return partitions, n_rows

    def _add_to_catalog(self, partitions: Sequence[Partition]) -> None:
        """Add partitions to the catalog explicitly, which is much cheaper than listing every folder to recover them."""
        clauses, params = [], {"name": self.catalog_name}
        for index, partition in enumerate(partitions):
            markers = {
                name: f"value_{index}_{level}"
                for level, name in enumerate(self.folder_columns)
            }
            params.update(zip(markers.values(), partition))
            clauses.append(
                f"PARTITION ({', '.join(f'{quote_name(name)} = :{marker}' for name, marker in markers.items())})"
            )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(clauses)}",
            params,
        )
        self.spark.catalog.refreshTable(self.catalog_name)

    def register(self) -> None:
        """Sync the catalog with storage, for example after an interrupted run or in a new session."""
        schema = self.schema()
        if schema is not None:
            for key in self.folder_columns:
                if key not in schema.names:
                    schema.add(key, "string")
            folder = self.folder.path
            register_table(
                self.spark,
                self.catalog_name,
                folder,
                schema,
                self.folder_columns,
                self.file_format,
            )

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the table through the catalog, optionally filtered to the given partition keys."""
        df = self.spark.table(self.catalog_name)
        if partitions is not None:
            df = df.filter(build_partition_filter(self.folder_columns, partitions))
        return df.select(*map(column, self.schema().names))
