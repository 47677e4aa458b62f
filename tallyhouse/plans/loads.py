"""Strategies for loading a delivery of staged CSV files into a warehouse table: full or partition overwrite.

All fields are stored as strings, named after the first delivery's header; later deliveries are mapped to the same
columns by position. A delivery is validated before any write, and a rejected one leaves the table unchanged.
Dimension merges are in :mod:`tallyhouse.plans.merges`, and :mod:`tallyhouse.plans.deliveries` runs all strategies.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.paths import PARTITION_PATH, build_partition_path
from tallyhouse.functions.text import column
from tallyhouse.sources.formats import FormatName
from tallyhouse.sources.partitions import Partition, encode_partition_value
from tallyhouse.sources.staged import Delivery, validate_delivery
from tallyhouse.sources.text_tables import SEPARATOR
from tallyhouse.sources.warehouse import Warehouse

STAGING_DATABASE = "stg"

# Characters that Ctrl-A text readers treat as field or row delimiters.
_TEXT_DELIMITER = r"[\x01\r\n]"


class LoadRefused(Exception):
    """Raised when a delivery cannot be loaded. The table is unchanged."""


@dataclass(frozen=True)
class LoadResult:
    """The result of applying one delivery to its table."""

    refusal: str | None = None
    """The rejection reason, if the delivery was rejected."""
    partitions: Sequence[Partition] = ()
    """The partitions that were overwritten."""
    n_new_keys: int = 0
    """The number of new surrogate keys assigned."""
    n_records: int = 0
    """The number of records in the delivery, if it was loaded."""


@dataclass(frozen=True)
class LoadStrategy(ABC):
    """Base class for strategies that load one feed's deliveries into one table."""

    table: str
    columns: Sequence[str] | None = field(default=None, kw_only=True)
    """The feed's expected columns. Used for a new table if the header has duplicates or a different column count."""
    quoted: bool = field(default=False, kw_only=True)
    """Whether fields may be wrapped in double quotes. If so, a delivery with malformed quoting is rejected."""
    file_format: FormatName = field(default="parquet", kw_only=True)
    """The format of a new table. ``text`` is Ctrl-A delimited and rejects deliveries it cannot store losslessly."""
    lenient: bool = field(default=False, kw_only=True)
    """Whether a text table with known ``columns`` loads the valid records of a delivery it cannot store losslessly.

    Records with Ctrl-A or a line break in a value are quarantined in :attr:`set_aside_table`. A partition value that is
    invalid in a directory name is hashed for that name, and preserved in its field and in ``prt_path``.
    """

    def __post_init__(self) -> None:
        if self.lenient and not (self.file_format == "text" and self.columns):
            raise ValueError(
                "only a text table with known columns can be loaded leniently"
            )

    @property
    def set_aside_table(self) -> str:
        """The name of the ``(path, line, load_no)`` quarantine table for records skipped by a lenient load."""
        return f"rejects.{self.table}_set_aside"

    def check(self, spark: SparkSession, folder: str) -> Delivery:
        """Validate the files under ``folder`` and return them as a delivery, with ``problem`` set on failure."""
        delivery = validate_delivery(spark, folder, self.quoted)
        if self.file_format == "text" and not delivery.problem:
            if self.lenient:
                return delivery.without_values(_TEXT_DELIMITER, len(self.columns))
            if n_invalid := delivery.records.filter(
                F.col("line").contains(SEPARATOR)
            ).count():
                return replace(delivery, problem=f"{n_invalid} records hold Ctrl-A")
        return delivery

    @abstractmethod
    def apply(
        self, warehouse: Warehouse, deliveries: Sequence[Delivery]
    ) -> list[LoadResult]:
        """Idempotently apply one batch from :meth:`batches` and return each delivery's result."""

    @abstractmethod
    def layout(self, fields: Sequence[str]) -> list[str]:
        """Return the table's columns for the given feed fields."""

    def batches(self, deliveries: Sequence[Delivery]) -> list[Sequence[Delivery]]:
        """Split pending deliveries into batches that can each be applied in a single write."""
        return [[delivery] for delivery in deliveries]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the loaded table from the catalog."""
        return warehouse.read(self.table)

    def staging_folder(self, warehouse: Warehouse) -> str:
        """Return the table's default staging folder, e.g. that of ``stg.x`` for ``ods.x``."""
        return warehouse.folder(f"{STAGING_DATABASE}.{self.table.partition('.')[2]}")

    def field_names(
        self,
        delivery: Delivery,
        schema: StructType | None,
        positions: Collection[int] = (),
    ) -> list[str]:
        """Resolve the target column names for a delivery's fields, or raise :class:`LoadRefused`.

        ``schema`` is the existing table's schema, if any, and ``positions`` are the indices of required fields.
        """
        if delivery.problem:
            raise LoadRefused(delivery.problem)
        if schema is None:
            names = self._names_for_new_table(delivery)
        else:
            names = [name for name in schema.names if name not in self.layout([])]
        if not all(0 <= position < len(names) for position in positions):
            raise LoadRefused(
                f"positions {list(positions)} do not all lie within the {len(names)} fields"
            )
        return names

    def _names_for_new_table(self, delivery: Delivery) -> list[str]:
        names = delivery.column_names
        table_columns = self.layout(names)
        has_unique_names = len({name.lower() for name in table_columns}) == len(
            table_columns
        )
        if self.columns is not None and not (
            has_unique_names and len(names) == len(self.columns)
        ):
            return list(self.columns)
        if not has_unique_names:
            raise LoadRefused(f"the header {delivery.header!r} repeats a column name")
        return names


@dataclass(frozen=True)
class OverwriteLoad(LoadStrategy):
    """Base class for strategies that overwrite existing rows without reading them."""

    def apply(
        self, warehouse: Warehouse, deliveries: Sequence[Delivery]
    ) -> list[LoadResult]:
        (delivery,) = deliveries
        try:
            return [self._replace(warehouse, delivery)]
        except LoadRefused as exc:
            return [LoadResult(refusal=str(exc))]

    @abstractmethod
    def _replace(self, warehouse: Warehouse, delivery: Delivery) -> LoadResult: ...


@dataclass(frozen=True)
class FullLoad(OverwriteLoad):
    """Full refresh: each delivery overwrites the whole table."""

    def layout(self, fields: Sequence[str]) -> list[str]:
        return [PARTITION_PATH, *fields]

    def _replace(self, warehouse: Warehouse, delivery: Delivery) -> LoadResult:
        table = warehouse.table(self.table, file_format=self.file_format)
        observation = Observation()
        current = table.live()
        df = delivery.rows(
            self.field_names(delivery, current and current.schema),
            keep=[F.lit("").alias(PARTITION_PATH)],
        )
        table.publish(df.observe(observation, F.count("*").alias("n_records")))
        return LoadResult(**observation.get)


@dataclass(frozen=True)
class PartitionLoad(OverwriteLoad):
    """Dynamic partition overwrite: each delivery replaces only the partitions it has records for."""

    partition_by: Mapping[str, int]
    """Maps each partition column to the 0-based position of its source field."""

    def layout(self, fields: Sequence[str]) -> list[str]:
        return [PARTITION_PATH, *fields, *self.partition_by]

    def adopt(self, warehouse: Warehouse) -> None:
        """Register externally written partitions that are missing from the catalog, using the known ``columns``."""
        table = warehouse.partitioned_table(
            self.table, list(self.partition_by), self.file_format
        )
        table.declare(
            StructType(
                [StructField(name, StringType()) for name in self.layout(self.columns)]
            )
        )
        warehouse.attach(self.table)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the loaded table from the catalog, excluding the keys used to name its partition directories."""
        return warehouse.partitioned_table(self.table, list(self.partition_by)).read()

    def _replace(self, warehouse: Warehouse, delivery: Delivery) -> LoadResult:
        table = warehouse.partitioned_table(
            self.table, list(self.partition_by), self.file_format
        )
        names = self.field_names(delivery, table.schema(), self.partition_by.values())
        if {name.lower() for name in names} & {
            key.lower() for key in table.folder_columns
        }:
            raise LoadRefused(f"the header {delivery.header!r} repeats a column name")
        partition_cols = {
            name: column(names[position])
            for name, position in self.partition_by.items()
        }
        df = (
            delivery.rows(names)
            .select(build_partition_path(partition_cols).alias(PARTITION_PATH), "*")
            .withColumns(partition_cols)
        )
        if table.file_format == "text" and not self.lenient:
            encoded_values = F.array(
                *(
                    encode_partition_value(name, value)
                    for name, value in partition_cols.items()
                )
            )
            if not df.filter(
                encoded_values != F.array(*partition_cols.values())
            ).isEmpty():
                raise LoadRefused("a partition value cannot stand in a folder name")
        partitions, n_records = table.replace_partitions(df)
        return LoadResult(partitions=partitions, n_records=n_records)


def preview_partition_loads(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Preview the effect of each staged ``load_no`` on each ``prt_path`` that it has rows for.

    ``n_replaced`` is the partition's row count after earlier deliveries. ``action`` is ``create``, ``replace``, or
    ``shrink`` if the count would drop by more than half, as when a few late-arriving records overwrite a whole day.
    """
    combined = staged.select(PARTITION_PATH, "load_no").unionByName(
        existing.select(PARTITION_PATH), allowMissingColumns=True
    )
    row_counts = combined.groupBy("load_no", PARTITION_PATH).agg(
        F.count("*").alias("n_staged")
    )
    previous_count = F.lag("n_staged", default=0).over(
        Window.partitionBy(PARTITION_PATH).orderBy("load_no")
    )
    action = F.expr(
        "CASE WHEN n_replaced = 0 THEN 'create' WHEN 2 * n_staged < n_replaced THEN 'shrink' END"
    )
    changes = row_counts.withColumn("n_replaced", previous_count).filter(
        "load_no IS NOT NULL"
    )
    return changes.withColumn("action", F.coalesce(action, F.lit("replace")))
