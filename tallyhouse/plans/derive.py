"""Publish derived feature tables as partitioned JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.paths import PARTITION_PATH
from tallyhouse.functions.text import column
from tallyhouse.operators.derive import DeriveSpec, derive_columns, count_type_errors
from tallyhouse.plans.deliveries import DeliveryOutcome, load_deliveries
from tallyhouse.plans.loads import PartitionLoad
from tallyhouse.scratch import materialize_and_measure
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.partitions import Partition, overwrite_partitions
from tallyhouse.sources.tables import PartitionedTable
from tallyhouse.sources.text_tables import (
    read_delimited,
    read_json_lines,
    with_partition_columns,
)
from tallyhouse.sources.warehouse import Warehouse


class BadValues(Exception):
    """Raised in strict mode, before any write, when values cannot be cast. ``errors`` lists all the failures."""

    def __init__(self, errors: DataFrame, n_values: int):
        super().__init__(f"{n_values} values do not fit their column's type")
        self.errors = errors


@dataclass(frozen=True)
class FeatureTable:
    """A JSON Lines table of features derived by a spec. Each row keeps the partition of its source row."""

    warehouse: Warehouse
    name: str
    spec: DeriveSpec
    partition_by: Sequence[str] = ("p_date",)
    """The partition columns encoded in the source rows' ``prt_path``."""

    @property
    def folder(self) -> str:
        """The directory containing the JSON files."""
        return self.warehouse.folder(self.name)

    def derive(self, source: DataFrame) -> DataFrame:
        """Derive features from the source rows, including their partition columns."""
        return derive_columns(
            with_partition_columns(source, self.partition_by),
            self.spec,
            keep=self.partition_by,
        )

    def refresh(
        self, source: DataFrame, strict: bool = False, gathered: bool = False
    ) -> None:
        """Derive features from the source rows and overwrite only the affected partitions.

        Values that cannot be cast become null, or with ``strict`` raise :class:`BadValues` before any write.
        Set ``gathered`` to skip the shuffle when the source is read with the same partitioning as the target.
        """
        if strict:
            errors = count_type_errors(source, self.spec.fields, by=[PARTITION_PATH])
            errors, metrics = materialize_and_measure(errors, n_values=F.sum("n_rows"))
            if metrics["n_values"]:
                raise BadValues(errors, metrics["n_values"])
        overwrite_partitions(
            self.derive(source), self.folder, self.partition_by, "json", gathered
        )

    def read(self) -> DataFrame:
        """Read the published rows with partition columns last. The result is empty if nothing is published yet."""
        spark = self.warehouse.spark
        names = dict.fromkeys(
            [PARTITION_PATH, *(field.name for field in self.spec.fields)]
        )
        empty_df = self.derive(
            spark.range(0).select(
                *(F.lit(None).cast("string").alias(name) for name in names)
            )
        )
        features = empty_df.drop(*self.partition_by)
        if not Folder(spark, self.folder).exists():
            return empty_df.select(*features.columns, *self.partition_by)
        return read_json_lines(spark, self.folder, features.schema, self.partition_by)


def derive_table(
    warehouse: Warehouse,
    source: str,
    target: str,
    spec: DeriveSpec,
    partition_by: Sequence[str] = ("p_date",),
    strict: bool = False,
) -> FeatureTable:
    """Derive the ``target`` table from ``source`` (a loaded table or Ctrl-A text), mapping fields by position."""
    names = [field.name for field in spec.fields]
    if warehouse.attach(source):
        source_df = _select_by_position(warehouse.read(source), names)
    else:
        source_df = read_delimited(warehouse.spark, warehouse.folder(source), names)
    feature_table = FeatureTable(warehouse, target, spec, partition_by)
    entries = Folder(warehouse.spark, warehouse.folder(source)).names()
    source_partition_by = PartitionedTable.stored_partitioning(
        warehouse.spark, warehouse.folder(source)
    )
    source_partition_by = source_partition_by or list(
        {name.partition("=")[0] for name in entries if "=" in name}
    )
    feature_table.refresh(
        source_df, strict, gathered=source_partition_by == list(partition_by)
    )
    return feature_table


def _select_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the leading columns, cast them to string and rename them to ``names``."""
    if len(df.columns) < len(names):
        raise ValueError(
            f"the spec names {len(names)} fields, but the table has only {df.columns}"
        )
    return df.select(
        *(
            column(source_name).cast("string").alias(name)
            for source_name, name in zip(df.columns, names)
        )
    )


def load_and_derive(
    strategy: PartitionLoad, feed_folder: str, feature_table: FeatureTable
) -> list[DeliveryOutcome]:
    """Load a feed's new deliveries, refreshing features for only the affected partitions after each one."""
    warehouse = feature_table.warehouse
    partition_by = list(strategy.partition_by)

    def refresh_partitions(partitions: Sequence[Partition]) -> None:
        df = warehouse.partitioned_table(strategy.table, partition_by).read(partitions)
        feature_table.refresh(
            _select_by_position(
                df, [field.name for field in feature_table.spec.fields]
            ),
            gathered=True,
        )

    return load_deliveries(
        warehouse, strategy, feed_folder, after_load=refresh_partitions
    )
