"""Upsert deliveries of staged CSV files into a dimension table with stable surrogate keys.

A merge rewrites the whole dimension, which is usually far larger than a delivery. Pending deliveries are therefore
batched into one merge that produces the same rows and ids as merging them sequentially: each key takes its record
from the latest delivery, and new keys are assigned ids in order of the delivery in which they first appear.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.functions.paths import PARTITION_PATH
from tallyhouse.functions.text import column
from tallyhouse.operators.dimensions import (
    SURROGATE_KEY,
    build_insert_rows,
    update_matched_rows,
)
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.operators.numbering import get_max_id
from tallyhouse.plans.loads import LoadResult, LoadStrategy, LoadRefused
from tallyhouse.scratch import materialize_and_measure, scratch_scope
from tallyhouse.sources.staged import Delivery
from tallyhouse.sources.tables import Version, VersionedTable
from tallyhouse.sources.warehouse import Warehouse

# Load results keyed by load number, which is None for a standalone delivery.
LoadResults = dict[int | None, LoadResult]

# Each delivery in a batch adds a scan to the query plan, so a large backlog is split across several writes.
_DELIVERIES_PER_MERGE = 50


@dataclass(frozen=True)
class MergeLoad(LoadStrategy):
    """Upsert each delivery into a dimension by natural key, assigning gap-free surrogate keys to new rows."""

    keys: Sequence[int]
    """The 0-based positions of the natural key fields."""
    on_duplicate: Literal["error", "latest", "keep"] = "error"
    """How to handle duplicate keys within a delivery.

    ``error`` rejects the delivery and writes the keys to :attr:`repeated_keys_table`. ``latest`` keeps the last record
    per key. ``keep`` retains all records: duplicates of an existing key share its id, and new ones each get their own.
    """
    latest_by: Sequence[int] = ()
    """The positions of the fields that order records within a key. File path and line number break ties."""

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.keys or min(self.keys) < 0:
            raise ValueError("a merge needs at least one key field, counted from 0")
        if self.on_duplicate not in ("error", "latest", "keep"):
            raise ValueError(f"unknown duplicate policy {self.on_duplicate!r}")

    @property
    def repeated_keys_table(self) -> str:
        """The table of ``(load_no, key, n_records)`` from the last run that rejected deliveries for duplicate keys."""
        return f"rejects.{self.table}"

    def layout(self, fields: Sequence[str]) -> list[str]:
        return [PARTITION_PATH, SURROGATE_KEY, *fields]

    def adopt(self, warehouse: Warehouse) -> None:
        """Register externally written files with the configured ``columns`` if the table is not in the catalog."""
        if not warehouse.attach(self.table):
            warehouse.table(self.table).folder.create()
            warehouse.register(
                self.table, self._schema(self.columns), file_format=self.file_format
            )

    def stored_rows(self, warehouse: Warehouse) -> DataFrame:
        """Read an adopted dimension directly from its live version's files, or the external files before any merge."""
        table = warehouse.table(self.table)
        schema = self._schema(self.columns)
        return (
            table.live() or Version(table.folder.path, schema, {}, self.file_format)
        ).read(warehouse.spark)

    def batches(self, deliveries: Sequence[Delivery]) -> list[Sequence[Delivery]]:
        # Retained duplicates multiply the rows that the next delivery matches, so "keep" deliveries cannot be batched.
        size = 1 if self.on_duplicate == "keep" else _DELIVERIES_PER_MERGE
        return [
            deliveries[start : start + size]
            for start in range(0, len(deliveries), size)
        ]

    def apply(
        self, warehouse: Warehouse, deliveries: Sequence[Delivery]
    ) -> list[LoadResult]:
        table = warehouse.table(self.table, file_format=self.file_format)
        live_version = table.live()
        results = _get_committed_results(live_version, deliveries)
        if results:
            table.register()
        with scratch_scope(warehouse.spark):
            pending = [
                delivery for delivery in deliveries if delivery.load_no not in results
            ]
            columns, rejections = self._screen(
                warehouse, pending, live_version and live_version.schema
            )
            results |= rejections
            if accepted := [
                delivery for delivery in pending if delivery.load_no not in rejections
            ]:
                results = self._merge(table, accepted, columns, results)
        return [results[delivery.load_no] for delivery in deliveries]

    def _merge(
        self,
        table: VersionedTable,
        accepted: Sequence[Delivery],
        columns: list[str],
        prior_results: LoadResults,
    ) -> LoadResults:
        """Merge the deliveries into one new version, recording their results and ``prior_results`` in its metadata."""
        live_version = table.live()
        keys = [columns[position] for position in self.keys]
        staged_df, record_counts = self._standing_records(accepted, columns)
        existing_df = (
            live_version.read(table.spark)
            if live_version
            else table.unversioned(self._schema(columns))
        )
        max_existing_id = live_version.notes.get("last_id") if live_version else None
        if max_existing_id is None:
            max_existing_id = (
                0 if existing_df is None else get_max_id(existing_df, SURROGATE_KEY)
            )
        tie_breakers = ["_origin"] if self.on_duplicate == "keep" else []
        inserts_df, last_id = build_insert_rows(
            existing_df,
            staged_df,
            keys,
            max_existing_id,
            order=["_first_load", *keys, *tie_breakers],
        )

        new_key_counts = {accepted[0].load_no: last_id - max_existing_id}
        if len(accepted) > 1:
            new_key_counts = dict(inserts_df.groupBy("_first_load").count().collect())
        results = prior_results | {
            delivery.load_no: LoadResult(
                n_new_keys=new_key_counts.get(delivery.load_no, 0), n_records=count
            )
            for delivery, count in zip(accepted, record_counts)
        }

        merged_df = inserts_df.select(
            F.lit("").alias(PARTITION_PATH), SURROGATE_KEY, *map(column, columns)
        )
        if existing_df is not None:
            merged_df = (
                update_matched_rows(existing_df, staged_df, keys)
                .withColumn(PARTITION_PATH, F.lit(""))
                .unionByName(merged_df)
            )
        table.publish(
            merged_df,
            last_id=last_id,
            effects=[(load_no, asdict(result)) for load_no, result in results.items()],
        )
        return results

    def _screen(
        self,
        warehouse: Warehouse,
        deliveries: Sequence[Delivery],
        existing_schema: StructType | None,
    ) -> tuple[list[str], LoadResults]:
        """Validate the deliveries. Return the field names of the first valid one and the results of rejected ones."""
        rejections = (
            self._refuse_repeated_keys(warehouse, deliveries)
            if self.on_duplicate == "error"
            else {}
        )
        rejections |= {
            delivery.load_no: LoadResult(refusal=delivery.problem)
            for delivery in deliveries
            if delivery.problem
        }
        for delivery in deliveries:
            if delivery.load_no not in rejections:
                try:
                    return (
                        self.field_names(
                            delivery, existing_schema, [*self.keys, *self.latest_by]
                        ),
                        rejections,
                    )
                except LoadRefused as error:
                    rejections[delivery.load_no] = LoadResult(refusal=str(error))
        return [], rejections

    def _schema(self, columns: Sequence[str]) -> StructType:
        types = {
            name: LongType() if name == SURROGATE_KEY else StringType()
            for name in self.layout(columns)
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def _standing_records(
        self, deliveries: Sequence[Delivery], columns: Sequence[str]
    ) -> tuple[DataFrame, list[int]]:
        """Return the records to merge, tagged with their key's ``_first_load``, and each delivery's record count."""
        records_df = _union_deliveries(deliveries, columns)
        load_conditions = [
            F.col("_load").eqNullSafe(delivery.load_no) for delivery in deliveries
        ]
        count_exprs = {
            f"_size_{i}": F.count_if(condition)
            for i, condition in enumerate(load_conditions)
        }
        if self.on_duplicate == "keep":
            staged_df, metrics = materialize_and_measure(
                records_df.withColumn("_first_load", F.col("_load")), **count_exprs
            )
        else:
            keys, latest_by = (
                [columns[i] for i in positions]
                for positions in (self.keys, self.latest_by)
            )
            latest_df = last_per_key(
                records_df,
                keys,
                ["_load", *latest_by, "_origin"],
                _first_load=F.min("_load"),
                **count_exprs,
            )
            staged_df, metrics = materialize_and_measure(
                latest_df.drop("_origin"), **{name: F.sum(name) for name in count_exprs}
            )
        return staged_df.drop("_load", *count_exprs), [
            metrics.get(name) or 0 for name in count_exprs
        ]

    def _refuse_repeated_keys(
        self, warehouse: Warehouse, deliveries: Sequence[Delivery]
    ) -> LoadResults:
        readable = [delivery for delivery in deliveries if not delivery.problem]
        if not readable:
            return {}
        fields = [f"field_{position}" for position in range(max(self.keys) + 1)]
        keys = [fields[position] for position in self.keys]
        key_counts_df = (
            _union_deliveries(readable, fields)
            .groupBy("_load", *keys)
            .agg(F.count("*").alias("n_records"))
        )
        duplicates_df = key_counts_df.filter("n_records > 1").select(
            F.col("_load").alias("load_no"), F.array(*keys).alias("key"), "n_records"
        )
        duplicates_df, metrics = materialize_and_measure(
            duplicates_df, n_keys=F.count("*")
        )
        if not metrics["n_keys"]:
            return {}
        warehouse.table(self.repeated_keys_table).publish(duplicates_df)
        return {
            load_no: LoadResult(
                refusal=f"{n_keys} keys are repeated; {self.repeated_keys_table} lists them"
            )
            for load_no, n_keys in duplicates_df.groupBy("load_no").count().collect()
        }


def _union_deliveries(
    deliveries: Sequence[Delivery], columns: Sequence[str]
) -> DataFrame:
    """Union all deliveries, tagging each record with ``_load`` (load number) and ``_origin`` (path and position)."""
    origin = F.struct("path", "position").alias("_origin")
    delivery_dfs = (
        delivery.rows(
            columns, keep=[F.lit(delivery.load_no).cast("long").alias("_load"), origin]
        )
        for delivery in deliveries
    )
    return reduce(DataFrame.union, delivery_dfs)


def _get_committed_results(
    live_version: Version | None, deliveries: Sequence[Delivery]
) -> LoadResults:
    """Return the results of numbered deliveries already in the live version. A restart must not merge them again."""
    load_numbers = {delivery.load_no for delivery in deliveries} - {None}
    committed = live_version.notes.get("effects", ()) if live_version else ()
    return {
        load_no: LoadResult(**result)
        for load_no, result in committed
        if load_no in load_numbers
    }
