"""Refresh an external warehouse of Ctrl-A-delimited text, preserving its format, from staged files to JSON features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.paths import PARTITION_PATH
from tallyhouse.functions.text import column
from tallyhouse.operators.dimensions import SURROGATE_KEY, join_dimension_attributes
from tallyhouse.plans.derive import FeatureTable
from tallyhouse.plans.loads import PartitionLoad
from tallyhouse.plans.merges import MergeLoad
from tallyhouse.plans.refresh import refresh_warehouse
from tallyhouse.sources.text_tables import read_delimited


@dataclass(frozen=True)
class TextRefresh:
    """Load strategies for a fact table and a dimension that share a single, identically named join key."""

    facts: PartitionLoad
    dimension: MergeLoad

    def __post_init__(self) -> None:
        if not all(
            load.file_format == "text" and load.columns
            for load in (self.facts, self.dimension)
        ):
            raise ValueError(
                "both tables must be text, and as that has no header, their columns must be given"
            )
        if len(self.dimension.keys) != 1 or self._key not in self.facts.columns:
            raise ValueError(
                f"{self.dimension.table} needs one key field, which {self.facts.table} must have too"
            )

    @property
    def _key(self) -> str:
        return self.dimension.columns[self.dimension.keys[0]]

    def run(self, staging_folder: str, features: FeatureTable) -> DataFrame:
        """Register both tables, load their new deliveries and publish the features. Return the delivery audit rows.

        Deliveries for table ``ods.x`` are read from ``staging_folder/x/load_<n>``. Features may reference ``dw_id`` and
        columns of either table. All partitions are recomputed, since a merge can change any fact's dimension lookup.
        The run is idempotent: retrying after an interruption produces the same rows and ids.
        """
        feeds = {
            load.table.partition(".")[2]: load for load in (self.facts, self.dimension)
        }
        for load in feeds.values():
            load.adopt(features.warehouse)
        audit_df = refresh_warehouse(
            features.warehouse, feeds, staging_folder, count_rows=False
        )
        features.refresh(self._source_of(features))
        return audit_df

    def _source_of(self, features: FeatureTable) -> DataFrame:
        """Join the facts to the dimension attributes that the features reference, with all columns as strings.

        The files are read directly because the catalog's CSV reader treats NUL as a quote and skips blank rows.
        """
        warehouse = features.warehouse
        referenced_cols = {field.name for field in features.spec.fields}
        fact_cols = [PARTITION_PATH, *self.facts.columns]
        facts_df = read_delimited(
            warehouse.spark, warehouse.folder(self.facts.table), fact_cols
        )
        attributes = [
            SURROGATE_KEY,
            *(
                name
                for name in self.dimension.columns
                if name in referenced_cols.difference(fact_cols)
            ),
        ]
        joined_df = join_dimension_attributes(
            facts_df, self.dimension.stored_rows(warehouse), self._key, attributes
        )
        return joined_df.withColumn(SURROGATE_KEY, column(SURROGATE_KEY).cast("string"))
