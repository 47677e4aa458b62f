"""Streaming jobs that load staged files and derive features.

Files arrive as ``(path, load_no, body)`` rows. Because a delivery may still be incomplete, each file is validated
against the feed's expected header and quarantined if it does not match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dimensions import SURROGATE_KEY, upsert_dimension
from tallyhouse.operators.keyed import last_per_key, lookup_join
from tallyhouse.operators.numbering import get_max_id
from tallyhouse.plans.derive import FeatureTable
from tallyhouse.scratch import materialize
from tallyhouse.sources.staged import extract_header, explode_records, split_records
from tallyhouse.sources.tables import PartitionedTable
from tallyhouse.streaming.runs import StreamRun
from tallyhouse.streaming.state import (
    Journal,
    UpsertTable,
    append_batch,
    create_empty_df,
)

# Subfolder of a stream's state folder that stores full copies of files with an unexpected header.
QUARANTINE_FOLDER = "set_aside"

_ORIGIN_TYPE = "struct<load_no: int, path: string, line_no: int>"


def stream_features(
    source: DataFrame, features: FeatureTable, run: StreamRun
) -> StreamingQuery:
    """Append each incoming row's features to its partition exactly once. Late rows never overwrite a partition."""
    writer = (
        features.derive(source)
        .writeStream.format("json")
        .partitionBy(*features.partition_by)
    )
    return run.start(writer.options(path=features.folder, ignoreNullFields=False))


def _parse_or_quarantine_files(
    files: DataFrame, fields: Sequence[str], run: StreamRun, batch_id: int
) -> DataFrame:
    """Parse files with the expected header into records tagged with their ``origin``, and quarantine the rest."""
    has_valid_header = extract_header(F.col("body")) == ",".join(fields)
    append_batch(
        files.filter(~has_valid_header),
        f"{run.state_folder}/{QUARANTINE_FOLDER}",
        batch_id,
    )
    origin = F.struct("load_no", "path", "line_no").alias("origin")
    return split_records(
        explode_records(files.filter(has_valid_header)), fields, keep=[origin]
    )


class DimensionStream:
    """Upserts incoming files into a dimension table. Surrogate keys never change once assigned.

    Each row stores the ``origin`` of its source record and is only replaced by a later record, so the merge is
    idempotent and independent of arrival order.
    """

    def __init__(
        self,
        folder: str,
        initial: DataFrame,
        fields: Sequence[str],
        keys: Sequence[str],
        run: StreamRun,
    ):
        self.table = UpsertTable(
            folder,
            initial.withColumn("origin", F.lit(None).cast(_ORIGIN_TYPE)),
            keys,
            run.buckets,
        )
        self.fields = fields
        self.run = run

    def start(self, files: DataFrame) -> StreamingQuery:
        """Start merging a stream of files."""
        return self.run.each_batch(files, self.apply)

    def apply(self, files: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, writing only the rows for its keys."""
        keys = self.table.keys
        records = _parse_or_quarantine_files(files, self.fields, self.run, batch_id)
        incoming = materialize(last_per_key(records, keys, ["origin"]))
        existing = materialize(self.table.read_keys(incoming))
        latest = last_per_key(
            incoming.unionByName(existing.select(*incoming.columns)), keys, ["origin"]
        )
        last_id = self.table.notes().get("last_id") or get_max_id(
            self.table.read(), SURROGATE_KEY
        )
        merged, last_id = upsert_dimension(existing, latest, keys, last_id)
        self.table.upsert(merged, last_id=last_id)

    def read(self) -> DataFrame:
        """Return the current dimension rows."""
        return self.table.read().drop("origin")


@dataclass(frozen=True)
class PartitionStream:
    """Loads incoming files so that each partition holds all records from the latest delivery with data for it.

    Affected partitions are rebuilt from a journal of each partition's latest delivery. As a result, late files are
    merged into their delivery, files from older deliveries have no effect, and a partial batch can be safely retried.
    """

    table: PartitionedTable
    fields: Sequence[str]
    partition_from: Mapping[str, str]
    """Maps each partition column to its source field."""
    run: StreamRun

    def start(self, files: DataFrame) -> StreamingQuery:
        """Start loading a stream of files."""
        return self.run.each_batch(files, self.apply)

    def apply(self, files: DataFrame, batch_id: int) -> None:
        """Load one micro-batch, overwriting only the affected partitions."""
        partition_by = list(self.partition_from)
        partition_cols = [
            F.col(field).alias(name) for name, field in self.partition_from.items()
        ]
        records = _parse_or_quarantine_files(files, self.fields, self.run, batch_id)
        records = records.select(*partition_cols, "origin.load_no", *self.fields)
        journal = Journal(
            f"{self.run.state_folder}/records", records, partition_by, self.run.buckets
        )

        candidates = DataFrame.unionByName(*journal.meet(records, batch_id))
        latest_loads = candidates.groupBy(*partition_by).agg(
            F.max("load_no").alias("load_no")
        )
        current_records = journal.replace(
            lookup_join(candidates, latest_loads, latest_loads.columns, "left_semi")
        )
        self.table.replace_partitions(current_records.drop("batch_id"))

    def read(self) -> DataFrame:
        """Return the loaded records, with the partition columns and ``load_no`` first."""
        types = (
            dict.fromkeys(self.partition_from, "string")
            | {"load_no": "int"}
            | dict.fromkeys(self.fields, "string")
        )
        if self.table.schema() is None:
            return create_empty_df(
                self.table.spark,
                ", ".join(f"{name} {data_type}" for name, data_type in types.items()),
            )
        return self.table.read()
