"""State tables updated per micro-batch, at a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import (
    last_per_key,
    lookup_join,
    upsert_by_key,
    semi_join,
)
from tallyhouse.scratch import materialize, materialize_and_measure
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.partitions import rebalance_partitions, overwrite_partitions

DELETED_COLUMN = "_deleted"
DEFAULT_BUCKETS = 16

_BUCKET, _VERSION = "_bucket", "_version"


class UpsertTable:
    """A merge-on-read table, hash-bucketed by key. Each bucket consists of a snapshot and subsequent deltas.

    ``initial`` provides the schema and starting rows. The first upsert writes every bucket and fixes the bucket
    count. Later upserts write only the affected buckets, compacting a bucket into a new snapshot once it has
    ``compact_after`` deltas. Each upsert commits atomically by writing a manifest of every bucket's versions.
    """

    _MARKER = "_version.json"

    def __init__(
        self,
        folder: str,
        initial: DataFrame,
        keys: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
        compact_after: int = 8,
    ):
        self.keys = list(keys)
        self._initial = initial.withColumns(
            {DELETED_COLUMN: F.lit(False), _VERSION: F.lit(0)}
        )
        self._folder = Folder(initial.sparkSession, folder)
        self._compact_after = compact_after
        self._n_buckets = len(self._manifest()["layers"]) or buckets

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._resolve(range(self._n_buckets)).drop(DELETED_COLUMN, _VERSION)

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Return stored rows matching the keys in ``df``, scanning only their buckets. Evaluates ``df`` twice."""
        bucket_ids = df.agg(F.collect_set(self._bucket())).first()[0]
        return semi_join(
            self._resolve(bucket_ids).drop(DELETED_COLUMN, _VERSION), df, self.keys
        )

    def notes(self) -> Mapping[str, Any]:
        """Return the metadata committed with the latest upsert."""
        return self._manifest()["notes"]

    def upsert(self, changes: DataFrame, **metadata: Any) -> DataFrame:
        """Replace all stored rows for each key in ``changes``, and return a materialized copy of the changes.

        Rows with ``_deleted`` set to true are tombstones that only delete their key.
        """
        version, layers = (
            max(self._folder.numbered("v"), default=0) + 1,
            self._manifest()["layers"],
        )
        system_cols = {
            DELETED_COLUMN: (
                F.col(DELETED_COLUMN)
                if DELETED_COLUMN in changes.columns
                else F.lit(False)
            ),
            _VERSION: F.lit(version),
        }
        changes = changes.withColumns(system_cols).to(self._initial.schema.toNullable())
        changes, metrics = materialize_and_measure(
            changes, buckets=F.collect_set(self._bucket())
        )

        all_buckets = range(self._n_buckets)
        affected_buckets = metrics.get("buckets", ())
        to_compact = (
            [b for b in affected_buckets if len(layers[b]) > self._compact_after]
            if layers
            else all_buckets
        )
        output = changes
        needs_compaction = self._bucket().isin(*to_compact)
        if to_compact:
            snapshots = upsert_by_key(
                self._resolve(to_compact), changes.filter(needs_compaction), self.keys
            )
            snapshots = snapshots.filter(~F.col(DELETED_COLUMN)).withColumn(
                _VERSION, F.lit(0)
            )
            output = changes.filter(~needs_compaction).unionByName(snapshots)

        target = Folder(changes.sparkSession, self._path(version))
        bucketed = rebalance_partitions(
            output.withColumn(_BUCKET, self._bucket()), [_BUCKET]
        )
        bucketed.write.partitionBy(_BUCKET).parquet(target.path)
        written_buckets = target.numbered(f"{_BUCKET}=")
        layers = [
            ([] if b in to_compact else layers[b]) + [version] * (b in written_buckets)
            for b in all_buckets
        ]
        target.write_note(self._MARKER, {"layers": layers, "notes": metadata})
        return changes.drop(DELETED_COLUMN, _VERSION)

    def newer(self, candidates: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return each key's latest candidate by ``order_by`` if newer than the stored row. Replays yield no rows."""
        latest = materialize(last_per_key(candidates, self.keys, order_by))
        stored = self.read_keys(latest).select(
            *self.keys, F.struct(*order_by).alias("_stored")
        )
        joined = lookup_join(latest, stored, self.keys)
        return joined.filter(
            F.col("_stored").isNull() | (F.struct(*order_by) > F.col("_stored"))
        ).drop("_stored")

    def _bucket(self) -> Column:
        typed_keys = (
            F.col(key).cast(self._initial.schema[key].dataType) for key in self.keys
        )
        return F.pmod(F.xxhash64(*typed_keys), F.lit(self._n_buckets))

    def _path(self, version: int) -> str:
        return f"{self._folder.path}/v{version:06d}"

    def _manifest(self) -> Mapping[str, Any]:
        version_folders = reversed(self._folder.numbered("v").values())
        manifests = (
            self._folder.read_note(f"{name}/{self._MARKER}") for name in version_folders
        )
        return next(filter(None, manifests), {"layers": [], "notes": {}})

    def _resolve(self, buckets: Iterable[int]) -> DataFrame:
        """Return the buckets' live rows using one join. Snapshot rows have version 0, so only deltas are aggregated."""
        layers = self._manifest()["layers"]
        if not layers:
            return self._initial
        paths_by_bucket = {
            b: [f"{self._path(version)}/{_BUCKET}={b}" for version in layers[b]]
            for b in buckets
        }
        if not any(paths_by_bucket.values()):
            return self._initial.limit(0)
        reader = self._initial.sparkSession.read.schema(
            self._initial.schema.toNullable()
        )
        df = reader.parquet(
            *(path for paths in paths_by_bucket.values() for path in paths)
        )
        if delta_paths := [
            path for paths in paths_by_bucket.values() for path in paths[1:]
        ]:
            max_versions = (
                reader.parquet(*delta_paths)
                .groupBy(*self.keys)
                .agg(F.max(_VERSION).alias("_newest"))
            )
            df = (
                lookup_join(df, max_versions, self.keys)
                .filter(f"_newest IS NULL OR _newest = {_VERSION}")
                .drop("_newest")
            )
        return df.filter(~F.col(DELETED_COLUMN))


class Journal:
    """Keyed state store for a stream's input. Rows are tagged with ``batch_id`` so replays are not double-counted."""

    def __init__(
        self,
        folder: str,
        template: DataFrame,
        keys: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._table = UpsertTable(
            folder,
            template.limit(0).withColumn("batch_id", F.lit(0).cast("long")),
            keys,
            buckets,
        )

    def meet(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the incoming rows tagged with ``batch_id``, and the rows other batches stored for the same keys."""
        incoming = materialize(df.withColumn("batch_id", F.lit(batch_id).cast("long")))
        return incoming, self._table.read_keys(incoming).filter(
            F.col("batch_id") != batch_id
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the state for the keys in ``df`` and return its rows. Omit obsolete rows to keep state small."""
        return self._table.upsert(df)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append a micro-batch to a folder the stream never reads. A replayed batch overwrites its own partition."""
    overwrite_partitions(
        df.withColumn("batch_id", F.lit(batch_id)),
        folder,
        ["batch_id"],
        "parquet",
        gathered=True,
    )
