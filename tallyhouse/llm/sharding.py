"""Assign rows to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a score from the hash of the row's key and the child's path, exponentially distributed
with the child's weight as the rate. The lowest score is selected, so children receive rows in proportion to their
weights. Scores are independent of siblings: changing a weight moves rows only into or out of that subtree, and never
outside its parent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import column
from tallyhouse.operators.numbering import add_row_numbers

LEVELS = ("region", "rack", "shard")
ShardPath = tuple[str, str, int]


@dataclass(frozen=True)
class ShardTree:
    """Weights of every ``(region,)``, ``(region, rack)`` and ``(region, rack, shard)`` node, relative to its siblings."""

    weights: Mapping[tuple, float]

    def __post_init__(self):
        shards = [path[-1] for path in self.weights if len(path) == len(LEVELS)]
        if (
            not shards
            or len(set(shards)) < len(shards)
            or min(self.weights.values()) <= 0
        ):
            raise ValueError(
                "a tree needs shards with distinct numbers and positive weights"
            )

    @classmethod
    def of(cls, shard_weights: Mapping[ShardPath, float]) -> ShardTree:
        """Build a tree in which each shard receives rows in proportion to its weight."""
        weights = Counter()
        for path, weight in shard_weights.items():
            weights.update({path[: depth + 1]: weight for depth in range(len(LEVELS))})
        return cls(dict(weights))

    @classmethod
    def even(cls, n_shards: int) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0 and laid out by :func:`default_shard_path`."""
        return cls.of({default_shard_path(shard): 1.0 for shard in range(n_shards)})

    def with_shard(self, path: ShardPath, weight: float = 1.0) -> ShardTree:
        """Return a tree with an added shard. Rows move only to the new shard, never between existing ones.

        Existing racks and regions keep their weights. A shard in an existing rack therefore takes rows from that rack,
        one in a new rack from its region, and one in a new region from the whole tree.
        """
        return ShardTree({**ShardTree.of({path: weight}).weights, **self.weights})

    def with_weight(self, path: tuple, weight: float) -> ShardTree:
        """Return a tree with a new weight for one region, rack or shard."""
        if path not in self.weights:
            raise KeyError(path)
        return ShardTree({**self.weights, path: weight})

    def place(self, key: Column) -> Column:
        """Return ``struct(region, rack, shard)`` for a key, hashed as a string. Null is treated like any other key."""
        return self._descend((), key.cast("string"))

    def _descend(self, path: tuple, key: Column) -> Column:
        if len(path) == len(LEVELS):
            return F.struct(
                *(F.lit(name).alias(level) for level, name in zip(LEVELS, path))
            )
        children = sorted(child for child in self.weights if child[:-1] == path)
        scores = (
            F.struct(self._wait(child, key), F.lit(index).alias("at"))
            for index, child in enumerate(children)
        )
        selected_index = F.array_min(F.array(*scores))["at"]
        return F.coalesce(
            *(
                F.when(selected_index == index, self._descend(child, key))
                for index, child in enumerate(children)
            )
        )

    def _wait(self, path: tuple, key: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit("/".join(map(str, path))), key), 11)
            + 1
        ) / float(2**53)
        return (-F.ln(uniform) / self.weights[path]).alias("wait")


def default_shard_path(
    shard: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> ShardPath:
    """Return a shard's path when racks and regions are filled sequentially."""
    rack = shard // shards_per_rack
    return f"region-{rack // racks_per_region}", f"rack-{rack}", shard


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    ``slot`` is a contiguous, zero-based row number within each shard, in pseudorandom order by key hash. Rows with the
    same key, including null, share a shard and get consecutive slots. Assignment depends only on the key, not the text,
    and empty input gives empty output. Numbering is range-partitioned, so no shard or hot key is forced into one task.
    """
    assigned_df = df.select(
        F.struct("*").alias("row"),
        tree.place(column(key)).alias("place"),
        F.xxhash64(column(key).cast("string")).alias("key_hash"),
        F.spark_partition_id().alias("origin"),
    )
    numbered_df, _ = add_row_numbers(
        assigned_df.select("*", "place.*").drop("place"),
        ["shard", "key_hash", "origin"],
        "number",
    )
    # Safe to broadcast: there is at most one row per shard in the tree.
    shard_offsets_df = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in (*LEVELS, "slot")
    ]
    return numbered_df.join(shard_offsets_df, "shard").select(
        *passthrough_cols, *LEVELS, F.expr("number - first AS slot")
    )
