"""Cluster near-duplicate documents using MinHash LSH, odd sketches and exact verification on the full shingle sets.

Identical texts collapse into one node. Nodes that share an LSH bucket are candidates, but the candidate pairs are
never fully materialized:

1. Each node is compared with the pivot (the lowest node ID) of each of its buckets. This takes linear time and
   connects almost all of a duplicate cluster, regardless of its size.
2. A node that does not match its pivot may still match one of the pivot's other followers (non-pivot bucket members).
   Followers with too many unique shingles to match are pruned. The rest are compared in bounded-size tiles, which
   emit only the edges that merge components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import column
from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from tallyhouse.llm.minhash import JaccardSimilarity
from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.llm.texts import content_hash, to_utf8
from tallyhouse.operators.graphs import components, endpoints
from tallyhouse.operators.keyed import lookup_join

# Per-node overhead, in shingles, added when sizing a tile. This also bounds the number of pairs for short texts.
_NODE_WEIGHT = 500


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Assign each row to a near-duplicate group and return ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest ID in the row's connected component of similar documents, and ``kept`` is true
    when it equals the row's ID. A document with no words, such as null or empty text, forms its own group. Rows are
    compared on their full text, so duplicate rows get the same result and rows that share only an ID are treated
    separately. Null IDs sort last. Other columns are ignored. ``tile_shingles`` limits the work per task and does not
    affect the result.
    """
    keyed_docs = _add_content_key(docs, doc_id, text)
    groups = lookup_join(
        keyed_docs.drop("text"),
        _cluster_texts(keyed_docs, similarity, tile_shingles).drop("doc_id"),
        ["key"],
        "inner",
    )
    groups = groups.selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, component_id) AS component_id",
    )
    return groups.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Keep exactly one full row per :func:`near_duplicate_groups` group: the smallest ID's, even if it is repeated."""
    clusters = _cluster_texts(
        _add_content_key(docs, doc_id, text), similarity, tile_shingles
    )
    representatives = clusters.where("is_first").selectExpr(
        "key", "doc_id AS first_id", "n_shingles"
    )
    key = content_hash(to_utf8(column(text)))
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), column(doc_id).alias("doc_id"), key.alias("key")
    )
    retained_keys = lookup_join(
        keyed_docs.drop("doc"), representatives, ["key"], "inner"
    ).where("n_shingles = 0 OR doc_id <=> first_id")
    retained_keys = checkpoint_step(retained_keys.groupBy("key", "doc_id").count())
    retained = lookup_join(keyed_docs, retained_keys, ["key", "doc_id"], "inner")
    # Limit the second shuffle to rows that are actually duplicated.
    return (
        retained.where("count = 1")
        .union(retained.where("count > 1").dropDuplicates(["key", "doc_id"]))
        .select("doc.*")
    )


def _add_content_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    df = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    return df.withColumn("key", content_hash(to_utf8("text")))


def _cluster_texts(
    keyed_docs: DataFrame, similarity: JaccardSimilarity, tile_shingles: int
) -> DataFrame:
    """Return ``(key, doc_id, n_shingles, component_id, is_first)`` for each distinct text, using its smallest ID."""
    signatures = keyed_docs.select(
        "key", "doc_id", similarity.signature("text").alias("signature")
    )
    nodes = signatures.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")
    )
    nodes = checkpoint_step(
        nodes.select(
            F.monotonically_increasing_id().alias("node"),
            "key",
            "doc_id",
            "signature.*",
        )
    )

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
        .where("size > 1")
    )
    followers = (
        lookup_join(members, pivots, ["bucket"], "inner")
        .where("node != pivot")
        .select("pivot", "node")
    )
    followers = checkpoint_step(followers.distinct())

    candidates = followers.selectExpr("explode(array(pivot, node)) AS node").distinct()
    candidates = nodes.join(candidates, "node").select(
        "key", "doc_id", "node", "n_shingles", "sketch"
    )
    shingle_sets = lookup_join(
        keyed_docs, candidates, ["key", "doc_id"], "inner"
    ).dropDuplicates(["node"])
    shingle_sets = checkpoint_step(
        shingle_sets.select(
            "node",
            "n_shingles",
            "sketch",
            similarity.shingles("text").alias("shingles"),
        )
    )

    labels = _label_components(_find_pivot_edges(followers, shingle_sets, similarity))
    merged_labels = _label_components(
        _find_follower_edges(followers, labels, shingle_sets, similarity, tile_shingles)
    )
    nodes = _add_component_label(
        _add_component_label(nodes, "node", labels, "label"),
        "label",
        merged_labels,
        "label",
    )
    nodes = checkpoint_step(
        nodes.select("node", "label", "key", "doc_id", "n_shingles")
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "key")
    representatives = nodes.groupBy("label").agg(F.min(sort_key).alias("first"))
    exprs = ["first.doc_id AS component_id", "key = first.key AS is_first"]
    return lookup_join(nodes, representatives, ["label"], "inner").selectExpr(
        "key", "doc_id", "n_shingles", *exprs
    )


def _label_components(edges: DataFrame) -> DataFrame:
    edges = checkpoint_step(edges.toDF("parent", "child"))
    return components(endpoints(edges), edges).select("node", "group")


def _add_component_label(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Add the component label of the node in ``node_col``. An isolated node is labelled with its own ID."""
    labelled = lookup_join(df, labels.toDF(node_col, "new_label"), [node_col])
    return labelled.withColumn(output_col, F.coalesce("new_label", node_col)).drop(
        "new_label"
    )


def _find_pivot_edges(
    followers: DataFrame, shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, col_name: str) -> DataFrame:
        pairs = lookup_join(
            pairs,
            shingle_sets.select("node", col_name).toDF("node", "own"),
            ["node"],
            "inner",
        )
        return lookup_join(
            pairs,
            shingle_sets.select("node", col_name).toDF("pivot", "other"),
            ["pivot"],
            "inner",
        )

    def size(values: Column | str) -> Column:
        return F.size(values).cast("long")

    candidates = (
        join_pair_values(followers, "sketch")
        .where(similarity.may_be_alike("own", "other"))
        .select("pivot", "node")
    )
    is_similar = similarity.are_alike(
        size(F.array_intersect("own", "other")), size("own"), size("other")
    )
    return (
        join_pair_values(candidates, "shingles")
        .where(is_similar)
        .select("pivot", "node")
    )


def _find_follower_edges(
    followers: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
) -> DataFrame:
    """Find the remaining edges between components. Followers of pivots sharing a label form a pool, searched once."""
    pools = (
        _add_component_label(followers, "pivot", labels, "pool")
        .select("pool", "node")
        .distinct()
    )
    pools = _add_component_label(pools, "node", labels, "label").withColumn(
        "is_outsider", F.expr("label != pool")
    )
    pools = checkpoint_step(
        lookup_join(
            _filter_mixed_pools(checkpoint_step(pools)), shingle_sets, ["node"], "inner"
        )
    )

    shingles = pools.select("node", F.explode("shingles").alias("shingle"), "pool")
    doc_freqs = shingles.groupBy("pool", "shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n_holders")
    )
    unique_counts = (
        doc_freqs.where("n_holders = 1")
        .groupBy("pool", "node")
        .agg(F.count("*").alias("n_own"))
    )
    n_shared = F.expr("n_shingles - coalesce(n_own, 0)")
    can_match = similarity.are_alike(n_shared, n_shared, F.col("n_shingles"))
    pools = pools.join(unique_counts, ["pool", "node"], "left").where(can_match)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    tiles = _build_tiles(checkpoint_step(pools), tile_shingles)
    return (
        tiles.groupBy("pool", "tile")
        .applyInArrow(find_edges, "label long, other_label long")
        .distinct()
    )


def _filter_mixed_pools(pools: DataFrame) -> DataFrame:
    mixed_pools = (
        pools.groupBy("pool")
        .agg(F.expr("min(label) != max(label) AS is_mixed"))
        .where("is_mixed")
    )
    return lookup_join(pools, mixed_pools.drop("is_mixed"), ["pool"], "left_semi")


def _build_tiles(pools: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each pool into slices and pair the slices into tiles.

    Nodes outside the pool's component get their own slices, numbered first, and each is paired with every slice.
    """

    def count_slices(condition: str) -> Column:
        return F.ceil(
            F.sum(F.expr(f"if({condition}, n_shingles + {_NODE_WEIGHT}, 0)"))
            / tile_shingles
        )

    counts = [
        count_slices("is_outsider").alias("n_outer"),
        count_slices("NOT is_outsider").alias("n_inner"),
    ]
    counts = (
        pools.groupBy("pool")
        .agg(*counts, F.expr("min(label) != max(label) AS is_mixed"))
        .where("is_mixed")
    )
    sliced = lookup_join(pools, counts, ["pool"], "inner").withColumn(
        "slice",
        F.expr(
            "if(is_outsider, pmod(xxhash64(node), n_outer), n_outer + pmod(xxhash64(node), n_inner))"
        ),
    )
    paired = sliced.withColumn(
        "partner",
        F.expr("explode(sequence(0, n_outer + if(is_outsider, n_inner, 0) - 1))"),
    )
    return paired.selectExpr(
        "pool",
        "least(slice, partner) * (n_outer + n_inner) + greatest(slice, partner) AS tile",
        "slice <= partner AS is_left",
        "slice >= partner AS is_right",
        "label",
        "sketch",
        "shingles",
    )


def _find_tile_edges(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Compare a tile's left and right nodes, skipping connected pairs, and return the edges that merge components."""
    labels = tile["label"].to_numpy().copy()
    max_distance = similarity.most_flipped_bits
    sketches = (
        tile["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    shingle_sets = tile["shingles"].combine_chunks()
    shingle_ids, unique_shingles = pd.factorize(shingle_sets.flatten().to_numpy())
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    in_node = np.zeros(len(unique_shingles), bool)
    is_pending = tile["is_right"].to_numpy().copy()
    edges = []
    for node in np.flatnonzero(tile["is_left"].to_numpy()):
        is_pending[node] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[node]))
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[node]).sum(axis=1)
            <= max_distance
        ]
        node_shingles = shingle_ids[offsets[node] : offsets[node + 1]]
        in_node[node_shingles] = True
        n_shared = segment_sums(
            in_node[shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]],
            sizes_to_offsets(sizes[candidates]),
        )
        in_node[node_shingles] = False
        matched_labels = np.unique(
            labels[
                candidates[
                    similarity.are_alike(n_shared, sizes[node], sizes[candidates])
                ]
            ]
        )
        edges += [
            {"label": labels[node], "other_label": other_label}
            for other_label in matched_labels
        ]
        labels[np.isin(labels, matched_labels)] = labels[node]
    return pa.Table.from_pylist(
        edges, pa.schema({"label": pa.int64(), "other_label": pa.int64()})
    )
