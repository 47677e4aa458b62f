from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import ShardTree, assign_shards, default_shard_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_are_kept,
    generate_text,
    table,
)

N_KEYS = 48_000


def count_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    placements_df = spark.range(N_KEYS).select(
        old_tree.place(F.col("id")).alias("old"),
        new_tree.place(F.col("id")).alias("new"),
    )
    return Counter(
        {
            (old, new): n
            for old, new, n in placements_df.groupBy("old", "new").count().collect()
            if old != new
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {
        ("east", "a", 0): 1,
        ("east", "a", 1): 3,
        ("east", "b", 2): 2,
        ("west", "a", 3): 6,
    }
    shard_col = ShardTree.of(weights).place(F.col("id"))["shard"]
    shard_sizes = dict(spark.range(N_KEYS).groupBy(shard_col).count().collect())
    assert shard_sizes == {
        path[-1]: pytest.approx(N_KEYS * weight / 12, rel=0.05)
        for path, weight in weights.items()
    }


@pytest.mark.parametrize("n_shards, share", [(24, 1 / 25), (4, 1 / 5), (6, 2 / 6 / 3)])
def test_adding_shard_moves_rows_only_to_new_shard(spark, n_shards, share):
    tree = ShardTree.even(n_shards)
    move_counts = count_shard_moves(
        spark, tree, tree.with_shard(default_shard_path(n_shards))
    )
    assert {new.shard for _, new in move_counts} == {n_shards}
    assert move_counts.total() == pytest.approx(N_KEYS * share, rel=0.1)


def test_increasing_rack_weight_moves_rows_only_within_region(spark):
    tree = ShardTree.even(24)
    move_counts = count_shard_moves(
        spark, tree, tree.with_weight(("region-1", "rack-4"), 8)
    )
    assert {(old.region, new.rack) for old, new in move_counts} == {
        ("region-1", "rack-4")
    }


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark, as_if_large):
    ids = [*range(200), *[None] * 100, *[7] * 100]
    docs_df = table(
        spark, [*(EDGE_CASE_TEXTS * 50)[1:], generate_text(1, 50_000)], ids
    ).withColumn("slot", F.lit("stale"))
    result_df = assign_shards(docs_df, ShardTree.even(5))
    rows = result_df.collect()
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )
    assert (len(rows), len({(row.doc_id, row.shard) for row in rows})) == (400, 201)
    assert_other_columns_are_kept(result_df)


def test_accepts_empty_input_and_rejects_empty_tree(spark):
    assert assign_shards(table(spark, []), ShardTree.even(2)).collect() == []
    with pytest.raises(ValueError):
        ShardTree.even(0)
