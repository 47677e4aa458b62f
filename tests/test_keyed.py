from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import (
    join_dimension_attributes,
    update_matched_rows,
)
from tallyhouse.operators.keyed import last_per_key, anti_join
from tallyhouse.operators.numbering import add_row_numbers, running_max
from tests.support import to_multiset, get_final_plan

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize(
    "join",
    [
        lambda fact_df, dim_df: join_dimension_attributes(
            fact_df.drop("v"), dim_df, "k", ["v"]
        ),
        lambda fact_df, dim_df: update_matched_rows(
            fact_df, last_per_key(dim_df, ["k"], ["v"]), ["k"]
        ),
        lambda fact_df, dim_df: anti_join(fact_df, dim_df, ["k"]),
    ],
    ids=["attach", "refresh", "anti"],
)
def test_skewed_join_key_is_split_across_tasks(spark, settings, join):
    fact_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS k", "0L AS v"
    )
    dim_df = spark.range(1000).selectExpr("string(id) AS k", "id AS v")
    with settings(SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(join(fact_df, dim_df))


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_contiguous_and_ordered_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    rows = [
        (None if i % 11 == 0 else "hot" if i % 3 else f"é{i}", i) for i in range(600)
    ]
    df = spark.createDataFrame(rows, "k string, at int").repartition(partitions)
    numbered_df, last_row_number = add_row_numbers(df, ["k", "at"], "n", after=2**40)
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    assert to_multiset(numbered_df) == to_multiset(
        (*row, 2**40 + rank) for rank, row in enumerate(sorted_rows, 1)
    )
    assert last_row_number == 2**40 + 600
    assert len(numbered_df.inputFiles()) == 8


def test_running_max_carries_across_blocks(spark):
    rng = random.Random(1)
    keys = rng.choices(["a", "a", "b", None], k=200)
    rows = [
        (key, i, rng.choice([None, rng.randrange(i + 1)])) for i, key in enumerate(keys)
    ]
    actual = running_max(
        spark.createDataFrame(rows, "k string, at int, v int"),
        "k",
        F.col("at"),
        F.col("v"),
        "m",
        7,
    )
    expected = [
        (
            key,
            i,
            value,
            max(
                (v for k, _, v in rows[:i] if k == key and v is not None), default=None
            ),
        )
        for key, i, value in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)
