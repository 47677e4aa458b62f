"""Row numbering and running aggregates that avoid sorting a whole table or hot key in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import column
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.scratch import materialize_and_measure

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the numeric maximum of ``id_col``, or 0 if there are no rows."""
    return df.agg(F.coalesce(F.max(column(id_col).cast("long")), F.lit(0))).first()[0]


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows ``after + 1, after + 2, ...`` by ``order``, and return them with the last number assigned.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding partitions.
    The partitions are materialized first, so the numbers are stable across repeated reads and executor loss.
    ``order`` should uniquely identify a row, which also lets a hot leading key span multiple partitions.
    """
    sort_cols = [column(key) for key in order]
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id().bitwiseAND(_ROW_MASK) + 1,
    }
    partitioned = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
    )
    partitioned, metrics = materialize_and_measure(
        partitioned, n_rows=F.count("*"), last_range=F.max("_range")
    )

    offset = F.lit(after)
    if metrics["last_range"]:
        sizes = dict(partitioned.groupBy("_range").count().collect())
        offsets = list(
            accumulate(
                (sizes.get(index, 0) for index in range(metrics["last_range"])),
                initial=after,
            )
        )
        offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
            F.col("_range")
        ]
    return (
        partitioned.withColumn(output_col, offset + F.col("_place")).drop(
            *position_cols
        ),
        after + metrics["n_rows"],
    )


def running_max(
    df: DataFrame,
    key: str,
    order: Column,
    value: Column,
    output_col: str,
    block_size: int,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows with the same key, or null if there are none.

    ``order`` must be a dense integer sequence, unique within a key. It is split into blocks of ``block_size``: one
    window runs within each block and another over the block maxima, so a key with n rows never puts more than about
    ``max(block_size, n / block_size)`` of them in one task.
    """
    with_blocks = df.withColumns(
        {"_order": order, "_block": F.floor(order / block_size), "_value": value}
    )
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(key, "_block")
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_maxima = with_blocks.groupBy(key, "_block").agg(
        F.max("_value").alias("_value")
    )
    prior_maxima = block_maxima.select(
        key, "_block", F.max("_value").over(preceding_blocks).alias("_carried")
    )
    max_value = F.greatest(F.col("_carried"), F.max("_value").over(preceding_rows))
    joined = lookup_join(with_blocks, prior_maxima, [key, "_block"])
    return joined.withColumn(output_col, max_value).drop(
        "_order", "_block", "_value", "_carried"
    )
