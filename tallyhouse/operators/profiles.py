"""Profile large tables with mergeable sketches, using one scan and a shuffle that does not grow with row count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    column,
    is_null_or_empty,
    null_if_empty,
    quote_name,
)


def approx_distinct_counts(
    df: DataFrame, group_col: str, columns: Mapping[str, str], log2_buckets: int = 14
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate distinct counts per group, plus a grand total row.

    ``columns`` maps each output column to the string column whose non-empty values it counts. The total row has a
    null ``group_col`` and merges the groups' HyperLogLog sketches. The default size gives a standard error of 0.8%.
    """
    sketch_exprs = [
        F.hll_sketch_agg(null_if_empty(column(source)), log2_buckets).alias(name)
        for name, source in columns.items()
    ]
    groups = df.groupBy(group_col).agg(F.count("*").alias("n_rows"), *sketch_exprs)
    total = groups.agg(
        F.sum("n_rows").alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in columns),
    )
    sketches = groups.unionByName(total, allowMissingColumns=True)
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns}
    ).fillna(0, ["n_rows"])


def find_hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the keys found in at least ``share`` of the rows, with an estimated ``n_rows`` and exact ``n_total``.

    Rows with a null or empty key are ignored. There are no false negatives, and no key below ``share / 2`` is
    reported: the cutoff is midway between the two bounds, and the frequent-items sketch is sized to keep its error
    well below the ``share / 4`` margin on either side.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(100 / share)
    sketch = df.filter(~is_null_or_empty(column(key))).agg(
        F.expr(f"approx_top_k({quote_name(key)}, {top_k}, {max_tracked})").alias(
            "frequent"
        ),
        F.count("*").alias("n_total"),
    )
    candidates = sketch.select(F.inline("frequent").alias(key, "n_rows"), "n_total")
    return candidates.filter(F.col("n_rows") >= 0.75 * share * F.col("n_total"))


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Return ``n_values`` and one column per named quantile for each group, with rank error up to ``1 / accuracy``."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), accuracy
    ).alias("_estimates")
    groups = (
        df.filter(column(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_values"), estimates)
    )
    return groups.select(
        *group_cols,
        "n_values",
        *(F.col("_estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )
