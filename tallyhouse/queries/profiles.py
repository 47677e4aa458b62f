"""Single-pass approximate statistics for validating loads and benchmarking scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.profiles import (
    approx_distinct_counts,
    find_hot_keys,
    approx_quantiles,
)
from tallyhouse.operators.scores import scored
from tallyhouse.sources.dataset import read_table


def approx_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct users, orders and barcodes per order partition. A null path marks the total."""
    columns_by_alias = {
        "n_users": "user_id",
        "n_orders": "order_id",
        "n_barcodes": "barcode",
    }
    return approx_distinct_counts(
        read_table(spark, data_dir, "order_lines"), "prt_path", columns_by_alias
    )


def approx_hot_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes on at least 1% of order lines. These hot keys would skew merges and lookups."""
    hot_keys = find_hot_keys(
        read_table(spark, data_dir, "order_lines"), "barcode", share=0.01
    )
    return hot_keys.withColumnRenamed("n_rows", "n_lines")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 scores per KPI and month as a benchmark for bottler scorecards."""
    scores = scored(read_table(spark, data_dir, "kpi_scores"))
    quantiles = approx_quantiles(
        scores, ["kpi", "date"], "score", {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
    return quantiles.withColumnRenamed("n_values", "n_scores")
