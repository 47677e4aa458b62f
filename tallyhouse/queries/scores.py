"""Queries over long-format monthly scores: period changes, bottler groups, restatements and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.periods import (
    find_month_gaps,
    add_period_changes_with_duplicates,
)
from tallyhouse.operators.sales import build_revenue_scorecard
from tallyhouse.operators.scores import (
    SERIES_KEYS,
    top_bottlers_per_group,
    get_latest_scores,
    compute_group_coverage,
    find_restatements,
    add_bottler_group,
)
from tallyhouse.sources.dataset import read_table


def score_period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score changes per sheet from the prior month and prior December; null if the baseline is missing."""
    scores = (
        read_table(spark, data_dir, "kpi_scores")
        .filter("score IS NOT NULL")
        .drop("received_at")
    )
    return add_period_changes_with_duplicates(
        scores, ["sheet_id", *SERIES_KEYS], "score_month", "score", missing=None
    )


def missing_score_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months missing from each series across all sheets. Reports treat them as 0, inflating the next change."""
    return find_month_gaps(
        read_table(spark, data_dir, "kpi_scores").filter("score IS NOT NULL"),
        SERIES_KEYS,
        "score_month",
    )


def bottler_group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bottler's group, with counts that identify duplicate or missing group assignments."""
    return compute_group_coverage(
        read_table(spark, data_dir, "kpi_scores"),
        read_table(spark, data_dir, "bottler_groups"),
    )


def score_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly scores submitted with different values, returning the first and latest value of each."""
    return find_restatements(read_table(spark, data_dir, "kpi_scores"))


def top_bottlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three bottlers per group and month, ranked by their latest overall score."""
    scores = get_latest_scores(
        read_table(spark, data_dir, "kpi_scores").filter(
            "channel = 'Total' AND kpi = 'Total'"
        )
    )
    ranked_df = top_bottlers_per_group(
        add_bottler_group(scores, read_table(spark, data_dir, "bottler_groups")),
        places=3,
    )
    return ranked_df.select("date", "bottler_group", "place", "bottler", "score")


def order_revenue_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scorecard facts from orders: monthly revenue by warehouse and category, with totals and period changes."""
    return build_revenue_scorecard(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "product_dim"),
    )
