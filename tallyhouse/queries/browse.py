"""Queries for browsing and auditing the report store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.browse import (
    distinct_values,
    flatten_trees,
    selector_trees,
    stale_keys,
    where_equal,
)
from tallyhouse.sources.dataset import read_table


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report store's categories, the first navigation level."""
    return distinct_values(read_table(spark, data_dir, "report_store"), "category")


def list_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports in each category, the second navigation level."""
    return distinct_values(
        read_table(spark, data_dir, "report_store"), "category", "report"
    )


def selector_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each report's navigation tree of bottler groups and their bottlers, with one row per month."""
    return selector_trees(read_table(spark, data_dir, "report_store"))


def report_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored overall score reports by column values."""
    return where_equal(
        read_table(spark, data_dir, "report_store"),
        {"category": "score", "report": "overall"},
    )


def flatten_report_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored trees into one row per numeric value, with its branch and item."""
    return flatten_trees(read_table(spark, data_dir, "report_store"))


def stale_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that a rebuild will not overwrite because their selector is malformed or has an outdated group."""
    return stale_keys(
        read_table(spark, data_dir, "report_store"),
        read_table(spark, data_dir, "bottler_groups"),
    )
