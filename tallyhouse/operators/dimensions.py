"""Upserts and natural key lookups for dimension tables with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import column, is_null_or_empty
from tallyhouse.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    anti_join,
)
from tallyhouse.operators.numbering import get_max_id, add_row_numbers

SURROGATE_KEY = "dw_id"


def update_matched_rows(
    target_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite matched target rows with their staged values, including nulls. Unmatched rows are unchanged.

    Target-only columns, such as the surrogate key, are preserved. A target row appears once per matching record.
    """
    update_cols = [
        name
        for name in target_df.columns
        if name in staged_df.columns and name not in keys
    ]
    record = F.struct(F.lit(True).alias("_present"), *map(column, update_cols)).alias(
        "_record"
    )
    joined_df = lookup_join(
        target_df, staged_df.select(*map(column, keys), record), keys
    )
    is_matched = F.col("_record").isNotNull()
    updates = {
        name: F.when(is_matched, F.col("_record")[name]).otherwise(column(name))
        for name in update_cols
    }
    return joined_df.withColumns(updates).drop("_record")


def build_insert_rows(
    target_df: DataFrame | None,
    staged_df: DataFrame,
    keys: Sequence[str],
    last_id: int,
    order: Sequence[str],
) -> tuple[DataFrame, int]:
    """Assign IDs after ``last_id`` to staged rows with new keys, by ``order``. Returns those rows and the last ID."""
    inserts_df = (
        staged_df if target_df is None else anti_join(staged_df, target_df, keys)
    )
    return add_row_numbers(inserts_df, order, SURROGATE_KEY, after=last_id)


def upsert_dimension(
    target_df: DataFrame, staged_df: DataFrame, keys: Sequence[str], last_id: int
) -> tuple[DataFrame, int]:
    """Upsert one staged record per key into a dimension (SCD Type 1). Returns the merged rows and the highest ID.

    New keys get consecutive IDs after ``last_id``, in key order. A left join and an anti join are used instead of
    one full outer join, because they support broadcasting a small side and splitting skewed partitions.
    ``staged_df`` is read twice.
    """
    inserts_df, last_id = build_insert_rows(
        target_df, staged_df, keys, last_id, order=keys
    )
    return (
        update_matched_rows(target_df, staged_df, keys).unionByName(
            inserts_df, allowMissingColumns=True
        ),
        last_id,
    )


def preview_upsert(
    target_df: DataFrame,
    staged_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return each key's upsert action, based on its last staged record by ``order``, and its row count on each side.

    ``action`` is ``insert``, ``update``, ``same`` (all target rows equal the record) or ``keep`` (no staged record).
    Both sides are reduced to one row per key before they are compared.
    """
    compare_cols = [
        name
        for name in target_df.columns
        if name in staged_df.columns and name not in keys
    ]
    record = F.struct(*map(column, compare_cols))
    latest_df = last_per_key(staged_df, keys, order, n_staged=F.count("*"))
    combined_df = latest_df.select(
        *map(column, keys), "n_staged", record.alias("_staged")
    ).unionByName(
        target_df.select(*map(column, keys), record.alias("_stored")),
        allowMissingColumns=True,
    )
    comparison_df = combined_df.groupBy(*map(column, keys)).agg(
        F.coalesce(F.sum("n_staged"), F.lit(0)).alias("n_staged"),
        F.count("_stored").alias("n_stored"),
        (
            (F.min("_stored") == F.max("_staged"))
            & (F.max("_stored") == F.max("_staged"))
        ).alias("_same"),
    )
    action = (
        F.when(F.col("n_stored") == 0, "insert")
        .when(F.col("n_staged") == 0, "keep")
        .when(F.col("_same"), "same")
        .otherwise("update")
    )
    return comparison_df.select(
        *map(column, keys), action.alias("action"), "n_staged", "n_stored"
    )


def add_inferred_members(dim_df: DataFrame, fact_df: DataFrame, key: str) -> DataFrame:
    """Add an inferred member for each non-null, non-empty fact key that is missing from the dimension.

    Inferred members get a new surrogate key and null attributes, and are flagged in the added ``inferred`` column.
    """
    fact_keys_df = (
        fact_df.select(column(key)).filter(~is_null_or_empty(column(key))).distinct()
    )
    missing_keys_df = anti_join(fact_keys_df, dim_df, [key])
    inferred_df, _ = add_row_numbers(
        missing_keys_df, [key], SURROGATE_KEY, after=get_max_id(dim_df, SURROGATE_KEY)
    )
    return dim_df.withColumn("inferred", F.lit(False)).unionByName(
        inferred_df.withColumn("inferred", F.lit(True)), allowMissingColumns=True
    )


def join_dimension_attributes(
    fact_df: DataFrame, dim_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Left join dimension attributes without dropping or duplicating facts. Null or unmatched keys get nulls.

    The dimension is deduplicated to the first row per key, sorted by ``attributes`` ascending with nulls last.
    """
    lookup_df = dim_df.filter(column(key).isNotNull()).select(
        *map(column, [key, *attributes])
    )
    null_flags = {f"_lacks_{name}": column(name).isNull() for name in attributes}
    order = [name for pair in zip(null_flags, attributes) for name in pair]
    return lookup_join(
        fact_df,
        first_per_key(lookup_df.withColumns(null_flags), [key], order).drop(
            *null_flags
        ),
        [key],
    )


def find_key_conflicts(dim_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the (surrogate key, natural key) pairs that are duplicated or not one-to-one.

    ``n_rows`` counts rows per pair, ``n_ids`` IDs per natural key, and ``n_keys`` natural keys per ID.
    """
    pairs_df = dim_df.groupBy(SURROGATE_KEY, *map(column, keys)).agg(
        F.count("*").alias("n_rows")
    )
    counts_df = pairs_df
    for group_cols, name in ((keys, "n_ids"), ([SURROGATE_KEY], "n_keys")):
        conflicts_df = (
            pairs_df.groupBy(*map(column, group_cols))
            .agg(F.count("*").alias(name))
            .filter(F.col(name) > 1)
        )
        counts_df = lookup_join(counts_df, conflicts_df, group_cols).fillna(1, [name])
    return counts_df.filter("greatest(n_rows, n_ids, n_keys) > 1")
