"""Skew-tolerant joins and aggregations by key.

All key comparisons are null-safe. No broadcast hints are used: Spark broadcasts a side only when its size is under
the session's threshold, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import column, quote_name


def has_values(values: Mapping[str, Any]) -> Column:
    """Build a predicate that matches all the given column values, bound as literals. It never evaluates to null."""
    return reduce(
        and_,
        (column(name).eqNullSafe(value) for name, value in values.items()),
        F.lit(True),
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on identically named join keys, using null-safe equality.

    Adaptive query execution can split a skewed partition of ``rows`` only if both sides of the join come directly
    from a shuffle, which is not the case when ``lookup`` was just grouped by the same keys. The null-safe comparison
    hashes differently from the grouping, so ``lookup`` gets its own shuffle and skew handling still applies.
    """
    aliases = {name: f"_key_{position}" for position, name in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(
            f"{quote_name(name)} <=> {alias}" for name, alias in aliases.items()
        )
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears at least once in ``other``."""
    return lookup_join(
        rows, other.select(*map(column, keys)).distinct(), keys, "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not appear in ``other``."""
    return lookup_join(
        rows, other.select(*map(column, keys)).distinct(), keys, "left_anti"
    )


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates``, plus the ``existing`` rows whose key is not in ``updates``."""
    return anti_join(existing, updates, keys).unionByName(updates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first), with optional per-key ``aggregates``.

    Ties are broken by the greatest values in the remaining columns, so the result is independent of partitioning.
    Uses an aggregation rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    return _select_row_per_key(
        rows, keys, F.max(_ordering_struct(rows, keys, order)), aggregates
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``. The counterpart of :func:`last_per_key`."""
    return _select_row_per_key(
        rows, keys, F.min(_ordering_struct(rows, keys, order)), aggregates
    )


def _ordering_struct(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    return F.struct(
        *(
            column(name)
            for name in dict.fromkeys([*order, *rows.columns])
            if name not in keys
        )
    )


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], row_agg: Column, aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = rows.groupBy(*map(column, keys)).agg(row_agg.alias("_row"), *agg_exprs)
    original_cols = [
        quote_name(name) if name in keys else f"_row.{quote_name(name)}"
        for name in rows.columns
    ]
    return aggregated.select(*original_cols, *aggregates)
