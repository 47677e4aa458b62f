"""Bulk operations on parent and child records: listing, paginating, validating, inserting and updating."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.numbering import get_max_id, add_row_numbers

# The default applies when a request specifies no page size. Requested sizes are capped at the maximum.
DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order: Sequence[str],
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add an array of child ``fields`` to each parent, sorted by ``order`` (nulls last); empty without children."""
    sort_exprs = [
        expr for column in order for expr in (F.col(column).isNull(), F.col(column))
    ]
    child_array = F.sort_array(
        F.collect_list(F.struct(*sort_exprs, F.struct(*fields).alias("child")))
    )["child"]
    joined = parents.join(
        children.groupBy(key).agg(child_array.alias(output_col)), key, "left"
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))


def paginate_children(
    children: DataFrame,
    key: str,
    order: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    size: int | None = None,
) -> DataFrame:
    """Paginate each parent's children into ``(<key>, page_no, <output_col>, total)`` rows.

    The ordering matches :func:`nest_children`, but row and task sizes do not grow with a parent's child count.
    """
    null_flags = {f"_lacks_{column}": F.col(column).isNull() for column in order}
    sort_cols = [column for pair in zip(null_flags, order) for column in pair]
    numbered, _ = add_row_numbers(
        children.withColumns(null_flags), [key, *sort_cols], "_row"
    )
    row_ranges = numbered.groupBy(key).agg(
        F.min("_row").alias("_first"), F.count("*").alias("total")
    )
    page_no = F.expr(f"(_row - _first) DIV {_resolve_page_size(size)} + 1").alias(
        "page_no"
    )
    child_array = F.sort_array(
        F.collect_list(F.struct("_row", F.struct(*fields).alias("child")))
    )["child"]
    pages = lookup_join(numbered, row_ranges, [key]).groupBy(key, page_no)
    return pages.agg(child_array.alias(output_col), F.max("total").alias("total"))


def _resolve_page_size(requested: int | None) -> int:
    if requested is not None and requested < 0:
        raise ValueError("a page size cannot be negative")
    return min(requested or DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE)


def get_page(
    df: DataFrame, order: Sequence[str], offset: int = 0, size: int | None = None
) -> DataFrame:
    """Return one page of rows by ``order``, with a 1-based ``row_no`` and the table's ``total`` row count.

    ``order`` should uniquely identify a row. Numbering is range-partitioned, so task size does not grow with the
    offset.
    """
    if offset < 0:
        raise ValueError("an offset cannot be negative")
    size = _resolve_page_size(size)
    numbered, total = add_row_numbers(df, order, "row_no")
    page = numbered.filter(F.col("row_no").between(offset + 1, offset + size))
    return page.select("row_no", *df.columns, F.lit(total).cast("long").alias("total"))


def flag_existing_keys(
    df: DataFrame, existing: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag the rows whose key is in ``existing``. Keys in ``existing`` must be unique and non-null."""
    return lookup_join(
        df, existing.select(key, F.lit(True).alias(flag_col)), [key]
    ).fillna(False, [flag_col])


def flag_duplicate_keys(
    df: DataFrame, existing: DataFrame, key: str, order: str, flag_col: str
) -> DataFrame:
    """Flag the rows whose key already appears in ``existing`` or in an earlier row by ``order``."""
    all_keys = df.select(key, order).unionByName(
        existing.select(key), allowMissingColumns=True
    )
    first_occurrence = F.when(F.count(order) == F.count("*"), F.min(order)).alias(
        "_winner"
    )
    joined = lookup_join(df, all_keys.groupBy(key).agg(first_occurrence), [key])
    return joined.withColumn(flag_col, ~F.col("_winner").eqNullSafe(F.col(order))).drop(
        "_winner"
    )


def assign_ids(
    df: DataFrame, is_accepted: Column, order: str, existing: DataFrame, id_col: str
) -> DataFrame:
    """Assign sequential ids to accepted rows by ``order``, after the maximum in ``existing``. Other rows get null."""
    flagged = df.withColumn("_rejected", ~is_accepted)
    numbered, _ = add_row_numbers(
        flagged, ["_rejected", order], id_col, after=get_max_id(existing, id_col)
    )
    return numbered.withColumn(id_col, F.when(~F.col("_rejected"), F.col(id_col))).drop(
        "_rejected"
    )
