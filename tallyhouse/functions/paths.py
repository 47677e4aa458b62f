"""Expressions for file paths and the ``name=value/name=value`` partition paths stored in the ``prt_path`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import format_key_value, null_if_empty

PARTITION_PATH = "prt_path"

# Suffixes that make Spark's readers treat a file as compressed or as still being copied.
_RESERVED_SUFFIX_PATTERN = (
    r"(?i)\.(?=(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|br|_COPYING_)(?![^/]))"
)


def build_partition_path(values: Mapping[str, Column]) -> Column:
    """Build ``k1=v1/k2=v2`` with values unescaped and nulls left blank. The path is empty without partition columns."""
    return F.concat_ws(
        "/", *(format_key_value(name, value, null="") for name, value in values.items())
    )


def parse_partition_path(
    path: Column, partition_cols: Sequence[str]
) -> dict[str, Column]:
    """Parse a path from :func:`build_partition_path` back into partition values.

    A malformed path still needs its own partition, so it becomes the first value, prefixed with a comma. Staged
    fields cannot contain commas, so no batch can overwrite that partition by accident.
    """
    values, remainder = {}, F.concat(F.lit("/"), path)
    for name, next_name in zip_longest(partition_cols, partition_cols[1:]):
        remainder = F.substr(remainder, F.lit(len(name) + 3))
        values[name] = (
            F.substring_index(remainder, f"/{next_name}=", 1)
            if next_name
            else remainder
        )
        remainder = F.substr(remainder, F.length(values[name]) + 1)
    for first in partition_cols[:1]:
        values[first] = F.when(
            build_partition_path(values) == path, values[first]
        ).otherwise(F.concat(F.lit(","), path))
    return {name: null_if_empty(value) for name, value in values.items()}


def parent_path(path: Column) -> Column:
    """Return the part of the path before the last slash, or null if there is no slash."""
    return F.when(path.contains("/"), F.regexp_replace(path, r"/[^/]*\z", ""))


def ancestor_paths(path: Column) -> Column:
    """Return all ancestor directories of a relative path, outermost first."""
    parts = F.split(parent_path(path), "/")
    ancestors = F.transform(
        parts, lambda _, depth: F.array_join(F.slice(parts, 1, depth + 1), "/")
    )
    return F.coalesce(ancestors, F.array().cast("array<string>"))


def escape_path(path: Column) -> Column:
    """Percent-encode a relative path so that Spark reads the file as is.

    Spark's readers skip names that start with ``_`` or ``.``, reject ``:``, and skip or decompress files by suffix.
    """
    hidden_prefixes = ((r"(?<![^/])_", "%5F"), (r"(?<![^/])\.", "%2E"))
    for pattern, escaped in (
        ("%", "%25"),
        (":", "%3A"),
        *hidden_prefixes,
        (_RESERVED_SUFFIX_PATTERN, "%2E"),
    ):
        path = F.regexp_replace(path, pattern, escaped)
    return path


def unescape_path(path: Column) -> Column:
    """Decode a path encoded by :func:`escape_path`."""
    for escaped, unescaped in (("%2E", "."), ("%5F", "_"), ("%3A", ":"), ("%25", "%")):
        path = F.replace(path, F.lit(escaped), F.lit(unescaped))
    return path
