"""Expressions for splitting, joining and formatting strings."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: either double-quoted with embedded quotes doubled, or unquoted and not starting with a quote.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Names from file headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_name(name))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(text != "", text)


def is_null_or_empty(text: Column) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not empty."""
    return text.isNull() | (text == "")


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line on every separator, without unquoting or trimming the fields."""
    return F.split(line, re.escape(separator))


def join_fields(values: Sequence[Column], separator: str) -> Column:
    """Join values into a delimited line, writing nulls as empty fields."""
    return F.array_join(
        F.array(*(value.cast("string") for value in values)), separator, ""
    )


def fields_to_columns(fields: Column, names: Sequence[str]) -> list[Column]:
    """Map fields to named columns by position. Empty and missing fields become null; extra fields are ignored."""
    return [
        null_if_empty(F.get(fields, position)).alias(name)
        for position, name in enumerate(names)
    ]


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split a string at the first separator. The second part is null if there is no separator."""
    parts = F.split(text, re.escape(separator), 2)
    return F.get(parts, 0), F.get(parts, 1)


def has_valid_csv_quoting(line: Column) -> Column:
    """Check whether every quoted field in a CSV line is closed and ends at its closing quote."""
    return line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z")


def split_quoted_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them. The line must have valid quoting."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.transform(
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
        ),
        unquote,
    )
    return F.when(line.contains('"'), fields).otherwise(split_fields(line))


def format_key_value(name: Column | str, value: Column, null: str = "null") -> Column:
    """Format a ``name=value`` pair, using the ``null`` argument as the placeholder for null values."""
    return F.concat(
        F.lit(name), F.lit("="), F.coalesce(value.cast("string"), F.lit(null))
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order. The array is empty if none match."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_compact(names.cast("array<string>"))
