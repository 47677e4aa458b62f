"""DuckDB SQL fragments shared by the queries in this package."""

from __future__ import annotations

from collections.abc import Sequence

# CTEs: file headers, deliveries whose files all have the same header, and all staged records.
STAGED_RECORDS = r"""
files AS (SELECT path, feed, load_no, regexp_split_to_array(body, '\r?\n') AS lines FROM staged_files),
headers AS (SELECT path, feed, load_no, lines[1] AS header FROM files),
accepted AS (SELECT feed, load_no FROM headers GROUP BY ALL HAVING count(DISTINCT header) = 1),
records AS (
    SELECT *, string_split(line, ',') AS fields
    FROM (SELECT path, feed, load_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
    WHERE line_no > 1 AND line <> ''),
accepted_records AS (SELECT * FROM records JOIN accepted USING (feed, load_no))
"""

# CTE: maps each listed bottler to its group.
BOTTLER_GROUP_LOOKUP = """
group_of AS (
    SELECT bottler, arg_max(bottler_group, list_no) AS bottler_group, count(DISTINCT list_no) AS n_groups
    FROM (SELECT list_no, bottler_group, unnest(members) AS bottler FROM bottler_groups)
    WHERE bottler IS NOT NULL GROUP BY bottler)
"""


def alias_fields(names: Sequence[str]) -> str:
    """Build a select list that aliases a record's fields by position, converting empty strings to null."""
    return ", ".join(
        f"nullif(fields[{position}], '') AS \"{name}\""
        for position, name in enumerate(names, 1)
    )


def is_numeric(expr: str) -> str:
    """Build a SQL predicate that checks whether ``expr`` is a numeric string."""
    return rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def number(expr: str, data_type: str = "DOUBLE") -> str:
    """Build a SQL expression that casts a numeric string to ``data_type``, returning null if invalid."""
    return (
        f"(CASE WHEN {is_numeric(expr)} THEN try_cast(trim({expr}) AS {data_type}) END)"
    )


def day(expr: str) -> str:
    """Build a SQL expression that parses a yyyy-MM-dd string as a date, returning null if invalid."""
    matches_format = (
        rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"(CASE WHEN {matches_format} THEN try_cast({expr} AS DATE) END)"
