"""Shared test helpers for building small datasets and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.dataset import SCHEMAS
from tallyhouse.sources.folders import Folder


def get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write one Parquet file per table and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(str(folder).removeprefix("file:")).rglob("part-*"))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of plain tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and small floating-point differences."""

    def sort_rows(rows: Counter) -> list[tuple]:
        def sort_key(row):
            return repr([v for v in row if not isinstance(v, float)]), [
                f"{v:.6g}" for v in row if isinstance(v, float)
            ]

        return sorted(rows.elements(), key=sort_key)

    def is_close(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = sort_rows(actual - expected)
    missing = sort_rows(expected - actual)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {str(unexpected[:3])[:900]}, missing {str(missing[:3])[:900]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"found {str(actual_row)[:900]}, wanted {str(expected_row)[:900]}"


def run_duckdb(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return run_duckdb(f"SELECT * FROM {table_name}", data_dir)[1]


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_duckdb(statement, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.metrics().contains("shuffleRecordsWritten"):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def stopping_before_note(ending: str):
    """Raise Stopped just before committing a metadata file whose path ends with `ending`."""
    original_write_note = Folder.write_note

    def write_or_crash(folder, name, metadata):
        if f"{folder.path}/{name}".endswith(ending):
            raise Stopped
        original_write_note(folder, name, metadata)

    with mock.patch.object(Folder, "write_note", write_or_crash):
        yield
