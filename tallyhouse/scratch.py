"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.folders import Folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    return f"{_scope_folder.get() or _get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch files that this thread wrote inside the block.

    Jobs that publish their result run inside a scope, so a nightly load or a long-running stream does not fill up
    shared storage. DataFrames materialized inside the block cannot be read after it exits.
    """
    with Folder(spark, _get_scratch_root(spark)).temporary_subfolder(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage like ``checkpoint()`` and also gives the planner accurate size statistics. Downstream
    joins then broadcast the result only if it really is small, and size estimates do not compound across iterations.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "rows"))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keeping_only_the_result(
    steps: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch files."""

    @functools.wraps(steps)
    def wrapper(first_df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        result_path = new_scratch_path(first_df.sparkSession, "rows")
        with scratch_scope(first_df.sparkSession):
            return _write_and_read_back(steps(first_df, *args, **kwargs), result_path)

    return wrapper


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute global ``aggregates`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get
