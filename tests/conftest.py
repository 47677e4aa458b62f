from __future__ import annotations

from contextlib import contextmanager

import pytest

from tallyhouse.session import create_local_session
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.support import get_sample_data_path, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        # Results must not depend on the session time zone, so test in one with a UTC offset and daylight saving.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


class Datasets(dict):
    """Mapping of dataset names to directories. The sample dataset path is resolved lazily."""

    def __missing__(self, name: str) -> str:
        return get_sample_data_path({"sample": "sf0.001"}[name])


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory) -> Datasets:
    return Datasets(
        awkward=write_dataset(
            tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
        ),
        empty=write_dataset(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Force large-input query plans on small data: file splits, shuffle joins and no partition coalescing."""
    large_input_conf = {
        "spark.sql.files.maxPartitionBytes": "2048",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(large_input_conf):
        yield
