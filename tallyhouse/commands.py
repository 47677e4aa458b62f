"""Subcommand implementations for :mod:`tallyhouse.cli`. Each command's docstring is used as its help text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from tallyhouse.functions.dates import to_day
from tallyhouse.functions.text import column
from tallyhouse.operators.browse import distinct_values, selector_trees, where_equal
from tallyhouse.operators.derive import DeriveSpec
from tallyhouse.operators.job_graph import JobGraph
from tallyhouse.plans.deliveries import load_folder
from tallyhouse.plans.derive import derive_table
from tallyhouse.plans.edits import REJECTED_REQUESTS_TABLE, RecordStore
from tallyhouse.plans.loads import FullLoad, LoadStrategy, PartitionLoad
from tallyhouse.plans.merges import MergeLoad
from tallyhouse.plans.payloads import DataSource, parse_payload
from tallyhouse.plans.projects import create_projects
from tallyhouse.plans.refresh import refresh_warehouse
from tallyhouse.plans.regrouping import regroup_reports
from tallyhouse.plans.scheduled import (
    run_dashboard_job,
    run_expression_job,
    run_model_job,
)
from tallyhouse.plans.scorecard import STORE_KEY, publish_scorecard, relational_store
from tallyhouse.queries import all_queries
from tallyhouse.scratch import materialize
from tallyhouse.sources.database import Database
from tallyhouse.sources.landing import build_file_inventory
from tallyhouse.sources.text_tables import read_json_lines
from tallyhouse.sources.warehouse import Warehouse, run_sql

JOB_GRAPH_QUERIES = {
    "plan": JobGraph.plan,
    "starts": JobGraph.start_jobs,
    "hierarchy": JobGraph.hierarchy,
    "waves": JobGraph.run_levels,
    "failures": JobGraph.failure_impact,
    "groups": JobGraph.components,
    "cycles": JobGraph.cycles,
    "removal": JobGraph.removal_impact,
    "undeclared": JobGraph.undeclared_jobs,
}


class CommandError(Exception):
    """Raised when a command's arguments are invalid or refer to a missing resource."""


def build_load_spec(table: str, **settings: Any) -> LoadStrategy:
    """Build a merge load if ``keys`` is given, a partition load if ``partition_by`` is, or else a full load."""
    if "keys" in settings:
        return MergeLoad(table, **settings)
    return (PartitionLoad if "partition_by" in settings else FullLoad)(
        table, **settings
    )


def _read_loaded_table(warehouse: Warehouse, table: str) -> DataFrame:
    if not warehouse.attach(table):
        raise CommandError(f"there is no table {table}")
    return warehouse.read(table)


def _get_database(warehouse: Warehouse) -> Database:
    database = Database.configured(warehouse.spark)
    if database is None:
        raise CommandError("spark.tallyhouse.database.url names no database")
    return database


def _get_single_source(payload: str) -> tuple[str, DataSource]:
    sources = parse_payload(payload)
    if len(sources) != 1:
        raise CommandError(f"the payload must name one table, not {list(sources)}")
    return sources.popitem()


def load(
    warehouse: Warehouse,
    table: str,
    folder: str | None,
    partition_by: Sequence[tuple[str, int]] | None,
    quoted: bool,
    file_format: str,
    **merge_settings: Any,
) -> None:
    """Load a folder of CSV files: overwrite the table, overwrite partitions, or merge by key."""
    settings = merge_settings if merge_settings["keys"] else {}
    if partition_by:
        settings["partition_by"] = dict(partition_by)
    result = load_folder(
        warehouse,
        build_load_spec(table, quoted=quoted, file_format=file_format, **settings),
        folder,
    )
    print(f"loaded {result.n_records} records from {result.n_files} files into {table}")


def refresh(
    warehouse: Warehouse, feeds: Mapping[str, Mapping[str, Any]], folder: str
) -> DataFrame:
    """Load all new batches in FOLDER/<feed>/load_<n> and report the status of each."""
    specs = {feed: build_load_spec(**settings) for feed, settings in feeds.items()}
    return refresh_warehouse(warehouse, specs, folder).orderBy("feed", "load_no")


def derive(
    warehouse: Warehouse,
    source: str,
    target: str,
    spec: Mapping[str, Any],
    partition_by: Sequence[str],
    strict: bool,
) -> None:
    """Derive partitioned JSON features from a loaded table or from Ctrl-A-delimited text."""
    derive_spec = DeriveSpec.parse(spec["fields"], spec.get("assignments", ()))
    derive_table(warehouse, source, target, derive_spec, partition_by, strict)


def sql(
    warehouse: Warehouse,
    statement: str,
    parameters: Sequence[tuple[str, str]],
    tables: Sequence[str],
) -> DataFrame:
    """Run a SQL statement with named parameters (:name)."""
    for name in tables:
        warehouse.attach(name)
    return run_sql(warehouse.spark, statement, dict(parameters))


def describe(warehouse: Warehouse, table: str) -> DataFrame:
    """List a table's columns with their types and comments."""
    _read_loaded_table(warehouse, table)
    return warehouse.describe(table)


def files(warehouse: Warehouse, folder: str) -> DataFrame:
    """List the files and folders in a staging area."""
    return build_file_inventory(warehouse.spark, folder).orderBy("path")


def scorecard(
    warehouse: Warehouse, folder: str, groups: str, sheet: str, store: str
) -> None:
    """Build reports from a folder of workbooks and upsert them into the report store."""
    publish_scorecard(
        warehouse,
        folder,
        warehouse.spark.read.parquet(groups),
        warehouse.table(store),
        sheet,
    )


def browse(warehouse: Warehouse, key: Sequence[str], store: str) -> DataFrame:
    """List the store's categories, a category's reports or a report's selectors, or fetch one report."""
    if len(key) > len(STORE_KEY):
        raise CommandError(
            f"a report is named by {', '.join(STORE_KEY)} and nothing more"
        )
    filtered_df = where_equal(warehouse.table(store).read(), dict(zip(STORE_KEY, key)))
    match STORE_KEY[len(key) :]:
        case ():
            return filtered_df.select("data")
        case ("selector",):
            return (
                selector_trees(filtered_df).select("branch", "tree").orderBy("branch")
            )
        case (level, *_):
            return distinct_values(filtered_df, level).orderBy(level)


def export(warehouse: Warehouse, store: str) -> None:
    """Upsert the report store into the relational database configured by spark.tallyhouse.database.url."""
    relational_store(_get_database(warehouse)).upsert(warehouse.table(store).read())


def regroup(warehouse: Warehouse, groups: str, table: str) -> DataFrame:
    """Reassign reports in the relational database to their bottler's current group and list the changes."""
    store = relational_store(_get_database(warehouse), table)
    return regroup_reports(warehouse, store, warehouse.spark.read.parquet(groups))


def jobs(warehouse: Warehouse, question: str, export: str) -> DataFrame:
    """Query a job dependency graph exported from a scheduler."""
    return JOB_GRAPH_QUERIES[question](
        JobGraph(warehouse.spark.read.text(export).toDF("line"))
    )


def define(
    warehouse: Warehouse, projects: str, folder: str, schedule: str
) -> DataFrame:
    """Write the JSON job definitions that create projects in a scheduler."""
    schema = "project string, children map<string, array<string>>, commands map<string, string>"
    df = warehouse.spark.read.json(projects, schema, mode="FAILFAST")
    return create_projects(
        df,
        folder,
        df.selectExpr("project", "explode(commands) AS (job, command)"),
        schedule,
    )


def summarize(warehouse: Warehouse, payload: str, target: str) -> DataFrame:
    """Run an expression job: summarize trends in the numeric drivers for each target item of a loaded table."""
    table, source = _get_single_source(payload)
    return run_expression_job(
        _read_loaded_table(warehouse, table),
        source,
        order=[],
        output=warehouse.table(target),
    )


def train(
    warehouse: Warehouse, payload: str, target: str, model_folder: str, day: str
) -> DataFrame:
    """Run a model job: train a binary classifier on a feature table and evaluate it on the most recent days."""
    table, source = _get_single_source(payload)
    schema = StructType(
        [
            StructField(field.name, DataType.fromDDL(field.data_type))
            for field in source.columns
        ]
    )
    features_df = read_json_lines(
        warehouse.spark, warehouse.folder(table), schema, partition_by=[day]
    )
    return run_model_job(
        materialize(features_df),
        source,
        to_day(column(day)),
        model_folder,
        warehouse.table(target),
    )


def dashboard(warehouse: Warehouse, orders: str, target: str) -> DataFrame:
    """Run a dashboard job: compute daily sales metrics from a loaded orders table."""
    return run_dashboard_job(
        _read_loaded_table(warehouse, orders), warehouse.table(target)
    )


def edit(
    warehouse: Warehouse, requests: str, authors: str, books: str, run_id: str | None
) -> DataFrame:
    """Replay an edit request log on the authors and books tables with sequential semantics and list each outcome."""
    store = RecordStore(
        *map(warehouse.table, (authors, books, REJECTED_REQUESTS_TABLE)), run_id=run_id
    )
    return store.replay_log(warehouse.spark.read.parquet(requests)).orderBy(
        "request_id"
    )


def query(warehouse: Warehouse, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a dataset folder."""
    return all_queries()[name](warehouse.spark, data_dir)
