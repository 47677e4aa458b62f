"""Queries over the job dependency graph exported by the scheduler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.job_graph import JobGraph
from tallyhouse.plans.projects import create_projects
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.warehouse import Warehouse


def _read_job_graph(spark: SparkSession, data_dir: str) -> JobGraph:
    return JobGraph(read_table(spark, data_dir, "graph_lines"))


def project_job_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each job as scheduled or dependent and list its parent jobs."""
    return _read_job_graph(spark, data_dir).plan()


def create_project_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each project's scheduler job definitions, with a command and either a schedule or parent jobs."""
    definitions_dir = Warehouse.scratch(spark).folder("scheduler.definitions")
    return create_projects(
        _read_job_graph(spark, data_dir).project_maps(), definitions_dir
    )


def project_start_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root jobs that must be triggered to run each project in full."""
    return _read_job_graph(spark, data_dir).start_jobs()


def project_graph_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node and link records needed to inspect or remove the ``shop`` project."""
    return _read_job_graph(spark, data_dir).project_records("shop")


def project_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each project, find jobs in other projects that would lose some or all parents if it were removed."""
    return _read_job_graph(spark, data_dir).removal_impact()


def job_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy of projects, categories and jobs."""
    return _read_job_graph(spark, data_dir).hierarchy()


def undeclared_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs referenced in dependencies but missing from the scheduler. Their downstream jobs never start."""
    return _read_job_graph(spark, data_dir).undeclared_jobs()


def job_run_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each job a topological level and flag jobs blocked by a cycle."""
    return _read_job_graph(spark, data_dir).run_levels()


def job_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job blocked by a failure, with the nearest failed job and its distance in hops."""
    return _read_job_graph(spark, data_dir).failure_impact()


def job_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakly connected components of the job graph."""
    return _read_job_graph(spark, data_dir).components()


def job_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependency cycles. Jobs in a cycle can never start."""
    return _read_job_graph(spark, data_dir).cycles()
