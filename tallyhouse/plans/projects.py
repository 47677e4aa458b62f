"""Create scheduler projects from parent-to-children dependency maps, with one JSON definition per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import lookup_join
from tallyhouse.scratch import materialize

# The command for jobs that specify none, and the schedule for root jobs as an ISO 8601 repeating interval.
DEFAULT_COMMAND = "echo dummy"
DEFAULT_SCHEDULE = "R10//P"


def define_jobs(
    projects_df: DataFrame,
    commands_df: DataFrame | None = None,
    schedule: str = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Return ``(project, name, command, schedule, parents)`` for each job in the ``(project, children)`` rows.

    ``children`` maps each job to its child jobs by short name, and a large project may split its map across rows.
    Full names are ``<project>-<short name>``; null names are skipped. Only root jobs (those without parents) get the
    ``schedule``. ``commands_df`` has rows ``(project, job, command)``; if a job has several, the minimum is used.
    """

    def qualify_name(job_col: str) -> Column:
        return F.concat("project", F.lit("-"), job_col)

    entries_df = projects_df.select(
        "project", F.explode("children").alias("parent", "children")
    )
    edges_df = entries_df.select(
        "project", "parent", F.explode_outer("children").alias("child")
    )
    job_parents_df = edges_df.selectExpr(
        "project", "stack(2, parent, NULL, child, parent) AS (job, parent)"
    )
    parents = F.sort_array(F.collect_set(qualify_name("parent"))).alias("parents")
    jobs_df = (
        job_parents_df.dropna(subset=["project", "job"])
        .groupBy("project", "job")
        .agg(parents)
    )
    command = F.lit(DEFAULT_COMMAND)
    if commands_df is not None:
        job_commands_df = commands_df.groupBy("project", "job").agg(
            F.min("command").alias("command")
        )
        jobs_df = lookup_join(jobs_df, job_commands_df, ["project", "job"])
        command = F.coalesce("command", command)
    return jobs_df.select(
        "project",
        qualify_name("job").alias("name"),
        command.alias("command"),
        F.when(F.size("parents") == 0, schedule).alias("schedule"),
        "parents",
    )


def create_projects(
    projects_df: DataFrame,
    folder: str,
    commands_df: DataFrame | None = None,
    schedule: str = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Write the jobs from :func:`define_jobs` as JSON lines to a new ``folder``, and return them.

    Each line has ``name``, ``command`` and either ``schedule`` or ``parents``, ready to be sent to the scheduler.
    """
    jobs_df = materialize(define_jobs(projects_df, commands_df, schedule))
    parents = F.when(F.size("parents") > 0, F.col("parents")).alias("parents")
    jobs_df.select("name", "command", "schedule", parents).write.json(
        folder, ignoreNullFields=True
    )
    return jobs_df
