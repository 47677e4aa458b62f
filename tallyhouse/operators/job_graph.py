"""Job dependency analysis for a scheduler export.

Lines have the form ``node,<job>,<last result>,<state>`` or ``link,<parent>,<child>``, and jobs are named
``<project>-<category>-<name>``. Lines are unordered, may be duplicated, and are never trimmed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fields_to_columns, split_fields, split_once
from tallyhouse.operators import graphs
from tallyhouse.operators.keyed import lookup_join, anti_join

_NAMED_NODE_PATTERN = r"\Anode,(\w+)-(\w+)-([^,]*)"


def extract_project(job: Column) -> Column:
    """Return the part of the job name before the first hyphen, or null if there is no hyphen."""
    return F.when(job.contains("-"), F.substring_index(job, "-", 1))


@dataclass(frozen=True)
class JobGraph:
    """A job dependency graph backed by a DataFrame of export rows with a ``line`` column."""

    lines: DataFrame

    @classmethod
    def from_children(cls, jobs: DataFrame) -> JobGraph:
        """Build a graph from ``(job, children)`` rows not yet in a scheduler, declaring every referenced job."""
        job = F.col("job")
        children = F.array_compact(F.coalesce("children", F.array()))
        nodes = F.transform(
            F.array_prepend(children, job), lambda name: F.concat(F.lit("node,"), name)
        )
        links = F.transform(
            children, lambda child: F.concat(F.lit("link,"), job, F.lit(","), child)
        )
        names = F.concat_ws(" ", job, children)
        invalid_name_error = F.raise_error(
            F.concat(F.lit("a job name cannot hold a comma: "), names)
        )
        lines = F.when(names.contains(","), invalid_name_error).otherwise(
            F.concat(nodes, links)
        )
        return cls(jobs.select(F.explode(lines).alias("line")))

    def _fields(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        fields = lines.select(
            *passthrough_cols, split_fields(F.col("line")).alias("fields")
        )
        return fields.select(
            *passthrough_cols,
            *fields_to_columns(F.col("fields"), ["tag", "job", "third"]),
        )

    def _nodes(self) -> DataFrame:
        nodes = self._fields(self.lines.filter(F.col("line").startswith("node,")))
        return nodes.selectExpr("job AS node", "third AS result").filter(
            "node IS NOT NULL"
        )

    def links(self) -> DataFrame:
        """Return ``(parent, child)`` for each complete link line."""
        links = self._fields(self.lines.filter(F.col("line").startswith("link,")))
        return links.selectExpr("job AS parent", "third AS child").dropna()

    def _jobs(self) -> DataFrame:
        """Return ``(node, parent)`` for every job reference in a single scan. Only a link's child has a parent."""
        lines = self._fields(self.lines).filter("job IS NOT NULL")
        lines = lines.filter("tag = 'node' OR (tag = 'link' AND third IS NOT NULL)")
        references = lines.selectExpr(
            "stack(2, job, NULL, if(tag = 'link', third, NULL), job) AS (node, parent)"
        )
        return references.filter("node IS NOT NULL")

    def project_maps(self) -> DataFrame:
        """Return ``(project, children)`` rows that together map each project's jobs to their children.

        Job names omit the project prefix. Each line produces its own row, so row size does not grow with the project.
        Jobs without a project and cross-project links are excluded.
        """
        lines = self._fields(self.lines)
        (project, job), (child_project, child) = split_once(
            F.col("job"), "-"
        ), split_once(F.col("third"), "-")
        is_link = (
            (F.col("tag") == "link") & child.isNotNull() & (child_project == project)
        )
        children = F.create_map(
            job, F.when(is_link, F.array(child)).otherwise(F.array())
        )
        entries = lines.filter(job.isNotNull() & (is_link | (F.col("tag") == "node")))
        return entries.select(project.alias("project"), children.alias("children"))

    def project_records(self, project: str) -> DataFrame:
        """Return ``(line_no, tag, job, child)`` for the project's nodes and outgoing links. Requires numbered lines."""
        line = F.col("line")
        in_project = line.startswith(f"node,{project}-") | line.startswith(
            f"link,{project}-"
        )
        records = self._fields(self.lines.filter(in_project), "line_no")
        return records.selectExpr(
            "line_no", "tag", "job", "if(tag = 'link', third, NULL) AS child"
        )

    def hierarchy(self) -> DataFrame:
        """Return the distinct projects (``depth`` 1), their categories (2) and the jobs in each category (3)."""
        levels = ["project", "category", "job"]
        parts = [
            F.regexp_extract("line", _NAMED_NODE_PATTERN, group).alias(name)
            for group, name in enumerate(levels, 1)
        ]
        names = self.lines.filter(F.col("line").rlike(_NAMED_NODE_PATTERN)).select(
            *parts
        )
        depth = (3 - F.grouping("category") - F.grouping("job")).alias("depth")
        return (
            names.groupingSets([levels[:1], levels[:2], levels], *levels)
            .agg(depth)
            .select("depth", *levels)
        )

    def plan(self) -> DataFrame:
        """Return each job's ``project``, sorted ``parents`` and ``kind``: dependent with parents, else scheduled."""
        parents = F.sort_array(F.collect_set("parent")).alias("parents")
        jobs = self._jobs().groupBy(F.col("node").alias("job")).agg(parents)
        kind = F.when(F.size("parents") > 0, "dependent").otherwise("scheduled")
        return jobs.select(
            "job",
            extract_project(F.col("job")).alias("project"),
            kind.alias("kind"),
            "parents",
        )

    def start_jobs(self) -> DataFrame:
        """Return the root jobs that trigger each project: those with children but no parent within the project."""
        links = (
            self.links()
            .withColumn("project", extract_project(F.col("parent")))
            .filter("project IS NOT NULL")
        )
        roles = links.selectExpr(
            "project", "stack(2, parent, false, child, true) AS (job, is_child)"
        )
        jobs = roles.groupBy("project", "job").agg(F.bool_or("is_child").alias("waits"))
        return jobs.filter("NOT waits").drop("waits")

    def removal_impact(self) -> DataFrame:
        """For each project, return the external jobs that would lose parents if it were removed, flagging orphans."""
        links = self.links().distinct()
        dependencies = links.groupBy(
            extract_project(F.col("parent")).alias("project"),
            F.col("child").alias("job"),
        )
        impact = dependencies.agg(F.count("*").alias("n_parents_lost"))
        totals = impact.groupBy("job").agg(F.sum("n_parents_lost").alias("n_parents"))
        external = impact.filter(
            F.col("project").isNotNull()
            & ~extract_project(F.col("job")).eqNullSafe(F.col("project"))
        )
        return lookup_join(external, totals, ["job"]).withColumn(
            "orphaned", F.expr("n_parents_lost = n_parents")
        )

    def undeclared_jobs(self) -> DataFrame:
        """Return the jobs that appear in links but have no node line, with their parent and child counts."""
        endpoints = (
            self.links()
            .distinct()
            .selectExpr("stack(2, parent, 0, 1, child, 1, 0) AS (node, up, down)")
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("up").alias("n_parents"), F.sum("down").alias("n_children")
        )
        return anti_join(degrees, self._nodes(), ["node"]).withColumnRenamed(
            "node", "job"
        )

    def run_levels(self) -> DataFrame:
        """Return each job's topological level (``wave``) and whether it is ``blocked`` by a cycle."""
        levels = graphs.waves(self._jobs(), self.links())
        return levels.selectExpr("node AS job", "wave", "wave IS NULL AS blocked")

    def failure_impact(self) -> DataFrame:
        """Return failed jobs and their descendants, with the nearest ``failed_job`` and its distance in ``hops``."""
        impacted = graphs.nearest_sources(
            self._nodes().filter("result = 'failure'"), self.links()
        )
        return impacted.toDF("job", "failed_job", "hops")

    def components(self) -> DataFrame:
        """Return each job's connected component, which can be moved or removed independently of the others."""
        return graphs.components(self._jobs(), self.links()).toDF(
            "job", "component", "component_size"
        )

    def cycles(self) -> DataFrame:
        """Return the jobs with circular dependencies, grouped by strongly connected component."""
        return graphs.cycles(self.links()).toDF("job", "cycle_id", "cycle_size")
