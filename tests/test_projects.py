from __future__ import annotations

import json

from tallyhouse.cli import main
from tallyhouse.operators.job_graph import JobGraph
from tallyhouse.plans.projects import define_jobs
from tests.support import to_multiset, list_data_files, write_files


def test_each_job_definition_has_either_schedule_or_parents(spark, tmp_path):
    projects = [
        {
            "project": "shop",
            "children": {"load": ["derive", "derive", None], "lone": []},
            "commands": {"load": "go"},
        },
        {
            "project": "shop",
            "children": {"Fix": ["derive"], "loop": ["loop"], "unset": None},
        },
        {
            "project": "hr",
            "children": {"derive": ["load"]},
            "commands": {"unknown": "never"},
        },
    ]
    write_files(tmp_path, {"projects.json": "\n".join(map(json.dumps, projects))})
    assert (
        main(
            [
                "--warehouse",
                str(tmp_path),
                "define",
                str(tmp_path / "projects.json"),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    jobs = [
        json.loads(line)
        for path in list_data_files(tmp_path / "out")
        for line in path.read_text().splitlines()
    ]
    assert sorted(jobs, key=lambda job: job["name"]) == [
        {"name": "hr-derive", "command": "echo dummy", "schedule": "R10//P"},
        {"name": "hr-load", "command": "echo dummy", "parents": ["hr-derive"]},
        {"name": "shop-Fix", "command": "echo dummy", "schedule": "R10//P"},
        {
            "name": "shop-derive",
            "command": "echo dummy",
            "parents": ["shop-Fix", "shop-load"],
        },
        {"name": "shop-load", "command": "go", "schedule": "R10//P"},
        {"name": "shop-lone", "command": "echo dummy", "schedule": "R10//P"},
        {"name": "shop-loop", "command": "echo dummy", "parents": ["shop-loop"]},
        {"name": "shop-unset", "command": "echo dummy", "schedule": "R10//P"},
    ]


def test_graph_export_yields_only_jobs_and_edges_within_projects(spark):
    lines = ["link,a-1,b-1", "link,a-2,loose", "link,a-3,a", "link,a-4", "node,loose"]
    lines += ["link,-,-x-y", "node,a-,a-result"]
    projects_df = JobGraph(
        spark.createDataFrame([(line,) for line in lines], "line string")
    ).project_maps()
    expected = [("", "-", []), ("", "-x-y", ["-"]), ("a", "a-", [])]
    assert to_multiset(
        define_jobs(projects_df).select("project", "name", "parents")
    ) == to_multiset(expected)
