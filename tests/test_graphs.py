from __future__ import annotations

import random
from itertools import pairwise
from unittest import mock

import pytest

from tallyhouse.operators import graphs
from tallyhouse.queries import jobs
from tallyhouse.session import run_concurrently
from tests.sql_pairs import SQL_BY_QUERY
from tests.support import assert_matches_sql, write_dataset

GRAPH_QUERIES = [
    jobs.job_run_levels,
    jobs.job_failure_impact,
    jobs.job_graph_components,
    jobs.job_cycles,
]


def check_graph_queries(spark, base_dir, edges, failed):
    lines = [f"link,{parent},{child}" for parent, child in edges] + [
        f"node,{job},failure" for job in failed
    ]
    data_dir = write_dataset(base_dir, graph_lines=list(enumerate(lines)))
    for query, result in zip(
        GRAPH_QUERIES,
        run_concurrently(spark, lambda query: query(spark, data_dir), GRAPH_QUERIES),
    ):
        assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)


def test_random_graphs_match_reference_sql(spark, tmp_path):
    rng, edges, failed = random.Random(0), [], []
    for graph_id in range(150):
        nodes = [f"{rng.random():.6f}g{graph_id}" for _ in range(rng.randint(1, 14))]
        edges += [
            (rng.choice(nodes), rng.choice(nodes))
            for _ in range(rng.randint(0, 2 * len(nodes)))
        ]
        failed += rng.choices(nodes, k=graph_id % 3)
    check_graph_queries(spark, tmp_path, edges, failed)


@pytest.mark.parametrize("closed", [False, True], ids=["chain", "ring"])
def test_long_paths_converge_in_few_iterations(spark, tmp_path, closed):
    nodes = [f"j{i:03}" for i in range(500)]
    edges = [*pairwise(nodes + nodes[:closed]), ("entry", "j100"), ("j400", "exit")]
    with mock.patch.object(
        graphs, "materialize_and_measure", wraps=graphs.materialize_and_measure
    ) as materialize_spy:
        check_graph_queries(spark, tmp_path, edges, failed=["j001"])
    assert materialize_spy.call_count < 25 * len(GRAPH_QUERIES)
