"""Compare every exact query with a SQL or brute-force reference on the sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.queries import browse, records, sheets, streams
from tests import brute_force
from tests.sql_pairs import SQL_BY_QUERY
from tests.support import assert_same_rows, run_duckdb

BRUTE_FORCE_BY_QUERY = {
    sheets.workbook_intake_audit: brute_force.workbook_audit,
    sheets.scan_workbook_cells: brute_force.workbook_cells,
    sheets.workbook_kpi_facts: brute_force.workbook_facts,
    browse.flatten_report_trees: brute_force.flat_report_values,
    records.replay_author_edits: brute_force.author_log_outcomes,
    records.replay_book_edits: brute_force.book_log_outcomes,
    sheets.workbook_cell_rejects: brute_force.workbook_rejects,
    streams.stream_workbook_scores: brute_force.latest_workbook_scores,
}

on_each_dataset = pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Yield a (columns, rows) future per selected case. Small queries are latency-bound, so run them concurrently."""

    def run_query(query, dataset):
        result_df = query(spark, datasets[dataset])
        return result_df.columns, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["dataset"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@on_each_dataset
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, datasets, query, dataset):
    columns, rows = results[query, dataset].result()
    expected_columns, expected_rows = run_duckdb(SQL_BY_QUERY[query], datasets[dataset])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert bool(rows) == (dataset != "empty")


@on_each_dataset
@pytest.mark.parametrize("query", BRUTE_FORCE_BY_QUERY)
def test_query_matches_brute_force(results, datasets, query, dataset):
    _, rows = results[query, dataset].result()
    assert_same_rows(rows, BRUTE_FORCE_BY_QUERY[query](datasets[dataset]))
    assert bool(rows) == (dataset != "empty")
