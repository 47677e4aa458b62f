from __future__ import annotations

from collections import Counter

import pytest

from tallyhouse.operators.profiles import find_hot_keys
from tallyhouse.queries import profiles
from tests.support import run_duckdb

on_each_dataset = pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])


def check_hot_keys(hot_key_rows, counts: Counter):
    total = counts.total()
    estimates = {key: estimate for key, estimate, _ in hot_key_rows}
    assert all(row[2] == total for row in hot_key_rows)
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    assert all(
        counts[key] >= 0.005 * total >= abs(counts[key] - estimate)
        for key, estimate in estimates.items()
    )


@on_each_dataset
def test_approx_distinct_counts_are_within_tolerance(spark, datasets, dataset):
    count_exprs = ", ".join(
        f"count(DISTINCT nullif({column}, ''))"
        for column in ("user_id", "order_id", "barcode")
    )
    statement = f"SELECT prt_path, count(*), {count_exprs} FROM order_lines GROUP BY ROLLUP (prt_path)"
    exact = {
        path: counts for path, *counts in run_duckdb(statement, datasets[dataset])[1]
    }
    approx = {
        path: counts
        for path, *counts in profiles.approx_partition_profile(
            spark, datasets[dataset]
        ).collect()
    }
    assert approx.keys() == exact.keys()
    for path, (n_rows, *counts) in exact.items():
        assert approx[path][0] == n_rows
        assert approx[path][1:] == [
            pytest.approx(count, rel=0.05, abs=3) if count else 0 for count in counts
        ]


@on_each_dataset
def test_detects_hot_barcodes(spark, datasets, dataset):
    statement = (
        "SELECT barcode, count(*) FROM order_lines WHERE barcode <> '' GROUP BY 1"
    )
    _, counts = run_duckdb(statement, datasets[dataset])
    check_hot_keys(
        profiles.approx_hot_barcodes(spark, datasets[dataset]).collect(),
        Counter(dict(counts)),
    )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 202 = 1 THEN 'warm' ELSE string(id) END AS k"
    df = spark.range(400_000).selectExpr(key_expr)
    counts = Counter(
        "hot" if i % 100 == 0 else "warm" if i % 202 == 1 else str(i)
        for i in range(400_000)
    )
    check_hot_keys(find_hot_keys(df, "k", share=0.01).collect(), counts)


@on_each_dataset
def test_approx_quantiles_are_within_rank_tolerance(spark, datasets, dataset):
    statement = """SELECT kpi, strftime(score_month, '%Y-%m'), list(score ORDER BY score)
                   FROM kpi_scores WHERE score IS NOT NULL GROUP BY ALL"""
    groups = {
        (kpi, month): scores
        for kpi, month, scores in run_duckdb(statement, datasets[dataset])[1]
    }
    for kpi, month, count, *estimates in profiles.approx_score_quantiles(
        spark, datasets[dataset]
    ).collect():
        scores = groups.pop((kpi, month))
        assert count == len(scores)
        for q, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in [
                s
                for rank, s in enumerate(scores, 1)
                if abs(rank - q * count) <= 0.01 * count + 1
            ]
    assert not groups
