"""Tests for audit and dashboard queries on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.operators.job_graph import JobGraph
from tallyhouse.queries import dimensions, jobs, loads, scheduled, scores, staging
from tallyhouse.sources.dataset import ORDER_FIELDS
from tests.support import to_multiset, write_dataset

NOON = datetime(2016, 3, 1, 12)
GRAPH_LINES = [
    "node,a-x,success",
    "node,b-x,fresh",
    "link,a-x,b-x",
    "link,a-x,b-x",
    "link,a-x,c-x",
    "link,b-x,c-x",
]


def order_line(pay_date: str, **fields: str) -> tuple:
    return (f"p_date={pay_date}", pay_date, *map(fields.get, ORDER_FIELDS[1:]))


def test_partition_load_preview(spark, tmp_path):
    bodies = [
        (1, "h\nmon\nwed"),
        (2, "h\ntue"),
        (2, "other\ntue"),
        (3, "h\nwed\nwed\ntue"),
    ]
    files = [
        (f"{i}.csv", "orders", load_no, NOON, body)
        for i, (load_no, body) in enumerate(bodies)
    ]
    data_dir = write_dataset(
        tmp_path,
        staged_files=files,
        order_lines=list(map(order_line, ["mon"] * 3 + ["tue"] * 2)),
    )
    result = loads.partition_load_preview(spark, data_dir)
    assert {
        (row.load_no, row.prt_path): (row.n_staged, row.n_replaced, row.action)
        for row in result.collect()
    } == {
        (1, "p_date=mon"): (1, 3, "shrink"),
        (1, "p_date=wed"): (1, 0, "create"),
        (3, "p_date=wed"): (2, 1, "replace"),
        (3, "p_date=tue"): (1, 2, "replace"),
    }


def test_show_sales_attribution(spark, tmp_path):
    lines = [
        *[
            order_line(
                "mon",
                user_id="a",
                show_id="7",
                replay_show_id="7",
                quantity="1",
                price="1.005",
            )
        ]
        * 2,
        order_line(
            "mon",
            user_id="b",
            show_id="7",
            preview_show_id="",
            quantity="-1",
            price="5E-1",
        ),
        order_line("tue", user_id="", show_id="07", quantity="N/A", price="3"),
        order_line("tue", user_id="c", quantity="1", price="9"),
    ]
    files = [
        ("1.csv", "shows", 1, NOON, "h\n7,News"),
        ("2.csv", "shows", 2, NOON, "h\n07,Twice\n07,Twice"),
    ]
    data_dir = write_dataset(tmp_path, order_lines=lines, staged_files=files)
    assert to_multiset(
        dimensions.show_sales_attribution(spark, data_dir)
    ) == to_multiset(
        [
            ("7", "live", 1, "News", 3, 2, Decimal("1.52")),
            ("7", "replay", 1, "News", 2, 1, Decimal("2.02")),
            ("07", "live", None, None, 1, 0, Decimal(0)),
        ]
    )


def test_late_staged_files(spark, tmp_path):
    arrivals = [
        ("early", "dau", 1, 0),
        ("late", "dau", 1, 9),
        ("tied", "dau", 2, 5),
        ("next", "dau", 3, 5),
    ]
    files = [
        (path, feed, load_no, NOON.replace(minute=minute), "")
        for path, feed, load_no, minute in arrivals
    ]
    data_dir = write_dataset(
        tmp_path,
        staged_files=[*files, ("other", "shows", 1, NOON.replace(hour=20), "")],
    )
    assert to_multiset(staging.late_staged_files(spark, data_dir)) == to_multiset(
        [("late", "dau", 1, 240)]
    )


def test_surrogate_key_conflicts(spark, tmp_path):
    pairs = [
        (1, "fine"),
        (2, "twice"),
        (2, "twice"),
        (3, "two ids"),
        (4, "two ids"),
        (5, "shared"),
        (5, None),
    ]
    data_dir = write_dataset(
        tmp_path,
        product_dim=[
            (dw_id, "", barcode, None, None, None) for dw_id, barcode in pairs
        ],
    )
    assert to_multiset(
        dimensions.surrogate_key_conflicts(spark, data_dir).select(
            "dw_id", "n_rows", "n_ids", "n_keys"
        )
    ) == to_multiset(
        [(2, 2, 1, 1), (3, 1, 2, 1), (4, 1, 2, 1), (5, 1, 1, 2), (5, 1, 1, 2)]
    )


def test_missing_score_months(spark, tmp_path):
    months = [
        (2015, 11, Decimal(1)),
        (2016, 1, None),
        (2016, 2, Decimal(1)),
        (2016, 3, Decimal(1)),
    ]
    rows = [
        (month, NOON, "B", None, "K", date(year, month, 1), score)
        for year, month, score in months
    ]
    result = scores.missing_score_months(
        spark, write_dataset(tmp_path, kpi_scores=rows)
    )
    assert to_multiset(result) == to_multiset(
        [("B", None, "K", "2015-12", "2016-01", 2)]
    )


def test_project_removal_impact_and_undeclared_jobs(spark, tmp_path):
    data_dir = write_dataset(tmp_path, graph_lines=list(enumerate(GRAPH_LINES)))
    impact = jobs.project_removal_impact(spark, data_dir)
    assert to_multiset(impact) == to_multiset(
        [("a", "b-x", 1, 1, True), ("a", "c-x", 1, 2, False), ("b", "c-x", 1, 2, False)]
    )
    assert to_multiset(jobs.undeclared_jobs(spark, data_dir)) == to_multiset(
        [("c-x", 2, 0)]
    )


def test_job_plan_from_adjacency_lists(spark):
    adjacency_lists = [
        ("p-land", ["p-load", "p-audit"]),
        ("p-load", ["p-audit", None]),
        ("p-alone", None),
    ]
    plan = JobGraph.from_children(
        spark.createDataFrame(adjacency_lists, "job string, children array<string>")
    ).plan()
    assert {row.job: (row.kind, row.parents) for row in plan.collect()} == {
        "p-land": ("scheduled", []),
        "p-alone": ("scheduled", []),
        "p-load": ("dependent", ["p-land"]),
        "p-audit": ("dependent", ["p-land", "p-load"]),
    }


def test_scheduled_dashboard_job(spark, tmp_path):
    lines = [
        order_line(
            "2016-01-01",
            warehouse_id="1",
            user_id="u",
            order_id="a",
            quantity="2",
            price="5",
        ),
        order_line(
            "2016-01-08",
            warehouse_id="1",
            user_id="u",
            order_id="b",
            quantity="-1",
            price="4",
        ),
        order_line(
            "2016-01-08",
            warehouse_id="2",
            user_id="u",
            quantity="3",
            price="3",
            copon_discount_amount="1",
        ),
        order_line("2016-01-08", quantity="N/A", price="100"),
    ]
    result = scheduled.scheduled_dashboard_job(
        spark, write_dataset(tmp_path, order_lines=lines)
    )
    assert to_multiset(result.filter("day = '2016-01-08'").drop("day")) == to_multiset(
        [
            ("1", False, 1, 1, 1, -4, 4, 0, -4, 10),
            ("2", False, 1, 0, 1, 9, 0, 1, 9, None),
            (None, True, 2, 1, 1, 5, 4, 1, 5, 10),
        ]
    )
