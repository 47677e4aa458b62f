"""Tests for the query plans and code paths used by large and skewed tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tallyhouse.operators import graphs
from tallyhouse.plans.deliveries import load_folder
from tallyhouse.plans.loads import PartitionLoad
from tallyhouse.queries import browse, derive, dimensions, jobs, records, scores
from tallyhouse.queries.warehouse import delimited_round_trip, sql_category_revenue
from tallyhouse.sources.dataset import ORDER_FIELDS
from tests.support import (
    to_multiset,
    list_data_files,
    get_final_plan,
    write_dataset,
    write_files,
)


@pytest.mark.parametrize(
    "query, expected",
    [
        (browse.list_categories, "ReadSchema: struct<category:string>"),
        (browse.report_lookup, "(report,overall)"),
        (sql_category_revenue, "GreaterThanOrEqual(pay_date,2015-11-01)"),
        (scores.top_bottlers, "EqualTo(channel,Total)"),
        (jobs.project_graph_records, "StringStartsWith(line,node,shop-)"),
    ],
)
def test_filters_and_projections_are_pushed_down(spark, datasets, query, expected):
    assert expected in get_final_plan(query(spark, datasets["sample"]))


def test_derived_columns_avoid_shuffles_and_python_udfs(spark, datasets):
    assert not re.search(
        "Exchange|Python",
        get_final_plan(derive.derive_chained_amounts(spark, datasets["sample"])),
    )


def test_large_partition_is_split_across_files_and_small_partition_is_not(
    warehouse, settings, tmp_path, as_if_large
):
    body = "day,n\n" + "".join(
        f"{i % 100 if i % 3 else 'sale'},{i}\n" for i in range(6000)
    )
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        load_folder(
            warehouse,
            PartitionLoad("ods.t", {"p": 0}),
            write_files(tmp_path, {"a.csv": body}),
        )
    n_files = {
        day: len(list_data_files(f"{warehouse.folder('ods.t')}/p_key={day}"))
        for day in ["sale", *range(100)]
    }
    assert n_files["sale"] > 1 == min(n_files.values())
    assert warehouse.read("ods.t").count() == 6000


def test_high_degree_node_does_not_cause_join_explosion(spark):
    edges = spark.range(20_000).selectExpr(
        "stack(2, 'in' || id, 'hub', 'hub', 'out' || id) AS (parent, child)"
    )
    wave_sizes = graphs.waves(graphs.endpoints(edges), edges).groupBy("wave").count()
    assert to_multiset(wave_sizes) == to_multiset([(0, 20_000), (1, 1), (2, 20_000)])


@pytest.mark.parametrize(
    "query", [dimensions.orders_with_product_keys, delimited_round_trip]
)
def test_partitioned_output_is_clustered_regardless_of_input_partitioning(
    spark, settings, tmp_path, query
):
    data_dir = write_dataset(tmp_path, product_dim=[(1, "", "1", None, None, "toys")])
    partition_expr = (
        "concat('p_date=', if(id % 3 = 0, 'sale', string(id % 40))) AS prt_path"
    )
    orders = spark.range(12_000, numPartitions=16).selectExpr(
        partition_expr, *(f"string(id) AS {name}" for name in ORDER_FIELDS)
    )
    orders.write.parquet(f"{data_dir}/order_lines.parquet", "overwrite")
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.shuffle.partitions": "200",
    }
    with settings(large_table_conf):
        n_files = Counter(
            path.split("/")[-2].partition("=")[2]
            for path in query(spark, data_dir).inputFiles()
        )
    assert n_files.pop("sale") > 1 and 40 == len(n_files) <= n_files.total() < 50
