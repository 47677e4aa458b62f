"""Restarts and repeated batches. The streams' final results are compared with SQL in test_queries."""

from __future__ import annotations

import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.queries import streams
from tallyhouse.queries.streams_sql import STREAMED_PRODUCTS_WITHOUT_IDS
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.folders import watch_deliveries, watch_files
from tallyhouse.streaming.loads import (
    QUARANTINE_FOLDER,
    DimensionStream,
    PartitionStream,
)
from tallyhouse.streaming.runs import StreamRun, backfill
from tallyhouse.streaming.scores import WorkbookScoreStream
from tallyhouse.streaming.state import Journal, UpsertTable
from tests.brute_force import latest_workbook_scores
from tests.sql_pairs import SQL_BY_QUERY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    list_data_files,
    stopping_before_note,
    table_rows,
    write_files,
)
from tests.workbook_files import make_score_sheet, make_workbook


def make_files_df(spark, *files):
    return spark.createDataFrame(
        files, "path string, load_no int, body string"
    ).coalesce(1)


def check_streamed_products(products, data_dir):
    assert_matches_sql(products.drop("dw_id"), STREAMED_PRODUCTS_WITHOUT_IDS, data_dir)
    rows = products.collect()
    highest = max((row[0] for row in table_rows(data_dir, "product_dim")), default=0)
    new_ids = sorted(row.dw_id for row in rows if row.stored_id is None)
    assert new_ids == list(range(highest + 1, highest + len(new_ids) + 1))
    assert all(row.stored_id in (None, row.dw_id) for row in rows)


@pytest.mark.parametrize("dataset", ["sample", "empty"])
def test_streamed_products_get_consecutive_new_ids(spark, datasets, dataset):
    check_streamed_products(
        streams.stream_merge_products(spark, datasets[dataset]), datasets[dataset]
    )


def test_every_stream_survives_a_stop_between_applying_a_batch_and_saving_its_progress(
    spark, datasets
):
    data_dir, repeated = datasets["awkward"], []

    def backfill_with_repeats(history, start):
        def start_twice(stream):
            first = start(stream)
            first.awaitTermination()
            commits = (
                Path(
                    first._jsq.streamingQuery()
                    .resolvedCheckpointRoot()
                    .removeprefix("file:")
                )
                / "commits"
            )
            batch_id = first.lastProgress.batchId
            for name in (str(batch_id), f".{batch_id}.crc"):
                (commits / name).unlink()
            again = start(stream)
            again.awaitTermination()
            repeated.append(again.lastProgress.batchId == batch_id)
            return again

        backfill(history, start_twice)

    def check(query):
        result = query(spark, data_dir)
        if query is streams.stream_merge_products:
            check_streamed_products(result, data_dir)
        elif query is streams.stream_workbook_scores:
            assert_same_rows(result, latest_workbook_scores(data_dir))
        else:
            assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)

    queries = [query for query in SQL_BY_QUERY if query.__module__ == streams.__name__]
    queries += [streams.stream_merge_products, streams.stream_workbook_scores]
    with mock.patch.object(streams, "backfill", backfill_with_repeats):
        run_concurrently(spark, check, queries)
    assert repeated == [True] * 2 * len(queries)


def test_ids_never_change_and_older_records_never_win(spark, tmp_path):
    stored = spark.sql("SELECT 7L AS dw_id, 'old' AS k, 'kept' AS v")
    job = DimensionStream(
        str(tmp_path / "t"), stored, ["k", "v"], ["k"], StreamRun(str(tmp_path / "run"))
    )
    job.apply(
        make_files_df(spark, ("b", 2, "k,v\nz,newer"), ("c", 2, "K,V\ny,wrong header")),
        0,
    )
    job.apply(make_files_df(spark, ("a", 1, "k,v\nz,older\na,late")), 1)
    assert to_multiset(job.read()) == to_multiset(
        [(7, "old", "kept"), (8, "z", "newer"), (9, "a", "late")]
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "run" / QUARANTINE_FOLDER))
    ) == to_multiset([("c", 2, "K,V\ny,wrong header", 0)])


def test_a_stream_killed_inside_a_batch_picks_it_up_again(spark, tmp_path):
    stored = spark.sql("SELECT 7L AS dw_id, 'old' AS k")
    job = DimensionStream(
        str(tmp_path / "t"), stored, ["k"], ["k"], StreamRun(str(tmp_path / "run"))
    )

    def start_after_a_failure(stream):
        with stopping_before_note("_version.json"), pytest.raises(
            StreamingQueryException
        ):
            job.start(stream).awaitTermination()
        assert to_multiset(job.read()) == to_multiset([(7, "old")])
        return job.start(stream)

    backfill(make_files_df(spark, ("a", 1, "k\nnew")), start_after_a_failure)
    assert to_multiset(job.read()) == to_multiset([(7, "old"), (8, "new")])


def test_a_late_file_joins_its_delivery_and_other_partitions_are_not_rewritten(
    spark, warehouse, tmp_path
):
    table = warehouse.partitioned_table("ods.t", ["p"])
    job = PartitionStream(table, ["day", "v"], {"p": "day"}, StreamRun(str(tmp_path)))
    job.apply(make_files_df(spark, ("a", 2, "day,v\n1,first\n2,alone")), 0)
    second_day = list_data_files(f"{table.folder.path}/p_key=2")
    job.apply(
        make_files_df(
            spark, ("b", 2, "day,v\n1,late"), ("c", 1, "day,v\n1,outdated\n3,only")
        ),
        1,
    )
    job.apply(make_files_df(spark, ("d", 3, "other header\n1,never")), 2)
    assert to_multiset(table.read().select("p", "v")) == to_multiset(
        [("1", "first"), ("1", "late"), ("2", "alone"), ("3", "only")]
    )
    assert second_day and second_day == list_data_files(f"{table.folder.path}/p_key=2")
    _, remembered = Journal(f"{tmp_path}/records", table.read(), ["p"]).meet(
        table.read(), batch_id=3
    )
    assert to_multiset(remembered.drop("batch_id")) == to_multiset(table.read())


def test_upserts_write_only_their_changes_until_they_are_compacted(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path),
        spark.range(50).selectExpr("id", "0 AS v"),
        ["id"],
        buckets=1,
        compact_after=2,
    )
    expected = dict.fromkeys(range(50), 0)
    for step in range(1, 6):
        table.upsert(
            spark.sql(
                f"VALUES ({step - 1}, {step}, false), ({step}, NULL, true) AS (id, v, _deleted)"
            )
        )
        expected[step - 1] = step
        del expected[step]
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert [
        spark.read.parquet(str(version)).count()
        for version in sorted(tmp_path.iterdir())
    ] == [49, 2, 2, 49, 2]
    assert to_multiset(
        UpsertTable(str(tmp_path), table.read().limit(0), ["id"]).read()
    ) == to_multiset(expected.items())


def test_a_watched_feed_is_merged_as_files_land_and_leaves_no_scratch_behind(
    spark, tmp_path
):
    stored = spark.sql("SELECT 7L AS dw_id, 'old' AS k, 'kept' AS v")
    feed = tmp_path / "feed"
    job = DimensionStream(
        str(tmp_path / "t"), stored, ["k", "v"], ["k"], StreamRun(str(tmp_path / "run"))
    )
    scratch_before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    job.start(
        watch_deliveries(spark, write_files(feed, {"load_10/a b.csv": "k,v\né,newer"}))
    ).awaitTermination()
    write_files(feed, {"load_9/deep/z.csv": "k,v\né,older\na,late"})
    os.utime(feed / "load_9/deep/z.csv", (1, 1))
    job.start(watch_deliveries(spark, str(feed))).awaitTermination()
    assert to_multiset(job.read()) == to_multiset(
        [(7, "old", "kept"), (8, "é", "newer"), (9, "a", "late")]
    )
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == scratch_before


def test_the_watched_workbook_with_the_latest_time_wins(spark, tmp_path):
    job = WorkbookScoreStream(
        spark, str(tmp_path / "t"), StreamRun(str(tmp_path / "run"))
    )
    for name, seconds in (("b.xlsx", 200), ("c.xlsx", 100), ("a.xlsx", 300)):
        content = make_workbook(
            {"score": make_score_sheet(["Total_Mar16"], [None, "SH_Retail", seconds])}
        )
        os.utime(
            Path(write_files(tmp_path / "in", {name: content})) / name,
            (seconds, seconds),
        )
    job.start(
        watch_files(spark, str(tmp_path / "in"), files_per_batch=2)
    ).awaitTermination()
    assert to_multiset(job.read()) == to_multiset(
        [("SH", "Retail", "Total", "2016-03", 300.0, "a.xlsx")]
    )


def test_a_batch_of_one_key_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path),
        spark.range(800).selectExpr("id", "0 AS v"),
        ["id"],
        buckets=8,
        compact_after=1,
    )
    for value in (1, 2, 3):
        table.upsert(spark.sql(f"SELECT 5 AS id, {value} AS v"))
    first, change, folded = (
        spark.read.parquet(str(version)) for version in sorted(tmp_path.iterdir())
    )
    assert (first.count(), change.count(), len(folded.inputFiles())) == (
        800,
        1,
        1,
    ) and 50 < folded.count() < 150
    found = table.read_keys(spark.sql("SELECT 5 AS id"))
    assert (to_multiset(found), found.inputFiles()) == (
        to_multiset([(5, 3)]),
        folded.inputFiles(),
    )
    assert to_multiset(table.read().groupBy("v").count()) == to_multiset(
        [(0, 799), (3, 1)]
    )
