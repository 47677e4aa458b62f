from __future__ import annotations

import hashlib
import zlib

import duckdb
import pytest

import corpus_pipeline
from tallyhouse.llm import queries, queries_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_are_kept,
    apply_random_edits,
    collect_in_id_order,
    generate_text,
    table,
    write_corpus,
)
from tests.support import to_multiset, get_sample_data_path

QUERIES = [
    queries.token_round_trip,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.near_duplicates,
    queries.shard_placement,
    queries.personal_data,
    queries.trigram_scores,
    queries.language_predictions,
]
SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_text = generate_text(1, 300)
    benchmark_text = generate_text(2, 30)
    # The email address is synthetic.
    pii_text = f"{generate_text(3, 80)} sam@mail.example"
    texts = [
        clean_text,
        apply_random_edits(clean_text, 0, 2),
        "| # " * 100,
        f"{generate_text(4, 100)} {benchmark_text}",
        pii_text,
        generate_text(5, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, clean_text), (None, clean_text)]
    result = sorted(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, rows, [(1, benchmark_text)])
        ).collect()
    )
    assert [(row.doc_id, row.text) for row in result] == [
        (0, clean_text),
        (4, f"{generate_text(3, 80)} [EMAIL]"),
        (5, texts[5]),
    ]
    assert all(row.n_chars == len(row.text) for row in result)
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    texts = [generate_text(6, 60), *EDGE_CASE_TEXTS]
    result_df = stage(spark, table(spark, texts), write_corpus(tmp_path, []))
    assert collect_in_id_order(result_df, "text") == (
        texts[:1] if name == "quality_rules" else texts
    )
    assert_other_columns_are_kept(result_df)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


def test_reports_match_hand_computed_values(spark, tmp_path):
    # The IP address is synthetic.
    text = "Hello world 1.2.3.4"
    empty_hash = sha256("")
    data_dir = write_corpus(
        tmp_path, [(1, text, "en"), (None, None, None)], [(7, "hello, WORLD")]
    )
    expected = {
        queries.token_round_trip: [
            (9, sha256("15496 995 352 13 17 13 18 13 19"), sha256(text)),
            (0, empty_hash, empty_hash),
        ],
        queries.repeated_passages: [(19, 0, 0, sha256(text)), (0, 0, 0, empty_hash)],
        queries.quality_verdicts: [
            (3, 17, 0, 0, 0, True, False),
            (0, 0, 0, 0, 0, True, False),
        ],
        queries.benchmark_overlap: [
            (6, 2, 1, sha256("7"), True),
            (0, 0, 0, empty_hash, False),
        ],
        queries.near_duplicates: [(1, 1, True), (0, None, True)],
        queries.shard_placement: [
            (27, zlib.crc32(text.encode()), "key"),
            (8, 0, "key"),
        ],
        queries.personal_data: [
            (0, 1, 0, 0, sha256("ip:12:19"), "ip:12:19"),
            (0, 0, 0, 0, empty_hash, ""),
        ],
        queries.trigram_scores: [(True, 4, 1, 1), (False, 1, 1, 1)],
        queries.language_predictions: [(False, "en", 1.0), (False, "und", 0.0)],
    }
    for query, (expected_for_text, expected_for_null) in expected.items():
        rows = [
            row[: len(expected_for_text) + 1]
            for row in query(spark, data_dir).collect()
        ]
        assert to_multiset(rows) == to_multiset(
            [(1, *expected_for_text), (None, *expected_for_null)]
        ), query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_sample_data_path("sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query])
        result_df = query(spark, data_dir)
        assert (result_df.columns, to_multiset(result_df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )
