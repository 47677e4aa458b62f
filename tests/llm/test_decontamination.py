from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    match_benchmark,
)
from tallyhouse.llm.texts import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_are_kept,
    collect_in_id_order,
    lower_ascii,
    generate_text,
    table,
)


def split_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force(text: str | None, items: list[tuple], window: int = 13) -> tuple:
    item_ids_by_ngram = {}
    for item_id, content in items:
        words = split_normalized_words(content)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[words[start : start + length]]
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def find_overlaps(items: list[tuple], texts: list[str], window: int) -> list[tuple]:
    index = BenchmarkIndex(
        [(item_id, text.encode()) for item_id, text in items], window
    )
    overlaps = index.search(pa.array([text.encode() for text in texts])).to_pylist()
    return [
        (row["n_words"], row["hit_words"], sorted(row["item_ids"])) for row in overlaps
    ]


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_skip_ahead_search_finds_all_matches_with_small_alphabet(window):
    rng = random.Random(window)
    items = [
        (str(i), " ".join(rng.choices("abc", k=rng.randrange(4, 20))))
        for i in range(12)
    ]
    texts = [
        " ".join(
            rng.choices(["a", "B", "c,", "d", items[i % 12][1]], k=rng.randrange(200))
        )
        for i in range(60)
    ]
    assert find_overlaps(items, texts, window) == [
        brute_force(text, items, window) for text in texts
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda block: np.zeros(block.bounds[-1], np.uint64)
    )
    assert find_overlaps([("1", "a b c"), ("2", "x y z")], ["a x c a b c"], 13) == [
        (6, [3, 4, 5], ["1"])
    ]


@pytest.mark.parametrize("part_bytes", [200, 1 << 20])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(spark, part_bytes):
    long_item = generate_text(1, 30, "fr")
    short_item = generate_text(2, 13)
    items = [
        (9, long_item),
        (9, long_item),
        (10, long_item),
        (2, short_item),
        (3, "Two words"),
        (None, "one"),
        (4, None),
        (5, "?!"),
    ]
    halves = [" ".join(short_item.split()[:6]), " ".join(short_item.split()[6:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        short_item.upper().replace(" ", "-_"),
        long_item,
        long_item,
        f"{generate_text(3, 200_000)} {long_item[40:]}",
    ]
    result_df = match_benchmark(
        table(spark, texts), make_items_df(spark, items), part_bytes=part_bytes
    )
    assert list(map(tuple, collect_in_id_order(result_df, "overlap"))) == [
        brute_force(text, items) for text in texts
    ]
    assert_other_columns_are_kept(result_df)


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    item = generate_text(4, 13)
    docs_df = table(
        spark,
        [
            f"{item} {generate_text(5, 247)}",
            f"{item} {generate_text(5, 248)}",
            None,
            "",
        ],
    )
    docs_df = docs_df.withColumnRenamed("new", "overlap")
    clean_df = drop_contaminated(docs_df, make_items_df(spark, [(1, item)]))
    assert (clean_df.columns, collect_in_id_order(clean_df, "doc_id")) == (
        docs_df.columns,
        [1, 2, 3],
    )


def test_empty_tables(spark):
    assert (
        match_benchmark(table(spark, []), make_items_df(spark, [(1, "a")])).collect()
        == []
    )
    assert collect_in_id_order(
        match_benchmark(table(spark, ["a b"]), make_items_df(spark, [])), "overlap"
    ) == [(2, [], [])]
