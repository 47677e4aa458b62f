from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.suffixes import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_are_kept,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import to_multiset


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for text, data in zip(texts, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                text,
                (
                    deduplicated,
                    [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, ids=None, length=200, **options):
    result_df = remove_duplicate_substrings(
        table(spark, texts, ids), length=length, **options
    )
    assert to_multiset(result_df.select("text", "deduplicated")) == to_multiset(
        brute_force(texts, length)
    )
    return result_df


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=300), st.integers(1, 70))
def test_suffix_array_is_sorted_to_requested_depth(text, depth):
    prefixes = [
        text[start : start + depth]
        for start in build_suffix_array(np.frombuffer(text.encode(), np.uint8), depth)
    ]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))


def test_handles_shared_passages_copies_and_length_boundaries(spark):
    passage = generate_text(1, 80, "fr")
    letters = "".join(random.Random(0).choices("abcdefgh", k=400))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 60)} {passage} {generate_text(-seed - 100, 30)}"
            for seed in range(10, 14)
        ),
        *(apply_random_edits(generate_text(2, 300), seed, 3) for seed in range(3)),
        *(f"{delimiter}{letters[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{letters[200:]}{delimiter}" for delimiter in "34"),
        *(
            "z" * 200,
            "y" * 201,
            "xw" * 101,
            "vut" * 67,
            "short twice",
            "short twice",
            "\x00" * 300,
        ),
        f"{generate_text(3, 50)}|{generate_text(4, 40)}|{generate_text(3, 50)}",
    ]
    assert_other_columns_are_kept(assert_matches_brute_force(spark, texts))


def test_matches_respect_document_boundaries_and_ignore_ids(spark):
    full_text = generate_text(5, 45)
    assert_matches_brute_force(
        spark,
        [full_text[:150], full_text[150:], full_text, *[generate_text(6, 60)] * 2],
        ids=[None, None, 1, 1, 1],
    )


@pytest.mark.parametrize("length, bucket_runs", [(12, 2), (30, 4096), (200, 3)])
def test_splitting_skewed_buckets_preserves_matches(
    spark, as_if_large, length, bucket_runs
):
    rng = random.Random(length)
    shared_line = generate_text(7, 22)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    texts += [
        f"{generate_text(rng.randrange(30), 9)} {shared_line} {generate_text(rng.randrange(30), 9)}"
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark,
        texts + [generate_text(8, 70)] * 50,
        length=length,
        bucket_runs=bucket_runs,
    )


def test_handles_text_spanning_multiple_chunks(spark):
    long_text = generate_text(9, 100_000)
    assert_matches_brute_force(
        spark,
        [
            long_text + long_text[262_000:262_400],
            long_text[524_200:524_500],
            "q" * 300_000,
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
