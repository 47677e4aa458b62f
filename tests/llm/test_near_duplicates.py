from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.minhash import JaccardSimilarity
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_are_kept,
    apply_random_edits,
    lower_ascii,
    generate_text,
    table,
    split_words,
)
from tests.support import to_multiset

STRICT_SIMILARITY = JaccardSimilarity(shingle_words=3, percent=85)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple(split_words(lower_ascii(text)))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts: list[str | None], similarity: JaccardSimilarity) -> list[tuple]:
    shingle_sets, group_ids = [
        shingles(text, similarity.shingle_words) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def make_edge_case_texts() -> list[str | None]:
    numbered_words = [f"w{i}" for i in range(400)]
    long_text = generate_text(3, 60_000)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "two  words",
            "ONE",
            None,
            "",
            long_text,
            apply_random_edits(long_text, 0, 100),
        ),
        # A transitive chain whose endpoints share no shingles, and pairs exactly at and just under 85% similarity.
        *(" ".join(numbered_words[i : i + 100]) for i in range(0, 150, 6)),
        *(
            " ".join(f"{prefix}{i}" for i in range(size))
            for prefix, size in zip("xxyy", (22, 19, 102, 86))
        ),
        # A large cluster with pairs on both sides of the threshold, and dissimilar texts that share one passage.
        *(
            apply_random_edits(
                apply_random_edits(generate_text(1, 150), seed // 2, seed % 7),
                seed + 500,
                1,
            )
            for seed in range(120)
        ),
        *(
            f"{generate_text(2, 120)} {generate_text(seed, 25)}"
            for seed in range(100, 140)
        ),
        *[generate_text(4, 40)] * 60,
    ]


@pytest.mark.parametrize(
    "similarity, tile_shingles",
    [(STRICT_SIMILARITY, 8_000), (JaccardSimilarity(), 500_000)],
)
def test_groups_match_brute_force(spark, as_if_large, similarity, tile_shingles):
    texts = make_edge_case_texts()
    groups_df = near_duplicate_groups(
        table(spark, texts), similarity, tile_shingles=tile_shingles
    )
    assert to_multiset(groups_df) == to_multiset(brute_force(texts, similarity))


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    a, b, c = (generate_text(seed, 200) for seed in (5, 6, 7))
    rows = [
        (None, a),
        (7, apply_random_edits(a, 0, 1)),
        (3, b),
        (3, b),
        (3, apply_random_edits(b, 0, 1)),
        (None, c),
        (8, None),
        (9, None),
    ]
    docs_df = table(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    assert to_multiset(
        near_duplicate_groups(docs_df).drop("n_shingles")
    ) == to_multiset(
        [
            (None, 7, False),
            (7, 7, True),
            *[(3, 3, True)] * 3,
            (None, None, True),
            (8, 8, True),
            (9, 9, True),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, to_multiset(deduplicated_df.select("doc_id"))) == (
        docs_df.columns,
        to_multiset([(7,), (3,), (None,), (8,), (9,)]),
    )
    assert_other_columns_are_kept(deduplicated_df)


def test_odd_sketches_estimate_high_similarity_accurately(spark):
    pairs = [
        (
            generate_text(seed, 400),
            apply_random_edits(generate_text(seed, 400), seed, seed % 12),
        )
        for seed in range(60)
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (generate_text(1, 400), generate_text(2, 400))], "a string, b string"
    )
    pairs_df = pairs_df.select(
        "a",
        "b",
        *(
            STRICT_SIMILARITY.signature(name)["sketch"].alias(f"{name}_sketch")
            for name in "ab"
        ),
    )
    *similar_rows, dissimilar_row = pairs_df.select(
        "a", "b", STRICT_SIMILARITY.estimate("a_sketch", F.col("b_sketch"))
    ).collect()
    shingled_pairs = [
        (shingles(a, 3), shingles(b, 3), estimate) for a, b, estimate in similar_rows
    ]
    errors = [
        abs(estimate - len(a & b) / len(a | b)) for a, b, estimate in shingled_pairs
    ]
    assert sum(errors) / len(errors) < 0.02 and dissimilar_row[2] < 0.3


def test_rows_per_band_depend_on_threshold():
    assert (STRICT_SIMILARITY.band_rows, JaccardSimilarity().band_rows) == (7, 5)
    with pytest.raises(ValueError):
        JaccardSimilarity(percent=0)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
