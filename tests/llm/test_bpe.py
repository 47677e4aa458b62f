from __future__ import annotations

import base64
import functools
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import DEFAULT_RANKS_FILE, SPLIT_PATTERN, Tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_in_id_order, generate_text, table
from tests.support import get_final_plan


@functools.cache
def both(
    leaf_bytes: int, name: str = DEFAULT_RANKS_FILE
) -> tuple[Tokenizer, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer.from_file(path, leaf_bytes=leaf_bytes), reference


def assert_matches_tiktoken(
    texts: list[str], leaf_bytes: int, name: str = DEFAULT_RANKS_FILE
) -> None:
    tokenizer, reference = both(leaf_bytes, name)
    token_ids = tokenizer.encode_block(pa.array([text.encode() for text in texts]))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode_block(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("leaf_bytes", [1, 5, 512])
@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(
        st.text("aet's lv\n\t0=é😀\x1c\x85\xa0", max_size=200), min_size=1, max_size=8
    )
)
def test_tokenization_is_independent_of_leaf_size(leaf_bytes, texts):
    assert_matches_tiktoken(texts, leaf_bytes)


@pytest.mark.parametrize("name", [DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_full_vocabulary_matches_tiktoken(name):
    tokens = both(5, name)[1].token_byte_values()
    assert_matches_tiktoken(
        [token.decode(errors="ignore") for token in tokens], 5, name
    )


def test_windows_expand_over_long_unbroken_runs():
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_001))
    assert_matches_tiktoken(
        [
            "a" * 20_001,
            "x" + "ab" * 9_999,
            "=" * 4_099,
            " " * 3_001 + "x",
            "0" * 5_003,
            letters,
        ],
        512,
    )


def test_dataframe_round_trip_with_edge_case_long_and_duplicate_texts(spark):
    tokenizer, reference = both(512)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 400_000),
        generate_text(2, 50),
        generate_text(2, 50),
    ]
    df = (
        table(spark, texts)
        .withColumn("ids", tokenizer.encode("text"))
        .withColumn("back", tokenizer.decode("ids"))
    )
    assert collect_in_id_order(df, "ids") == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert collect_in_id_order(df, "back") == [(text or "").encode() for text in texts]
    assert get_final_plan(df.filter(F.size("ids") > 1)).count("encode_block(") == 1


def test_handles_empty_input_and_null_token_ids(spark):
    tokenizer, _ = both(512)
    assert table(spark, []).select(tokenizer.encode("text")).collect() == []
    assert (
        spark.range(1)
        .select(tokenizer.decode(F.lit(None).cast("array<int>")))
        .first()[0]
        == b""
    )
