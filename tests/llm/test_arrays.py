from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    factorize_rows,
    encode_varints,
    segment_sums,
    decode_varints,
)
from tallyhouse.llm.elias_fano import EliasFano
from tallyhouse.llm.texts import Words, block_slices
from tests.llm.corpora import lower_ascii, split_words

relaxed_settings = settings(deadline=None, database=None)
numbers = st.integers(0, 300) | st.integers(0, 2**50)


@relaxed_settings
@given(st.lists(st.lists(numbers)))
def test_varint_round_trip_and_segment_sums(segments):
    values = np.array(sum(segments, []), np.int64)
    offsets = sizes_to_offsets([len(segment) for segment in segments])
    decoded, decoded_offsets = decode_varints(encode_varints(values, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )
    assert segment_sums(values, offsets).tolist() == list(map(sum, segments))


@relaxed_settings
@given(st.lists(st.tuples(numbers, numbers, numbers), min_size=1))
def test_factorize_rows_handles_composite_key_overflow(rows):
    first_indices, ranks = factorize_rows(np.array(rows * 2).T)
    assert [(rows * 2)[i] for i in first_indices] == sorted(set(rows))
    assert ranks.tolist() == [sorted(set(rows)).index(row) for row in rows * 2]


@relaxed_settings
@given(st.lists(numbers, max_size=300).map(sorted), st.lists(numbers))
def test_elias_fano_lookup_and_successor_match_sorted_list(values, extra_targets):
    encoded = EliasFano.of(np.array(values, np.int64))
    targets = values + extra_targets
    assert encoded[np.arange(len(values))].tolist() == values
    indices, is_equal = encoded.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_bits_per_value_stay_near_log2_of_mean_gap():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 200_000))
    encoded = EliasFano.of(values)
    assert (
        8
        * (encoded.lows.nbytes + encoded.highs.nbytes + encoded.ones_before.nbytes)
        / len(values)
        < 14
    )
    assert (encoded[np.arange(len(values))] == values).all()


@relaxed_settings
@given(st.lists(st.text("aAbé \t\n\x00", max_size=40), min_size=1))
def test_words_and_hashes_match_regex_tokenization(texts):
    block = Words(pa.array(texts).cast(pa.binary()))
    expected = [split_words(lower_ascii(text)) for text in texts]
    all_words = [word.encode() for doc_words in expected for word in doc_words]
    assert np.diff(block.bounds).tolist() == list(map(len, expected))
    assert block.spelled(np.arange(len(all_words))).to_pylist() == all_words
    assert (
        len(set(zip(all_words, block.hashes().tolist())))
        == len(set(all_words))
        == len(set(block.hashes().tolist()))
    )


def test_oversized_text_gets_separate_block():
    blocks = block_slices(pa.array([b"ab", b"cd", b"too long", None, b"e"]), 4)
    assert [(block.start, block.stop) for block in blocks] == [(0, 2), (2, 3), (3, 5)]
