"""Handing texts to NumPy in blocks of bounded size, and cutting them into words there."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    eight_byte_view,
    mix64,
    concat_ranges,
)

BLOCK_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"


def to_utf8(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


def content_hash(content: Column) -> Column:
    """128 bits of SHA-256, which stand for a text in joins and groups."""
    return F.coalesce(F.unhex(F.substring(F.sha2(content, 256), 1, 32)), F.lit(b""))


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut an array into runs of whole texts within ``block_bytes``. A longer text is a block of its own."""
    bounds, first = get_binary_buffers(texts)[1], 0
    while first < len(texts):
        last = max(
            first + 1,
            int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1,
        )
        yield slice(first, last)
        first = last


def map_texts(
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``compute`` to blocks of UTF-8 texts, in which null is empty."""

    def by_block(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in block_slices(texts, block_bytes)]
        )

    by_block.__name__ = compute.__name__
    # The mark only keeps the optimizer from copying the call into every filter and column that uses its result.
    return F.arrow_udf(by_block, return_type).asNondeterministic()(to_utf8(text))


class Words:
    """The words of a block of texts with A-Z in lower case: the runs of bytes between ASCII ``separators``.

    The space always separates. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        contents = texts.to_pylist()
        folding = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._data = np.frombuffer(
            b" ".join([b"", *contents, b" " * 7]).translate(folding), np.uint8
        )
        in_word = self._data != ord(" ")
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.bounds = np.searchsorted(
            self._edges[::2],
            sizes_to_offsets([len(content) + 1 for content in contents]),
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        starts, ends = self._edges[::2], self._edges[1::2]
        n_chunks = (ends - starts + 7) >> 3
        at = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        left = (np.repeat(ends, n_chunks) - at).astype(np.uint64)
        chunks = eight_byte_view(self._data)[at] << (64 - 8 * np.minimum(left, 8))
        return np.add.reduceat(
            mix64(mix64(chunks) + left), sizes_to_offsets(n_chunks)[:-1]
        )

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """The bytes of the words at some positions."""
        return to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        ).take(2 * positions)
