"""Benchmark decontamination using word-level Wu-Manber multi-pattern search.

A cursor points to the last word of a candidate match. The block of words ending there is looked up in the shift table
to find how far the cursor can advance without missing a window. When the shift is zero, the suffix and prefix block
hashes select candidate windows, which are then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.functions.text import column
from tallyhouse.llm.arrays import (
    factorize_rows,
    to_list_array,
    parent_indices,
    concat_ranges,
    hash_rows,
)
from tallyhouse.llm.texts import Words, map_texts
from tallyhouse.scratch import materialize

# Words are runs of digits, letters and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Cursors start this many words apart and advance together.
_LANE_WORDS = 128
_MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def match_benchmark(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    output_col: str = "overlap",
    window_size: int = 13,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Add benchmark matches as ``struct(n_words, hit_words, item_ids)`` in ``output_col``, replacing it if present.

    ``items`` must have ``item_id`` and ``text`` columns. Searches for every run of ``window_size`` words in an item, or
    the whole item if it is shorter, ignoring ASCII case and punctuation. ``hit_words`` holds the positions of document
    words covered by any match, and ``item_ids`` holds the distinct ids of the matched items, sorted as strings.

    Null and empty texts have no words in either input. Items with a null id count toward ``hit_words`` but are omitted
    from ``item_ids``. Each document row is evaluated independently, without truncation or deduplication.

    The benchmark is shipped to the tasks to avoid shuffling documents. It is split into partitions verified to hold at
    most ``part_bytes``, excluding their largest item. Each partition requires one pass over the documents.
    """
    df = docs.select(
        F.struct("*").alias("doc"),
        F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>").alias("found"),
    )
    for partition_id, partition in enumerate(
        _iter_benchmark_partitions(items, part_bytes)
    ):
        df = materialize(df) if partition_id else df
        matches = map_texts(
            F.col("doc")[text_col],
            BenchmarkIndex(partition, window_size).search,
            _MATCH_SCHEMA,
        )
        df = df.withColumn("new", matches).select(
            "doc", let(F.col("new"), _merge_with_previous_matches).alias("found")
        )
    other_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() != output_col.lower()
    ]
    return df.select(*other_cols, F.col("found").alias(output_col))


def is_contaminated(overlap_col: str = "overlap", percent: int = 5) -> Column:
    """Return whether benchmark matches cover at least one word and at least ``percent`` percent of a document's words."""
    n_matched = F.size(column(overlap_col)["hit_words"]).cast("long")
    return (n_matched > 0) & (
        100 * n_matched >= percent * column(overlap_col)["n_words"]
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text", percent: int = 5
) -> DataFrame:
    """Filter out contaminated rows, preserving all original columns."""
    df = match_benchmark(
        docs.select(F.struct("*").alias("row"), column(text_col).alias("text")), items
    )
    return df.filter(~is_contaminated(percent=percent)).select("row.*")


def _merge_with_previous_matches(new: Column) -> Column:
    def sorted_union(name: str) -> Column:
        return F.sort_array(
            F.coalesce(F.array_union(F.col("found")[name], new[name]), new[name])
        ).alias(name)

    return F.struct(
        new["n_words"].alias("n_words"),
        sorted_union("hit_words"),
        sorted_union("item_ids"),
    )


def _iter_benchmark_partitions(
    items: DataFrame, part_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    items = (
        items.filter("text IS NOT NULL")
        .selectExpr("string(item_id) AS item_id", "binary(text) AS text")
        .distinct()
    )
    size = F.expr("octet_length(text) + coalesce(octet_length(item_id), 0)")
    n_partitions = 1
    while True:
        partition = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
        max_size = (
            items.groupBy(partition)
            .agg((F.sum(size) - F.max(size)).alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )
        if (max_size or 0) <= part_bytes:
            return (
                items.filter(partition == partition_id).collect()
                for partition_id in range(n_partitions)
            )
        n_partitions = n_partitions * max_size // part_bytes + 1


class BenchmarkIndex:
    """Search index of benchmark windows, with separate tables per length so short items do not limit every shift."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_size: int):
        ids = pa.array(
            [item_id for item_id, _ in items], pa.string()
        ).dictionary_encode()
        self._item_ids = ids.dictionary
        item_codes = ids.indices.fill_null(-1).to_numpy()
        words = Words(
            pa.array([content for _, content in items], pa.binary()), _SEPARATORS
        )
        hashes = words.hashes()
        encoded_words = words.spelled(np.arange(words.bounds[-1])).dictionary_encode()
        n_words = np.diff(words.bounds)
        lengths = np.minimum(n_words, window_size)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, n_words - length + 1, 0)
            starts = concat_ranges(words.bounds[:-1], n_windows)
            self._tables.append(
                _WindowIndex(
                    length,
                    starts,
                    np.repeat(item_codes, n_windows),
                    hashes,
                    encoded_words,
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item ids for each text in a block."""
        words = Words(texts, _SEPARATORS)
        hashes, offsets = words.hashes(), words.bounds
        is_hit = np.zeros(len(hashes), bool)
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            starts, windows = table.occurrences(words, hashes)
            docs = np.searchsorted(offsets, starts, "right") - 1
            within_doc = starts + table.length <= offsets[docs + 1]
            for i in range(table.length):
                is_hit[starts[within_doc] + i] = True
            matches.append(table.items_of(docs[within_doc], windows[within_doc]))

        pairs = np.hstack(matches)
        docs, items = pairs[:, factorize_rows(pairs)[0]]
        item_ids = to_list_array(
            self._item_ids.take(items), np.searchsorted(docs, np.arange(len(offsets)))
        )
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        hit_words = to_list_array(
            (hits - offsets[parent_indices(np.diff(hit_offsets))]).astype(np.int32),
            hit_offsets,
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), hit_words, item_ids],
            ["n_words", "hit_words", "item_ids"],
        )


class _WindowIndex:
    """Shift table, hash buckets and window-to-item mapping for the distinct windows of one length."""

    def __init__(
        self,
        length: int,
        starts: np.ndarray,
        items: np.ndarray,
        hashes: np.ndarray,
        encoded_words: pa.Array,
    ):
        self.length = length
        self._block = min(3, (length + 1) // 2)
        self._spelled = encoded_words
        word_codes = encoded_words.indices.to_numpy()
        first_indices, windows = factorize_rows(
            word_codes[starts + offset] for offset in range(length)
        )
        self._starts = starts[first_indices]

        window_item_pairs = np.stack([windows, items])[:, items >= 0]
        window_ids, self._items = window_item_pairs[
            :, factorize_rows(window_item_pairs)[0]
        ]
        self._item_bounds = np.searchsorted(
            window_ids, np.arange(len(first_indices) + 1)
        )

        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << max(16, (8 * len(first_indices)).bit_length()),
            min(max_shift, 255),
            np.uint8,
        )
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._slots(hashes, self._starts + length - 1 - shift)] = shift

        keys = self._bucket_keys(hashes, self._starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def _block_hashes(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_rows(hashes[ends - offset] for offset in range(self._block))

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(hashes, ends).view(np.int64) & len(self._shifts) - 1

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix and prefix hashes into one key, so large buckets use binary search instead of a linear scan."""
        suffix = self._block_hashes(hashes, starts + self.length - 1)
        return suffix << 32 | self._block_hashes(hashes, starts + self._block - 1) >> 32

    def _possible_starts(self, hashes: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(hashes), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends) - self.length + 1

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window id of every match in a block."""
        starts = self._possible_starts(hashes)
        keys = self._bucket_keys(hashes, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        windows = self._by_key[concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            expected = self._spelled.take(
                self._starts[windows] + offset
            ).dictionary_decode()
            is_match = pc.equal(words.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            windows = windows[is_match]
        return starts, windows

    def items_of(self, docs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Expand (document, window) matches into (document, item) pairs, returned as a two-row array."""
        distinct_indices = factorize_rows([docs, windows])[0]
        item_starts = self._item_bounds[windows[distinct_indices]]
        n_items = self._item_bounds[windows[distinct_indices] + 1] - item_starts
        return np.stack(
            [
                np.repeat(docs[distinct_indices], n_items),
                self._items[concat_ranges(item_starts, n_items)],
            ]
        )
