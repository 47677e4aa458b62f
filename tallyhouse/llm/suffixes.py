"""Task-local routines for finding duplicate substrings: assigning suffixes to buckets and sorting batches of buckets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import row_change_mask, eight_byte_view, mix64, run_offsets

_INITIAL_DEPTH = 8
_SLICE_SIZE = 1 << 15
_CHUNK_BYTES = 1 << 18
_MAX_WINDOWS = 256
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# Blocks of this size fit in one chunk, so a text is only split when it is alone in its block, always at the same offsets.
ANCHOR_BLOCK_BYTES = _CHUNK_BYTES


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[dict[str, np.ndarray]]:
    """Assign every ``length``-byte window of the texts to an initial bucket, yielding runs of consecutive windows.

    A window's bucket, or ``anchor``, is its minimizer: the q-gram with the smallest hash. Equal windows share an anchor,
    as do most adjacent windows, which can then be shuffled together. A run covers windows ``first`` to ``last`` of text
    ``row``. Its ``weight`` is 2 if it contains its anchor more than once, and so may have internal duplicates; otherwise 1.
    """
    qgram_size = max(1, length // 3)
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        hashes = _hash_qgrams(
            data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1], qgram_size
        )
        indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_min(indexed_hashes, length - qgram_size + 1)
        is_run_start = row_change_mask(minimizers)
        is_run_start[
            offsets[
                (offsets >= chunk_start) & (offsets < chunk_start + len(minimizers))
            ]
            - chunk_start
        ] = True

        run_bounds = run_offsets(is_run_start)
        anchors = hashes[minimizers[run_bounds[:-1]] & _LOW_32_BITS_MASK]
        rows = np.searchsorted(offsets, run_bounds[:-1] + chunk_start, "right") - 1
        first_starts = run_bounds[:-1] + chunk_start - offsets[rows]
        last_starts = (
            np.minimum(run_bounds[1:] + chunk_start - 1, offsets[rows + 1] - length)
            - offsets[rows]
        )
        anchors, rows, first_starts, last_starts = (
            values[first_starts <= last_starts]
            for values in (anchors, rows, first_starts, last_starts)
        )

        merged_bounds = run_offsets(
            row_change_mask(rows, anchors, first_starts // _MAX_WINDOWS)
        )
        yield {
            "row": rows[merged_bounds[:-1]],
            "anchor": anchors[merged_bounds[:-1]].view(np.int64),
            "first": first_starts[merged_bounds[:-1]].astype(np.int32),
            "last": last_starts[merged_bounds[1:] - 1].astype(np.int32),
            "weight": np.minimum(np.diff(merged_bounds), 2).astype(np.int32),
        }


def _hash_qgrams(data: np.ndarray, qgram_size: int) -> np.ndarray:
    hashes, current_width = data.astype(np.uint64), 1
    while current_width < qgram_size:
        step = min(current_width, qgram_size - current_width)
        hashes = hashes[:-step] * (mix64(np.array([current_width])) | 1) + hashes[step:]
        current_width += step
    return mix64(hashes)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of zero-padded ``data``, exact to ``depth`` bytes, using bucket-pointer refinement.

    Suffixes are initially bucketed by their first eight bytes, and each points to its bucket's first slot. An unresolved
    bucket is split by sorting on the pointers ``offset`` bytes ahead. Pointers are updated in place, one slice of
    buckets at a time, so later buckets benefit from earlier splits in the same pass.
    """
    size = len(data)
    prefixes = eight_byte_view(np.pad(data, (0, 7)), ">u8").astype(np.uint64)
    suffixes = np.argsort(prefixes)
    pointers = np.full(size + depth, -1, np.int64)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        is_bucket_start = row_change_mask(sorted_keys)
        pointers[suffixes[slots]] = np.maximum.accumulate(
            np.where(is_bucket_start, slots, 0)
        )
        return slots[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    def refine_buckets(
        slots: np.ndarray, buckets: np.ndarray, offset: int
    ) -> np.ndarray:
        bucket_suffixes = suffixes[slots]
        keys = buckets << 32 | pointers[bucket_suffixes + offset] + 1
        order = np.argsort(keys, kind="stable")
        suffixes[slots] = bucket_suffixes[order]
        return split_buckets(slots, keys[order])

    unresolved_slots, offset = (
        split_buckets(np.arange(size), prefixes[suffixes]),
        _INITIAL_DEPTH,
    )
    while len(unresolved_slots) and offset < depth:
        buckets = pointers[suffixes[unresolved_slots]]
        slice_bounds = [
            *np.unique(np.searchsorted(buckets, buckets[::_SLICE_SIZE])),
            len(buckets),
        ]
        unresolved_slots = np.concatenate(
            [
                refine_buckets(unresolved_slots[start:end], buckets[start:end], offset)
                for start, end in pairwise(slice_bounds)
            ]
        )
        offset *= 2
    return suffixes


def group_equal_windows(
    data: np.ndarray, is_window_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marked window starts in suffix order, and the offsets that delimit groups of equal windows."""
    suffixes = build_suffix_array(data, length)
    starts = suffixes[is_window_start[suffixes]]
    windows = sliding_window_view(data, length)
    is_group_start = np.ones(len(starts), bool)
    for slice_start in range(0, len(starts), _SLICE_SIZE):
        sorted_windows = windows[starts[slice_start : slice_start + _SLICE_SIZE + 1]]
        is_group_start[slice_start + 1 : slice_start + _SLICE_SIZE + 1] = (
            sorted_windows[1:] != sorted_windows[:-1]
        ).any(axis=1)
    return starts, run_offsets(is_group_start)
