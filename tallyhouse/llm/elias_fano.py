"""Elias-Fano encoding of sorted integers, with random access and successor search on the compressed data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import eight_byte_view

_PACK_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class EliasFano:
    """Compressed sequence where low bits are bit-packed and each high part ``h`` sets bit ``h + index`` of a bit vector.

    Uses about ``2 + log2(max_value / size)`` bits per value. The arrays may be views of a memory-mapped file.
    """

    shape: np.ndarray
    """The number of values and the number of low bits per value."""
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray
    """The number of set bits before each 64-bit word of ``highs``."""

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of non-negative integers below 2**57."""
        size = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        lows = []
        for start in range(0, size, _PACK_BATCH_SIZE):
            octets = (
                values[start : start + _PACK_BATCH_SIZE]
                .astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)
            )
            lows.append(
                np.packbits(
                    np.unpackbits(octets, axis=1, bitorder="little")[:, :width],
                    bitorder="little",
                )
            )
        bits = np.zeros(((max_value >> width) + size + 2 + 63) // 64 * 64, bool)
        bits[(values >> width) + np.arange(size)] = True
        highs = np.packbits(bits, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(highs)
        lows = np.concatenate([*lows, np.zeros(8, np.uint8)])
        return cls(
            np.array([size, width]),
            lows,
            highs,
            popcounts.cumsum(dtype=np.uint32) - popcounts,
        )

    def __len__(self) -> int:
        return int(self.shape[0])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = (
            _select_set_bits(self.highs, self.ones_before.astype(np.int64), indices)
            - indices
        )
        return high << int(self.shape[1]) | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``len(self)`` if none) and an exact-match mask.

        Values sharing a high part lie between two zeros in the bit vector, so only their low bits are binary searched.
        """
        width = int(self.shape[1])
        n_bits = 64 * len(self.highs)
        zeros = ~self.highs
        zeros_before = np.arange(0, n_bits, 64) - self.ones_before
        high = np.minimum(targets >> width, n_bits - len(self) - 1)
        low = targets & (1 << width) - 1
        starts = np.where(
            high > 0,
            _select_set_bits(zeros, zeros_before, np.maximum(high - 1, 0)) - high + 1,
            0,
        )
        ends = _select_set_bits(zeros, zeros_before, high) - high

        active = np.flatnonzero(starts < ends)
        left, right = starts[active], ends[active]
        while len(active):
            middle = (left + right) >> 1
            is_less = self._low(middle) < low[active]
            left = np.where(is_less, middle + 1, left)
            right = np.where(is_less, right, middle)
            starts[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
        return starts, (starts < ends) & (self._low(starts) == low)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        bit_offsets = indices * width
        return (
            eight_byte_view(self.lows, "<i8")[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << width) - 1
        )


def _select_set_bits(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the position of the set bit with each rank by locating its 64-bit word and binary searching within it."""
    index = np.searchsorted(ones_before, ranks, "right") - 1
    word = words[index]
    remaining = (ranks - ones_before[index]).astype(np.uint8)
    offset = np.zeros(len(index), np.uint8)
    for half_width in (32, 16, 8, 4, 2, 1):
        lower_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
        in_upper_half = (remaining >= lower_popcount).view(np.uint8)
        remaining -= lower_popcount * in_upper_half
        offset += half_width * in_upper_half
        word >>= half_width * in_upper_half
    return 64 * index + offset
