"""Shingling, MinHash LSH banding, and odd sketches of MinHash samples."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    row_change_mask,
    to_list_array,
    mix64,
    hash_rows,
)
from tallyhouse.llm.texts import Words, map_texts

_SHINGLE_BATCH_SIZE = 512
_TEXT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` is a single shingle,
    and a text with no words has an empty set, which matches nothing. Shingles are stored as 64-bit hashes.

    The LSH bands and the sketch threshold are chosen so that each has a false negative rate of at most ``miss`` for
    pairs exactly at the similarity threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_samples: int = 256
    sketch_words: int = 16
    miss: float = 1e-6

    def __post_init__(self):
        if not (self.shingle_words >= 1 and 0 < self.percent <= 100):
            raise ValueError("shingles need a word, and percent must lie in 1..100")

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss``, which minimizes false positives."""
        for rows in range(self.n_samples, 0, -1):
            if (1 - (self.percent / 100) ** rows) ** (
                self.n_samples // rows
            ) <= self.miss:
                return rows
        raise ValueError(
            f"{self.n_samples} samples are too few for {self.percent} percent"
        )

    @property
    def most_flipped_bits(self) -> int:
        """The maximum Hamming distance allowed between sketches of similar texts, at two bits per differing sample."""
        n = self.n_samples
        p_match = self.percent / 100
        tail_prob = 0.0
        for n_mismatches in range(n, -1, -1):
            tail_prob += (
                math.comb(n, n_mismatches)
                * (1 - p_match) ** n_mismatches
                * p_match ** (n - n_mismatches)
            )
            if tail_prob > self.miss:
                break
        return 2 * n_mismatches

    def shingles(self, text: Column | str) -> Column:
        """Return the text's full set of shingle hashes as a sorted array."""
        return map_texts(text, self.shingle_block, "array<long>")

    def signature(self, text: Column | str) -> Column:
        """Return ``struct(n_shingles, bands, sketch)``: the set size, one LSH bucket per band, and the odd sketch."""
        return map_texts(
            text,
            self.sign_block,
            "n_shingles long, bands array<long>, sketch array<long>",
        )

    def estimate(self, left_sketch: Column | str, right_sketch: Column | str) -> Column:
        """Estimate Jaccard similarity from the Hamming distance between two sketches.

        Shared samples cancel out in the XOR, so the bits encode only differences and accuracy is highest near 1.
        """
        bit_counts = F.zip_with(
            left_sketch,
            right_sketch,
            lambda left, right: F.bit_count(left.bitwiseXOR(right)),
        )
        return self._estimate(F.aggregate(bit_counts, F.lit(0), lambda acc, x: acc + x))

    def may_be_alike(
        self, left_sketch: Column | str, right_sketch: Column | str
    ) -> Column:
        """Check whether the estimated similarity is high enough for the pair to remain a candidate."""
        return self.estimate(left_sketch, right_sketch) >= self._estimate(
            F.lit(self.most_flipped_bits)
        )

    def _estimate(self, hamming_distance: Column) -> Column:
        n_bits = 64 * self.sketch_words
        return F.greatest(
            F.lit(0.0),
            1 + n_bits / (4 * self.n_samples) * F.ln(1 - 2 * hamming_distance / n_bits),
        )

    def are_alike(self, n_shared, n_left, n_right):
        """Check whether the exact Jaccard similarity meets the threshold, given columns or arrays of set sizes."""
        return 100 * n_shared >= self.percent * (n_left + n_right - n_shared)

    def shingle_block(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`shingles` for a block of texts."""
        shingle_sets = self._sets(texts)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            sizes_to_offsets([len(s) for s in shingle_sets]),
        )

    def sign_block(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`signature` for a block of texts."""
        batch_starts = range(0, len(texts), _TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [
                self._sign(self._sets(texts[i : i + _TEXT_BATCH_SIZE]))
                for i in batch_starts
            ]
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens, width = Words(texts), self.shingle_words
        hashes = tokens.hashes()
        n_windows = max(len(hashes) - width + 1, 0)
        window_hashes = hash_rows(
            hashes[offset : offset + n_windows] for offset in range(width)
        )
        shingle_sets = []
        for start, end in pairwise(tokens.bounds.tolist()):
            if end - start >= width:
                shingles = np.sort(window_hashes[start : end - width + 1])
                shingle_sets.append(shingles[row_change_mask(shingles)])
            else:
                shingle_sets.append(
                    hash_rows(hashes[start:end, None]) if end > start else hashes[:0]
                )
        return shingle_sets

    def _sign(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        seeds = np.arange(self.n_samples, dtype=np.uint64)
        multipliers = (mix64(seeds) | 1).astype(np.uint32)
        min_hashes = np.full((len(shingle_sets), self.n_samples), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for i in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (odd_hashes[i : i + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        samples = mix64(seeds << 32 | min_hashes)

        sizes = np.array([len(s) for s in shingle_sets])
        rows_per_band = self.band_rows
        n_bands = self.n_samples // rows_per_band
        n_bits = 64 * self.sketch_words
        bands = (
            samples[sizes > 0, : n_bands * rows_per_band]
            .reshape(-1, rows_per_band)
            .sum(axis=1)
        )
        bit_indices = (samples % n_bits).view(np.int64) + n_bits * np.arange(
            len(shingle_sets)
        )[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(shingle_sets) * n_bits) & 1
        )
        columns = [
            sizes,
            to_list_array(
                bands.view(np.int64), sizes_to_offsets((sizes > 0) * n_bands)
            ),
            to_list_array(
                np.packbits(parities).view(np.int64),
                np.arange(len(shingle_sets) + 1) * self.sketch_words,
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "bands", "sketch"])
