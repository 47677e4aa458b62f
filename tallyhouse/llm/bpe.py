"""Byte-level BPE tokenization implemented as a binary tree reduction.

Encodings form a monoid: a text's encoding can be computed from the encodings of its halves. A token sequence is a valid
encoding if and only if every adjacent token pair is the encoding of its own bytes. Two halves can therefore be merged
by re-encoding a window around the split point. If the window's first and last tokens are unchanged, every adjacent pair
also occurs in a valid encoding, so no token outside the window can change. Otherwise the window is doubled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    to_list_array,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.texts import map_texts

# Pre-tokenization pattern for the 50,000-token byte-level vocabularies. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_INSIDE_TOKEN = -1
_NO_MERGE = 2**31 - 1
_DECODE_FAN_IN = 64
_BLOCK_BYTES = 2 << 20


class Tokenizer:
    """BPE encoder and decoder using the ranks of a pretrained vocabulary, without special tokens.

    Texts are recursively split into spans of at most ``leaf_bytes``, which affects performance but never the output.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = 512,
    ):
        if leaf_bytes < 1:
            raise ValueError("leaf_bytes must be positive")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._merges = _MergeTable(ranks)
        self._pattern = regex.compile(pattern)
        self._leaf_bytes = leaf_bytes

    @classmethod
    def from_file(cls, path: str | Path | None = None, **options) -> Tokenizer:
        """Load a vocabulary with one Base64 token and rank per line, by default from the TOKENIZER_DIR directory."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            **options,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text has no ids; invalid UTF-8 becomes U+FFFD."""
        return map_texts(text, self.encode_block, "array<int>", _BLOCK_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null input yields no bytes, and an out-of-vocabulary id raises an error."""

        def decode_block(id_lists: pa.Array) -> pa.Array:
            return self.decode_block(id_lists)

        return F.arrow_udf(decode_block, "binary")(ids)

    def encode_block(self, texts: pa.Array) -> pa.Array:
        """Encode a block of UTF-8 texts to token ids, reducing all of their trees together level by level."""
        pieces = [
            self._pattern.findall(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        first_piece_indices = sizes_to_offsets(
            [len(text_pieces) for text_pieces in pieces]
        )
        data, piece_offsets = get_binary_buffers(
            pa.array(pieces, pa.list_(pa.large_string())).values
        )
        del pieces
        offsets = piece_offsets[first_piece_indices]
        tokens = _TreeEncoder(self._merges, data, piece_offsets).encode(
            offsets[:-1], offsets[1:], self._leaf_bytes
        )
        starts = np.flatnonzero(tokens != _INSIDE_TOKEN)
        return to_list_array(tokens[starts], np.searchsorted(starts, offsets))

    def decode_block(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids by concatenating the token bytes in a tree reduction."""
        return pa.concat_arrays(
            [
                self._concatenate(id_lists[i : i + 256])
                for i in range(0, len(id_lists), 256)
            ]
        )

    def _concatenate(self, id_lists: pa.Array) -> pa.Array:
        nodes = self._spellings.take(id_lists.flatten())
        n_nodes = id_lists.value_lengths().fill_null(0).to_numpy()
        while (n_nodes != 1).any():
            n_parents = np.maximum(1, -(-n_nodes // _DECODE_FAN_IN))
            starts = np.repeat(
                sizes_to_offsets(n_nodes)[:-1], n_parents
            ) + _DECODE_FAN_IN * concat_ranges(0, n_parents)
            nodes = pc.binary_join(
                to_list_array(nodes, np.append(starts, len(nodes))), b""
            )
            n_nodes = n_parents
        return nodes


class _MergeTable:
    """Lookup table from token pairs to merged tokens, used to run standard BPE on leaves and windows."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._results = np.array([*pair_ranks.values(), _NO_MERGE], np.int32)

    def _result(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._results[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply all merges to non-empty pieces and return the token starting at each byte, or ``_INSIDE_TOKEN``."""
        tokens = np.full(len(data), _INSIDE_TOKEN, np.int32)
        ids = self._byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        ranks = np.empty(len(data), np.int32)
        stale = np.ones(len(data), bool)
        while len(ids):
            pairs = np.flatnonzero(stale[:-1] | stale[1:])
            ranks[pairs] = self._result(ids[pairs], ids[pairs + 1])
            ranks[offsets[1:] - 1] = _NO_MERGE
            piece_min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            min_ranks = np.repeat(piece_min_ranks, np.diff(offsets))
            active = min_ranks != _NO_MERGE
            tokens[positions[~active]] = ids[~active]

            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            stale = np.zeros(len(ids), bool)
            ids[to_merge], stale[to_merge], active[to_merge + 1] = (
                ranks[to_merge],
                True,
                False,
            )
            remaining = np.flatnonzero(active)
            offsets = np.append(
                np.searchsorted(remaining, offsets[:-1][piece_min_ranks != _NO_MERGE]),
                len(remaining),
            )
            ids = ids[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            stale = stale[remaining]
        return tokens


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
    )
    return pairs[(pairs - run_starts) & 1 == 0]


class _TreeEncoder:
    """Encoder for disjoint spans of ``data`` that stores each token id at the offset of its first byte."""

    def __init__(
        self, merges: _MergeTable, data: np.ndarray, piece_offsets: np.ndarray
    ):
        self._merges, self._data = merges, data
        self._is_wall = np.zeros(len(data) + 1, bool)
        self._is_wall[piece_offsets] = True
        self._tokens = np.zeros(len(data) + 1, np.int32)

    def encode(
        self, starts: np.ndarray, ends: np.ndarray, leaf_bytes: int
    ) -> np.ndarray:
        """Split the spans in half down to leaf size, encode the leaves, and merge the results bottom-up."""
        leaves, levels = [], []
        while len(starts):
            is_leaf = ends - starts <= leaf_bytes
            leaves.append(np.stack([starts, ends])[:, is_leaf & (ends > starts)])
            starts, ends = starts[~is_leaf], ends[~is_leaf]
            midpoints = (starts + ends) // 2
            levels.append((starts, midpoints, ends))
            starts = np.concatenate([starts, midpoints])
            ends = np.concatenate([midpoints, ends])
        for batch in np.array_split(
            np.hstack(leaves), len(self._data) // (_BLOCK_BYTES + 1) + 1, axis=1
        ):
            self._encode_directly(*batch)
        for level in reversed(levels):
            self._join(*level)
        return self._tokens[:-1]

    def _encode_directly(self, starts: np.ndarray, ends: np.ndarray) -> None:
        positions = concat_ranges(starts, ends - starts)
        is_piece_start = self._is_wall[positions]
        is_piece_start[sizes_to_offsets(ends - starts)[:-1]] = True
        offsets = run_offsets(is_piece_start)
        pieces = to_binary_array(self._data[positions], offsets).dictionary_encode()
        data, distinct_offsets = get_binary_buffers(pieces.dictionary)
        tokens = self._merges.apply(data, distinct_offsets)
        self._tokens[positions] = tokens[
            concat_ranges(distinct_offsets[pieces.indices.to_numpy()], np.diff(offsets))
        ]

    def _join(
        self, starts: np.ndarray, midpoints: np.ndarray, ends: np.ndarray
    ) -> None:
        left, right, margin = midpoints, midpoints, 8
        while len(starts):
            left = self._token_start(np.maximum(starts, left - margin), -1)
            last = self._token_start(np.minimum(ends, right + margin) - 1, -1)
            right = self._token_start(last + 1, +1)
            first_token = self._tokens[left]
            last_token = self._tokens[last]
            self._encode_directly(left, right)
            changed = (left > starts) & (self._tokens[left] != first_token)
            changed |= (right < ends) & (self._tokens[last] != last_token)
            starts = starts[changed]
            left = left[changed]
            right = right[changed]
            ends = ends[changed]
            margin = 2 * margin

    def _token_start(self, positions: np.ndarray, step: int) -> np.ndarray:
        while (inside_token := self._tokens[positions] == _INSIDE_TOKEN).any():
            positions = positions + step * inside_token
        return positions
