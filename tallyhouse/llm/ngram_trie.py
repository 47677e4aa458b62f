"""A compact n-gram trie, stored level by level and queried in place from a memory-mapped file.

Each level's nodes are sorted by parent, then word ID, and stored as two Elias-Fano encoded monotone sequences: pointers
to each parent's first child, and labels, which are word IDs offset by the last label under the preceding parents. A
child lookup is therefore one successor search relative to its context. Node values are quantized to one-byte codes
that index a 256-entry codebook.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, fields

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs

from tallyhouse.llm.arrays import sizes_to_offsets, row_change_mask
from tallyhouse.llm.elias_fano import EliasFano
from tallyhouse.sources.folders import resolve_task_file_system

MISSING = -1
_N_CODES = 256


class NgramTrie:
    """A trie whose levels are stored as named arrays. Level 0 holds the children of the root, which is node 0."""

    def __init__(self, arrays: Mapping[str, np.ndarray] | None = None):
        self._arrays = dict(arrays or {})

    def add_level(
        self,
        level: int,
        n_parents: int,
        parents: np.ndarray,
        words: np.ndarray,
        **node_values: np.ndarray,
    ):
        """Add a level of nodes, which must be sorted by parent and word, along with named values for each node."""
        pointers = np.searchsorted(parents, np.arange(n_parents + 1))
        labels = np.cumsum(
            np.where(row_change_mask(parents), words + 1, np.diff(words, prepend=0))
        )
        for name, values in (("pointers", pointers), ("labels", np.append(0, labels))):
            self._arrays |= {
                f"{level}.{name}.{field}": array
                for field, array in asdict(EliasFano.of(values)).items()
            }
        for name, values in node_values.items():
            (
                self._arrays[f"{level}.{name}.codes"],
                self._arrays[f"{level}.{name}.table"],
            ) = quantise(values)

    def children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or ``MISSING`` if there is none.

        Parents may also be ``MISSING``. Sorted queries are faster because adjacent duplicates share a lookup.
        """
        pointers = self._sequence(f"{level}.pointers")
        labels = self._sequence(f"{level}.labels")
        is_new_query = row_change_mask(parents, words)
        child_nodes = np.full(is_new_query.sum(), MISSING)
        has_parent = parents[is_new_query] != MISSING
        parents = parents[is_new_query][has_parent]
        words = words[is_new_query][has_parent]

        is_new_parent = row_change_mask(parents)
        parent_indices = np.cumsum(is_new_parent) - 1
        bases = labels[pointers[parents[is_new_parent]]]
        ends = pointers[parents[is_new_parent] + 1]
        positions, is_equal = labels.successor(bases[parent_indices] + words + 1)
        child_nodes[has_parent] = np.where(
            is_equal & (positions <= ends[parent_indices]), positions - 1, MISSING
        )
        return child_nodes[np.cumsum(is_new_query) - 1]

    def numbers(
        self, level: int, name: str, nodes: np.ndarray, default: np.ndarray | float
    ) -> np.ndarray:
        """Return the dequantized ``name`` value of each node, or ``default`` for missing nodes."""
        values = np.array(np.broadcast_to(default, nodes.shape), np.float64)
        present = nodes != MISSING
        values[present] = self._arrays[f"{level}.{name}.table"][
            self._arrays[f"{level}.{name}.codes"][nodes[present]]
        ]
        return values

    def _sequence(self, name: str) -> EliasFano:
        return EliasFano(
            *(self._arrays[f"{name}.{field.name}"] for field in fields(EliasFano))
        )

    def save(self, uri: str) -> None:
        """Write the header length, a JSON header describing the arrays, and the array data, each 8-byte aligned."""
        header = json.dumps(
            [
                [name, array.dtype.str, len(array)]
                for name, array in self._arrays.items()
            ]
        ).encode()
        fs, path = resolve_task_file_system(uri)
        with fs.open_output_stream(path, compression=None) as stream:
            for content in (
                len(header).to_bytes(8, "little"),
                header,
                *(a.tobytes() for a in self._arrays.values()),
            ):
                stream.write(content + bytes(-len(content) % 8))

    @classmethod
    def open(cls, uri: str) -> NgramTrie:
        """Memory-map a saved trie, or read it fully into memory if it is not on a local file system."""
        fs, path = resolve_task_file_system(uri)
        is_local = isinstance(fs, arrow_fs.LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
            data = memoryview(source.read_buffer())
        header_size = int.from_bytes(data[:8], "little")
        header: Sequence = json.loads(bytes(data[8 : 8 + header_size]))
        sizes = np.array(
            [
                8 + header_size,
                *(np.dtype(dtype).itemsize * count for _, dtype, count in header),
            ]
        )
        starts = sizes_to_offsets(sizes + -sizes % 8)[1:]
        return cls(
            {
                name: np.frombuffer(data, dtype, count, start)
                for (name, dtype, count), start in zip(header, starts)
            }
        )


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize values into 256 equal-width bins and return the one-byte codes and a codebook of bin means."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(0, np.float32)
    codes = (
        (values - values.min()) * ((_N_CODES - 1) / (np.ptp(values) or 1)) + 0.5
    ).astype(np.uint8)
    return codes, (
        np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
    ).astype(np.float32)
