"""Exact substring deduplication across a corpus, using a suffix array built bucket by bucket.

1. Assign every suffix to an initial q-gram bucket and compute the bucket sizes. Most buckets hold a single run of
   windows, which proves those windows unique without shuffling any text.
2. Shuffle the text of the remaining buckets by bucket and sort it with bucket-pointer refinement, which makes equal
   windows adjacent.
3. Salt skewed buckets across multiple tasks. Each task resolves its local duplicates and emits one representative
   (``witness``) per distinct window. Witnesses are then counted by content to find duplicates across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import column
from tallyhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    row_change_mask,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.llm.suffixes import (
    ANCHOR_BLOCK_BYTES,
    iter_anchored_runs,
    group_equal_windows,
)
from tallyhouse.llm.texts import block_slices, content_hash, to_utf8
from tallyhouse.operators.keyed import lookup_join

_SORT_BATCH_BYTES = 1 << 18
_RUN_SCHEMA = "key binary, anchor long, first int, last int, weight int"
_SEGMENT_SCHEMA = (
    "key binary, bucket long, is_salted boolean, first int, copies long, content binary"
)
_MATCH_SCHEMA = "key binary, start int, end int, witness binary"
_RESULT_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>"

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    docs: DataFrame,
    text: str = "text",
    output: str = "deduplicated",
    length: int = 200,
    bucket_runs: int = 4096,
) -> DataFrame:
    """Add ``struct(kept, removed)`` as the ``output`` column, replacing any existing column with that name.

    A byte of UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs at another position, in
    the same text or any other. All occurrences are removed, including the first. ``removed`` lists the maximal spans as
    byte offsets, and ``kept`` holds the remaining bytes. A span boundary may split a multi-byte character.

    Null is treated as empty text, and empty input gives empty output. Each row is a separate document regardless of its
    other columns, so duplicate rows count as duplicate text. ``bucket_runs`` limits how much a task sorts at once and
    does not affect the result.
    """
    content = to_utf8(column(text))
    texts_df = docs.select(content_hash(content).alias("key"), content.alias("content"))
    candidate_runs_df = checkpoint_step(
        _find_candidate_runs(texts_df, length, bucket_runs)
    )

    segments_df = lookup_join(texts_df, candidate_runs_df, ["key"], "inner").mapInArrow(
        partial(_extract_segments, length), _SEGMENT_SCHEMA
    )
    bucketed_df = segments_df.repartition("bucket").sortWithinPartitions("bucket")
    matches_df = bucketed_df.mapInArrow(partial(_sort_buckets, length), _MATCH_SCHEMA)
    matches_df = checkpoint_step(
        matches_df.withColumn(
            "witness", F.when(F.isnotnull("witness"), content_hash(F.col("witness")))
        )
    )

    keyed_df = docs.select(
        F.struct("*").alias("doc"), content_hash(content).alias("key")
    )
    keyed_df = lookup_join(
        keyed_df, checkpoint_step(_collect_spans_per_text(matches_df)), ["key"]
    )
    result = F.arrow_udf(_remove_spans, _RESULT_SCHEMA).asNondeterministic()(
        to_utf8(F.col("doc")[text]), "spans"
    )
    passthrough_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() != output.lower()
    ]
    return keyed_df.select(*passthrough_cols, result.alias(output))


def _find_candidate_runs(
    texts_df: DataFrame, length: int, bucket_runs: int
) -> DataFrame:
    """Collect, per distinct text, the runs of windows whose bucket may contain duplicates."""
    runs_df = texts_df.mapInArrow(partial(_assign_runs_to_buckets, length), _RUN_SCHEMA)
    bucket_sizes_df = (
        runs_df.groupBy("anchor").agg(F.sum("weight").alias("size")).filter("size > 1")
    )
    n_salts = F.ceil(F.col("size") / bucket_runs)
    bucket = F.xxhash64("anchor", F.pmod(F.xxhash64("key", "first"), n_salts))
    run = F.struct(
        bucket.alias("bucket"), (n_salts > 1).alias("is_salted"), "first", "last"
    )
    return (
        lookup_join(runs_df, bucket_sizes_df, ["anchor"], "inner")
        .groupBy("key")
        .agg(F.collect_set(run).alias("runs"))
    )


def _collect_spans_per_text(matches_df: DataFrame) -> DataFrame:
    """Collect each text's sorted duplicate spans, whether found within a task or by matching witnesses across tasks."""
    witnesses_df = matches_df.filter("witness IS NOT NULL")
    duplicate_witnesses_df = (
        witnesses_df.groupBy("witness").count().filter("count > 1").drop("count")
    )
    cross_task_matches_df = lookup_join(
        witnesses_df.filter("key IS NOT NULL"),
        duplicate_witnesses_df,
        ["witness"],
        "left_semi",
    )
    spans_df = matches_df.filter("witness IS NULL").union(cross_task_matches_df)
    return spans_df.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def _assign_runs_to_buckets(length: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in block_slices(batch["content"], ANCHOR_BLOCK_BYTES):
            for runs in iter_anchored_runs(
                *get_binary_buffers(batch["content"][row_slice]), length
            ):
                yield pa.record_batch(
                    {"key": batch["key"][row_slice].take(runs.pop("row")), **runs}
                )


def _extract_segments(length: int, batches: Batches) -> Batches:
    """Extract the bytes covered by each run. Duplicate texts arrive together and are processed once per block."""
    for batch in batches:
        for row_slice in block_slices(batch["content"], _SORT_BATCH_BYTES):
            key_ids = batch["key"][row_slice].dictionary_encode().indices.to_numpy()
            _, distinct_indices, copy_counts = np.unique(
                key_ids, return_index=True, return_counts=True
            )
            block = batch[row_slice].take(distinct_indices)
            runs = block["runs"].flatten()
            parent_indices = block["runs"].value_parent_indices().to_numpy()
            data, offsets = get_binary_buffers(block["content"])
            starts = runs.field("first").to_numpy()
            sizes = runs.field("last").to_numpy() - starts + length
            yield pa.record_batch(
                {
                    "key": block["key"].take(parent_indices),
                    "bucket": runs.field("bucket"),
                    "is_salted": runs.field("is_salted"),
                    "first": starts,
                    "copies": copy_counts[parent_indices],
                    "content": to_binary_array(
                        data[concat_ranges(offsets[parent_indices] + starts, sizes)],
                        sizes_to_offsets(sizes),
                    ),
                }
            )


def _sort_buckets(length: int, batches: Batches) -> Batches:
    """Sort a few complete buckets at a time. The last bucket is buffered because later rows may belong to it."""
    pending = []
    for batch in batches:
        for row_slice in block_slices(batch["content"], _SORT_BATCH_BYTES):
            segments = pa.concat_batches([*pending, batch[row_slice]])
            buckets = segments["bucket"].to_numpy()
            last_bucket_start = np.searchsorted(buckets, buckets[-1])
            pending = [segments[last_bucket_start:]]
            if last_bucket_start:
                yield from _find_duplicate_spans(segments[:last_bucket_start], length)
    for segments in pending:
        yield from _find_duplicate_spans(segments, length)


def _find_duplicate_spans(segments: pa.RecordBatch, length: int) -> Batches:
    """Yield the segments' duplicate spans, then the witnesses for salted buckets. Identical segments are sorted once."""
    contents = segments["content"].dictionary_encode()
    data, offsets = get_binary_buffers(contents.dictionary)
    content_ids = contents.indices.to_numpy()
    sizes = np.diff(offsets)
    segment_starts = segments["first"].to_numpy()
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], sizes - length + 1)] = True
    starts, group_offsets = group_equal_windows(data, is_window_start, length)
    content_id_by_byte = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    copy_counts = np.bincount(content_ids, segments["copies"].to_numpy())
    is_duplicate = (
        segment_sums(copy_counts[content_id_by_byte[starts]], group_offsets) > 1
    )

    def build_match_batch(
        rows: np.ndarray,
        first_starts: np.ndarray,
        last_starts: np.ndarray,
        keys: pa.Array,
        witness: pa.Array,
    ):
        shift = segment_starts[rows] - offsets[content_ids[rows]]
        span = [
            (first_starts + shift).astype(np.int32),
            (last_starts + shift + length).astype(np.int32),
        ]
        return pa.record_batch(
            [keys, *span, witness], names=["key", "start", "end", "witness"]
        )

    duplicate_starts = np.sort(starts[np.repeat(is_duplicate, np.diff(group_offsets))])
    run_bounds = run_offsets(
        row_change_mask(
            content_id_by_byte[duplicate_starts],
            duplicate_starts - np.arange(len(duplicate_starts)),
        )
    )
    first_starts = duplicate_starts[run_bounds[:-1]]
    last_starts = duplicate_starts[run_bounds[1:] - 1]
    first_run_indices = np.searchsorted(first_starts, offsets)
    n_runs = np.diff(first_run_indices)[content_ids]
    rows, run_indices = np.repeat(np.arange(len(segments)), n_runs), concat_ranges(
        first_run_indices[content_ids], n_runs
    )
    yield build_match_batch(
        rows,
        first_starts[run_indices],
        last_starts[run_indices],
        segments["key"].take(rows),
        pa.nulls(len(rows), pa.binary()),
    )

    witness_starts = starts[group_offsets[:-1]]
    witness_rows = np.unique(content_ids, return_index=True)[1][
        content_id_by_byte[witness_starts]
    ]
    salted_groups = np.flatnonzero(
        segments["is_salted"].to_numpy(zero_copy_only=False)[witness_rows]
    )
    for group_ids in np.array_split(
        salted_groups, len(salted_groups) * length // _SORT_BATCH_BYTES + 1
    ):
        positions, rows, lengths = (
            witness_starts[group_ids],
            witness_rows[group_ids],
            np.full(len(group_ids), length),
        )
        unresolved_keys = segments["key"].take(
            pa.array(rows, mask=is_duplicate[group_ids])
        )
        yield build_match_batch(
            rows,
            positions,
            positions,
            unresolved_keys,
            to_binary_array(
                data[concat_ranges(positions, lengths)], sizes_to_offsets(lengths)
            ),
        )


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or are adjacent, and concatenate the bytes outside them."""
    kept_bytes, removed_spans = [], []
    for content, text_spans in zip(contents, spans):
        merged_spans = []
        for span in text_spans.as_py() or ():
            if merged_spans and span["start"] <= merged_spans[-1]["end"]:
                merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
            else:
                merged_spans.append(span)
        data = content.as_py()
        gaps = zip(
            [0, *(merged["end"] for merged in merged_spans)],
            [*(merged["start"] for merged in merged_spans), len(data)],
        )
        kept_bytes.append(b"".join(data[start:end] for start, end in gaps))
        removed_spans.append(merged_spans)
    return pa.StructArray.from_arrays(
        [pa.array(kept_bytes, pa.binary()), pa.array(removed_spans, spans.type)],
        ["kept", "removed"],
    )
