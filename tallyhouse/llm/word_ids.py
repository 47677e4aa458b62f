"""Encode a corpus as blocks of word IDs, keeping the vocabulary in a distributed table.

Only each block's distinct words are joined to the vocabulary, so even a very frequent word adds just one row per
block. IDs are frequency ranks, so most tokens encode to one or two bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, encode_varints, decode_varints
from tallyhouse.llm.steps import checkpoint_step, releasing_shuffles
from tallyhouse.llm.texts import Words, block_slices
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.scratch import new_scratch_path, scratch_scope

UNKNOWN_ID = 0
END = 1
_END_OF_TEXT_HASH = 0


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary whose ``words`` table maps each 64-bit ``word`` hash to an ``id``.

    ID 1 is the end-of-text token and the rest are in descending count order, so count is a step function of ID.
    N tokens have fewer than ``sqrt(2 N)`` distinct counts, so the steps are small enough to send to every task.
    """

    words: DataFrame
    counts: WordCounts


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts: ``counts[i]`` applies to the run of IDs starting at ``first_ids[i]``."""

    first_ids: list[int]
    counts: list[int]
    n_tokens: int
    n_words: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count for each word ID."""
        return np.array(self.counts)[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing, treating all unknown words as a single word."""
        return (self.of(ids) + 1) / (self.n_tokens + self.n_words + 1)


@dataclass(frozen=True)
class TokenIdBlocks:
    """An encoded corpus and its vocabulary.

    ``blocks`` has the columns ``(block, doc_ids, is_training, n_tokens, tokens)``. The array columns have one element
    per document, and ``tokens`` holds all of the block's IDs as varints.
    """

    blocks: DataFrame
    vocabulary: Vocabulary


def encode_token_blocks(
    df: DataFrame, block_bytes: int, vocabulary: Vocabulary | None = None
) -> TokenIdBlocks:
    """Encode ``(doc_id, is_training, content)`` rows, building a ``vocabulary`` from the training rows if omitted."""
    spark = df.sparkSession
    id_type = df.schema["doc_id"].dataType.simpleString()
    base_schema = f"doc_ids array<{id_type}>, is_training array<boolean>, n_tokens array<long>, tokens binary"
    words_folder = new_scratch_path(spark, "words")
    blocks_folder = new_scratch_path(spark, "blocks")
    with scratch_scope(spark), releasing_shuffles(spark):
        tokenized_df = df.mapInArrow(
            partial(_tokenize_blocks, block_bytes),
            f"{base_schema}, words array<long>, n array<long>",
        )
        tokenized_df = checkpoint_step(
            tokenized_df.withColumn("block", F.monotonically_increasing_id())
        )
        vocabulary = vocabulary or _build_vocabulary(tokenized_df, words_folder)

        words_df = tokenized_df.select(
            F.col("block").alias("asker"),
            F.posexplode("words").alias("position", "word"),
        )
        id_map_df = checkpoint_step(
            lookup_join(words_df, vocabulary.words, ["word"], "inner").drop("word")
        )
        blocks_df = tokenized_df.select(
            "block", "doc_ids", "is_training", "n_tokens", "tokens"
        )
        schema = f"block long, {base_schema}"
        encoded_df = (
            blocks_df.groupBy("block")
            .cogroup(id_map_df.groupBy("asker"))
            .applyInArrow(_remap_to_global_ids, schema)
        )
        encoded_df.write.parquet(blocks_folder)
    return TokenIdBlocks(spark.read.schema(schema).parquet(blocks_folder), vocabulary)


def _build_vocabulary(tokenized_df: DataFrame, folder: str) -> Vocabulary:
    block_counts_df = tokenized_df.select(F.inline(F.arrays_zip("words", "n"))).where(
        "n > 0"
    )
    totals_df = block_counts_df.groupBy(F.col("words").alias("word")).agg(
        F.sum("n").alias("count")
    )
    totals_df = checkpoint_step(totals_df).withColumn(
        "rarity", F.expr(f"if(word = {_END_OF_TEXT_HASH}, {-(2**62)}, -count)")
    )
    ranked_df, n_words = add_row_numbers(totals_df, ["rarity", "word"], "id")
    words_df = ranked_df.select("word", "id")
    words_df.write.parquet(folder)

    count_runs = sorted(
        ranked_df.groupBy("rarity", "count").agg(F.min("id"), F.count("*")).collect()
    )
    first_ids = [UNKNOWN_ID, *(run[2] for run in count_runs)]
    counts = [0, *(run[1] for run in count_runs)]
    n_tokens = sum(count * n_ids for _, count, _, n_ids in count_runs)
    saved_words_df = tokenized_df.sparkSession.read.schema(words_df.schema).parquet(
        folder
    )
    return Vocabulary(saved_words_df, WordCounts(first_ids, counts, n_tokens, n_words))


def _tokenize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with tokens dictionary-encoded as indices into the block's distinct words."""
    for batch in batches:
        for row_slice in block_slices(batch["content"], block_bytes):
            block = batch[row_slice]
            hashes = []
            doc_lengths = []
            for sub_slice in block_slices(block["content"]):
                words = Words(block["content"][sub_slice])
                hashes.append(
                    np.insert(
                        words.hashes().view(np.int64),
                        words.bounds[1:],
                        _END_OF_TEXT_HASH,
                    )
                )
                doc_lengths.append(np.diff(words.bounds) + 1)
            tokens, distinct_hashes = pd.factorize(np.concatenate(hashes))
            n_tokens = np.concatenate(doc_lengths)
            is_training = np.repeat(
                block["is_training"].to_numpy(zero_copy_only=False), n_tokens
            )
            yield pa.record_batch(
                {
                    "doc_ids": _to_single_list_array(block["doc_id"]),
                    "is_training": _to_single_list_array(block["is_training"]),
                    "n_tokens": _to_single_list_array(n_tokens),
                    "tokens": encode_varints(tokens, np.array([0, len(tokens)])),
                    "words": _to_single_list_array(distinct_hashes),
                    "n": _to_single_list_array(
                        np.bincount(tokens[is_training], minlength=len(distinct_hashes))
                    ),
                }
            )


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


def _remap_to_global_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    local_ids, offsets = decode_varints(block["tokens"].combine_chunks())
    global_ids = np.full(local_ids.max() + 1, UNKNOWN_ID)
    global_ids[answers["position"].to_numpy()] = answers["id"].to_numpy()
    global_ids[local_ids[-1]] = END
    return block.drop_columns("tokens").append_column(
        "tokens", encode_varints(global_ids[local_ids], offsets)
    )
