"""Train a word trigram language model on a corpus, store it in Elias-Fano tries, and score documents with it.

Each order is interpolated with the next lower order using a Dirichlet prior, down to add-one smoothed unigrams::

    p(w | v)    = (c(v w)   + a(v) p(w))    / (c(v)   + a(v))
    p(w | u v)  = (c(u v w) + b p(w | v))   / (c(u v) + b)

N-grams are sharded by a hash of their last two words, so even the most frequent word is spread across all shards. Each
shard is a single trie of reversed n-grams. A trigram's context count lives in another shard, but it only affects the
backoff weight ``b / (c(u v) + b)``, so that weight is applied one token earlier, where ``u v`` is already looked up.
A document's log probability is then a sum of one lookup per token, and each shard can be queried independently.

The few hot bigrams that would skew a shard are counted up front and sent to every task, so their trigrams can be
sharded by all three words. Nothing is pruned and no shard is broadcast: each token block sends its distinct trigrams
to the shards as varint-encoded requests.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import column
from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    row_change_mask,
    factorize_rows,
    encode_varints,
    run_offsets,
    hash_rows,
    segment_sums,
    decode_varints,
)
from tallyhouse.llm.ngram_trie import NgramTrie
from tallyhouse.llm.steps import checkpoint_step, releasing_shuffles
from tallyhouse.llm.texts import to_utf8
from tallyhouse.llm.word_ids import (
    END,
    TokenIdBlocks,
    Vocabulary,
    WordCounts,
    encode_token_blocks,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.folders import Folder

_BLOCK_BYTES = 6 << 20
# Hot bigrams beyond this limit each stay in a single shard, which does not affect results.
_MAX_HOT_BIGRAMS = 500_000
_REQUEST_SCHEMA = (
    "shard long, block long, last binary, middle binary, first binary, count binary"
)
_SHARD_SCHEMA = "shard long, file string"
_SCORE_SCHEMA = "is_training boolean, n_tokens long, n_known long, unigram_score double, score double"
# Per-token score terms are quantized for the shuffle as an integer number of steps below the highest possible term.
_STEP, _HIGHEST_TERM = 1 / 512, 20.0

Batches = Iterator[pa.RecordBatch]


def encode_corpus(
    docs: DataFrame,
    is_training: Column | bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
    vocabulary: Vocabulary | None = None,
    block_bytes: int = _BLOCK_BYTES,
) -> TokenIdBlocks:
    """Encode all documents as token IDs, using ``vocabulary`` if given or one built from the training rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text yields only
    the end token. Rows where ``is_training`` is null are excluded from training. Other columns are ignored.
    """
    training_flag = F.lit(is_training).eqNullSafe(True).alias("is_training")
    texts = docs.select(
        column(doc_id).alias("doc_id"),
        training_flag,
        to_utf8(column(text)).alias("content"),
    )
    return encode_token_blocks(texts, block_bytes, vocabulary)


@dataclass(frozen=True)
class _SmoothingParams:
    """The model parameters that tasks need in addition to the tries."""

    counts: WordCounts
    n_shards: int
    bigram_prior: float
    trigram_prior: float
    hot_pairs: list[int]
    hot_counts: list[int]

    def hot_count(self, bigram_hashes: np.ndarray) -> np.ndarray:
        """Return the count of each hot bigram (one that is spread across shards), or 0 for any other bigram."""
        return np.array([*self.hot_counts, 0])[
            pd.Index(self.hot_pairs, dtype=np.int64).get_indexer(bigram_hashes)
        ]

    def bigrams(
        self, last: np.ndarray, middle: np.ndarray, seen: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability and log backoff weight of each bigram, given its shard-local count ``seen``.

        The prior grows with the context count at roughly the same rate as the number of distinct following words.
        """
        counts = np.maximum(seen, self.hot_count(_hash_bigrams(last, middle)))
        context_counts = self.counts.of(middle)
        strength = self.bigram_prior * (context_counts + 1.0) ** 0.75
        probabilities = (counts + strength * self.counts.probability(last)) / (
            context_counts + strength
        )
        return probabilities, np.log10(
            self.trigram_prior / (counts + self.trigram_prior)
        )


class TrigramModel:
    """A fitted model stored in a folder on shared storage: the vocabulary, one trie file per shard, and metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        metadata = self._folder.read_note("model.json")
        if metadata is None:
            raise FileNotFoundError(f"{folder} holds no complete model")
        self._smoothing = _SmoothingParams(
            **{**metadata, "counts": WordCounts(**metadata["counts"])}
        )
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        self.vocabulary = Vocabulary(
            spark.read.parquet(f"{folder}/words"), self._smoothing.counts
        )

    @classmethod
    def fit(
        cls,
        corpus: TokenIdBlocks,
        folder: str | None = None,
        bigram_prior: float = 4.0,
        trigram_prior: float = 200.0,
        shard_tokens: int = 1_000_000,
    ) -> TrigramModel:
        """Count all n-grams in the training rows and save the model to a new ``folder`` (a scratch path by default).

        Duplicate rows are counted each time. With no training rows, every token is unknown and has probability 1.
        """
        spark = corpus.blocks.sparkSession
        counts = corpus.vocabulary.counts
        target = Folder(spark, folder or new_scratch_path(spark, "trigrams"))
        hot = _count_hot_bigrams(corpus, least=shard_tokens // 8)
        n_shards = counts.n_tokens // shard_tokens + 1
        smoothing = _SmoothingParams(
            counts, n_shards, bigram_prior, trigram_prior, list(hot), list(hot.values())
        )
        corpus.vocabulary.words.write.parquet(f"{target.path}/words")
        uri = target.uri

        def emit_requests(batches: Batches) -> Batches:
            return _emit_trigram_requests(batches, smoothing, training_only=True)

        def build_shard(requests: pa.Table) -> pa.Table:
            # Each task attempt writes a unique file; only the file from the attempt that Spark commits is recorded.
            file_name = f"{requests['shard'][0].as_py()}-{uuid.uuid4().hex}.trie"
            _build_trie(requests, smoothing).save(f"{uri}/{file_name}")
            return pa.table({"shard": requests["shard"][:1], "file": [file_name]})

        with releasing_shuffles(spark):
            shards = (
                corpus.blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA)
                .groupBy("shard")
                .applyInArrow(build_shard, _SHARD_SCHEMA)
            )
            shards.write.parquet(f"{target.path}/shards")
        target.write_note("model.json", asdict(smoothing))
        return cls(spark, target.path)

    def score(self, docs: DataFrame | TokenIdBlocks) -> DataFrame:
        """Score each row's full text and return ``(doc_id, is_training, n_tokens, n_known, unigram_score, score)``.

        ``docs`` either has ``doc_id`` and ``text`` columns or is already encoded with this model's vocabulary. Scores
        are log10 probabilities under the add-one unigram model and the trigram model. IDs may be duplicated or null.
        """
        corpus = (
            docs
            if isinstance(docs, TokenIdBlocks)
            else encode_corpus(docs, False, vocabulary=self.vocabulary)
        )
        smoothing, uri = self._smoothing, self._folder.uri

        def emit_requests(batches: Batches) -> Batches:
            return _emit_trigram_requests(batches, smoothing, training_only=False)

        def process_requests(batches: Batches) -> Batches:
            return _process_requests(batches, uri, smoothing)

        def sum_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _aggregate_document_scores(block, responses, smoothing)

        requests = corpus.blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA).join(
            self._shards.hint("merge"), "shard", "left"
        )
        responses = checkpoint_step(
            requests.mapInArrow(
                process_requests, "block long, shard long, terms binary"
            )
        )
        id_type = corpus.blocks.schema["doc_ids"].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, {_SCORE_SCHEMA}"
        return (
            corpus.blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(sum_scores, schema)
        )


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's token IDs, along with each document's token count and training flag."""
    ids, _ = decode_varints(block["tokens"].combine_chunks())
    return ids, *(
        block[name][0].values.to_numpy(zero_copy_only=False)
        for name in ("n_tokens", "is_training")
    )


def _iter_block_token_ids(
    batches: Batches, training_only: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's ID and token IDs, optionally restricted to training documents."""
    for block in (
        pa.Table.from_batches([batch[i : i + 1]])
        for batch in batches
        for i in range(len(batch))
    ):
        ids, n_tokens, is_training = _unpack_block(block)
        yield block["block"][0].as_py(), (
            ids[np.repeat(is_training, n_tokens)] if training_only else ids
        )


def _hash_bigrams(last: np.ndarray, middle: np.ndarray) -> np.ndarray:
    return hash_rows([last.view(np.uint64), middle.view(np.uint64)]).view(np.int64)


def _count_hot_bigrams(corpus: TokenIdBlocks, least: int) -> dict[int, int]:
    """Return the counts of bigrams that occur at least ``least`` times, keyed by hash.

    Both words of such a bigram must be at least that frequent, so rarer words are skipped.
    """
    counts = corpus.vocabulary.counts
    count_runs = zip(counts.first_ids, counts.counts)
    first_rare_id = next(
        (start for start, count in count_runs if start > END and count < least),
        counts.n_words + 1,
    )

    def count_bigrams(batches: Batches) -> Batches:
        for _, ids in _iter_block_token_ids(batches, training_only=True):
            middle = np.roll(ids, 1)
            is_frequent = np.maximum(ids, middle) < first_rare_id
            hashes, bigram_counts = np.unique(
                _hash_bigrams(ids[is_frequent], middle[is_frequent]), return_counts=True
            )
            yield pa.record_batch({"pair": hashes, "n": bigram_counts})

    totals = (
        corpus.blocks.mapInArrow(count_bigrams, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
    )
    return dict(
        totals.where(F.col("n") >= least)
        .orderBy(F.desc("n"), "pair")
        .limit(_MAX_HOT_BIGRAMS)
        .collect()
    )


def _build_trigrams(ids: np.ndarray, smoothing: _SmoothingParams) -> list[np.ndarray]:
    """Return each token's shard, its ID and the two preceding IDs. Documents are left-padded with end tokens."""
    middle = np.roll(ids, 1)
    first = np.where(middle == END, END, np.roll(ids, 2))
    hashes = _hash_bigrams(ids, middle)
    hot_indices = np.flatnonzero(smoothing.hot_count(hashes))
    hashes[hot_indices] = _hash_bigrams(hashes[hot_indices], first[hot_indices])
    return [hashes % smoothing.n_shards, ids, middle, first]


def _emit_trigram_requests(
    batches: Batches, smoothing: _SmoothingParams, training_only: bool
) -> Batches:
    """Emit one row per block and shard, holding its sorted distinct trigrams with the last words delta-encoded."""
    for block_id, ids in _iter_block_token_ids(batches, training_only):
        trigrams = _build_trigrams(ids, smoothing)
        unique_indices, ranks = factorize_rows(trigrams)
        shards, last, middle, first = (values[unique_indices] for values in trigrams)
        is_new_shard = row_change_mask(shards)
        offsets = run_offsets(is_new_shard)
        counts = (
            encode_varints(np.bincount(ranks), offsets)
            if training_only
            else pa.nulls(is_new_shard.sum(), "binary")
        )
        yield pa.record_batch(
            {
                "shard": shards[is_new_shard],
                "block": np.full(len(offsets) - 1, block_id),
                "last": encode_varints(
                    np.where(is_new_shard, last, np.diff(last, prepend=0)), offsets
                ),
                "middle": encode_varints(middle, offsets),
                "first": encode_varints(first, offsets),
                "count": counts,
            }
        )


def _decode_requests(
    requests: pa.Table,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the distinct trigrams in trie order, each requested trigram's rank among them, and the request offsets."""
    deltas, offsets = decode_varints(requests["last"].combine_chunks())
    context_words = (
        decode_varints(requests[name].combine_chunks())[0]
        for name in ("middle", "first")
    )
    prefix_sums = sizes_to_offsets(deltas)
    columns = [
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        *context_words,
    ]
    unique_indices, ranks = factorize_rows(columns)
    return [values[unique_indices] for values in columns], ranks, offsets


def _build_trie(requests: pa.Table, smoothing: _SmoothingParams) -> NgramTrie:
    (last, middle, first), ranks, _ = _decode_requests(requests)
    trigram_counts = np.bincount(
        ranks, decode_varints(requests["count"].combine_chunks())[0]
    )
    is_new_word = row_change_mask(last)
    is_new_bigram = row_change_mask(last, middle)
    bigram_counts = segment_sums(trigram_counts, run_offsets(is_new_bigram))
    bigram_nodes = np.cumsum(is_new_bigram) - 1

    bigram_probs, backoffs = smoothing.bigrams(
        last[is_new_bigram], middle[is_new_bigram], bigram_counts
    )
    has_context = middle != END
    trigram_scores = (
        trigram_counts[has_context] / smoothing.trigram_prior
        + bigram_probs[bigram_nodes[has_context]]
    )

    trie = NgramTrie()
    word_nodes = np.cumsum(is_new_word)[is_new_bigram] - 1
    trie.add_level(0, 1, np.zeros(is_new_word.sum(), np.int64), last[is_new_word])
    trie.add_level(
        1,
        is_new_word.sum(),
        word_nodes,
        middle[is_new_bigram],
        probability=np.log10(bigram_probs),
        back_off=backoffs,
    )
    trie.add_level(
        2,
        is_new_bigram.sum(),
        bigram_nodes[has_context],
        first[has_context],
        probability=np.log10(trigram_scores),
    )
    return trie


def _score_trigrams(
    trie: NgramTrie | None, trigrams: list[np.ndarray], smoothing: _SmoothingParams
) -> np.ndarray:
    """Return the log probability of each trigram's longest match, plus the backoff weight for the next token."""
    last, middle, _ = trigrams
    is_new_bigram = row_change_mask(last, middle)
    bigram_probs, backoffs = smoothing.bigrams(
        last[is_new_bigram], middle[is_new_bigram], seen=0
    )
    bigram_indices = np.cumsum(is_new_bigram) - 1
    terms = np.log10(bigram_probs)[bigram_indices]
    backoffs = backoffs[bigram_indices]
    if trie is not None:
        nodes = [np.zeros(len(last), np.int64)]
        for level, words in enumerate(trigrams):
            nodes.append(trie.children(level, nodes[-1], words))
        terms = trie.numbers(
            2, "probability", nodes[3], trie.numbers(1, "probability", nodes[2], terms)
        )
        backoffs = trie.numbers(1, "back_off", nodes[2], backoffs)
    return terms + np.where(last == END, 0, backoffs)


def _process_requests(
    batches: Batches, uri: str, smoothing: _SmoothingParams
) -> Batches:
    """Score requests, which arrive grouped by shard, in bounded chunks regardless of how many a shard receives."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["first"]).to_numpy())[
            :-1
        ]
        shards = batch["shard"].to_numpy()
        offsets_in_shard = byte_offsets - np.maximum.accumulate(
            np.where(row_change_mask(shards), byte_offsets, 0)
        )
        chunk_offsets = run_offsets(row_change_mask(shards, offsets_in_shard >> 20))
        for start, end in zip(chunk_offsets, chunk_offsets[1:]):
            requests = batch[start:end]
            file_name = batch["file"][start].as_py()
            trigrams, ranks, offsets = _decode_requests(
                pa.Table.from_batches([requests])
            )
            terms = _score_trigrams(
                NgramTrie.open(f"{uri}/{file_name}") if file_name else None,
                trigrams,
                smoothing,
            )
            quantized = np.rint((_HIGHEST_TERM - terms) / _STEP).astype(np.int64)
            yield requests.select(["block", "shard"]).append_column(
                "terms", encode_varints(quantized[ranks], offsets)
            )


def _aggregate_document_scores(
    block: pa.Table, responses: pa.Table, smoothing: _SmoothingParams
) -> pa.Table:
    ids, n_tokens, is_training = _unpack_block(block)
    _, ranks = factorize_rows(_build_trigrams(ids, smoothing))
    quantized, _ = decode_varints(responses.sort_by("shard")["terms"].combine_chunks())
    counts = smoothing.counts.of(ids)
    offsets = sizes_to_offsets(n_tokens)
    smoothed_total = smoothing.counts.n_tokens + smoothing.counts.n_words + 1
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "is_training": is_training,
            "n_tokens": n_tokens,
            "n_known": segment_sums(counts > 0, offsets),
            "unigram_score": segment_sums(
                np.log10((counts + 1) / smoothed_total), offsets
            ),
            # Clamp so that quantization error cannot push a near-certain text above probability 1.
            "score": np.minimum(
                _HIGHEST_TERM * n_tokens
                - _STEP * segment_sums(quantized[ranks], offsets),
                0.0,
            ),
        }
    )
