from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_model import TrigramModel, encode_corpus
from tallyhouse.llm.ngram_trie import MISSING, NgramTrie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    lower_ascii,
    generate_text,
    table,
    split_words,
)
from tests.support import to_multiset

END = " "


class ReferenceModel:
    """Pure-Python reference implementation of the smoothed trigram model."""

    def __init__(self, texts: list[str | None]):
        trigrams = [trigram for text in texts for trigram in self.trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.words = {word for *_, word in trigrams}
        self.n_outcomes = len(trigrams) + len(self.words) + 1

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = [END, END, *split_words(lower_ascii(text)), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, word: str) -> float:
        return (self.counts[word,] + 1) / self.n_outcomes

    def probability(self, u: str, v: str, w: str) -> float:
        prior_weight = 4 * (self.counts[v,] + 1) ** 0.75
        bigram_prob = (self.counts[v, w] + prior_weight * self.unigram(w)) / (
            self.counts[v,] + prior_weight
        )
        return (
            bigram_prob
            if v == END
            else (self.counts[u, v, w] + 200 * bigram_prob) / (self.counts[u, v] + 200)
        )


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text from a second-order Markov chain with 10% random noise."""
    rng, word_ids = random.Random(seed), [0, 1]
    while len(word_ids) < n_words:
        word_ids.append(
            (word_ids[-1] + word_ids[-2]) % 7
            if rng.random() < 0.9
            else rng.randrange(7)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(
        [generate_markov_text(seed, 50) for seed in range(9)] + ["", "w1"]
    )
    for context in [
        (END, END),
        (END, "w0"),
        ("w1", "w2"),
        ("unknown", "w3"),
        ("w3", "unknown"),
    ]:
        assert sum(
            model.probability(*context, word) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "block_bytes, shard_tokens", [(3000, 2000), (1 << 20, 1_000_000)]
)
def test_scores_match_reference_across_block_and_shard_sizes(
    spark, as_if_large, block_bytes, shard_tokens
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    texts += [
        f"{generate_text(seed % 9, 80)} {generate_markov_text(seed, 200)}"
        for seed in range(30)
    ]
    reference = ReferenceModel([text for i, text in enumerate(texts) if i % 3])
    corpus = encode_corpus(
        table(spark, texts), F.col("doc_id") % 3 != 0, block_bytes=block_bytes
    )
    scores = sorted(
        TrigramModel.fit(corpus, shard_tokens=shard_tokens).score(corpus).collect()
    )
    for i, (text, row) in enumerate(zip(texts, scores, strict=True)):
        trigrams = reference.trigrams(text)
        assert row[:4] == (
            i,
            i % 3 != 0,
            len(trigrams),
            sum(word in reference.words for *_, word in trigrams),
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10(reference.unigram(word)) for *_, word in trigrams)
        )
        expected_score = sum(
            math.log10(reference.probability(*trigram)) for trigram in trigrams
        )
        assert row.score == pytest.approx(
            expected_score, abs=0.02 + 0.005 * len(trigrams)
        )


def test_saved_model_scores_unseen_text_higher_than_reversed_text(spark, tmp_path):
    TrigramModel.fit(
        encode_corpus(
            table(spark, [generate_markov_text(seed, 2000) for seed in range(20)])
        ),
        str(tmp_path / "a model"),
    )
    unseen_text = generate_markov_text(99, 500)
    scores_df = TrigramModel(spark, str(tmp_path / "a model")).score(
        table(spark, [unseen_text, " ".join(unseen_text.split()[::-1])])
    )
    (forward_score, reversed_score), unigram_score = (
        collect_in_id_order(scores_df, "score"),
        collect_in_id_order(scores_df, "unigram_score")[0],
    )
    assert 2 * forward_score > unigram_score > reversed_score


def test_handles_empty_training_set_and_empty_scoring_input(spark):
    corpus = encode_corpus(
        table(spark, ["a b", "a b", None], [None, None, 1]), F.lit(None).cast("boolean")
    )
    model = TrigramModel.fit(corpus)
    assert to_multiset(model.score(corpus)) == to_multiset(
        [(None, False, 3, 0, 0.0, 0.0)] * 2 + [(1, False, 1, 0, 0.0, 0.0)]
    )
    assert model.score(table(spark, [])).collect() == []


def test_memory_mapped_trie_scopes_child_lookup_to_parent(tmp_path):
    trie = NgramTrie()
    trie.add_level(
        0,
        4,
        np.array([0, 0, 2, 2]),
        np.array([0, 5, 0, 9]),
        weight=np.array([-1.0, -2.0, -3.0, -4.0]),
    )
    trie.save((tmp_path / "trie").as_uri())
    mapped_trie = NgramTrie.open((tmp_path / "trie").as_uri())
    nodes = mapped_trie.children(
        0, np.array([0, 0, 0, 1, 2, 2, 3, MISSING]), np.array([0, 5, 6, 0, 0, 9, 0, 0])
    )
    assert mapped_trie.numbers(0, "weight", nodes, 0.0).tolist() == [
        -1,
        -2,
        0,
        0,
        -3,
        -4,
        0,
        0,
    ]


def test_shards_stay_balanced_with_skewed_bigram(spark, tmp_path):
    text = " ".join(f"w{i} hot pair" for i in range(20_000))
    corpus = encode_corpus(table(spark, [text]))
    reference = ReferenceModel([text])
    model = TrigramModel.fit(corpus, str(tmp_path), shard_tokens=8000)
    shard_sizes = [path.stat().st_size for path in tmp_path.glob("*.trie")]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.2 * min(shard_sizes)
    expected_score = sum(
        math.log10(reference.probability(*trigram))
        for trigram in reference.trigrams(text)
    )
    assert model.score(corpus).first().score == pytest.approx(expected_score, rel=0.002)
