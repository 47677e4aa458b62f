"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Text is normalized to lowercase UTF-16 code units, and each run of characters other than letters and marks is collapsed
to one space. Four code units are packed into a 64-bit n-gram, so a bit shift extracts its context and a mask its suffix.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.functions.text import column
from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix64,
    concat_ranges,
    segment_sums,
)
from tallyhouse.llm.texts import BLOCK_BYTES, block_slices, map_texts, to_utf8
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.scratch import materialize, materialize_and_measure

UNDETERMINED = "und"
_ORDER, _UNIT_BITS, _SPACE = 4, 16, ord(" ")
_TEMPERATURES = (1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 13.0, 21.0)
_CALIBRATION_MODULUS = 10
_NGRAM_COUNT_SCHEMA = "lang string, calibrates boolean, gram long, n long"


class HashedLookupTable:
    """Lookup table from 64-bit keys to numeric values, stored as arrays sorted by key hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix64(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each key, or ``default`` if the key is missing."""
        hashes = mix64(keys)
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


class KneserNey:
    """Kneser-Ney model storing discounted n-gram probabilities and context backoff weights for each order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._orders = []
        for order in range(_ORDER, 0, -1):
            contexts, context_ids = np.unique(ngrams >> _UNIT_BITS, return_inverse=True)
            n1 = (counts == 1).sum() + 1
            n2 = (counts == 2).sum() + 1
            discount = n1 / (n1 + 2 * n2)
            totals = np.bincount(context_ids, counts)
            discounted = HashedLookupTable(
                ngrams, (counts - discount) / totals[context_ids]
            )
            self._orders.insert(
                0,
                (
                    discounted,
                    HashedLookupTable(
                        contexts, discount * np.bincount(context_ids) / totals
                    ),
                ),
            )
            # Lower orders use continuation counts: the number of distinct code units preceding each n-gram.
            ngrams, counts = np.unique(
                _ngram_suffixes(ngrams, order - 1), return_counts=True
            )

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last code unit given its context."""
        probability = np.full(len(ngrams), 2.0**-_UNIT_BITS)
        for order, (discounted, backoff_weights) in enumerate(self._orders, 1):
            suffixes = _ngram_suffixes(ngrams, order)
            probability = (
                discounted.get(suffixes, 0)
                + backoff_weights.get(suffixes >> _UNIT_BITS, 1) * probability
            )
        return probability


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with a model and a bits-per-character threshold for each language, and temperature-scaled scores."""

    languages: Sequence[str]
    models: Sequence[KneserNey]
    folding: np.ndarray
    limits: Sequence[float] = ()
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        bytes_per_language: int = 32 << 20,
        max_grams: int = 2_000_000,
        rejected_share: float = 0.01,
    ) -> LanguageIdentifier:
        """Train on the deduplicated rows that have a language label and at least one letter.

        Languages larger than ``bytes_per_language`` are downsampled to about that size by hashing whole texts. The
        budget is halved until at most ``max_grams`` n-gram counts remain, which is checked before collecting them.
        A 10% holdout, scored by models trained on the rest, is used to calibrate the scores and set each language's
        threshold so that about ``rejected_share`` of its own texts exceed it.
        """
        df = labelled_df.select(
            column(lang_col).cast("string").alias("lang"),
            column(text_col).alias("text"),
        )
        df = df.where(F.isnotnull("lang") & _has_letter("text"))
        folding = _build_case_folding_table()
        while True:
            sample = materialize(_sample_per_language(df, bytes_per_language))
            texts = sample.select(
                "lang", "calibrates", to_utf8("text").alias("content")
            )
            counts = texts.mapInArrow(
                partial(_count_ngrams, folding), _NGRAM_COUNT_SCHEMA
            )
            totals = map(F.expr, ["sum(n) AS n", "sum(if(calibrates, 0, n)) AS n_fit"])
            counts, metrics = materialize_and_measure(
                counts.groupBy("lang", "gram").agg(*totals), n_grams=F.count("*")
            )
            if metrics["n_grams"] <= max_grams:
                break
            bytes_per_language //= 2

        counts = counts.toArrow()
        thresholds, temperature = cls._of(counts, "n_fit", folding)._calibrate(
            sample.where("calibrates"), rejected_share
        )
        model = cls._of(counts, "n", folding)
        return replace(
            model,
            limits=[thresholds.get(lang, np.inf) for lang in model.languages],
            temperature=temperature,
        )

    @classmethod
    def _of(
        cls, counts: pa.Table, count_col: str, folding: np.ndarray
    ) -> LanguageIdentifier:
        counts = counts.filter(pc.field(count_col) > 0)
        languages = sorted(counts["lang"].unique().to_pylist())
        tables = (counts.filter(pc.field("lang") == language) for language in languages)
        models = [
            KneserNey(
                table["gram"].to_numpy().view(np.uint64), table[count_col].to_numpy()
            )
            for table in tables
        ]
        return cls(languages, models, folding)

    def identify(self, text: Column | str) -> Column:
        """Predict the language of a text, without truncation, as ``struct(lang, nearest, score, cross_entropy)``.

        ``nearest`` is the language with the lowest ``cross_entropy`` in bits per character, with ties going to the first
        by name. ``score`` is its calibrated probability among the trained languages. ``lang`` equals ``nearest``, or
        ``und`` if the text exceeds that language's threshold. Both are ``und`` and the score is 0 if the text is null
        or has no letters, or if no languages were trained.
        """

        def to_struct(
            lang: Column, nearest: Column, score: Column, cross_entropy: Column
        ) -> Column:
            names = ("lang", "nearest", "score", "cross_entropy")
            return F.struct(
                *(
                    value.alias(name)
                    for name, value in zip(names, (lang, nearest, score, cross_entropy))
                )
            )

        def predict(costs: Column) -> Column:
            min_bits = F.array_min(costs["bits"])
            best_index = F.array_position(costs["bits"], min_bits).cast("int") - 1
            nearest = F.lit(list(self.languages))[best_index]
            cross_entropy = min_bits / costs["n_units"]
            lang = F.when(
                cross_entropy <= F.lit(list(self.limits))[best_index], nearest
            ).otherwise(UNDETERMINED)
            score = 1 / _inverse_probability(costs["bits"], min_bits, self.temperature)
            return F.when(
                _has_letter(text), to_struct(lang, nearest, score, cross_entropy)
            ).otherwise(undetermined)

        undetermined = to_struct(
            F.lit(UNDETERMINED),
            F.lit(UNDETERMINED),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return let(self._costs(text), predict) if self.languages else undetermined

    def _costs(self, text: Column | str) -> Column:
        models, folding = self.models, self.folding

        def score_block(texts: pa.Array) -> pa.Array:
            return _score_texts(texts, models, folding)

        return map_texts(text, score_block, "n_units long, bits array<double>")

    def _calibrate(
        self, holdout_df: DataFrame, rejected_share: float
    ) -> tuple[dict[str, float], float]:
        """Return thresholds for the languages with enough holdout texts, and the temperature that minimizes log loss."""
        if not self.languages:
            return {}, 1.0
        df = holdout_df.where(F.col("lang").isin(*self.languages)).select(
            "lang", self._costs("text").alias("costs")
        )
        bits = F.col("costs.bits")
        label_bits = F.element_at(
            bits,
            F.array_position(F.lit(list(self.languages)), F.col("lang")).cast("int"),
        )
        losses = [
            F.sum(F.ln(F.least(_inverse_probability(bits, label_bits, t), F.lit(1e6))))
            for t in _TEMPERATURES
        ]
        threshold = F.percentile_approx(
            label_bits / F.col("costs.n_units"), 1 - rejected_share
        )
        stats = (
            df.groupBy("lang").agg(F.count("*"), threshold, F.array(*losses)).collect()
        )
        thresholds = {
            lang: threshold
            for lang, n_texts, threshold, _ in stats
            if n_texts * rejected_share >= 1
        }
        return (
            thresholds,
            _TEMPERATURES[np.argmin(np.sum([row[-1] for row in stats], axis=0))],
        )


def _score_texts(
    texts: pa.Array, models: Sequence[KneserNey], folding: np.ndarray
) -> pa.Array:
    """Return each text's code unit count and its negative log-likelihood in bits under each model."""
    units, offsets = _to_code_units(texts, folding)
    bits = np.zeros((len(texts), len(models)))
    for ngrams, chunk_offsets in _iter_ngram_chunks(units, offsets):
        codes, distinct = pd.factorize(ngrams)
        for i, model in enumerate(models):
            bits[:, i] -= segment_sums(
                np.log2(model.probability(distinct))[codes], chunk_offsets
            )
    bits_per_text = to_list_array(bits.ravel(), np.arange(len(texts) + 1) * len(models))
    return pa.StructArray.from_arrays(
        [np.diff(offsets) - (_ORDER - 1), bits_per_text], ["n_units", "bits"]
    )


def _inverse_probability(
    bits: Column, target_bits: Column, temperature: float
) -> Column:
    """Return the reciprocal of the softmax probability for the language whose cost is ``target_bits``."""
    return F.aggregate(
        bits, F.lit(0.0), lambda acc, x: acc + F.pow(2, (target_bits - x) / temperature)
    )


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _sample_per_language(df: DataFrame, bytes_per_language: int) -> DataFrame:
    distinct_df = df.select(
        "lang", F.xxhash64("text"), F.octet_length("text").alias("size")
    ).distinct()
    rates = distinct_df.groupBy("lang").agg(
        (bytes_per_language / F.sum("size")).alias("share")
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53)
    sample = (
        lookup_join(df, materialize(rates), ["lang"], "inner")
        .where(uniform_hash < F.col("share"))
        .drop("share")
        .distinct()
    )
    return sample.withColumn(
        "calibrates", F.crc32(to_utf8("text")) % _CALIBRATION_MODULUS == 0
    )


def _build_case_folding_table() -> np.ndarray:
    """Map each UTF-16 code unit to lowercase if it is a letter, mark or surrogate, and to a space otherwise."""
    chars = map(chr, range(1 << _UNIT_BITS))
    folded = (
        (
            char.lower()[0]
            if unicodedata.category(char).startswith(("L", "M", "Cs"))
            else " "
        )
        for char in chars
    )
    return np.array(list(map(ord, folded)), np.uint16)


def _to_code_units(
    texts: pa.Array, folding: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code units and text offsets, padding each text with three leading spaces and a trailing one."""
    padded = [
        f"   {text.decode(errors='replace')} ".encode("utf-16-le")
        for text in texts.to_pylist()
    ]
    offsets = sizes_to_offsets([len(text) // 2 for text in padded])
    units = folding[np.frombuffer(b"".join(padded), "<u2")]
    keep_mask = (units != _SPACE) | (np.roll(units, 1) != _SPACE)
    keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), _ORDER - 1))] = True
    return units[keep_mask], sizes_to_offsets(segment_sums(keep_mask, offsets))


def _iter_ngram_chunks(
    units: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of n-grams with chunk-relative text offsets, skipping n-grams that cross text boundaries."""
    is_start = np.ones(len(units), bool)
    is_start[
        concat_ranges(offsets[1:] - (_ORDER - 1), np.full(len(offsets) - 1, _ORDER - 1))
    ] = False
    ngram_offsets = offsets - (_ORDER - 1) * np.arange(len(offsets))
    n_emitted = 0
    for start in range(0, len(units) - (_ORDER - 1), BLOCK_BYTES):
        chunk = units[start : start + BLOCK_BYTES + _ORDER - 1].astype(">u2")
        n_ngrams = len(chunk) - (_ORDER - 1)
        ngrams = np.ndarray(n_ngrams, ">u8", chunk, strides=2).astype(np.uint64)[
            is_start[start : start + n_ngrams]
        ]
        yield ngrams, np.clip(ngram_offsets - n_emitted, 0, len(ngrams))
        n_emitted += len(ngrams)


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _UNIT_BITS * length) - 1)


def _count_ngrams(
    folding: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            ["lang", "calibrates"], use_threads=False
        )
        for lang, is_holdout, contents in zip(
            *groups.aggregate([("content", "list")]).columns
        ):
            for block_slice in block_slices(contents.values):
                for ngrams, _ in _iter_ngram_chunks(
                    *_to_code_units(contents.values[block_slice], folding)
                ):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    labels = {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "calibrates": pa.repeat(is_holdout, len(ngrams)),
                    }
                    yield pa.record_batch(
                        {**labels, "gram": ngrams.view(np.int64), "n": counts}
                    )
