from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import KneserNey, LanguageIdentifier
from tallyhouse.llm.queries import language_predictions, read_corpus_table
from tests.llm.corpora import SYLLABLES, collect_in_id_order, generate_text, table
from tests.support import get_sample_data_path


def make_labelled_df(spark, rows: list[tuple]):
    languages = F.lit([lang for _, lang in rows]).cast("array<string>")
    return table(spark, [text for text, _ in rows]).withColumn(
        "lang", languages[F.col("doc_id").cast("int")]
    )


def identify_languages(
    spark, identifier: LanguageIdentifier, texts: list[str | None]
) -> list:
    return collect_in_id_order(
        table(spark, texts).withColumn("found", identifier.identify("text")), "found"
    )


def pack_ngram(text: str) -> int:
    return int.from_bytes(text.encode("utf-16-be"), "big")


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (generate_text(seed, 40, lang), lang)
        for seed in range(200)
        for lang in SYLLABLES
    ]
    rows += [(None, "xx"), ("123", "yy"), ("abc", None)]
    return LanguageIdentifier.fit(make_labelled_df(spark, rows), rejected_share=0.1)


def test_kneser_ney_sums_to_one_and_uses_continuation_counts():
    text = "abcq " * 50 + "xaz ybz ycz"
    ngrams = np.array(
        [pack_ngram(text[i : i + 4]) for i in range(len(text) - 3)], np.uint64
    )
    model = KneserNey(*np.unique(ngrams, return_counts=True))
    for context in ("abc", "xbc", "???"):
        next_char_probs = model.probability(
            pack_ngram(context + "\0") + np.arange(1 << 16, dtype=np.uint64)
        )
        assert next_char_probs.sum() == pytest.approx(1, abs=1e-5)
    assert next_char_probs[ord("z")] > next_char_probs[ord("q")]


def test_identifies_unseen_long_and_duplicate_texts(spark, identifier):
    cases = [
        (generate_text(1000 + size, size, lang), lang)
        for lang in SYLLABLES
        for size in (5, 300, 300)
    ]
    cases += [
        (generate_text(1, 2000, "fr") + generate_text(2, 200_000, "de").upper(), "de")
    ]
    predictions = identify_languages(spark, identifier, [text for text, _ in cases])
    assert identifier.languages == sorted(SYLLABLES)
    assert [prediction.nearest for prediction in predictions] == [
        lang for _, lang in cases
    ]
    assert all(0.9 < prediction.score <= 1 for prediction in predictions)


def test_unknown_language_and_non_alphabetic_texts_are_undetermined(spark, identifier):
    unknown_language, *non_alphabetic = identify_languages(
        spark, identifier, ["это совсем другой язык", None, "", "12 + 3 😀"]
    )
    assert unknown_language.lang == "und" and unknown_language.nearest in SYLLABLES
    assert non_alphabetic == [("und", "und", 0.0, None)] * 3


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    tied_model = LanguageIdentifier.fit(
        make_labelled_df(spark, [("same text", "b"), ("same text", "a")])
    )
    assert identify_languages(spark, tied_model, ["same"])[0][:3] == ("a", "a", 0.5)
    assert identify_languages(spark, tied_model, []) == []
    assert (
        identify_languages(
            spark, LanguageIdentifier.fit(make_labelled_df(spark, [])), ["text"]
        )[0].lang
        == "und"
    )


def test_fit_downsamples_to_meet_model_size_limit(spark):
    train_df = make_labelled_df(
        spark,
        [
            (generate_text(seed, 10, lang), lang)
            for seed in range(150)
            for lang in SYLLABLES
        ],
    )
    small_model = LanguageIdentifier.fit(
        train_df, bytes_per_language=8000, max_grams=3000
    )
    texts = [generate_text(999, 50, lang) for lang in SYLLABLES]
    assert [
        prediction.nearest
        for prediction in identify_languages(spark, small_model, texts)
    ] == [*SYLLABLES]


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_path("sf0.01")
    held_out_df = (
        language_predictions(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
