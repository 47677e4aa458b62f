from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm.quality import QualityRule, assess_quality
from tallyhouse.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    generate_text,
    table,
    split_words,
)
from tests.support import get_final_plan, get_sample_data_path


def brute_force(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def collect_verdicts(spark, texts, **options):
    return collect_in_id_order(
        table(spark, texts).withColumn("verdict", assess_quality("text", **options)),
        "verdict",
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab1#é\x01    \n\r", k=rng.randrange(150)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx\r\n",
        generate_text(1, 150_000),
        "la " * 100_000,
    ]
    for text, verdict in zip(texts, collect_verdicts(spark, texts)):
        expected = brute_force(text)
        assert {name: verdict.counts[name] for name in expected} == expected


def test_reports_violated_rules_by_name(spark):
    clean_text = generate_text(2, 120)
    words = clean_text.split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    cases = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words * 2),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": " | ".join(words),
        "capitals": clean_text.upper(),
        "digits": " ".join(f"{word} {10**7 + i}" for i, word in enumerate(words)),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "\nmenu\nlogin\n".join(lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    verdicts = collect_verdicts(spark, [*cases.values(), clean_text, clean_text, None])
    assert [verdict.broken for verdict in verdicts] == [
        *([name] for name in cases),
        [],
        [],
        ["too_short"],
    ]
    assert [verdict.kept for verdict in verdicts] == [False] * len(cases) + [
        True,
        True,
        False,
    ]


def test_ratio_threshold_is_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", most=0.5)]
    assert [
        verdict.kept
        for verdict in collect_verdicts(spark, ["a #", "a ##", ""], rules=rules)
    ] == [True, False, True]
    assert collect_verdicts(spark, []) == []


def test_verdicts_match_labels_without_shuffles_or_python_udfs(spark):
    verdicts_df = quality_verdicts(spark, get_sample_data_path("sf0.01"))
    assert not any(
        node in get_final_plan(verdicts_df)
        for node in ("Exchange", "Python", "Generate")
    )
    labelled_df = verdicts_df.filter("n_words >= 50").join(
        read_corpus_table(spark, get_sample_data_path("sf0.01"), "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )
