"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.pii import PiiDetector
from tallyhouse.llm.pii_examples import generate_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_are_kept,
    collect_in_id_order,
    generate_text,
    table,
)
from tests.support import get_final_plan


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def certain_spans(text: str | None) -> list[tuple]:
    spans = []
    for pii_type, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items():
        spans += [
            (pii_type, *match.span())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return PiiDetector.standard(spark)


def test_high_confidence_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    parts = [
        *"a_@.. -+(0é😀\n",
        "b@c.de",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4@5.6.7.8",
        "999.1.1.1.1",
        "0" * 30 + "1.0.00.255",
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    result_df = detector.find(table(spark, texts))
    actual_spans = [
        [span[:3] for span in spans if span.is_certain]
        for spans in collect_in_id_order(result_df, "spans")
    ]
    assert actual_spans == list(map(certain_spans, texts))
    assert_other_columns_are_kept(result_df)


def test_redaction_uses_context_for_ambiguous_formats(spark, detector):
    digest = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    cases = {
        f'the token = "{digest}" is': 'the token = "[SECRET]" is',
        "so call 202 555 0100 now": "so call [PHONE] now",
        "my card: 1234567812345678.": "my card: [CARD].",
        "ask sam [at] mail [dot] example or 2001:db8::8a2e:7334": "ask [EMAIL] or [IP]",
        "pay DE89 3704 0044 0532 0130 00, ssn 219-09-9999": "pay [IBAN], ssn [NATIONAL_ID]",
        "😀 é a@b.example10.0.0.1 +1 (202) 555-0100": "😀 é [EMAIL] [PHONE]",
    }
    clean_texts = [
        f"see commit {digest}",
        "order 1234567812345678 of 2024-03-15 at 12:30:45",
        "version 2.0.",
        generate_text(1, 300),
    ]
    cases |= {text: text for text in [*clean_texts, *EDGE_CASE_TEXTS]}
    redacted_df = detector.redact(table(spark, [*cases] * 2))
    assert collect_in_id_order(redacted_df, "text") == [*cases.values()] * 2
    assert_other_columns_are_kept(redacted_df)


def test_high_precision_and_recall_on_held_out_examples(spark, detector):
    rows = detector.find(
        generate_examples(spark, 1000, seed=1), output="found"
    ).collect()
    expected, predicted = (
        {(row.text, *span[:3]) for row in rows for span in row[name]}
        for name in ("spans", "found")
    )
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_redaction_scales_to_long_runs_and_many_spans_without_python_udfs(
    spark, detector
):
    texts = [
        "a" * 300_000 + " @",
        "1" * 200_000,
        "a@b" + ".c" * 50_000,
        "+1" + " " * 100_000,
        "é x@y.example " * 10_000,
    ]
    redacted_df = detector.redact(table(spark, texts))
    assert collect_in_id_order(redacted_df, "text") == [
        *texts[:2],
        "[EMAIL]",
        texts[3],
        "é [EMAIL] " * 10_000,
    ]
    assert "Python" not in get_final_plan(redacted_df)
    assert detector.redact(table(spark, [])).collect() == []


def test_boosted_tree_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 5, (400, 3)).astype(float)
    labels = (features[:, 0] > 2) != (features[:, 1] > 1)
    trees = BoostedTrees.fit(features, labels, n_trees=15)
    margins = (
        spark.createDataFrame(features.tolist(), list("abc"))
        .selectExpr(trees.sql("abc"))
        .collect()
    )
    assert [row[0] for row in margins] == pytest.approx(
        trees.margins(features).tolist()
    )
    assert ((trees.margins(features) > 0) == labels).all()
