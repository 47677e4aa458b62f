"""Detect and redact PII by generating candidate spans, scoring them with boosted trees, and applying thresholds.

The fitted trees are compiled to a SQL expression, so detection is one native projection with no Python UDF or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.binding import optimization_barrier, let
from tallyhouse.functions.text import column
from tallyhouse.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from tallyhouse.llm.expressions import prefix_scan
from tallyhouse.llm.pii_candidates import PII_KINDS, candidates
from tallyhouse.llm.pii_examples import generate_examples


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated boosted-tree classifier over candidate features, with a probability threshold per PII kind."""

    proposals: Column
    """Expression that extracts candidate spans from the ``text`` column."""
    trees: BoostedTrees
    n_features: int
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def standard(cls, spark: SparkSession) -> PiiDetector:
        """Fit a detector on the built-in examples. Prefer :meth:`fit` if labelled text from the corpus is available."""
        return cls.fit(generate_examples(spark))

    @classmethod
    def fit(
        cls, labelled: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
    ) -> PiiDetector:
        """Train on ``text`` and its ground-truth ``spans``, an array of ``struct(kind, start, end)`` (null if none).

        At most ``max_candidates`` candidates, sampled by hash, are collected to the driver. Candidates from a quarter
        of the texts are held out to calibrate the probabilities and tune each kind's threshold to reach ``precision``.
        """
        candidates_expr = candidates(F.coalesce("text", F.lit("")))
        candidates_df = labelled.select(
            "text", "spans", F.explode_outer(candidates_expr).alias("found")
        )
        kind, start, end = (F.col("found")[name] for name in ("kind", "start", "end"))
        is_pii = F.exists(
            "spans",
            lambda span: (span["kind"] == kind)
            & (span["start"] <= start)
            & (end <= span["end"]),
        )
        sample = candidates_df.select(
            F.xxhash64("text", "found").alias("draw"),
            "found.features",
            "found.kind",
            is_pii.eqNullSafe(True),
            F.pmod(F.xxhash64("text"), F.lit(4)) == 0,
        )
        rows = (
            sample.filter("kind IS NOT NULL")
            .orderBy("draw")
            .limit(max_candidates)
            .collect()
        )
        if len({row[-1] for row in rows}) < 2:
            raise ValueError(
                "too few labelled texts with candidates to both fit and calibrate"
            )
        _, features, kinds, labels, held_out = map(np.array, zip(*rows))

        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margins, kinds, labels = (
            trees.margins(features[held_out]),
            kinds[held_out],
            labels[held_out],
        )
        slope, intercept = fit_platt_scaling(margins, labels)
        scores = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: _select_threshold(
                scores[kinds == kind], labels[kinds == kind], precision
            )
            for kind in PII_KINDS
        }
        return cls(
            candidates_expr, trees, features.shape[1], slope, intercept, thresholds
        )

    def find(
        self, docs: DataFrame, text: str = "text", output: str = "spans"
    ) -> DataFrame:
        """Add or replace column ``output`` with the PII spans: ``array<struct<kind, start, end, is_certain, score>>``.

        Offsets are in code points with exclusive ends, and spans are sorted by start, then kind. ``is_certain`` spans
        (well-formed email and IPv4 addresses, Luhn-valid card numbers, international phone numbers) are always
        included. Others are included if their score meets the threshold and no included span covers them; for equal
        ranges, the higher-scoring span is kept. Null and empty texts have no spans. Each row is processed
        independently and without truncation.
        """
        margin = self.trees.sql(
            [f"found.features[{i}]" for i in range(self.n_features)]
        )
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        accepted = F.expr(
            f"""
            filter(
                transform(candidates, found -> named_struct(
                    'kind', found.kind, 'start', found.start, 'end', found.end, 'is_certain', found.is_certain,
                    'score', 1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D))))),
                span -> span.is_certain OR span.score >= CASE span.kind {threshold_cases} END)"""
        )
        df = docs.select(F.struct("*").alias("doc"), column(text).alias("text"))
        df = df.withColumn("candidates", self.proposals)
        other_cols = [
            F.col("doc")[name].alias(name)
            for name in docs.columns
            if name.lower() != output.lower()
        ]
        return df.select(
            *other_cols,
            optimization_barrier(
                _sort_spans_by_position(_drop_covered_spans(accepted))
            ).alias(output),
        )

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each PII span in the text column with a placeholder such as ``[EMAIL]``.

        Overlapping spans share one placeholder. All rows and other columns are preserved, and text with no spans,
        including null, is unchanged.
        """
        df = self.find(
            docs.select(F.struct("*").alias("doc"), column(text).alias("text"))
        )
        masked = optimization_barrier(_mask_spans(F.col("text"), F.col("spans")))
        return df.select(
            *(
                (masked if name == text else F.col("doc")[name]).alias(name)
                for name in docs.columns
            )
        )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves the target ``precision``, or 1.0 if none does."""
    for threshold in [0.5, *np.unique(scores[scores > 0.5]).tolist()]:
        accepted = labels[scores >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return threshold
    return 1.0


def _sort_spans_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    )["span"]


def _sort_spans_by_position(spans: Column) -> Column:
    return _sort_spans_by(
        spans,
        lambda span: [
            span["start"],
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
        ],
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _drop_covered_spans(spans: Column) -> Column:
    def drop_covered(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["is_certain"] | (span["end"] > max_ends[i]),
            )

        return let(_running_max_ends(sorted_spans), filter_spans)

    longest_first = _sort_spans_by(
        spans,
        lambda span: [span["start"], -span["end"], ~span["is_certain"], -span["score"]],
    )
    return let(longest_first, drop_covered)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders.

    The text is split into characters once, because taking substrings would rescan it from the start for every span.
    """

    def build_masked_text(bindings: Column) -> Column:
        chars = bindings["chars"]
        max_ends = bindings["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            joined = F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: chars[i]), ""
            )
            return F.when(start < end, joined).otherwise("")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    bindings = F.struct(
        F.split(text, "").alias("chars"), _running_max_ends(spans).alias("reach")
    )
    return F.when(F.size(spans) > 0, let(bindings, build_masked_text)).otherwise(text)
