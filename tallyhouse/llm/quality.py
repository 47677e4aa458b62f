"""Rule-based quality filtering: a table of thresholds compiled into one native expression, with no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Common function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count from :func:`text_counts`, or on its ratio to the count named by ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether the counts violate the rule. A ratio with a zero denominator is never a violation."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return ((value < F.lit(self.least)) | (value > F.lit(self.most))).eqNullSafe(
            True
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.4),
    QualityRule("digits", "n_digits", per="word_chars", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def assess_quality(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return ``struct(counts, broken, kept)``: the text's counts, the failed rule names, and whether all rules passed.

    Null or empty text has all-zero counts, so it fails ``too_short``. A ratio exactly at its threshold passes. Text is
    never truncated and is processed in O(n log n) time.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = F.array_compact(
            F.array(*(F.when(rule.is_broken(counts), rule.name) for rule in rules))
        )
        return F.struct(
            counts.alias("counts"),
            failed_rules.alias("broken"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    return let(text_counts(text, stop_words), evaluate_rules)


def text_counts(text: Column | str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts available to rules. Words are split on ASCII whitespace; blank lines are ignored."""
    text = F.coalesce(text, F.lit(""))
    # Listing the common case variants is cheaper than lowercasing every word in the text.
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        non_lowercase_chars = parts["unusual"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(non_lowercase_chars, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(non_lowercase_chars, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(non_lowercase_chars, F.lit("[0-9]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•‣◦"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    # Most text is lowercase letters and spaces. Strip them once so the character class counts don't rescan them.
    non_lowercase_chars = F.regexp_replace(text, "[a-z ]+", "")
    return let(
        F.struct(
            words.alias("words"),
            lines.alias("lines"),
            non_lowercase_chars.alias("unusual"),
        ),
        compute_counts,
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is encoded as its words and its position, separated by spaces, so sorting makes duplicates adjacent.
    """

    def encode_trigram(index: Column) -> Column:
        space = F.lit(" ")
        return F.concat(
            words[index],
            space,
            words[index + 1],
            space,
            words[index + 2],
            space,
            index.cast("string"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            return trigrams[index].startswith(
                F.concat(F.substring_index(trigrams[index - 1], " ", 3), F.lit(" "))
            )

        def get_word_positions(index: Column) -> Column:
            start = F.substring_index(trigrams[index], " ", -1).cast("int")
            return F.sequence(start, start + 2)

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(trigrams) - 1), equals_previous
        )
        positions = F.transform(
            duplicate_indices,
            lambda index: F.concat(
                get_word_positions(index - 1), get_word_positions(index)
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    )
    return F.when(F.size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)
