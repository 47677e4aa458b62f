"""Proposing spans that may be personal data, and describing them by format and context. All of it is native SQL.

The patterns repeat possessively and start only at the edge of a run, so they take linear time and no stack on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.llm.expressions import prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
_CONTEXT_CHARS = 32
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

# Words that announce each kind of personal data, and words that announce harmless numbers and digests.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|courriel|correo",
    "ip": "ip|ipv6|host|address|client|server",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "tel|phone|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|secret|password|passwd|key|apikey|bearer|credential",
}
NON_PII_KEYWORDS = "order|invoice|isbn|sku|serial|version|commit|sha|sha1|sha256|md5|checksum|tracking|part|ref|total|page"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4(value: Column) -> Column:
    return value.rlike(
        rf"^{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}$"
    )


def _passes_luhn(value: Column, least: int = 14) -> Column:
    def check(digits: Column) -> Column:
        def term(digit: Column, at: Column) -> Column:
            return (
                F.when(at % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), term), F.lit(0), add
        )
        return F.when(F.length(digits).between(least, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), check)


def _passes_mod_97(value: Column) -> Column:
    def step(remainder: Column, symbol: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(symbol, 36, 10)).cast("int") % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    is_valid = F.aggregate(F.split(rotated, ""), F.lit(0), step) == 1
    return F.when(
        value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,60}$"), is_valid
    ).otherwise(False)


def _has_phone_digits(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost matches of ``pattern``, in texts where the cheaper pattern ``needs`` is found.

    A match that passes ``is_certain`` is personal data whatever its context.
    """

    kind: str
    needs: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _passes_luhn),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_digits),
    CandidateGenerator(
        "email",
        r"[\[(]",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        ":",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![0-9A-Za-z:])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,6}+){0,3}+\b",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    CandidateGenerator("card", "[0-9]", r"(?<!\w)[0-9]{4}(?:[ -]?[0-9]{4}){3}(?!\w)"),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[\w+-]{20,}+",
    ),
)


def candidates(text: Column) -> Column:
    """``array<struct<kind, start, end, is_certain, features>>``; offsets count code points, and spans may overlap."""
    needs = sorted({generator.needs for generator in CANDIDATE_GENERATORS})

    def propose(is_present: Column) -> Column:
        found = [
            F.when(
                is_present[needs.index(generator.needs)],
                _find_matches(text, number, generator),
            )
            for number, generator in enumerate(CANDIDATE_GENERATORS)
        ]
        return F.flatten(F.array_compact(F.array(*found)))

    def describe(match: Column) -> Column:
        place = (
            match[name].alias(name) for name in ("kind", "start", "end", "is_certain")
        )
        return F.struct(
            *place,
            F.array(
                *(value.cast("double") for value in _extract_features(match))
            ).alias("features"),
        )

    return F.transform(let(F.array(*map(text.rlike, needs)), propose), describe)


def _find_matches(text: Column, number: int, generator: CandidateGenerator) -> Column:
    """SQL gives no offsets of matches, so they are summed up from the lengths of the matches and of the gaps."""

    def locate(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def match(end: Column, at: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                (
                    generator.is_certain(values[at])
                    if generator.is_certain
                    else F.lit(False)
                ).alias("is_certain"),
                F.lit(number).alias("generator"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[at + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(prefix_scan(steps, add), match)

    values = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    return let(
        F.struct(
            values.alias("values"), F.split(text, generator.pattern).alias("gaps")
        ),
        locate,
    )


def _extract_features(match: Column) -> list[Column]:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def announced(words: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})")

    return [
        *(match["generator"] == number for number in range(len(CANDIDATE_GENERATORS))),
        match["is_certain"],
        F.length(value),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]", "[0-9]+", "[A-Za-z]", "[.]", "-", ":", "[(]")
        ),
        value.rlike("^[0-9A-Fa-f-]++$"),
        value.rlike("[a-z]") & value.rlike("[A-Z]"),
        value.rlike("^(?:sk|pk|gh[opsu]|xox[abp])[_-]|^AKIA"),
        value.rlike(
            "^(?:(?:19|20)[0-9]{2}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2})"
        ),
        value.startswith("0"),
        _passes_luhn(value, least=13),
        _passes_mod_97(value),
        F.coalesce(
            *(
                F.when(match["kind"] == kind, announced(words))
                for kind, words in CONTEXT_KEYWORDS.items()
            )
        ),
        announced(NON_PII_KEYWORDS),
        before.rlike("""[=:] ?["']?\\z"""),
        before.rlike(r"[\p{L}_]\z") | after.rlike(r"^[\p{L}_]"),
        before.rlike(r"[$€£] ?\z") | after.rlike(r"^ ?(?:€|(?:USD|EUR|kg|km|ms)\b)"),
    ]
