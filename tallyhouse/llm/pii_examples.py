"""Labelled training sentences for the default PII detector. All values are synthetic."""

from __future__ import annotations

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

# Each template placeholder is replaced with one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Formats labelled as PII, except for phone numbers and national IDs preceded by a non-PII keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~~~~.~~~~~@~~~~~.example",
        "~~~~~ [at] ~~~~~~ [dot] example",
        "~~~~##(at)~~~~.example",
    ],
    "ip": [
        "1##.1##.!#.!#",
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
        "2001:db8::%%%%:%%%%",
        "fe80::%%%%:%%%%:%%%:%%%%",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ],
    "phone": [
        "+1 (!##) 555-####",
        "+44 20 #### ####",
        "(!##) 555-####",
        "!##-555-####",
        "0! ## ## ## ##",
    ],
    "national_id": ["!##-##-####"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 ^^^^ #### #### #### ##",
    ],
    "secret": ["sk_#" + "*" * 28, "ghp_#" + "*" * 35, "AKIA#" + "^" * 15],
}
# Formats labelled as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ["################", "#### #### #### ####"],
    "phone": ["!## ### ####", "0!# #######", "!##.###.####", "555-####"],
    "national_id": ["!## ## ####"],
    "secret": ["%" * 32, "%" * 40, "%" * 64, "#" + "*" * 23, "#" + "*" * 42],
}
# Negative examples: dates, times, amounts, versions and identifiers that resemble PII.
_NON_PII_TEMPLATES = {
    "date": ["20##-0!-1#", "1#.0!.20##", "19##-20##", "1#:3#:4#", "20##"],
    "amount": [
        "##",
        "###",
        "#####",
        "## ###",
        "!# ### ###",
        "!#.##",
        "!##.##",
        "+!.##",
        "+! ###",
        "##-##",
    ],
    "version": [
        "!.#.####.###",
        "9##.!#.#.7##",
        "~~~~~~~_~~~~~~~~_~~~~_v#",
        "~~~~~~-~~~~~-~~~~~~~-20##",
    ],
    "identifier": [
        "########",
        "978-#-###-#####-#",
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "^^## #### #### ##",
    ],
}
_FILLER_WORDS = "the a of and to with we it was then here please see our new der und mit pour avec les para con".split()
_CONNECTORS = (" ", ": ", " is ", " = ", ' = "', " number ", "=")


def generate_examples(
    spark: SparkSession, n_examples: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``(text, spans)`` rows, each a sentence with one PII or non-PII value in a random context."""
    rng = random.Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(n_examples)])
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(examples_json), schema))
    )


def _generate_example(rng: random.Random) -> dict:
    templates = rng.choice(
        [_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, _NON_PII_TEMPLATES]
    )
    kind = rng.choice(sorted(templates))
    value = "".join(
        rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(templates[kind])
    )
    if templates is _UNAMBIGUOUS_TEMPLATES:
        value = _with_check_digits(kind, value)

    context = rng.choice(["announced", "bare", "bare", "harmless"])
    keywords = {
        "announced": CONTEXT_KEYWORDS.get(kind),
        "harmless": NON_PII_KEYWORDS,
    }.get(context)
    prefix = "".join(
        f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(6))
    )
    prefix += (
        rng.choice(keywords.replace("-?", "").split("|")) + rng.choice(_CONNECTORS)
        if keywords
        else ""
    )
    suffix = (
        '"' * prefix.endswith('"')
        + rng.choice(["", ".", ","])
        + " "
        + " ".join(rng.choices(_FILLER_WORDS, k=3))
    )

    if templates is _UNAMBIGUOUS_TEMPLATES:
        is_pii = context != "harmless" or kind not in ("phone", "national_id")
    else:
        is_pii = templates is _AMBIGUOUS_TEMPLATES and context == "announced"
    spans = [
        {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    ] * is_pii
    return {"text": prefix + value + suffix, "spans": spans}


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(digit) for digit in reversed(value[:-1]) if digit.isdigit()]
        checksum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return f"{value[:-1]}{-checksum % 10}"
    if kind == "iban":
        numeric_iban = "".join(
            str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
        )
        return f"{value[:2]}{98 - int(numeric_iban) % 97:02}{value[4:]}"
    return value
