"""Numeric parsing that is stricter than a cast, which also accepts ``NaN``, ``1d`` and tabs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let

# A string of only these characters is a decimal number if a cast accepts it. This check is much faster than a regex.
NUMERIC_CHARACTERS = "0.123456789-+eE "

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PARTS_PATTERN = r"\A *([+-]?)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"


def to_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number with an optional sign, exponent and surrounding spaces.

    Return null for any other text and for values that do not fit ``data_type``.
    """
    return F.when(
        (text != "") & (F.ltrim(text, F.lit(NUMERIC_CHARACTERS)) == ""),
        text.try_cast(data_type),
    )


def is_numeric(text: Column) -> Column:
    """Check whether :func:`to_number` can parse the text."""
    return to_number(text).isNotNull()


def to_whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer. Return null on overflow and for any other text, including ``12.0``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def multiply_to_cents(left: Column, right: Column) -> Column:
    """Multiply two numeric strings and return a ``decimal(28,2)``, rounding half away from zero.

    The exact product is rounded once, because doubles and pre-rounded factors both misround ties such as 1.005.
    Operands with too many digits for Spark's decimal arithmetic fall back to long multiplication.
    """
    combined = F.concat(left, right)
    fits_decimal = (
        (F.greatest(F.length(left), F.length(right)) <= 9)
        & ~combined.contains("e")
        & ~combined.contains("E")
    )
    fast_path = (left.try_cast("decimal(18,9)") * right.try_cast("decimal(18,9)")).cast(
        "decimal(28,2)"
    )
    fallback = F.when(
        is_numeric(left) & is_numeric(right),
        let(F.array(_parse_scientific(left), _parse_scientific(right)), _multiply),
    )
    return F.when(fits_decimal, fast_path).otherwise(fallback.try_cast("decimal(28,2)"))


def _parse_scientific(text: Column) -> Column:
    """Parse a numeric string into its sign, integer significand digits (lowest first) and base-10 exponent."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
    )
    return F.struct(
        (sign == "-").alias("is_negative"),
        F.split(F.reverse(F.concat(integer, fraction)), "")
        .cast("array<long>")
        .alias("digits"),
        (F.coalesce(exponent.try_cast("double"), F.lit(0)) - F.length(fraction)).alias(
            "power"
        ),
    )


def _multiply(factors: Column) -> Column:
    """Multiply two :func:`_parse_scientific` results and return the product as a string in scientific notation."""
    left, right = factors[0], factors[1]

    def prepend_digit(state: Column, position: Column) -> Column:
        terms = F.transform(
            left["digits"],
            lambda digit, i: digit * F.get(right["digits"], position - i),
        )
        total = F.aggregate(
            F.array_compact(terms), state["carry"], lambda acc, term: acc + term
        )
        digits = F.concat((total % 10).cast("string"), state["digits"])
        return F.struct(digits.alias("digits"), F.floor(total / 10).alias("carry"))

    n_digits = F.size(left["digits"]) + F.size(right["digits"])
    product = F.aggregate(
        F.sequence(F.lit(0), n_digits - 1),
        F.expr("struct('' AS digits, 0L AS carry)"),
        prepend_digit,
    )
    # Clamp the exponent: outside this range the product rounds to zero or overflows anyway.
    exponent = F.greatest(
        -n_digits - 3, F.least(F.lit(30), left["power"] + right["power"])
    ).cast("int")
    sign = F.when(left["is_negative"] != right["is_negative"], "-")
    return F.concat_ws("", sign, product["digits"], F.lit("E"), exponent)
