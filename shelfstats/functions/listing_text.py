"""Parsers for the numeric fields in a listing's display text. Unparseable text yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SOLD_MODES = ("compat", "scaled")

# Suffixes that the marketplace appends to numeric values.
SOLD_SUFFIX = " sold"
THOUSANDS_SOLD_SUFFIX = "K sold"
DISCOUNT_SUFFIX = "% Off"

# Spark's casts also accept strings such as "12d" or "Infinity", so validate the format before casting.
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_NAN_PATTERN = r"(?i)\A\s*+[+-]?nan\s*+\z"
_SCALED_COUNT_PATTERN = (
    rf"\A\s*+([0-9][0-9,]*+)(?:\.([0-9]++))?([KM]?)\+?(?:{SOLD_SUFFIX})?\s*+\z"
)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding ASCII whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    value = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def is_missing_decimal(text: Column) -> Column:
    """Check whether the text is a missing value (null or NaN), as opposed to a malformed one."""
    return text.isNull() | text.rlike(_NAN_PATTERN)


def parse_sold_count(text: Column, mode: str = "compat") -> Column:
    """Parse the cumulative units-sold counter, treating null as 0.

    ``compat`` matches the parsing used for existing change logs: it assumes exactly one decimal
    digit before a ``K``, so "1.2K sold" is 1200 but "5K sold" is 500. ``scaled`` applies the correct
    multipliers and also accepts ``M``, commas and ``+``; it is recommended for new stores.
    """
    if mode not in SOLD_MODES:
        raise ValueError(f"mode must be one of {SOLD_MODES}, not {mode!r}")
    count = _parse_compat_count(text) if mode == "compat" else _parse_scaled_count(text)
    return F.when(text.isNull(), 0).otherwise(count)


def _parse_compat_count(text: Column) -> Column:
    expanded_text = F.replace(
        F.replace(text, F.lit(".")), F.lit(THOUSANDS_SOLD_SUFFIX), F.lit("00")
    )
    return parse_integer(F.replace(expanded_text, F.lit(SOLD_SUFFIX)))


def _parse_scaled_count(text: Column) -> Column:
    integer_part, fraction, unit = (
        F.regexp_extract(text, _SCALED_COUNT_PATTERN, group) for group in (1, 2, 3)
    )
    # Shift the decimal point in the string to scale exactly at any length; extra fractional digits are truncated.
    exponent = F.when(unit == "K", 3).when(unit == "M", 6).otherwise(0)
    return F.concat(
        F.replace(integer_part, F.lit(",")), F.rpad(fraction, exponent, "0")
    ).try_cast("long")


def parse_discount(text: Column) -> Column:
    """Parse the discount percentage from text like "35% Off", treating null as 0."""
    return F.when(text.isNull(), 0).otherwise(
        parse_integer(F.replace(text, F.lit(DISCOUNT_SUFFIX)))
    )


def parse_review_count(text: Column) -> Column:
    """Parse the review count; listings with no reviews have an empty string, which maps to 0."""
    return F.when(text == "", 0).otherwise(parse_integer(text))


def parse_rating(text: Column) -> Column:
    """Parse the mean rating; unrated listings have an empty string, which maps to 0."""
    return F.when(text == "", 0.0).otherwise(parse_decimal(text))


def tokenize_name(name: Column) -> Column:
    """Split a listing name in any Unicode script into lowercase words, dropping punctuation and emoji."""
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
