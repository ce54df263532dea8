"""Typing spreadsheet text and building surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_int(text: Column) -> Column:
    """An int from a text cell, or null.

    The cell is an integer only if, after trimming white space, it is an
    optional sign followed by digits, within int range.  ``'6-2'``, ``'215 lbs'``,
    ``'71.5'``, ``'UDFA'``, ``'OT'`` and ``''`` all give null; ``' 2026'`` gives 2026.
    """
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("int"))


# What sheet cells may be padded with.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trimmed(text: Column) -> Column:
    """Text without white space at its ends; tabs and line breaks count as white space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: Column) -> Column:
    """Trimmed, lower-case text, under which ``'Cover 2'`` and ``' COVER 2'`` agree."""
    return F.lower(trimmed(text))


def md5_key(*parts: Column, sep: str = "||") -> Column:
    """Lowercase hex MD5 of the UTF-8 text of the parts joined by ``sep``.

    Null when any part is null, so ``(a, null)`` and ``(null, a)`` never share
    a key.
    """
    if len(parts) == 1:
        return F.md5(parts[0])
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p)
    return F.md5(F.concat(*pieces))


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(value, places)


# Decimal type used to average values given as short JSON decimals: the cast
# keeps each value's decimal digits exactly (Spark converts a double through
# its shortest decimal form), so the mean is exact and half-up rounding is
# decided on the true mean, not on a binary approximation of it.
EXACT_DECIMAL = "decimal(38,12)"


def exact_value(value: Column) -> Column:
    return value.try_cast(EXACT_DECIMAL)


def mean_rounded(value: Column, places: int) -> Column:
    """Aggregate: the exact mean of the values, rounded half up, as a double."""
    return F.round(F.avg(exact_value(value)), places).cast("double")


def timestamp_of_millis(millis: Column) -> Column:
    """UTC timestamp of epoch milliseconds; null outside the years 1 to 9999 (a time in nanoseconds, say)."""
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))
