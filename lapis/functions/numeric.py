"""Numeric column helpers shared by the marts and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optionally a point and more digits.
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Leading or trailing white space, no-break spaces included.
_EDGE_BLANKS = r"^[\s\u00A0]+|[\s\u00A0]+$"


def round_half_away(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero, on its binary value.

    ``round(x * 10^p) / 10^p`` rounds the scaled double, so a value such as 1.005 (stored as
    1.00499...) becomes 1.0, as in most SQL engines; Spark's own ``round(x, p)`` would give 1.01.
    """
    scale = float(10**places)
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves to even (as pandas and numpy do)."""
    scale = float(10**places)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either side is NULL or ``den`` is 0."""
    return F.when(den != 0, num / den)


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into NULL so that averages and sums skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def strip_blanks(col: Column | str) -> Column:
    """Trim white space, no-break spaces included, from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def parse_plain_number(col: Column | str, decimal_separator: str = ".") -> Column:
    """Read a textual measure as a double, NULL unless it is a plain decimal number.

    With ``'.'`` the trimmed text must be an optional sign, digits and an optional point with
    digits; thousands separators, placeholders (``-``, ``n/d``) and empty text give NULL. With
    ``','`` dots are dropped first and the comma becomes the decimal point (``1.234,5``).
    """
    text = strip_blanks(col)
    if decimal_separator == ",":
        text = F.regexp_replace(F.regexp_replace(text, r"\.", ""), ",", ".")
    elif decimal_separator != ".":
        raise ValueError(f"unsupported decimal separator {decimal_separator!r}")
    return F.when(text.rlike(_PLAIN_NUMBER), text.cast("double"))


def parse_integer_text(col: Column | str) -> Column:
    """Read text as a BIGINT when it spells an integer (optional sign, digits), else NULL."""
    text = strip_blanks(col)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text).try_cast("bigint")
