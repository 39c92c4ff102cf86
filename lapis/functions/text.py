"""Text column helpers: code prefixes, product categories and period labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tariff chapters of natural stone kept by the trade feed: 6801 setts and kerbs, 6802 worked
# monumental or building stone, 6803 worked slate, 6804 millstones and grindstones,
# 6809 plaster articles, 6810 cement and artificial stone articles.
STONE_CODE_PREFIXES = ("6801", "6802", "6803", "6804", "6809", "6810")

# Words in a product name that mark an unprocessed (raw) product: Portuguese "bruto" (raw),
# English "raw" and Portuguese "bloco" (block).
RAW_PRODUCT_KEYWORDS = ("bruto", "raw", "bloco")

RAW = "RAW"
PROCESSED = "PROCESSED"


def starts_with_any(col: Column | str, prefixes: Iterable[str]) -> Column:
    """True when the text starts with one of ``prefixes``; NULL text gives NULL (dropped by filters)."""
    c = F.col(col) if isinstance(col, str) else col
    cond = None
    for p in prefixes:
        term = c.startswith(p)
        cond = term if cond is None else (cond | term)
    if cond is None:
        raise ValueError("at least one prefix is required")
    return cond


def product_category(col: Column | str, keywords: Iterable[str] = RAW_PRODUCT_KEYWORDS) -> Column:
    """``RAW`` when the name contains a keyword in any letter case, otherwise ``PROCESSED``.

    A NULL name is ``PROCESSED``.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    cond = None
    for k in keywords:
        term = F.coalesce(c.contains(k.lower()), F.lit(False))
        cond = term if cond is None else (cond | term)
    if cond is None:
        return F.lit(PROCESSED)
    return F.when(cond, F.lit(RAW)).otherwise(F.lit(PROCESSED))


def month_period(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` label from a year and a month number."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"))
