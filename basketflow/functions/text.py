"""Text expressions: presence of a value, title case and basket splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing value in till exports, matched exactly and case-sensitively.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")


def is_present(c: Column | str) -> Column:
    """True when a value is neither null, empty, nor a missing-value token."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.isin("", *MISSING_TOKENS)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Plain ``initcap`` only starts words after a blank ("Sugar-free", "7up"), which would change
    product identity, so the text is cut into runs of letters and runs of non-letters and only the
    letter runs are capitalised.  Where every run follows a blank, ``initcap`` is right for the whole text and much
    faster.
    """
    c = F.col(c) if isinstance(c, str) else c
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), F.initcap(r)).otherwise(r))
    return F.when(c.rlike(r"[^\p{L} ]\p{L}"), F.array_join(fixed, "")).otherwise(F.initcap(c))


def split_basket(c: Column | str) -> Column:
    """Split a basket at every comma, keeping blanks and empty pieces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, ",", -1)
