"""Parsing one basket piece into a product name and a price.

Two grammars exist.  The default one is what the clean files have always held: the name is the
first run of ASCII letters, blanks and hyphens, and the price is the first "digits, any one
character, digits" text.  It loses digits, accents and signs.  The anchored grammar reads
``<name> - <number>`` from the end of the piece and keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default grammar: name run and price run.  "[^\n]" is "any one character" as the clean files
# were produced by a matcher whose dot excluded only the line feed.
NAME_LETTER = r"[a-zA-Z -]"
PRICE_RUN = r"[0-9]+[^\n][0-9]+"
# The first name run without the blanks before it and the hyphens and blanks behind it.
NAME_IN_RUN = r"^[^a-zA-Z -]*+ *+((?:[a-zA-Z -]*[a-zA-Z])?)"

# Anchored grammar: text, blanks, hyphen, blanks, signed decimal at the end of the trimmed piece.
ANCHORED = r"(?s)^\s*(.*\S)\s+-\s+(-?[0-9]+(?:\.[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_name(piece: Column | str) -> Column:
    """First name run, trailing hyphens and blanks cut, then trimmed; null when nothing matches."""
    p = _col(piece)
    return F.when(p.rlike(NAME_LETTER), F.regexp_extract(p, NAME_IN_RUN, 1))


def item_price(piece: Column | str) -> Column:
    """First price run as text; null when nothing matches."""
    return F.get(F.regexp_extract_all(_col(piece), F.lit(PRICE_RUN), 0), F.lit(0))


def _anchored(piece: Column | str, group: int) -> Column:
    return F.get(F.regexp_extract_all(_col(piece), F.lit(ANCHORED), group), F.lit(0))


def anchored_name(piece: Column | str) -> Column:
    """Name under the anchored grammar, or null when the piece does not match."""
    return F.trim(_anchored(piece, 1))


def anchored_price(piece: Column | str, decimal_type: str = "decimal(9,2)") -> Column:
    """Price under the anchored grammar as a decimal, or null when the piece does not match."""
    return _anchored(piece, 2).try_cast(decimal_type)
