"""Sale-time parsing and formatting.

Till times come as ``d/M/yyyy H:mm[:ss]`` or ISO ``yyyy-MM-dd H:mm[:ss]``.  The slash form is
ambiguous; the default rule reads the first number as the month unless it exceeds 12, which is how
the clean files have always been dated.  ``day_first=True`` reads it as day/month instead.
Impossible dates and times (30/02, hour 24, second 60) give null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLASH = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?\s*$"
ISO = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?\s*$"
OVER_12 = r"^\s*(1[3-9]|[2-9]\d)/"
CLEAN_FORMAT = "dd-MM-yyyy HH:mm:ss"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_time(text: Column | str, day_first: bool = False) -> Column:
    """Parse a till time into TIMESTAMP_NTZ, or null when it cannot be read.

    The text is put into ISO order first and then read by one cast.
    """
    t = _c(text)

    def ordered(pattern: str, order: str) -> Column:
        return F.regexp_replace(t, pattern.removesuffix("$") + "(?s:.*)", f"{order} $4:$5:$6")

    slash = ordered(SLASH, "$3-$2-$1")
    if not day_first:
        slash = F.when(t.rlike(OVER_12), slash).otherwise(ordered(SLASH, "$3-$1-$2"))
    iso_text = F.when(t.rlike(SLASH), slash).when(t.rlike(ISO), ordered(ISO, "$1-$2-$3"))
    # Without seconds the text ends in a colon.
    return F.rtrim(iso_text, F.lit(":")).try_cast("timestamp_ntz")


def format_clean_time(ts: Column | str) -> Column:
    """Render a sale time as the clean files show it: day-month-year and time to the second."""
    return F.date_format(_c(ts), CLEAN_FORMAT)


def parse_clean_time(text: Column | str) -> Column:
    """Read a clean-file time (``dd-MM-yyyy HH:mm:ss``) strictly; null when invalid."""
    t = _c(text)
    date = F.concat(F.substr(t, F.lit(7), F.lit(4)), F.lit("-"), F.substr(t, F.lit(4), F.lit(2)), F.lit("-"), F.substr(t, F.lit(1), F.lit(2)))
    iso_text = F.concat(date, F.lit(" "), F.substr(t, F.lit(12), F.lit(8)))
    return F.when(t.rlike(r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$"), iso_text).try_cast("timestamp_ntz")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a zoned timestamp, independent of the session time zone."""
    secs = F.unix_seconds(_c(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
