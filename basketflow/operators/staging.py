"""Staging of clean item lines: the constraints of the warehouse load and the typed staging rows.

A clean line is checked against the staging rules (lengths, presence, time shape, money range)
before anything is loaded.  ``schema_errors`` lists every broken rule of a line; ``stage_lines``
types the lines; ``accepted_files`` keeps only files none of whose lines breaks a rule, because the
load takes or leaves a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.times import parse_clean_time
from basketflow.sources.tables import CLEAN_FIELDS

MAX_ORDER_ID = 17
MAX_STORE = 70
MAX_PRODUCT_NAME = 100
MONEY_TYPE = "decimal(7,2)"
MONEY_LIMIT = "99999.99"
# A plain decimal number with at most two decimals; further zeros and blanks around it are allowed.
MONEY_SHAPE = r"^\s*[-+]?([0-9]+(\.([0-9]{1,2}0*)?)?|\.[0-9]{1,2}0*)\s*$"

STAGING_COLUMNS = ("source_file", "line_no", "s_order_id", "s_datetime", "s_store",
                   "s_total_price", "s_product_name", "s_price")


def money(text: Column | str) -> Column:
    """A money text as decimal(7,2), or null when it is not a number with at most two decimals
    inside the column's range."""
    t = F.col(text) if isinstance(text, str) else text
    wide = F.trim(t).try_cast("decimal(38,10)")
    ok = (t.rlike(MONEY_SHAPE) & wide.isNotNull()
          & (F.abs(wide) <= F.lit(MONEY_LIMIT).cast("decimal(7,2)")))
    return F.when(ok, wide.cast(MONEY_TYPE))


def plain_number(text: Column | str) -> Column:
    """A text that is a decimal number, blanks around it allowed; otherwise null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("decimal(28,8)"))


def _too_long_or_missing(c: Column, limit: int, empty_ok: bool = False) -> Column:
    bad = c.isNull() | (F.length(c) > limit)
    return bad if empty_ok else bad | (c == "")


def staging_faults(**columns: Column) -> dict[str, Column]:
    """For each of the given clean columns whether its text breaks a staging rule, never null."""
    faults = {
        "order_id": lambda c: _too_long_or_missing(c, MAX_ORDER_ID),
        "price": lambda c: money(c).isNull(),
        "product_name": lambda c: _too_long_or_missing(c, MAX_PRODUCT_NAME, empty_ok=True),
        "store": lambda c: _too_long_or_missing(c, MAX_STORE),
        "timestamp": lambda c: parse_clean_time(c).isNull(),
        "total_price": lambda c: money(c).isNull(),
    }
    return {name: faults[name](columns[name]) for name in sorted(columns)}


def broken_columns(**columns: Column) -> Column:
    """The sorted names of the clean columns whose text breaks a staging rule (empty when none)."""
    flagged = F.array(*[F.when(fault, F.lit(name)) for name, fault in staging_faults(**columns).items()])
    return F.filter(flagged, lambda x: x.isNotNull())


def schema_errors(lines: DataFrame) -> DataFrame:
    """Add ``errors``: the sorted names of the clean columns a line breaks (empty when none)."""
    return lines.withColumn("errors", broken_columns(**{c: F.col(c) for c in CLEAN_FIELDS}))


def stage_lines(lines: DataFrame) -> DataFrame:
    """Typed staging rows of clean lines; the six clean columns bind by position."""
    return lines.select(
        "source_file", "line_no",
        F.col("order_id").alias("s_order_id"),
        parse_clean_time("timestamp").alias("s_datetime"),
        F.col("store").alias("s_store"),
        money("total_price").alias("s_total_price"),
        F.col("product_name").alias("s_product_name"),
        money("price").alias("s_price"),
    )


def file_verdicts(checked: DataFrame) -> DataFrame:
    """One row per clean file: its distinct lines and whether every line passes the rules.

    A partial aggregate per task folds each file's lines before the shuffle, so even a file
    holding a third of all lines moves one row per task.
    """
    return (checked.groupBy("source_file")
            .agg(F.count("*").alias("lines"),
                 F.max(F.size("errors")).alias("_worst"))
            .select("source_file", "lines", (F.col("_worst") == 0).alias("accepted")))


def accepted_staging(lines: DataFrame) -> DataFrame:
    """Typed staging rows of the files whose lines all pass the rules."""
    checked = schema_errors(lines)
    good = file_verdicts(checked).filter("accepted").select("source_file")
    return stage_lines(checked.join(good, "source_file", "left_semi"))
