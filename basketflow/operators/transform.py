"""Raw sales to clean item rows.

The transform is a narrow, shuffle-free chain per sale: drop payment data, drop incomplete sales,
title-case the basket, derive the order id and the sale time once per sale, and only then explode
the basket into pieces.  The single wide step is the file-level rejection: a file with any bad
kept sale yields no rows, which needs one aggregate per file (one row per file, small) joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.items import item_name, item_price
from basketflow.functions.keys import with_order_id
from basketflow.functions.text import is_present, split_basket, title_case
from basketflow.functions.times import format_clean_time, parse_sale_time

PAYMENT_COLUMNS = ("cash_or_card", "card_number")
REQUIRED = ("timestamp", "store", "customer_name", "basket_items", "total_price")


def all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c)
    return cond


def drop_sensitive_columns(df: DataFrame, cols=PAYMENT_COLUMNS) -> DataFrame:
    """Remove payment columns before anything is judged, so cash sales are not lost."""
    return df.drop(*cols)


def drop_incomplete_rows(df: DataFrame, required=REQUIRED) -> DataFrame:
    """Keep sales whose required fields are all present (not null, empty or a missing token)."""
    return df.filter(all_present(required))


def clean_sales(df: DataFrame) -> DataFrame:
    """Payment columns out, incomplete sales out, basket title-cased; one row per kept sale."""
    return (df.transform(drop_sensitive_columns)
              .transform(drop_incomplete_rows)
              .withColumn("basket_items", title_case("basket_items")))


def judge_sales(kept: DataFrame, day_first: bool = False) -> DataFrame:
    """Attach per-sale derived values and faults to kept, title-cased sales.

    Adds ``order_id`` and the columns of ``judge_baskets``.  Hash and time parse run once per sale, before
    any explode.
    """
    return judge_baskets(with_order_id(kept, "timestamp", "store", "customer_name"), day_first)


def judge_baskets(kept: DataFrame, day_first: bool = False) -> DataFrame:
    """Add ``sale_time``, ``pieces`` (array of structs pos/piece/name/price), ``n_pieces``, ``bad_item`` and ``bad_time``."""
    pieces = F.transform(
        split_basket("basket_items"),
        lambda p, i: F.struct((i + 1).alias("item_pos"), p.alias("item"),
                              item_name(p).alias("product_name"), item_price(p).alias("price")),
    )
    return (kept.withColumn("sale_time", parse_sale_time("timestamp", day_first=day_first))
            .withColumn("pieces", pieces)
            .withColumn("n_pieces", F.size("pieces"))
            .withColumn("bad_item", F.exists("pieces", lambda s: s["product_name"].isNull()
                                             | s["price"].isNull()))
            .withColumn("bad_time", F.col("sale_time").isNull()))


def rejected_files(judged: DataFrame) -> DataFrame:
    """One row per source file holding a kept sale with a bad piece or time, with the reason.

    ``bad_item`` wins over ``bad_timestamp`` when a file has both.
    """
    return (judged.groupBy("source_file")
            .agg(F.max(F.col("bad_item").cast("int")).alias("has_bad_item"),
                 F.max(F.col("bad_time").cast("int")).alias("has_bad_time"))
            .filter("has_bad_item = 1 OR has_bad_time = 1")
            .select("source_file",
                    F.when(F.col("has_bad_item") == 1, F.lit("bad_item"))
                     .otherwise(F.lit("bad_timestamp")).alias("reason")))


def explode_items(judged: DataFrame) -> DataFrame:
    """One row per basket piece, copying the sale's fields; repeats are kept."""
    return judged.select("*", F.inline("pieces")).drop("pieces")


def to_clean_rows(items: DataFrame) -> DataFrame:
    return items.select(
        "source_file", "line_no", "item_pos", "order_id",
        format_clean_time("sale_time").alias("timestamp"),
        "store",
        F.col("total_price").try_cast("decimal(10,2)").alias("total_price"),
        "product_name", "price",
    )


def transform_sales(raw: DataFrame, day_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """Raw sales (one row per distinct file line) to clean item rows.

    Returns ``(clean_rows, rejected)`` where ``rejected`` lists skipped files with their reason.
    """
    return accepted_rows(judge_sales(clean_sales(raw), day_first=day_first))


def accepted_rows(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean_rows, rejected)`` of judged sales; both read ``judged``, so store it first where it is costly."""
    rejected = rejected_files(judged)
    accepted = judged.join(rejected.select("source_file"), "source_file", "left_anti")
    return to_clean_rows(explode_items(accepted)), rejected
