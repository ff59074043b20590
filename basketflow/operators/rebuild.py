"""A warehouse built anew from the raw sales, judging each sale on its own.

The transform and the load take or leave whole files, merge sales that share minute, store and customer, cut names at
digits and accents, and read ambiguous dates month first.  Here every readable sale is an order of its own, known by the
place where it landed, and its names, prices and date are read in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.items import anchored_name, anchored_price
from basketflow.functions.text import split_basket, title_case
from basketflow.functions.times import parse_sale_time
from basketflow.operators.raw_checks import folded, kept_sales, replayed_files
from basketflow.operators.sequence import with_sequence
from basketflow.operators.staging import plain_number
from basketflow.session import materialize
from basketflow.sources.tables import distinct_lines

SALE = ("source_file", "line_no")
AMOUNT = "decimal(17,2)"


@dataclass
class RebuiltWarehouse:
    """Products, orders and transactions, and the sales set aside with the reason."""
    products: DataFrame
    orders: DataFrame
    transactions: DataFrame
    set_aside: DataFrame


def read_sales(raw: DataFrame) -> DataFrame:
    """Complete sales of files that repeat no earlier file, with time, total, items, and what keeps a sale out.

    ``raw`` may hold copies of a landed line, which count once.  ``reason`` is null for a good sale, otherwise the first
    that applies of bad_timestamp, no_items, bad_item and bad_total.  No personal data is left.
    """
    replayed = materialize(replayed_files(raw).select("source_file"), "replayed-files")
    kept = kept_sales(raw.join(replayed, "source_file", "left_anti"))
    fresh = distinct_lines(kept.select(*SALE, "timestamp", "store", "basket_items", "total_price"))
    pieces = F.filter(split_basket(title_case("basket_items")), lambda p: p.rlike(r"\S"))
    items = F.transform(pieces, lambda p: F.struct(anchored_name(p).alias("product_name"), anchored_price(p).alias("price")))
    sales = fresh.select(*SALE, "store", parse_sale_time("timestamp", day_first=True).alias("sale_time"),
                         plain_number("total_price").alias("total"), items.alias("items"))
    unread = F.exists("items", lambda i: i["product_name"].isNull() | i["price"].isNull())
    return sales.withColumn("reason", F.when(F.col("sale_time").isNull(), "bad_timestamp").when(F.size("items") == 0, "no_items")
                            .when(unread, "bad_item").when(F.col("total").isNull(), "bad_total"))


def usual_store_names(sales: DataFrame) -> DataFrame:
    """For each store text the one that most sales of the same shop have, the smallest of equals.

    Texts that differ only by letter case or outer white space mean the same shop.
    """
    texts = sales.groupBy("store").agg(F.count("*").alias("n")).withColumn("shop", folded("store"))
    usual = texts.groupBy("shop").agg(F.min(F.struct(-F.col("n"), "store")).alias("most")).select("shop", F.col("most.store").alias("store_name"))
    return texts.join(usual, "shop").select("store", "store_name")


def order_lines(sales: DataFrame) -> DataFrame:
    """One row per product of each sale: the number of its pieces, and the sum of their prices.

    A sale holds all of its pieces, so they are added up within its row and no task has to keep the lines of other sales.
    """
    def line(name: Column) -> Column:
        pieces = F.filter("items", lambda i: i["product_name"] == name)
        amount = F.aggregate(pieces, F.lit(0).cast(AMOUNT), lambda total, i: (total + i["price"]).cast(AMOUNT))
        return F.struct(name.alias("product_name"), F.size(pieces).alias("product_quantity"), amount.alias("transaction_price"))
    return sales.select(*SALE, F.inline(F.transform(F.array_distinct("items.product_name"), line)))


def last_prices(sales: DataFrame) -> DataFrame:
    """The price last charged for each product: the lowest of that minute, and a refund only where nothing else was charged."""
    # The last sale at each price is found first, in a small hash table; for the largest struct Spark would sort all pieces.
    charged = sales.select("sale_time", F.inline("items")).groupBy("product_name", "price").agg(F.max("sale_time").alias("sale_time"))
    last = F.max(F.struct(F.col("price") >= 0, "sale_time", -F.col("price"), "price")).alias("last")
    return charged.groupBy("product_name").agg(last).select("product_name", F.col("last.price").alias("product_price"))


def rebuild_warehouse(raw: DataFrame) -> RebuiltWarehouse:
    """All tables of a new warehouse from raw sales, whatever the order of their files.

    There is one product per name, with the price last charged for it (the lowest of that minute; a refund only where
    nothing else was charged).  A transaction is one product of one order: its number of pieces and the sum of their
    prices, in which refunds are negative.
    """
    read = materialize(read_sales(raw), "read-sales")
    good = read.filter("reason is null")
    products = with_sequence(last_prices(good), ["product_name"], "product_id")
    orders = (good.join(usual_store_names(good), "store")
              .select(*SALE, "sale_time", "store_name", F.col("total").cast(AMOUNT).alias("total_amount_spent")))
    return RebuiltWarehouse(products.select("product_id", "product_name", "product_price"), orders,
                            order_lines(good).join(products, "product_name").select(*SALE, "product_id", "product_quantity", "transaction_price"),
                            read.filter("reason is not null").select(*SALE, "reason"))
