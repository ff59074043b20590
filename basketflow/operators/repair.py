"""Repair of stored warehouse tables: products stored twice, doubled and orphaned lines, and misread dates.

Nothing is changed in place.  Each function returns what the repaired table holds, and repairing
the result again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.items import anchored_name, item_name
from basketflow.functions.text import split_basket, title_case
from basketflow.operators.reports import orders_once
from basketflow.operators.transform import drop_incomplete_rows


@dataclass
class RepairedWarehouse:
    """The three tables after the repair, and the lines set aside with the reason."""
    products: DataFrame
    orders: DataFrame
    transactions: DataFrame
    orphans: DataFrame


def merged_products(products: DataFrame) -> DataFrame:
    """One row per product name, the one with the smallest id."""
    return (products.groupBy("product_name").agg(F.min(F.struct("product_id", "product_price")).alias("first"))
            .select("first.product_id", "product_name", "first.product_price"))


def repair_warehouse(products: DataFrame, orders: DataFrame, transactions: DataFrame) -> RepairedWarehouse:
    """Merge products of equal name, keep one header per order, and one line per order and product.

    A line of a product stored twice was loaded once for each of its ids, so such lines are copies: one of them moves to
    the surviving id as it is.  Lines with a quantity come first, then those of the smallest original id, price and
    quantity.  Lines whose order or product isn't stored are set aside.
    """
    merged = merged_products(products)
    survivors = (products.select("product_id", "product_name").distinct()
                 .join(merged.select("product_name", F.col("product_id").alias("survivor")), "product_name").drop("product_name"))
    known = orders.select("order_id", F.lit(True).alias("has_order")).distinct()
    reason = F.when(F.col("has_order").isNull(), "no_order").when(F.col("survivor").isNull(), "no_product")
    lines = transactions.join(known, "order_id", "left").join(survivors, "product_id", "left").withColumn("reason", reason)

    best = F.min(F.struct(F.col("product_quantity").isNull().alias("unknown"), "product_id", "transaction_price", "product_quantity"))
    kept = (lines.filter("reason is null").groupBy("order_id", "survivor").agg(best.alias("line"))
            .select("order_id", F.col("survivor").alias("product_id"), "line.product_quantity", "line.transaction_price"))
    return RepairedWarehouse(merged, orders_once(orders), kept,
                             lines.filter("reason is not null").select(*transactions.columns, "reason"))


def true_sale_time(stored: Column | str) -> Column:
    """A time whose day and month were taken for each other wherever both readings are a date, with them put right."""
    t = F.col(stored) if isinstance(stored, str) else stored
    # Only the date is built anew; the time of day is what lies behind midnight.
    swapped = F.make_date(F.year(t), F.dayofmonth(t), F.month(t)).cast("timestamp_ntz")
    return F.when(F.dayofmonth(t) <= 12, swapped + (t - F.date_trunc("day", t).cast("timestamp_ntz"))).otherwise(t)


def repair_order_dates(orders: DataFrame) -> DataFrame:
    """Orders with ``datetime`` corrected from month first to day first, and the old value as ``stored_datetime``.

    To be applied once: a second run would swap the dates back.
    """
    t = F.col("datetime").cast("timestamp_ntz")
    return orders.select("order_id", "store_name", t.alias("stored_datetime"), true_sale_time(t).alias("datetime"), "total_amount_spent")


def repair_misread_prices(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Lines of a repaired warehouse with the price corrected where it was a number out of the product's name.

    Such a price, 250 for a 250 ml juice, exceeds the total of the whole order, which the till reckoned.  A product of
    which that is true of more than half of all lines is misread.  An order with exactly one line of such a product gives
    its true price: the total less the other lines, if that is above 0 and below the stored price.  ``stored_price`` is
    the price before.  ``problem`` tells why a misread line of an order that doesn't add up keeps its price:
    several_misread or no_fitting_price; it is null for all other lines.
    """
    lines = transactions.join(orders.select("order_id", F.col("total_amount_spent").alias("total")), "order_id")
    above = F.count_if(F.col("transaction_price") > F.col("total"))
    misread = lines.groupBy("product_id").agg((2 * above > F.count("*")).alias("misread"))
    # An order has at most one line for each product, so its lines are few.
    order = Window.partitionBy("order_id")
    rest = F.col("total") - (F.sum("transaction_price").over(order) - F.col("transaction_price"))
    judged = (lines.join(misread, "product_id").withColumn("rest", rest)
              .withColumn("n_misread", F.count_if("misread").over(order)))
    fits = (F.col("n_misread") == 1) & (F.col("rest") > 0) & (F.col("rest") < F.col("transaction_price"))
    problem = F.when(F.col("misread") & ~fits & (F.col("rest") != F.col("transaction_price")),
                     F.when(F.col("n_misread") > 1, "several_misread").otherwise("no_fitting_price"))
    return judged.select("order_id", "product_id", "product_quantity", F.col("transaction_price").alias("stored_price"),
                         F.when(F.col("misread") & fits, F.col("rest")).otherwise(F.col("transaction_price")).cast("decimal(7,2)")
                         .alias("transaction_price"), problem.alias("problem"))


def full_product_names(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Products with ``full_name``, the till's name that most basket pieces have which the transform cut to the stored name.

    Equally frequent names go by the smallest.  ``till_names`` counts the different ones; without any, ``full_name`` is null.
    """
    pieces = drop_incomplete_rows(raw).select(F.explode(split_basket(title_case("basket_items"))).alias("piece"))
    names = (pieces.select(item_name("piece").alias("product_name"), anchored_name("piece").alias("full_name"))
             .filter("product_name is not null and full_name is not null")
             .groupBy("product_name", "full_name").agg(F.count("*").alias("n")))
    usual = names.groupBy("product_name").agg(F.min(F.struct(-F.col("n"), "full_name")).alias("most"), F.count("*").alias("till_names"))
    return (products.join(usual, "product_name", "left")
            .select("product_id", "product_name", "product_price", F.col("most.full_name").alias("full_name"),
                    F.coalesce("till_names", F.lit(0)).cast("bigint").alias("till_names")))
