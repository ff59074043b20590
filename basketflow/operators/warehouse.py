"""The insert-only load of staged clean lines into products, orders and transactions.

The load's meaning is sequential: files are loaded one at a time in ascending ``source_file``
order, and each file only adds keys that no earlier file (or the stored tables) holds.  Because a
key, once stored, is never changed, the same result follows from set operations over a whole batch
of files at once:

* a product **name** not stored yet belongs to the first file that holds it; all distinct
  ``(name, price)`` pairs of that file become products, numbered after the stored maximum in
  (first file, name, price) order;
* an **order id** not stored yet belongs to the first file that holds it; all distinct headers of
  that file with that id become orders;
* every line joins to all products of its name (the set of products of a name is fixed by the file
  that first holds it, which is never later than the line's file); each ``(file, order, product)``
  gives a quantity and an amount, and a pair not stored yet is added from its first file.

Each key is found by one aggregation (``min(source_file)``) and one anti-join with the stored
table, so a batch of any number of files costs the same few shuffles.  Loading one file per batch
(streaming) and all files in one batch give the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.sequence import with_sequence
from basketflow.session import materialize
from basketflow.sources.warehouse import ORDERS, PRODUCTS, TRANSACTIONS

FILE = "source_file"
# Optional column of the staged lines giving the order in which files load; without it files load
# in ascending source_file order.
LOAD_KEY = "load_key"


@dataclass
class LoadDelta:
    """Rows one load appends, each carrying the ``source_file`` that adds it."""
    products: DataFrame
    orders: DataFrame
    transactions: DataFrame


def with_load_key(staged: DataFrame) -> DataFrame:
    """Make sure the staged lines carry ``load_key`` (the file's place in the load order)."""
    return staged if LOAD_KEY in staged.columns else staged.withColumn(LOAD_KEY, F.col(FILE))


def distinct_products(staged: DataFrame) -> DataFrame:
    """Distinct (file, name, price) pairs of a batch; the price is not compared with the catalogue."""
    return staged.select(LOAD_KEY, FILE, F.col("s_product_name").alias("product_name"),
                         F.col("s_price").alias("product_price")).distinct()


def distinct_orders(staged: DataFrame) -> DataFrame:
    """Collapse item lines to order headers per file; the total is copied, not recomputed."""
    return staged.select(LOAD_KEY, FILE, F.col("s_order_id").alias("order_id"),
                         F.col("s_store").alias("store_name"),
                         F.col("s_datetime").alias("datetime"),
                         F.col("s_total_price").alias("total_amount_spent")).distinct()


def first_file_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows of each key's earliest file only."""
    first = rows.groupBy(*key).agg(F.min(LOAD_KEY).alias("_first"))
    return (rows.join(first, key)
            .filter(F.col(LOAD_KEY) == F.col("_first"))
            .drop("_first"))


def new_products(staged: DataFrame, stored: DataFrame, one_price_per_name: bool = False) -> DataFrame:
    """Products to append: names not stored yet, from the file that first holds each name.

    By default every distinct price of the name in that file gives a row.  With
    ``one_price_per_name`` the name gets one row at its lowest price there, so lines are never
    doubled by the lookup.
    """
    pairs = distinct_products(staged).join(stored.select("product_name").distinct(),
                                           "product_name", "left_anti")
    fresh = first_file_rows(pairs, ["product_name"])
    if one_price_per_name:
        fresh = (fresh.groupBy(LOAD_KEY, FILE, "product_name")
                 .agg(F.min("product_price").alias("product_price")))
    top = stored.agg(F.max("product_id")).first()[0] or 0
    return with_sequence(fresh, [LOAD_KEY, "product_name", "product_price"], "product_id", start=top + 1)


def new_orders(staged: DataFrame, stored: DataFrame, one_header_per_order: bool = False) -> DataFrame:
    """Orders to append: ids not stored yet, with the headers of the file that first holds each id.

    Two headers with one id in that file both become rows, as the plain insert would store them.
    With ``one_header_per_order`` the smallest header by (store, time, total) is kept instead.
    """
    headers = distinct_orders(staged).join(stored.select("order_id").distinct(), "order_id",
                                           "left_anti")
    fresh = first_file_rows(headers, ["order_id"])
    if one_header_per_order:
        smallest = F.min(F.struct("store_name", "datetime", "total_amount_spent"))
        fresh = (fresh.groupBy(LOAD_KEY, FILE, "order_id").agg(smallest.alias("_h"))
                 .select(LOAD_KEY, FILE, "order_id", "_h.*"))
    return fresh


def line_rollup(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Per file, order and product: the line count and the sum of prices paid.

    Lines join to every product of their name (a name stored twice doubles its lines, as the
    stored catalogue dictates).  The products side is a dimension and is broadcast when adaptive
    execution measures it as small; otherwise the join shuffles on the name.
    """
    lines = staged.select(LOAD_KEY, FILE, F.col("s_order_id").alias("order_id"),
                          F.col("s_product_name").alias("product_name"), "s_price")
    keyed = lines.join(products.select("product_name", "product_id"), "product_name")
    return (keyed.groupBy(LOAD_KEY, FILE, "order_id", "product_id")
            .agg(F.count("*").cast("int").alias("product_quantity"),
                 F.sum("s_price").cast("decimal(7,2)").alias("transaction_price")))


def new_transactions(staged: DataFrame, products: DataFrame, stored: DataFrame) -> DataFrame:
    """Fact rows to append: (order, product) pairs not stored yet, from their earliest file.

    A null order id never equals a stored one, so such lines are always new, as an outer join
    with an ``IS NULL`` test treats them.
    """
    rolled = line_rollup(staged, products)
    keys = stored.select("order_id", "product_id").filter(F.col("order_id").isNotNull()).distinct()
    fresh = rolled.join(keys, ["order_id", "product_id"], "left_anti")
    with_id = fresh.filter(F.col("order_id").isNotNull())
    no_id = fresh.filter(F.col("order_id").isNull())
    return first_file_rows(with_id, ["order_id", "product_id"]).unionByName(no_id)


def plan_load(staged: DataFrame, store, one_price_per_name: bool = False,
              one_header_per_order: bool = False) -> LoadDelta:
    """The three deltas of loading ``staged`` (accepted typed lines) into ``store``'s tables.

    Products are materialised first, because the fact rows look their ids up.
    """
    products_delta = materialize(new_products(staged, store.read(PRODUCTS), one_price_per_name), "new-products")
    all_products = store.read(PRODUCTS).unionByName(
        products_delta.select("product_id", "product_name", "product_price"))
    stored = store.matching(staged.select(F.col("s_order_id").alias("order_id")))
    orders_delta = materialize(new_orders(staged, stored[ORDERS], one_header_per_order), "new-orders")
    facts_delta = materialize(new_transactions(staged, all_products, stored[TRANSACTIONS]), "new-facts")
    return LoadDelta(products_delta, orders_delta, facts_delta)


class LoadInterrupted(RuntimeError):
    """Raised on purpose after a given append, to exercise retries."""


def apply_load(staged: DataFrame, store, one_price_per_name: bool = False,
               one_header_per_order: bool = False, stop_after: str | None = None) -> LoadDelta:
    """Load a batch: products, then orders, then transactions, each append insert-only.

    Every append only adds keys the table lacks, so a batch that fails between appends can simply
    be run again from the start.  Deltas are checkpointed before the appends, so writing a table
    never changes what the plan of a later append reads.  ``stop_after`` names an append after
    which to raise ``LoadInterrupted``.
    """
    store.create_if_absent()
    # The staged batch feeds all three deltas; keep it cached so each delta reads it once.
    staged = with_load_key(staged).persist()
    try:
        delta = plan_load(staged, store, one_price_per_name, one_header_per_order)
    finally:
        staged.unpersist()
    for table, rows in ((PRODUCTS, delta.products), (ORDERS, delta.orders),
                        (TRANSACTIONS, delta.transactions)):
        store.append(table, rows)
        if stop_after == table:
            raise LoadInterrupted(f"stopped after the {table} append")
    return delta
