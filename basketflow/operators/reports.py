"""Reports over the warehouse tables: revenue, products, baskets and co-purchases.

Conventions shared by every report:

* an order is counted once: of the header rows stored for an order id, the one with the smallest
  total (then store, then time) is taken;
* transaction rows repeated exactly count once, and a line counts only where its order and
  product exist;
* a null quantity counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import materialize

REVENUE = "decimal(17,2)"


def orders_once(orders: DataFrame) -> DataFrame:
    """One header per order id, the smallest by (total, store, time)."""
    pick = F.min(F.struct("total_amount_spent", "store_name", "datetime")).alias("_h")
    return orders.groupBy("order_id").agg(pick).select("order_id", "_h.*")


def known_lines(transactions: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct transaction rows with their order's store and time and their product's name."""
    heads = orders_once(orders).select("order_id", "store_name", "datetime")
    cat = products.select("product_id", "product_name", "product_price")
    return (transactions.distinct()
            .join(heads, "order_id")
            .join(cat, "product_id")
            .withColumn("units", F.coalesce(F.col("product_quantity"), F.lit(0))))


def daily_store_revenue(orders: DataFrame) -> DataFrame:
    return (orders_once(orders)
            .groupBy("store_name", F.to_date("datetime").alias("sale_date"))
            .agg(F.count("*").alias("orders"),
                 F.sum("total_amount_spent").cast(REVENUE).alias("revenue")))


def monthly_store_rollup(orders: DataFrame) -> DataFrame:
    """Orders and revenue per store and month, with per-store and grand subtotals (null month or
    store marks a subtotal)."""
    o = orders_once(orders).withColumn("month", F.trunc(F.to_date("datetime"), "month"))
    return (o.rollup("store_name", "month")
            .agg(F.count("*").alias("orders"),
                 F.sum("total_amount_spent").cast(REVENUE).alias("revenue")))


def hourly_sales_profile(orders: DataFrame) -> DataFrame:
    o = orders_once(orders)
    return (o.groupBy("store_name",
                      (F.weekday("datetime") + 1).alias("weekday"),
                      F.hour("datetime").alias("hour"))
            .agg(F.count("*").alias("orders"),
                 F.avg(F.col("total_amount_spent").cast("double")).alias("avg_order_value")))


def top_products_per_store(transactions, orders, products, k: int = 5) -> DataFrame:
    """The ``k`` products selling most units at each store.

    The window ranks per store over (store, product) aggregates, never over raw lines, so a store
    holding many of all sales still ranks at most one row per product.
    """
    per = (known_lines(transactions, orders, products)
           .groupBy("store_name", "product_id", "product_name")
           .agg(F.sum("units").cast("bigint").alias("units"),
                F.sum("transaction_price").cast(REVENUE).alias("revenue")))
    w = Window.partitionBy("store_name").orderBy(F.desc("units"), "product_name", "product_id")
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("store_name", F.col("rank").cast("int"), "product_id", "product_name", "units",
                    "revenue"))


def basket_size_distribution(transactions, orders) -> DataFrame:
    ids = orders.select("order_id").distinct()
    per_order = (transactions.distinct().join(ids, "order_id", "left_semi")
                 .groupBy("order_id")
                 .agg(F.sum(F.coalesce("product_quantity", F.lit(0))).cast("bigint").alias("items")))
    dist = per_order.groupBy("items").agg(F.count("*").alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    # The distribution has one row per basket size, so the grand total window runs over a few
    # rows only.
    return dist.select("items", "orders", (F.col("orders") / total).alias("share"))


def order_name_sets(transactions, orders, products) -> DataFrame:
    """Distinct (order_id, product_name) of lines whose order and product exist.

    They are stored, since counting pairs joins them with themselves: otherwise each task of that join would also hold
    the tables of all steps before it, twice.
    """
    ids = orders.select("order_id").distinct()
    names = products.select("product_id", "product_name")
    sets = (transactions.select("order_id", "product_id")
            .join(ids, "order_id", "left_semi")
            .join(names, "product_id")
            .select("order_id", "product_name").distinct())
    return materialize(sets, "order-sets")


def pair_counts(sets: DataFrame, item: str = "product_name") -> DataFrame:
    """Orders holding both items, per unordered item pair (a before b).

    Each order's items are distinct, so an order yields at most one row per pair of its distinct
    items; the work per order is bounded by its basket's distinct items, whatever the number of
    orders.  Pairs are summed with a partial aggregation before the shuffle.
    """
    a = sets.select("order_id", F.col(item).alias("a"))
    b = sets.select("order_id", F.col(item).alias("b"))
    return (a.join(b, "order_id").filter(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg(F.count("*").alias("orders")))


def product_pair_counts(transactions, orders, products) -> DataFrame:
    pc = pair_counts(order_name_sets(transactions, orders, products))
    return pc.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "orders")


def association_rules(sets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Single-item rules A -> B with support, confidence and lift, from exact pair counts."""
    n_orders = sets.select("order_id").distinct().count()
    singles = sets.groupBy("product_name").agg(F.count("*").alias("n"))
    pairs = pair_counts(sets).filter(F.col("orders") >= F.lit(min_support * n_orders))
    both = (pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "orders")
            .unionByName(pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"),
                                      "orders")))
    na = singles.select(F.col("product_name").alias("antecedent"), F.col("n").alias("n_a"))
    nb = singles.select(F.col("product_name").alias("consequent"), F.col("n").alias("n_b"))
    total = F.lit(float(n_orders))
    rules = (both.join(na, "antecedent").join(nb, "consequent")
             .select("antecedent", "consequent",
                     (F.col("orders") / total).alias("support"),
                     (F.col("orders") / F.col("n_a")).alias("confidence"),
                     ((F.col("orders") / F.col("n_a")) / (F.col("n_b") / total)).alias("lift")))
    return rules.filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))


def product_association_rules(transactions, orders, products, min_support: float = 0.01,
                              min_confidence: float = 0.2) -> DataFrame:
    return association_rules(order_name_sets(transactions, orders, products), min_support,
                             min_confidence)


def price_paid_vs_catalogue(transactions, products) -> DataFrame:
    lines = (transactions.distinct()
             .filter(F.col("product_quantity").isNotNull() & (F.col("product_quantity") > 0)))
    per = lines.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        F.sum("transaction_price").cast(REVENUE).alias("revenue"))
    return (products.join(per, "product_id")
            .select("product_id", "product_name", "lines", "units", "revenue",
                    (F.col("revenue").cast("double") / F.col("units")).alias("avg_unit_paid"),
                    F.col("product_price").alias("catalogue_price"),
                    (F.col("revenue").cast("double") / F.col("units")
                     - F.col("product_price").cast("double")).alias("gap")))


def price_change_impact(transactions, orders, products, change_day: str = "2023-07-01",
                        days: int = 90) -> DataFrame:
    """Units and revenue per product in the ``days`` days before and after a price change."""
    day = F.to_date(F.lit(change_day))
    lines = known_lines(transactions, orders, products).withColumn("d", F.to_date("datetime"))
    before = (lines.d >= F.date_sub(day, days)) & (lines.d < day)
    after = (lines.d >= day) & (lines.d <= F.date_add(day, days - 1))
    zero = F.lit(0)
    return (lines.filter(before | after)
            .groupBy("product_id", "product_name")
            .agg(F.sum(F.when(before, F.col("units")).otherwise(zero)).cast("bigint").alias("units_before"),
                 F.sum(F.when(after, F.col("units")).otherwise(zero)).cast("bigint").alias("units_after"),
                 F.coalesce(F.sum(F.when(before, F.col("transaction_price"))), F.lit(0))
                 .cast(REVENUE).alias("revenue_before"),
                 F.coalesce(F.sum(F.when(after, F.col("transaction_price"))), F.lit(0))
                 .cast(REVENUE).alias("revenue_after")))


def order_line_details(transactions, orders, products) -> DataFrame:
    q = F.col("product_quantity")
    return (known_lines(transactions, orders, products)
            .select("order_id", "store_name", "datetime", "product_id", "product_name",
                    "product_price", "product_quantity", "transaction_price",
                    F.when(q.isNotNull() & (q != 0),
                           F.col("transaction_price").cast("double") / q).alias("unit_price")))


def daily_product_units(transactions, orders, products) -> DataFrame:
    return (known_lines(transactions, orders, products)
            .groupBy("store_name", F.to_date("datetime").alias("sale_date"), "product_id", "product_name")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("transaction_price").cast(REVENUE).alias("revenue"),
                 F.countDistinct("order_id").alias("orders")))


def foreign_key_orphans(transactions, orders, products) -> DataFrame:
    """Fact rows naming no stored order or no stored product; one row per broken reference."""
    no_order = (transactions.join(orders.select("order_id").distinct(), "order_id", "left_anti")
                .withColumn("missing", F.lit("orders")))
    no_product = (transactions.join(products.select("product_id").distinct(), "product_id", "left_anti")
                  .withColumn("missing", F.lit("products")))
    cols = ["order_id", "product_id", "product_quantity", "transaction_price", "missing"]
    return no_order.select(*cols).unionByName(no_product.select(*cols))


def _dupes(df: DataFrame, table: str, key_name: str, value) -> DataFrame:
    return (df.select(value.alias("key_value")).filter(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count("*").alias("rows")).filter("rows > 1")
            .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                    "key_value", "rows"))


def primary_key_duplicates(orders, products, transactions) -> DataFrame:
    """Key values held by two or more rows where a key must be unique."""
    pair = F.when(F.col("order_id").isNotNull() & F.col("product_id").isNotNull(),
                  F.concat_ws("|", "order_id", F.col("product_id").cast("string")))
    return (_dupes(orders, "orders", "order_id", F.col("order_id"))
            .unionByName(_dupes(products, "products", "product_id", F.col("product_id").cast("string")))
            .unionByName(_dupes(products, "products", "product_name", F.col("product_name")))
            .unionByName(_dupes(transactions, "transactions", "order_id,product_id", pair)))


def order_total_reconciliation(orders, transactions) -> DataFrame:
    heads = orders.groupBy("order_id").agg(
        F.min("total_amount_spent").alias("header_total"),
        F.countDistinct("total_amount_spent").alias("headers"))
    sums = transactions.groupBy("order_id").agg(
        F.count("*").alias("line_rows"),
        F.sum("transaction_price").alias("lines_total"))
    joined = heads.join(sums, "order_id", "left")
    return (joined.select("order_id", "header_total", "headers",
                          F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
                          F.coalesce("lines_total", F.lit(0)).cast(REVENUE).alias("lines_total"))
            .filter(F.col("lines_total") != F.col("header_total")))


def approx_basket_value_quantiles(orders, accuracy: int = 10000) -> DataFrame:
    """Per store, the 50th, 90th and 99th percentile of order totals, within 1/accuracy of rank."""
    q = F.percentile_approx("total_amount_spent", [0.5, 0.9, 0.99], accuracy)
    return (orders_once(orders).groupBy("store_name").agg(q.alias("_q"))
            .select("store_name", *[F.col("_q")[i].cast("decimal(7,2)").alias(n)
                                    for i, n in enumerate(("p50", "p90", "p99"))]))


def product_units(transactions, products) -> DataFrame:
    """Units per product over all stored lines (distinct rows, existing products)."""
    return (transactions.distinct()
            .join(products.select("product_id").distinct(), "product_id", "left_semi")
            .groupBy("product_id")
            .agg(F.sum(F.coalesce("product_quantity", F.lit(0))).cast("bigint").alias("units")))


def top_products_by_units(transactions, products, k: int = 10) -> DataFrame:
    """The ``k`` products with most units.

    Units are summed per product with partial aggregation on every task, so memory is bounded by
    the number of distinct products per task, not by the number of lines; the ranking then sees
    one row per product.
    """
    per = product_units(transactions, products)
    w = Window.orderBy(F.desc("units"), "product_id")
    return (per.orderBy(F.desc("units"), "product_id").limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "product_id", F.col("units").alias("approx_units")))


def revenue_change_breakdown(transactions, orders, products) -> DataFrame:
    """Each store's revenue of a quarter beside that of the same quarter a year earlier, split by what became of its products.

    Products sold in both quarters are kept: ``kept_now`` less ``kept_at_old_prices`` is what prices changed, and
    ``kept_at_old_prices`` less ``kept_before`` what units did.  ``gone_before`` and ``new_now`` hold the revenue of all
    others.  Only quarters with sales in both years have a row.
    """
    quarter = F.trunc(F.to_date("datetime"), "quarter")
    per = (known_lines(transactions, orders, products).groupBy("store_name", quarter.alias("quarter"), "product_id")
           .agg(F.sum("units").alias("units"), F.sum("transaction_price").alias("revenue")))
    # Every figure counts for its own quarter and as the past of the one a year later, which spares a join with itself.
    both = per.select("store_name", "product_id", "units", "revenue", F.inline(F.array(
        F.struct(F.col("quarter").alias("quarter"), F.lit(True).alias("now")),
        F.struct(F.add_months("quarter", 12).alias("quarter"), F.lit(False).alias("now")))))

    def one(column, now):
        return F.max(F.when(F.col("now") == now, F.col(column)))
    product = both.groupBy("store_name", "quarter", "product_id").agg(
        one("units", True).alias("units_now"), one("units", False).alias("units_before"),
        one("revenue", True).alias("now"), one("revenue", False).alias("before"))
    kept = F.coalesce((F.col("units_now") > 0) & (F.col("units_before") > 0), F.lit(False))

    def total(column, where):
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0)).cast(REVENUE)
    old_prices = F.when(kept, F.col("units_now") * F.col("before").cast("double") / F.col("units_before"))
    return (product.groupBy("store_name", "quarter")
            .agg(total("before", kept).alias("kept_before"), F.coalesce(F.sum(old_prices), F.lit(0.0)).alias("kept_at_old_prices"),
                 total("now", kept).alias("kept_now"), total("before", ~kept).alias("gone_before"), total("now", ~kept).alias("new_now"),
                 F.count("units_before").alias("had"), F.count("units_now").alias("has"))
            .filter("had > 0 and has > 0").drop("had", "has"))


def half_loaded_files(lines, transactions, orders, products) -> DataFrame:
    """How much of each clean file is stored: its order ids, and its pairs of order and product name.

    ``status`` is loaded, partial or not_loaded.  Lines without an order id or product name don't count.  A load that
    stopped between its tables leaves orders without their lines, or some of both.
    """
    usable = F.col("order_id").isNotNull() & (F.col("order_id") != "") & F.col("product_name").isNotNull()
    pairs = lines.select("source_file", *(F.when(usable, F.col(c)).alias(c) for c in ("order_id", "product_name"))).distinct()
    stored_orders = orders.select("order_id", F.lit(1).alias("order_stored")).distinct()
    stored_lines = (transactions.select("order_id", "product_id").join(products.select("product_id", "product_name"), "product_id")
                    .select("order_id", "product_name", F.lit(1).alias("line_stored")).distinct())
    per_order = (pairs.join(stored_lines, ["order_id", "product_name"], "left").groupBy("source_file", "order_id")
                 .agg(F.count("product_name").alias("order_lines"), F.count("line_stored").alias("order_lines_stored"))
                 .join(stored_orders, "order_id", "left"))
    status = (F.when((F.col("orders_stored") == 0) & (F.col("order_lines_stored") == 0), "not_loaded")
              .when((F.col("orders_stored") == F.col("orders")) & (F.col("order_lines_stored") == F.col("order_lines")), "loaded")
              .otherwise("partial"))
    return (per_order.groupBy("source_file")
            .agg(F.count("order_id").alias("orders"), F.count("order_stored").alias("orders_stored"),
                 F.sum("order_lines").alias("order_lines"), F.sum("order_lines_stored").alias("order_lines_stored"))
            .withColumn("status", status))
