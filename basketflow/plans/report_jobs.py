"""Report jobs over the stored warehouse tables (wh_products, wh_orders, wh_transactions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from basketflow.operators import mining as M
from basketflow.operators import reports as R
from basketflow.sources.tables import clean_items
from basketflow.sources.tables import read_table


def _wh(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "wh_transactions"), read_table(spark, tables_dir, "wh_orders"),
            read_table(spark, tables_dir, "wh_products"))


def daily_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per store and day, each order counted once."""
    return R.daily_store_revenue(read_table(spark, tables_dir, "wh_orders"))


def monthly_store_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders and revenue per store with per-store and grand subtotals."""
    return R.monthly_store_rollup(read_table(spark, tables_dir, "wh_orders"))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and average order value per store, weekday (1 = Monday) and hour."""
    return R.hourly_sales_profile(read_table(spark, tables_dir, "wh_orders"))


def top_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products selling most units at each store."""
    return R.top_products_per_store(*_wh(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per number of items held."""
    t, o, _ = _wh(spark, tables_dir)
    return R.basket_size_distribution(t, o)


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders holding both products, per unordered pair of product names."""
    return R.product_pair_counts(*_wh(spark, tables_dir))


def product_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules A -> B with support >= 0.01 and confidence >= 0.2, with lift."""
    return R.product_association_rules(*_wh(spark, tables_dir))


def price_paid_vs_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average unit price paid per product against its catalogue price."""
    t, _, p = _wh(spark, tables_dir)
    return R.price_paid_vs_catalogue(t, p)


def price_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product 90 days before and after the 2023-07-01 price rise."""
    return R.price_change_impact(*_wh(spark, tables_dir))


def order_line_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable row per stored order line with its header and product."""
    return R.order_line_details(*_wh(spark, tables_dir))


def daily_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and orders per store, day and product."""
    return R.daily_product_units(*_wh(spark, tables_dir))


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines naming no stored order or product."""
    return R.foreign_key_orphans(*_wh(spark, tables_dir))


def primary_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row where the warehouse relies on a unique key."""
    t, o, p = _wh(spark, tables_dir)
    return R.primary_key_duplicates(o, p, t)


def order_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored line amounts do not add up to the header total."""
    t, o, _ = _wh(spark, tables_dir)
    return R.order_total_reconciliation(o, t)


def approx_basket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per store."""
    return R.approx_basket_value_quantiles(read_table(spark, tables_dir, "wh_orders"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by units."""
    t, _, p = _wh(spark, tables_dir)
    return R.top_products_by_units(t, p)


def product_copurchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of products linked by pairs bought together in at least 0.1% of orders."""
    return M.copurchase_components(R.order_name_sets(*_wh(spark, tables_dir)))


def product_name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue and clean-file product names grouped by the item they denote, with a canonical name."""
    stored = read_table(spark, tables_dir, "wh_products").select("product_name", F.lit(0).alias("n"))
    seen = clean_items(spark, tables_dir).select("product_name", F.lit(1).alias("n"))
    names = (stored.unionByName(seen).filter(F.col("product_name").isNotNull())
             .groupBy("product_name").agg(F.sum("n").cast("bigint").alias("lines")))
    return M.name_variant_groups(names)


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's daily revenue forecast for 2024-03-18 to 2024-03-31 from earlier days."""
    return M.revenue_forecast(read_table(spark, tables_dir, "wh_orders"), "2024-03-18", "2024-03-31")


def next_item_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five further products for each order from 2024-03-01 on, learned from earlier orders."""
    lines = R.known_lines(*_wh(spark, tables_dir)).select("order_id", "product_id", "datetime")
    return M.recommend_next_items(lines, "2024-03-01")


def revenue_change_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What prices, units, and products that came or went did to each store's revenue since the same quarter a year earlier."""
    return R.revenue_change_breakdown(*_wh(spark, tables_dir))


def half_loaded_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the stored tables hold each clean file in full, in part or not at all."""
    return R.half_loaded_files(read_table(spark, tables_dir, "clean_items"), *_wh(spark, tables_dir))


# Reference SQL (DuckDB) for the reports, used by the tests.
ORDERS_ONCE_SQL = """
orders_once AS (
  SELECT order_id, arg_min(store_name, (total_amount_spent, store_name, datetime)) AS store_name,
         arg_min(datetime, (total_amount_spent, store_name, datetime)) AS datetime,
         min(total_amount_spent) AS total_amount_spent
  FROM wh_orders GROUP BY order_id)
"""

KNOWN_LINES_SQL = ORDERS_ONCE_SQL + """,
known_lines AS (
  SELECT t.order_id, t.product_id, t.product_quantity, t.transaction_price, o.store_name, o.datetime,
         p.product_name, p.product_price, coalesce(t.product_quantity, 0) AS units
  FROM (SELECT DISTINCT * FROM wh_transactions) t
  JOIN orders_once o ON o.order_id = t.order_id
  JOIN wh_products p ON p.product_id = t.product_id)
"""

DAILY_STORE_REVENUE_SQL = f"""WITH {ORDERS_ONCE_SQL}
SELECT store_name, CAST(datetime AS DATE) AS sale_date, count(*) AS orders,
       CAST(sum(total_amount_spent) AS DECIMAL(17,2)) AS revenue
FROM orders_once GROUP BY 1, 2"""

MONTHLY_STORE_ROLLUP_SQL = f"""WITH {ORDERS_ONCE_SQL}
SELECT store_name, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS orders,
       CAST(sum(total_amount_spent) AS DECIMAL(17,2)) AS revenue
FROM orders_once GROUP BY ROLLUP (store_name, CAST(date_trunc('month', datetime) AS DATE))"""

HOURLY_SALES_PROFILE_SQL = f"""WITH {ORDERS_ONCE_SQL}
SELECT store_name, CAST(isodow(datetime) AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour,
       count(*) AS orders, avg(CAST(total_amount_spent AS DOUBLE)) AS avg_order_value
FROM orders_once GROUP BY 1, 2, 3"""

TOP_PRODUCTS_PER_STORE_SQL = f"""WITH {KNOWN_LINES_SQL},
per AS (SELECT store_name, product_id, product_name, CAST(sum(units) AS BIGINT) AS units,
               CAST(sum(transaction_price) AS DECIMAL(17,2)) AS revenue
        FROM known_lines GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_name ORDER BY units DESC, product_name, product_id) AS rank
           FROM per)
SELECT store_name, CAST(rank AS INTEGER) AS rank, product_id, product_name, units, revenue FROM ranked WHERE rank <= 5"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH per_order AS (
  SELECT order_id, CAST(sum(coalesce(product_quantity, 0)) AS BIGINT) AS items
  FROM (SELECT DISTINCT * FROM wh_transactions)
  WHERE order_id IN (SELECT order_id FROM wh_orders) GROUP BY order_id)
SELECT items, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share FROM per_order GROUP BY items"""

ORDER_SETS_SQL = """
sets AS (
  SELECT DISTINCT t.order_id, p.product_name FROM wh_transactions t
  JOIN wh_products p ON p.product_id = t.product_id
  WHERE t.order_id IN (SELECT order_id FROM wh_orders)),
pairs AS (
  SELECT a.product_name AS name_a, b.product_name AS name_b, count(*) AS orders
  FROM sets a JOIN sets b ON a.order_id = b.order_id AND a.product_name < b.product_name
  GROUP BY 1, 2)
"""

PRODUCT_PAIR_COUNTS_SQL = f"WITH {ORDER_SETS_SQL} SELECT name_a, name_b, orders FROM pairs"

PRODUCT_ASSOCIATION_RULES_SQL = f"""WITH {ORDER_SETS_SQL},
n AS (SELECT count(DISTINCT order_id) AS n FROM sets),
single AS (SELECT product_name, count(*) AS c FROM sets GROUP BY 1),
both_ways AS (SELECT name_a AS antecedent, name_b AS consequent, orders FROM pairs
              UNION ALL SELECT name_b, name_a, orders FROM pairs),
rules AS (
  SELECT antecedent, consequent, orders / n.n AS support, orders / sa.c AS confidence,
         (orders / sa.c) / (sb.c / n.n) AS lift
  FROM both_ways, n, single sa, single sb
  WHERE sa.product_name = antecedent AND sb.product_name = consequent)
SELECT * FROM rules WHERE support >= 0.01 AND confidence >= 0.2"""

PRICE_PAID_VS_CATALOGUE_SQL = """
WITH per AS (
  SELECT product_id, count(*) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units,
         CAST(sum(transaction_price) AS DECIMAL(17,2)) AS revenue
  FROM (SELECT DISTINCT * FROM wh_transactions) WHERE product_quantity > 0 GROUP BY 1)
SELECT p.product_id, p.product_name, lines, units, revenue,
       CAST(revenue AS DOUBLE) / units AS avg_unit_paid, p.product_price AS catalogue_price,
       CAST(revenue AS DOUBLE) / units - CAST(p.product_price AS DOUBLE) AS gap
FROM wh_products p JOIN per ON per.product_id = p.product_id"""

PRICE_CHANGE_IMPACT_SQL = f"""WITH {KNOWN_LINES_SQL},
d AS (SELECT *, CAST(datetime AS DATE) AS d FROM known_lines),
w AS (SELECT *, d BETWEEN DATE '2023-04-02' AND DATE '2023-06-30' AS b,
                d BETWEEN DATE '2023-07-01' AND DATE '2023-09-28' AS a FROM d)
SELECT product_id, product_name,
       CAST(sum(CASE WHEN b THEN units ELSE 0 END) AS BIGINT) AS units_before,
       CAST(sum(CASE WHEN a THEN units ELSE 0 END) AS BIGINT) AS units_after,
       CAST(coalesce(sum(CASE WHEN b THEN transaction_price END), 0) AS DECIMAL(17,2)) AS revenue_before,
       CAST(coalesce(sum(CASE WHEN a THEN transaction_price END), 0) AS DECIMAL(17,2)) AS revenue_after
FROM w WHERE a OR b GROUP BY 1, 2"""

ORDER_LINE_DETAILS_SQL = f"""WITH {KNOWN_LINES_SQL}
SELECT order_id, store_name, datetime, product_id, product_name, product_price, product_quantity,
       transaction_price,
       CASE WHEN product_quantity <> 0 THEN CAST(transaction_price AS DOUBLE) / product_quantity END AS unit_price
FROM known_lines"""

DAILY_PRODUCT_UNITS_SQL = f"""WITH {KNOWN_LINES_SQL}
SELECT store_name, CAST(datetime AS DATE) AS sale_date, product_id, product_name,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(transaction_price) AS DECIMAL(17,2)) AS revenue,
       count(DISTINCT order_id) AS orders
FROM known_lines GROUP BY 1, 2, 3, 4"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT order_id, product_id, product_quantity, transaction_price, 'orders' AS missing FROM wh_transactions t
WHERE NOT EXISTS (SELECT 1 FROM wh_orders o WHERE o.order_id = t.order_id)
UNION ALL
SELECT order_id, product_id, product_quantity, transaction_price, 'products' FROM wh_transactions t
WHERE NOT EXISTS (SELECT 1 FROM wh_products p WHERE p.product_id = t.product_id)"""

PRIMARY_KEY_DUPLICATES_SQL = """
SELECT 'orders' AS table_name, 'order_id' AS key_name, order_id AS key_value, count(*) AS rows
FROM wh_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM wh_products
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'products', 'product_name', product_name, count(*) FROM wh_products
WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(*) > 1
UNION ALL
SELECT 'transactions', 'order_id,product_id', order_id || '|' || CAST(product_id AS VARCHAR), count(*)
FROM wh_transactions WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id HAVING count(*) > 1"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH heads AS (SELECT order_id, min(total_amount_spent) AS header_total,
                      count(DISTINCT total_amount_spent) AS headers FROM wh_orders GROUP BY 1),
sums AS (SELECT order_id, count(*) AS line_rows, sum(transaction_price) AS lines_total
         FROM wh_transactions GROUP BY 1)
SELECT h.order_id, header_total, headers, CAST(coalesce(line_rows, 0) AS BIGINT) AS line_rows,
       CAST(coalesce(lines_total, 0) AS DECIMAL(17,2)) AS lines_total
FROM heads h LEFT JOIN sums s ON s.order_id = h.order_id
WHERE coalesce(lines_total, 0) <> header_total"""

REVENUE_CHANGE_BREAKDOWN_SQL = f"""WITH {KNOWN_LINES_SQL},
per AS (SELECT store_name, CAST(date_trunc('quarter', datetime) AS DATE) AS quarter, product_id, sum(units) AS units,
               sum(transaction_price) AS revenue FROM known_lines GROUP BY 1, 2, 3),
past AS (SELECT store_name, CAST(quarter + INTERVAL 1 YEAR AS DATE) AS quarter, product_id, units, revenue FROM per),
both_years AS (SELECT DISTINCT store_name, quarter FROM per INTERSECT SELECT DISTINCT store_name, quarter FROM past),
p AS (SELECT store_name, quarter, n.units > 0 AND b.units > 0 IS TRUE AS kept, n.units AS un, b.units AS ub, n.revenue AS rn, b.revenue AS rb
      FROM per n FULL JOIN past b USING (store_name, quarter, product_id))
SELECT store_name, quarter, coalesce(sum(rb) FILTER (kept), 0) AS kept_before,
       coalesce(sum(un * CAST(rb AS DOUBLE) / ub) FILTER (kept), 0) AS kept_at_old_prices, coalesce(sum(rn) FILTER (kept), 0) AS kept_now,
       coalesce(sum(rb) FILTER (kept IS NOT TRUE), 0) AS gone_before, coalesce(sum(rn) FILTER (kept IS NOT TRUE), 0) AS new_now
FROM p JOIN both_years USING (store_name, quarter) GROUP BY store_name, quarter"""

HALF_LOADED_FILE_REPORT_SQL = """
WITH usable AS (SELECT * FROM clean_items WHERE order_id <> '' AND product_name IS NOT NULL),
o AS (SELECT source_file, count(DISTINCT order_id) AS orders,
             count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM wh_orders)) AS orders_stored FROM usable GROUP BY 1),
l AS (SELECT source_file, count(*) AS order_lines,
             count(*) FILTER ((order_id, product_name) IN (SELECT (order_id, product_name) FROM wh_transactions JOIN wh_products USING (product_id)))
             AS order_lines_stored
      FROM (SELECT DISTINCT source_file, order_id, product_name FROM usable) GROUP BY 1),
f AS (SELECT source_file, coalesce(orders, 0) AS orders, coalesce(orders_stored, 0) AS orders_stored, coalesce(order_lines, 0) AS order_lines,
             coalesce(order_lines_stored, 0) AS order_lines_stored
      FROM (SELECT DISTINCT source_file FROM clean_items) LEFT JOIN o USING (source_file) LEFT JOIN l USING (source_file))
SELECT *, CASE WHEN orders_stored + order_lines_stored = 0 THEN 'not_loaded'
               WHEN orders_stored = orders AND order_lines_stored = order_lines THEN 'loaded' ELSE 'partial' END AS status FROM f"""
