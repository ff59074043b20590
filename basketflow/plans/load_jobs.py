"""Jobs of the load stage: clean item lines into the products, orders and transactions tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.staging import accepted_staging, file_verdicts, schema_errors, stage_lines
from basketflow.operators.warehouse import FILE, apply_load
from basketflow.session import materialize, work_area
from basketflow.sources.tables import clean_items, table_path
from basketflow.sources.warehouse import ORDERS, PRODUCTS, TRANSACTIONS, BucketedWarehouse, ParquetWarehouse

SEED_TABLES = {PRODUCTS: "wh_products", ORDERS: "wh_orders", TRANSACTIONS: "wh_transactions"}


def stored_warehouse(spark: SparkSession, tables_dir: str, job: str, seeded: bool = True) -> ParquetWarehouse:
    """A fresh Parquet warehouse for one run, seeded with the tables an earlier loader left."""
    seed = {t: table_path(tables_dir, name) for t, name in SEED_TABLES.items()} if seeded else {}
    store = ParquetWarehouse(spark, os.path.join(work_area(spark, job), "warehouse"), seed)
    store.create_if_absent()
    return store


def bucketed_warehouse(spark: SparkSession, tables_dir: str, job: str) -> BucketedWarehouse:
    """The stored tables laid out by order id, for many small loads."""
    store = BucketedWarehouse(spark, os.path.join(work_area(spark, job), "warehouse"))
    store.create_if_absent()
    store.fill(stored_warehouse(spark, tables_dir, f"{job}-stored"))
    return store


def load_clean_lines(spark: SparkSession, lines: DataFrame, store, **variant) -> ParquetWarehouse:
    """Load distinct clean lines (all files of the batch) into ``store``."""
    apply_load(accepted_staging(lines), store, **variant)
    return store


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only load of every clean file into the stored tables; returns all transactions."""
    store = stored_warehouse(spark, tables_dir, "load")
    load_clean_lines(spark, clean_items(spark, tables_dir), store)
    return store.read(TRANSACTIONS)


def load_products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products table after loading every clean file."""
    store = stored_warehouse(spark, tables_dir, "load-products")
    load_clean_lines(spark, clean_items(spark, tables_dir), store)
    return store.read(PRODUCTS)


def load_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table after loading every clean file."""
    store = stored_warehouse(spark, tables_dir, "load-orders")
    load_clean_lines(spark, clean_items(spark, tables_dir), store)
    return store.read(ORDERS)


def load_one_price_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products when each new name is stored once, at its lowest price in its first file."""
    store = stored_warehouse(spark, tables_dir, "load-one-price")
    load_clean_lines(spark, clean_items(spark, tables_dir), store, one_price_per_name=True)
    return store.read(PRODUCTS)


def load_one_header_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders when each new id is stored once, by its smallest header in its first file.

    Ids whose first file holds conflicting headers are written beside the tables as a report.
    """
    store = stored_warehouse(spark, tables_dir, "load-one-header")
    lines = clean_items(spark, tables_dir)
    staged = accepted_staging(lines)
    conflicts = (staged.select(FILE, "s_order_id", "s_store", "s_datetime", "s_total_price").distinct()
                 .groupBy(FILE, "s_order_id").count().filter("count > 1")
                 .select(FILE, F.col("s_order_id").alias("order_id"), F.col("count").alias("headers")))
    conflicts.write.mode("append").parquet(os.path.join(store.root, "order_header_conflicts"))
    apply_load(staged, store, one_header_per_order=True)
    return store.read(ORDERS)


def load_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean file: lines, whether accepted, and rows it added to each table."""
    store = stored_warehouse(spark, tables_dir, "load-report")
    lines = clean_items(spark, tables_dir)
    checked = materialize(schema_errors(lines), "checked-lines")
    verdicts = file_verdicts(checked)
    good = verdicts.filter("accepted").select(FILE)
    delta = apply_load(stage_lines(checked.join(good, FILE, "left_semi")), store)

    def added(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(FILE).agg(F.count("*").alias(name))

    report = verdicts
    for df, name in ((delta.products, "products_added"), (delta.orders, "orders_added"),
                     (delta.transactions, "transactions_added")):
        report = report.join(added(df, name), FILE, "left")
    return report.select(FILE, F.col("lines").cast("bigint"), "accepted",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("products_added", "orders_added", "transactions_added")])


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of every clean line that breaks no staging rule."""
    checked = schema_errors(clean_items(spark, tables_dir))
    return stage_lines(checked.filter(F.size("errors") == 0))


def schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines breaking a staging rule, with every broken column."""
    checked = schema_errors(clean_items(spark, tables_dir))
    return checked.filter(F.size("errors") > 0).select(FILE, "line_no", "errors")


# Reference SQL (DuckDB) stating what the load jobs return, used by the tests.  The staged lines
# of accepted files and the sequential per-file rules are written as set operations.
STAGED_LINES_SQL = r"""
lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM clean_items),
checked AS (
  SELECT *,
    TRY_CAST(trim(total_price) AS DECIMAL(38,10)) AS w_total,
    TRY_CAST(trim(price) AS DECIMAL(38,10)) AS w_price
  FROM lines),
judged AS (
  SELECT *, list_filter([
      CASE WHEN order_id IS NULL OR order_id = '' OR length(order_id) > 17 THEN 'order_id' END,
      CASE WHEN NOT coalesce(regexp_full_match(price, '\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                AND w_price = round(w_price, 2) AND abs(w_price) <= 99999.99, false) THEN 'price' END,
      CASE WHEN product_name IS NULL OR length(product_name) > 100 THEN 'product_name' END,
      CASE WHEN store IS NULL OR store = '' OR length(store) > 70 THEN 'store' END,
      CASE WHEN NOT coalesce(regexp_full_match("timestamp", '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
                AND try_strptime("timestamp", '%d-%m-%Y %H:%M:%S') IS NOT NULL, false) THEN 'timestamp' END,
      CASE WHEN NOT coalesce(regexp_full_match(total_price, '\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                AND w_total = round(w_total, 2) AND abs(w_total) <= 99999.99, false) THEN 'total_price' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM checked),
verdicts AS (
  SELECT source_file, count(*) AS lines, max(len(errors)) = 0 AS accepted FROM judged GROUP BY source_file),
staged AS (
  SELECT j.source_file, j.line_no, order_id AS s_order_id,
         CAST(try_strptime("timestamp", '%d-%m-%Y %H:%M:%S') AS TIMESTAMP) AS s_datetime,
         store AS s_store, CAST(w_total AS DECIMAL(7,2)) AS s_total_price,
         product_name AS s_product_name, CAST(w_price AS DECIMAL(7,2)) AS s_price
  FROM judged j JOIN verdicts v ON v.source_file = j.source_file WHERE v.accepted)
"""

NEW_PRODUCTS_SQL = r"""
pairs AS (SELECT DISTINCT source_file, s_product_name AS product_name, s_price AS product_price FROM staged
          WHERE s_product_name NOT IN (SELECT product_name FROM wh_products)),
firstp AS (SELECT * FROM pairs p
           WHERE source_file = (SELECT min(source_file) FROM pairs q WHERE q.product_name = p.product_name)),
products AS (
  SELECT product_id, product_name, product_price FROM wh_products
  UNION ALL
  SELECT (SELECT coalesce(max(product_id), 0) FROM wh_products)
           + row_number() OVER (ORDER BY source_file, product_name, product_price),
         product_name, product_price FROM firstp)
"""

LOAD_PRODUCTS_TABLE_SQL = f"WITH {STAGED_LINES_SQL}, {NEW_PRODUCTS_SQL} SELECT * FROM products"

LOAD_STAR_SCHEMA_SQL = f"""WITH {STAGED_LINES_SQL}, {NEW_PRODUCTS_SQL},
rolled AS (
  SELECT s.source_file, s.s_order_id AS order_id, p.product_id,
         CAST(count(*) AS INTEGER) AS product_quantity, CAST(sum(s.s_price) AS DECIMAL(7,2)) AS transaction_price
  FROM staged s JOIN products p ON p.product_name = s.s_product_name
  GROUP BY s.source_file, s.s_order_id, p.product_id),
fresh AS (
  SELECT * FROM rolled r WHERE NOT EXISTS (
    SELECT 1 FROM wh_transactions t WHERE t.order_id = r.order_id AND t.product_id = r.product_id)),
firstt AS (
  SELECT * FROM fresh f WHERE source_file = (
    SELECT min(source_file) FROM fresh g WHERE g.order_id = f.order_id AND g.product_id = f.product_id))
SELECT order_id, product_id, product_quantity, transaction_price FROM wh_transactions
UNION ALL
SELECT order_id, product_id, product_quantity, transaction_price FROM firstt
"""

LOAD_ORDERS_TABLE_SQL = f"""WITH {STAGED_LINES_SQL},
headers AS (
  SELECT DISTINCT source_file, s_order_id AS order_id, s_store AS store_name, s_datetime AS datetime,
         s_total_price AS total_amount_spent
  FROM staged WHERE s_order_id NOT IN (SELECT order_id FROM wh_orders)),
firsto AS (
  SELECT * FROM headers h WHERE source_file = (SELECT min(source_file) FROM headers g WHERE g.order_id = h.order_id))
SELECT order_id, store_name, datetime, total_amount_spent FROM wh_orders
UNION ALL
SELECT order_id, store_name, datetime, total_amount_spent FROM firsto
"""

SCHEMA_VIOLATIONS_SQL = f"""WITH {STAGED_LINES_SQL}
SELECT source_file, line_no, errors FROM judged WHERE len(errors) > 0
"""

STAGED_LINES_OK_SQL = f"""WITH {STAGED_LINES_SQL}
SELECT source_file, line_no, order_id AS s_order_id,
       CAST(try_strptime("timestamp", '%d-%m-%Y %H:%M:%S') AS TIMESTAMP) AS s_datetime,
       store AS s_store, CAST(w_total AS DECIMAL(7,2)) AS s_total_price,
       product_name AS s_product_name, CAST(w_price AS DECIMAL(7,2)) AS s_price
FROM judged WHERE len(errors) = 0
"""
