"""Jobs that repair or archive stored data; each writes new tables and leaves the stored ones as they are."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.archive import read_clean_archive, sales_without_personal_data, write_clean_archive
from basketflow.operators.repair import full_product_names, repair_misread_prices, repair_order_dates, repair_warehouse
from basketflow.plans.load_jobs import stored_warehouse
from basketflow.plans.raw_sql import KEPT, RAW, anchored_name, item_name, title_case
from basketflow.session import materialize, work_area
from basketflow.sources.tables import clean_items, read_table, till_sales
from basketflow.sources.warehouse import ORDERS, PRODUCTS, TRANSACTIONS, ParquetWarehouse


def repaired_warehouse(spark: SparkSession, tables_dir: str, job: str) -> ParquetWarehouse:
    """A new warehouse with each stored product, order and line once.

    Lines without a stored order or product are written beside the tables with the reason.
    """
    store = stored_warehouse(spark, tables_dir, job, seeded=False)
    repaired = repair_warehouse(*(read_table(spark, tables_dir, f"wh_{t}") for t in (PRODUCTS, ORDERS, TRANSACTIONS)))
    for table, rows in ((PRODUCTS, repaired.products), (ORDERS, repaired.orders), (TRANSACTIONS, repaired.transactions)):
        store.append(table, rows)
    repaired.orphans.write.parquet(os.path.join(store.root, "lines_set_aside"))
    return store


def warehouse_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions of the stored warehouse once each product, order and line is there once."""
    return repaired_warehouse(spark, tables_dir, "repair").read(TRANSACTIONS)


def misread_price_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired transactions with prices corrected that were numbers out of product names, beside the price before.

    Writes the corrected transactions, and the misread lines that keep their price with the reason.
    """
    store = repaired_warehouse(spark, tables_dir, "misread-prices")
    out = os.path.join(os.path.dirname(store.root), "corrected_transactions")
    repair_misread_prices(store.read(ORDERS), store.read(TRANSACTIONS)).write.parquet(out)
    corrected = spark.read.parquet(out)
    (corrected.filter("problem is not null").select("order_id", "product_id", "stored_price", "problem")
     .write.parquet(os.path.join(os.path.dirname(store.root), "misread_lines_left")))
    return corrected.drop("problem")


def catalogue_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored product with the full name that the till has for it; writes the renamed products.

    A product keeps its stored name where the till has none.
    """
    named = materialize(full_product_names(till_sales(spark, tables_dir), read_table(spark, tables_dir, "wh_products")), "full-names")
    (named.select("product_id", F.coalesce("full_name", "product_name").alias("product_name"), "product_price")
     .write.parquet(os.path.join(work_area(spark, "catalogue"), PRODUCTS)))
    return named.drop("product_price")


def order_date_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored order with its true sale time, beside the one that was read month first."""
    out = os.path.join(work_area(spark, "order-dates"), "orders")
    repair_order_dates(read_table(spark, tables_dir, "wh_orders")).write.parquet(out)
    return spark.read.parquet(out)


def clean_file_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all clean files, each content once, as read back from an archive by sale month."""
    out = os.path.join(work_area(spark, "clean-archive"), "archive")
    write_clean_archive(clean_items(spark, tables_dir), out)
    return read_clean_archive(spark, out)


def raw_archive_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw sales without customer names and card numbers, as read back from their archive."""
    out = os.path.join(work_area(spark, "raw-archive"), "archive")
    archive = sales_without_personal_data(till_sales(spark, tables_dir)).select(
        "source_file", "line_no", "landed_at", "order_id", "timestamp", "store", "basket_items", "total_price", "cash_or_card")
    archive.write.parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB), used by the tests.
WAREHOUSE_REPAIR_SQL = """
WITH ids AS (SELECT product_id, min(product_id) OVER (PARTITION BY product_name) AS survivor FROM wh_products)
SELECT DISTINCT ON (order_id, survivor) order_id, survivor AS product_id, product_quantity, transaction_price
FROM wh_transactions t JOIN ids ON ids.product_id = t.product_id
WHERE order_id IN (SELECT order_id FROM wh_orders)
ORDER BY order_id, survivor, product_quantity IS NULL, t.product_id, transaction_price, product_quantity"""

ORDER_DATE_REPAIR_SQL = """
SELECT order_id, store_name, CAST(datetime AS TIMESTAMP) AS stored_datetime,
       CAST(CASE WHEN day(datetime) <= 12 THEN strptime(strftime(datetime, '%Y-%d-%m %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                 ELSE datetime END AS TIMESTAMP) AS datetime, total_amount_spent
FROM wh_orders"""

CLEAN_FILE_ARCHIVE_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM clean_items),
files AS (
  SELECT source_file, list_sort(list((line_no, order_id, "timestamp", store, total_price, product_name, price)::VARCHAR)) AS content
  FROM lines GROUP BY source_file),
kept AS (SELECT DISTINCT ON (content) source_file FROM files ORDER BY content, length(source_file), source_file)
SELECT source_file, line_no, order_id, "timestamp", store, total_price, product_name, price,
       CASE WHEN regexp_full_match("timestamp", '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}:\\d{2}')
            THEN CAST(date_trunc('month', try_strptime("timestamp", '%d-%m-%Y %H:%M:%S')) AS DATE) END AS sale_month
FROM lines WHERE source_file IN (SELECT source_file FROM kept)"""

MISREAD_PRICE_REPAIR_SQL = f"""
WITH lines AS ({WAREHOUSE_REPAIR_SQL}),
totals AS (SELECT order_id, min(total_amount_spent) AS total FROM wh_orders GROUP BY order_id),
misread AS (SELECT product_id FROM lines JOIN totals USING (order_id) GROUP BY product_id
            HAVING avg(CAST(transaction_price > total AS INTEGER)) > 0.5),
single AS (SELECT order_id, any_value(product_id) AS product_id FROM lines WHERE product_id IN (FROM misread)
           GROUP BY order_id HAVING count(*) = 1),
found AS (SELECT s.order_id, s.product_id, any_value(t.total) - coalesce(sum(l.transaction_price) FILTER (l.product_id <> s.product_id), 0) AS price
          FROM single s JOIN totals t ON t.order_id = s.order_id JOIN lines l ON l.order_id = s.order_id GROUP BY 1, 2)
SELECT l.order_id, l.product_id, product_quantity, transaction_price AS stored_price,
       CASE WHEN price > 0 AND price < transaction_price THEN price ELSE transaction_price END AS transaction_price
FROM lines l LEFT JOIN found f ON f.order_id = l.order_id AND f.product_id = l.product_id"""

CATALOGUE_FULL_NAMES_SQL = f"""WITH {RAW}, {KEPT},
pieces AS (SELECT unnest(string_split({title_case('basket_items')}, ',')) AS piece FROM kept),
names AS (SELECT {item_name('piece')} AS short, {anchored_name('piece')} AS full_name, count(*) AS n FROM pieces GROUP BY 1, 2)
SELECT product_id, product_name, first(full_name ORDER BY n DESC, full_name) AS full_name, count(full_name) AS till_names
FROM wh_products LEFT JOIN names ON short = product_name AND full_name IS NOT NULL GROUP BY product_id, product_name"""
