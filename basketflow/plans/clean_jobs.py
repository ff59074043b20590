"""Jobs over clean item files: typed staging, rule checks, quantities, prices and leak scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.operators.staging import money, schema_errors, stage_lines
from basketflow.plans.load_jobs import schema_violations, staged_lines
from basketflow.sources.tables import clean_items, read_table

CLEAN_TEXT_COLUMNS = ("order_id", "timestamp", "store", "total_price", "product_name", "price")

# A card number in a field: 13 or more consecutive digits, or scientific notation whose exponent
# is 12 or more (a 13-digit number written as 1.23456E+12 and up).
LONG_DIGITS = r"[0-9]{13,}"
SCIENTIFIC = r"[0-9](\.[0-9]+)?[eE]\+?0*([1-9][0-9]{2,}|[2-9][0-9]|1[2-9])"


def csv_load_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines that pass the staging rules, typed: day-month-year times, decimal money."""
    return staged_lines(spark, tables_dir)


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines breaking a staging rule, each with the sorted names of the broken columns."""
    return schema_violations(spark, tables_dir)


def quantity_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean line with the count of lines of its file sharing its order and product.

    The window partitions by (file, order, product): its largest group is one product of one
    order, never a whole file.
    """
    w = Window.partitionBy("source_file", "order_id", "product_name")
    return (clean_items(spark, tables_dir)
            .select("source_file", "line_no", "order_id", "product_name",
                    F.count("*").over(w).cast("int").alias("product_quantity")))


def personal_data_leak_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fields holding a long digit run or a large scientific-notation number."""
    lines = clean_items(spark, tables_dir)
    cells = lines.select("source_file", "line_no", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in CLEAN_TEXT_COLUMNS])).alias("c"))
    flagged = F.col("c.v").rlike(LONG_DIGITS) | F.col("c.v").rlike(SCIENTIFIC)
    return cells.filter(flagged).select("source_file", "line_no", F.col("c.column_name").alias("column_name"))


def product_price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names seen at two or more prices in valid clean lines, with the catalogue's prices."""
    checked = schema_errors(clean_items(spark, tables_dir)).filter(F.size("errors") == 0)
    lines = checked.select("product_name", money("price").alias("price"))
    per = (lines.groupBy("product_name")
           .agg(F.array_sort(F.collect_set("price")).alias("prices"), F.count("*").alias("lines"))
           .filter(F.size("prices") > 1))
    stored = (read_table(spark, tables_dir, "wh_products").groupBy("product_name")
              .agg(F.array_sort(F.collect_set(F.col("product_price").cast("decimal(7,2)"))).alias("stored_prices")))
    empty = F.array().cast("array<decimal(7,2)>")
    return (per.join(stored, "product_name", "left")
            .select("product_name", "prices", "lines", F.coalesce("stored_prices", empty).alias("stored_prices")))


# Reference SQL (DuckDB), used by the tests.
QUANTITY_BACKFILL_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM clean_items)
SELECT source_file, line_no, order_id, product_name,
       CAST(count(*) OVER (PARTITION BY source_file, order_id, product_name) AS INTEGER) AS product_quantity
FROM lines"""

PERSONAL_DATA_LEAK_SCAN_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM clean_items),
cells AS (UNPIVOT (SELECT source_file, line_no, order_id, "timestamp", store, total_price, product_name, price FROM lines)
          ON order_id, "timestamp", store, total_price, product_name, price INTO NAME column_name VALUE v)
SELECT source_file, line_no, column_name FROM cells
WHERE regexp_matches(v, '[0-9]{13,}') OR regexp_matches(v, '[0-9](\\.[0-9]+)?[eE]\\+?([1-9][0-9]{2,}|[2-9][0-9]|1[2-9])')"""
