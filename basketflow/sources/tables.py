"""Reading the landed tables.

Every table lives as ``<tables_dir>/<name>.parquet``.  Readers return lazy DataFrames so Catalyst
can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_FIELDS = ("timestamp", "store", "customer_name", "basket_items", "total_price",
              "cash_or_card", "card_number")

# Layout of a clean item file, in the column order the load binds by position.
CLEAN_FIELDS = ("order_id", "timestamp", "store", "total_price", "product_name", "price")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_lines(df: DataFrame, keys=("source_file", "line_no")) -> DataFrame:
    """Rows that repeat a (file, line) key are redelivered copies; keep one of each.

    The aggregation is partial on the map side, so a file delivered many times collapses before
    the shuffle.
    """
    return df.dropDuplicates(list(keys))


def till_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales, one row per distinct landed (source_file, line_no)."""
    return distinct_lines(read_table(spark, tables_dir, "till_sales"))


def clean_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean item lines, one row per distinct (source_file, line_no)."""
    return distinct_lines(read_table(spark, tables_dir, "clean_items"))
