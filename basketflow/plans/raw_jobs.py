"""Jobs over landed raw till sales: cleaning stages, checks, profiles and id variants."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators import raw_checks as C
from basketflow.operators.tokens import anonymous_sales, transform_sales_anonymous as anon_transform
from basketflow.operators.transform import clean_sales as clean_stage, drop_sensitive_columns
from basketflow.session import work_area
from basketflow.sources.tables import read_table, till_sales


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment columns out, incomplete sales out, basket title-cased; one row per kept sale."""
    return clean_stage(till_sales(spark, tables_dir)).select(
        "source_file", "line_no", "timestamp", "store", "customer_name", "basket_items", "total_price")


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose required fields are present once payment columns are gone; no customer name."""
    kept = C.kept_sales(drop_sensitive_columns(till_sales(spark, tables_dir)))
    return kept.select("source_file", "line_no", "timestamp", "store", "basket_items", "total_price")


def sale_timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw sale time parsed under the month-first rule, with a parsed flag."""
    return C.sale_timestamp_parse(till_sales(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sales whose basket or time cannot be parsed, written to a side table with a reason."""
    bad = C.quarantine(till_sales(spark, tables_dir))
    out = os.path.join(work_area(spark, "quarantine"), "quarantine")
    bad.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def ingest_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per landed raw file, written as a table."""
    audit = C.file_audit(till_sales(spark, tables_dir)).drop("unreadable_sales")
    out = os.path.join(work_area(spark, "audit"), "ingest_file_audit")
    audit.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def payment_mix_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash, card and unknown shares of kept sales per raw store text."""
    return C.payment_mix(till_sales(spark, tables_dir))


def basket_value_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and average value of cash and card sales per raw store text."""
    return C.basket_value_by_payment(till_sales(spark, tables_dir))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each product had one price, rebuilt from the raw sales."""
    return C.product_price_history(till_sales(spark, tables_dir))


def customer_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back in the months after their first visit."""
    return C.customer_return_cohorts(till_sales(spark, tables_dir))


def missing_till_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for which a store's till file never landed."""
    return C.missing_till_days(read_table(spark, tables_dir, "till_sales"))


def missing_value_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each raw column holds each missing-value token."""
    return C.missing_value_tokens(till_sales(spark, tables_dir))


def order_id_full_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision-free order id (whole SHA-256 of the delimited natural key) per kept sale."""
    return C.full_order_ids(till_sales(spark, tables_dir))


def order_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-digit order ids reached from two or more natural keys."""
    return C.order_id_collisions(till_sales(spark, tables_dir))


def order_header_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-digit order ids shared by sales with different content."""
    return C.order_header_conflicts(till_sales(spark, tables_dir))


def approx_distinct_orders_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct order ids per raw store text."""
    return C.approx_distinct_orders(till_sales(spark, tables_dir))


def extract_items_anchored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket pieces parsed with the anchored grammar, keeping digits, accents and signs."""
    return C.anchored_pieces(till_sales(spark, tables_dir))


def basket_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose till total differs from the sum of their item prices."""
    return C.basket_total_mismatch(till_sales(spark, tables_dir))


def late_sale_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sales that landed more than a week after the sale."""
    return C.late_sales(till_sales(spark, tables_dir))


def late_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue each landing day added to earlier days; every landed copy counts, as a stream sees it."""
    return C.late_revenue_restatement(read_table(spark, tables_dir, "till_sales"))


def store_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw store texts that differ only by case or surrounding white space."""
    return C.store_name_variants(till_sales(spark, tables_dir))


def replayed_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose content repeats an earlier file under another name."""
    return C.replayed_files(read_table(spark, tables_dir, "till_sales"))


def anonymous_order_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random six-character token per kept sale, distinct across sales."""
    return anonymous_sales(till_sales(spark, tables_dir)).select("source_file", "line_no", "order_token")


def transform_sales_anonymous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anonymous transform: no name or card, raw times and texts, token as order id."""
    return anon_transform(till_sales(spark, tables_dir))
