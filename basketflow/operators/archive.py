"""Archives of landed data: clean files with equal content once, and raw sales without personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.keys import with_order_id
from basketflow.functions.text import title_case
from basketflow.functions.times import parse_clean_time
from basketflow.operators.transform import REQUIRED, accepted_rows, all_present, judge_baskets
from basketflow.sources.tables import CLEAN_FIELDS

PERSONAL = ("customer_name", "card_number")


def content_hash(cols: list[str], seed: int) -> Column:
    """A 64-bit hash of a row's values, which keeps null and empty text apart."""
    return F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in cols], *[F.col(c).isNull() for c in cols])


def distinct_files(lines: DataFrame, cols: list[str]) -> DataFrame:
    """The lines of one file of each content: that with the shortest path, then the smallest.

    A file's content is the set of its lines' values in ``cols``.  It is compared by the number of lines and two sums of
    64-bit hashes, so no file's lines are gathered in one place.
    """
    prints = lines.groupBy("source_file").agg(F.count("*").alias("n"), *(
        F.sum(content_hash(cols, seed).cast("decimal(38,0)")).alias(name) for name, seed in (("one", 17), ("other", 91))))
    first = (prints.groupBy("n", "one", "other").agg(F.min(F.struct(F.length("source_file"), "source_file")).alias("first"))
             .select("first.source_file"))
    return lines.join(first, "source_file", "left_semi")


def write_clean_archive(lines: DataFrame, folder: str) -> None:
    """Write clean lines, each file's content once, by month of sale and in few files for each month.

    ``sale_month`` is the first day of the month, or null where the time can't be read.  Large months are split into
    files of the size that adaptive execution aims at.
    """
    month = F.trunc(parse_clean_time("timestamp").cast("date"), "month")
    rows = distinct_files(lines, ["line_no", *CLEAN_FIELDS]).select("source_file", "line_no", *CLEAN_FIELDS, month.alias("sale_month"))
    (rows.hint("rebalance", "sale_month").sortWithinPartitions("sale_month", "source_file", "line_no")
     .write.partitionBy("sale_month").parquet(folder))


def read_clean_archive(spark: SparkSession, folder: str) -> DataFrame:
    texts = ", ".join(f"`{c}` string" for c in CLEAN_FIELDS)
    return spark.read.schema(f"source_file string, line_no int, {texts}, sale_month date").parquet(folder)


def sales_without_personal_data(raw: DataFrame) -> DataFrame:
    """Raw sales with their ten-digit order id in place of customer name and card number.

    The id is null for sales that lack a required field.  All other values stay as they are.
    """
    complete = all_present(REQUIRED)
    sales = with_order_id(raw, "timestamp", "store", "customer_name").withColumn("order_id", F.when(complete, F.col("order_id")))
    return sales.drop(*PERSONAL)


def clean_rows_from_archive(archive: DataFrame, day_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(clean_rows, rejected)`` as the transform makes them from the raw sales, from the archived ones alone."""
    kept = archive.filter("order_id is not null").withColumn("basket_items", title_case("basket_items"))
    return accepted_rows(judge_baskets(kept, day_first))
