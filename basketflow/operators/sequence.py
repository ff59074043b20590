"""Consecutive integer ids in a sort order, computed without funnelling rows into one task.

A window ``row_number()`` with no partition moves every row to a single task.  Instead the rows are
range-partitioned on the sort key, sorted within each task and materialised with each row's rank
in its task, so no second shuffle is needed; a prefix sum over the per-partition counts (one small row per
partition) gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import materialize


def with_sequence(df: DataFrame, order_by: list[str | Column], name: str, start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order_by`` (which should be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # After the range exchange each task sorts its own rows; monotonically_increasing_id() then
    # holds the partition index in its upper bits and the row's rank in the task in the lower 33.
    placed = materialize(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
          .withColumn("_part", F.spark_partition_id())
          .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33)),
        "sequence")
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    base = F.lit(int(start)).cast("bigint")
    # One offset row per partition, so the broadcast side is bounded by the partition count.
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (base + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local"))
                        .cast("bigint"))
            .drop("_part", "_local", "_before"))
