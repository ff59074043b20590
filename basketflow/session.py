"""Session settings and the shared work area of a job.

Jobs that write files (clean CSVs, warehouse tables, stream sinks and checkpoints) put them under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, never under a machine-local
folder.  Only a local session with no such setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning and skew splitting,
# UTC so that zoned landing times never shift a date.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "basketflow", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def quick_listing(spark: SparkSession) -> Iterator[None]:
    """Reads and streams started inside list their files with a few tasks for each core.

    By default Spark starts up to 10,000 tasks, one for each file, and each takes many times longer than looking at a
    file.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    held = spark.conf.get(name)
    spark.conf.set(name, str(min(int(held), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, held)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="basketflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_area(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job`` beside the checkpoint folder's contents."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "basketflow", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared work area and return the stored rows.

    This cuts the lineage like a reliable checkpoint but computes the plan a single time, and the
    stored files survive the loss of any executor.
    """
    path = work_area(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
