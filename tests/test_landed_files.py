"""Landed raw CSV files: exact line numbers across splits, and clean rows with whole-file rejection."""

import os
from basketflow.session import quick_listing

# A sale and its customer, made up for the tests.
GOOD = '02/03/2021 09:00,Leeds,Ada Test,"Large Latte - 2.45, Tea - 1.30",3.75,CARD,1234'


def test_files_are_listed_by_few_tasks(spark):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    held = spark.conf.get(name)
    with quick_listing(spark):
        assert int(spark.conf.get(name)) == 4 * spark.sparkContext.defaultParallelism < int(held)
    assert spark.conf.get(name) == held


def land(folder, files, stamp=1_600_000_000):
    for i, (name, lines) in enumerate(files.items()):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        os.utime(path, (stamp + i, stamp + i))
