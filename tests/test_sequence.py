"""Consecutive ids: equal to numbering the sorted rows one by one."""

from pyspark.sql import functions as F

from basketflow.operators.sequence import with_sequence


def test_sequence_equals_sorted_enumeration(spark):
    rows = [(i * 7919 % 1009, f"k{i % 13}") for i in range(1009)] + [(None, "null key")]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    got = with_sequence(df, ["a", "b"], "seq", start=42, partitions=6).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    by_seq = sorted(got, key=lambda r: r.seq)
    assert [r.seq for r in by_seq] == list(range(42, 42 + len(rows)))
    assert [(r.a, r.b) for r in by_seq] == expected


def test_sequence_on_empty_input(spark):
    df = spark.range(0).select(F.col("id").alias("a"))
    assert with_sequence(df, ["a"], "seq").count() == 0
