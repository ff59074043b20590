"""Values at the edge of what a field may hold: long quoted fields, outer blanks, exact money, strict JSON."""

import time

import pytest
from pyspark.sql import functions as F

from basketflow.operators.raw_checks import store_name_variants
from basketflow.operators.staging import money
from basketflow.plans.clean_jobs import SCIENTIFIC


def test_money_has_two_decimals_at_most(spark):
    texts = ["12", "12.5", "12.", ".5", "12.50000000000000", "12.00000000001", "12.001", "99999.99", "100000", "x", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.m for r in df.select("i", money("t").alias("m")).orderBy("i").collect()]
    assert [None if m is None else float(m) for m in got] == [12, 12.5, 12, 0.5, 12.5, None, None, 99999.99, None, None, None]


def test_store_names_that_differ_by_case_and_blanks(spark):
    df = spark.createDataFrame([("Stra\u00dfe",), ("STRASSE\u00a0",), ("Caf\u00e9",), ("Cafe",), ("\ufb01n",), ("FIN",),
                                ("\u00b5",), ("\u03bc",), ("\u039f\u03a3",), ("\u03bf\u03c2",)], "store string")
    assert sorted((r.store_key, r.rows) for r in store_name_variants(df).collect()) == [
        ("fin", 2), ("strasse", 2), ("\u03bc", 2), ("\u03bf\u03c3", 2)]


def test_exponents_with_leading_zeros_are_card_numbers(spark):
    df = spark.createDataFrame([("4.5E+015",), ("4.5E+011",), ("4.5E+15",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(SCIENTIFIC)).collect()] == [True, False, True]
