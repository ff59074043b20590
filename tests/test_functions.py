"""Column expressions against plain Python on invented values."""

import datetime as dt
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketflow.functions.items import anchored_name, anchored_price, item_name, item_price
from basketflow.functions.keys import order_id_full, order_id_hash, with_order_id
from basketflow.functions.text import is_present, split_basket, title_case
from basketflow.functions.times import format_clean_time, parse_clean_time, parse_sale_time
from basketflow.operators.staging import money


def one(spark, expr, *values, schema=None):
    rows = [(v,) for v in values]
    df = spark.createDataFrame(rows, schema or "x string")
    return [r[0] for r in df.select(expr).collect()]


ASCII = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=40)


@settings(max_examples=20, deadline=None)
@given(st.lists(ASCII, min_size=1, max_size=20))
def test_title_case_matches_python_on_ascii(spark, texts):
    assert one(spark, title_case("x"), *texts) == [t.title() for t in texts]


def test_title_case_runs_of_letters(spark):
    got = one(spark, title_case("x"), "sugar-free cola - 1.80, 7up,flat", "CAFÉ crème", None)
    assert got == ["Sugar-Free Cola - 1.80, 7Up,Flat", "Café Crème", None]


@settings(max_examples=20, deadline=None)
@given(st.tuples(st.text(max_size=20), st.text(max_size=20), st.text(max_size=20)))
def test_order_id_is_ten_leading_digits_of_sha256(spark, key):
    df = spark.createDataFrame([key], "a string, b string, c string")
    got = df.select(order_id_hash("a", "b", "c")).first()[0]
    digest = int(hashlib.sha256("".join(key).encode("utf-8")).hexdigest(), 16)
    assert got == str(digest)[:10]


def test_staged_order_id_matches_expression_and_digest(spark):
    # made-up sale keys: odd texts, an empty field, non-ASCII and nulls
    keys = [("2023-07-01 09:00", "Leeds", "Ann Lee"), ("", "", ""), ("01/02/2023 10:00", "Café", "Zoë"),
            (None, "Leeds", "Ann Lee"), ("x", None, "y"), ("9" * 40, "s" * 70, "c,d")]
    df = spark.createDataFrame(keys, "a string, b string, c string")
    rows = with_order_id(df, "a", "b", "c").select("a", "b", "c", "order_id",
                                                   order_id_hash("a", "b", "c").alias("expr")).collect()
    assert len(rows) == len(keys)
    for r in rows:
        assert r.order_id == r.expr
        if None in (r.a, r.b, r.c):
            assert r.order_id is None
        else:
            digest = int(hashlib.sha256((r.a + r.b + r.c).encode("utf-8")).hexdigest(), 16)
            assert r.order_id == str(digest)[:10]


def test_full_order_id_separates_fields(spark):
    df = spark.createDataFrame([("ab", "c", "d"), ("a", "bc", "d"), ("ab", "c", "d")], "a string, b string, c string")
    ids = [r[0] for r in df.select(order_id_full("a", "b", "c")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1] and all(len(i) == 64 for i in ids)
    # Control characters made up for the test: no character in a text can pass for a separator.
    odd = spark.createDataFrame([("a\x1fb", "c", "d"), ("a", "b\x1fc", "d"), ("a1:b", "c", "d"), ("a", "b1:c", "d")], df.schema)
    assert odd.select(order_id_full("a", "b", "c")).distinct().count() == 4


def test_presence_rule(spark):
    got = one(spark, is_present("x"), None, "", "NA", "n/a", "na", "  ada", "<NA>", "x")
    assert got == [False, False, False, False, True, True, False, True]


def test_split_keeps_blanks_and_empty_pieces(spark):
    assert one(spark, split_basket("x"), "a, b,,c,")[0] == ["a", " b", "", "c", ""]


def test_default_item_grammar(spark):
    pieces = ["Large Tea - Peach - 2.60", " 7Up - 1.20", "Tea - 2", "Juice 250Ml - 1.50", "- 1.20", "Cake"]
    names = one(spark, item_name("x"), *pieces)
    prices = one(spark, item_price("x"), *pieces)
    # " 7Up": the first run is the leading blank, so the name is empty.
    assert names == ["Large Tea - Peach", "", "Tea", "Juice", "", "Cake"]
    assert prices == ["2.60", "1.20", None, "250", "1.20", None]


def test_anchored_item_grammar(spark):
    pieces = ["Iced Tea - Peach - 2.60", " 7Up - 1.20", "Refund - -2.50", "Tea - 2", " - 1.00", "Cake"]
    names = one(spark, anchored_name("x"), *pieces)
    prices = [None if p is None else str(p) for p in one(spark, anchored_price("x"), *pieces)]
    assert names == ["Iced Tea - Peach", "7Up", "Refund", "Tea", None, None]
    assert prices == ["2.60", "1.20", "-2.50", "2.00", None, None]


@pytest.mark.parametrize("text,month_first,day_first", [
    ("06/07/2023 09:05", dt.datetime(2023, 6, 7, 9, 5), dt.datetime(2023, 7, 6, 9, 5)),
    ("25/12/2023 18:00:59", dt.datetime(2023, 12, 25, 18, 0, 59), dt.datetime(2023, 12, 25, 18, 0, 59)),
    ("1/2/2024 7:30", dt.datetime(2024, 1, 2, 7, 30), dt.datetime(2024, 2, 1, 7, 30)),
    ("2024-03-05 10:11", dt.datetime(2024, 3, 5, 10, 11), dt.datetime(2024, 3, 5, 10, 11)),
    (" 2024-03-05 10:11:12 ", dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("30/02/2024 10:00", None, None),
    ("01/01/2024 24:00", None, None),
    ("NA", None, None),
    ("", None, None),
])
def test_sale_time_rules(spark, text, month_first, day_first):
    assert one(spark, parse_sale_time("x"), text) == [month_first]
    assert one(spark, parse_sale_time("x", day_first=True), text) == [day_first]


def test_clean_time_round_trip(spark):
    shown = one(spark, format_clean_time(parse_sale_time("x")), "3/4/2024 5:06")
    assert shown == ["04-03-2024 05:06:00"] or shown == ["03-04-2024 05:06:00"]
    assert one(spark, parse_clean_time("x"), "31-12-2023 23:59:59", "31-02-2023 10:00:00", "1-1-2023 1:00:00") == [
        dt.datetime(2023, 12, 31, 23, 59, 59), None, None]


def test_money_rule(spark):
    got = one(spark, money("x"), "7.2", " 7.20 ", "7", "99999.99", "100000.00", "1.234", "abc", "-3.5", None)
    assert [None if g is None else str(g) for g in got] == [
        "7.20", "7.20", "7.00", "99999.99", None, None, None, "-3.50", None]
