"""A warehouse built anew, corrected prices and names, and the reports beside them, on small tables worked out by hand."""

import datetime as dt
import re
from decimal import Decimal as D

from basketflow.operators.raw_checks import replayed_files
from basketflow.operators.rebuild import last_prices
from basketflow.operators.repair import repair_misread_prices
from basketflow.operators.reports import half_loaded_files, revenue_change_breakdown
from basketflow.sources.warehouse import ORDERS, PRODUCTS, SCHEMAS, TRANSACTIONS

NOON = dt.datetime(2024, 3, 4, 12)


def content(built):
    """The lines with their order's store and the product's name, and the other tables."""
    names = {r.product_id: r.product_name for r in built.products.collect()}
    orders = {(r.source_file, r.line_no): r for r in built.orders.collect()}
    lines = sorted((r.source_file, r.line_no, orders[r.source_file, r.line_no].store_name, names[r.product_id], r.product_quantity,
                    str(r.transaction_price)) for r in built.transactions.collect())
    return lines, {r.product_name: str(r.product_price) for r in built.products.collect()}, orders, sorted(map(tuple, built.set_aside.collect()))


def test_the_last_price_is_found_without_sorting_all_pieces(spark, capsys):
    sales = spark.createDataFrame([
        (NOON, [("Tea", D("1.50")), ("Tea", D("1.30")), ("Pie", D("-3.00"))]), (NOON - dt.timedelta(1), [("Tea", D("1.10")), ("Pie", D("-2.00"))]),
        (NOON + dt.timedelta(1), [("Tea", D("-1.30")), ("Bun", D("0.00"))]), (NOON, [])],
        "sale_time timestamp_ntz, items array<struct<product_name string, price decimal(9,2)>>")
    prices = last_prices(sales)
    assert {r.product_name: str(r.product_price) for r in prices.collect()} == {"Tea": "1.30", "Pie": "-3.00", "Bun": "0.00"}
    prices.explain()
    assert re.search(r"HashAggregate\(keys=\[product_name#\d+, price#\d+], functions=\[partial_max\(sale_time", capsys.readouterr().out)


def test_prices_taken_from_names_are_corrected(spark):
    totals = {"one": "4.10", "two": "5.00", "free": "1.00", "right": "300.00", "sole": "2.60"}
    orders = spark.createDataFrame([(o, "X", NOON, D(t)) for o, t in totals.items()], SCHEMAS[ORDERS])
    juice, water, tea = 1, 2, 3
    lines = [("one", juice, 1, "250"), ("one", tea, 1, "1.50"), ("two", juice, 1, "250"), ("two", water, 1, "500"), ("free", juice, 1, "250"),
             ("free", tea, 1, "1.00"), ("right", juice, 1, "250"), ("right", tea, 1, "50"), ("sole", water, None, "500")]
    frame = spark.createDataFrame([(o, p, n, D(price)) for o, p, n, price in lines], SCHEMAS[TRANSACTIONS])
    got = {(r.order_id, r.product_id): (str(r.stored_price), str(r.transaction_price), r.problem) for r in repair_misread_prices(orders, frame).collect()}
    assert len(got) == len(lines)
    assert {k: v for k, v in got.items() if v[0] != v[1]} == {("one", juice): ("250.00", "2.60", None), ("sole", water): ("500.00", "2.60", None)}
    assert {k: v[2] for k, v in got.items() if v[2]} == {("two", juice): "several_misread", ("two", water): "several_misread",
                                                         ("free", juice): "no_fitting_price"}


def test_revenue_change_is_split_by_cause(spark):
    products = spark.createDataFrame([(i, n, D("1.00")) for i, n in enumerate(("Tea", "Bun", "Pie", "Jam"), 1)], SCHEMAS[PRODUCTS])
    times = {"old": dt.datetime(2022, 1, 5), "new": dt.datetime(2023, 3, 31, 23), "late": dt.datetime(2023, 4, 1), "far": dt.datetime(2024, 4, 2)}
    orders = spark.createDataFrame([(o, "X", t, D("1.00")) for o, t in times.items()], SCHEMAS[ORDERS])
    lines = [("old", 1, 4, "4.00"), ("old", 2, 1, "2.00"), ("old", 4, None, "9.00"), ("new", 1, 6, "9.00"), ("new", 3, 1, "3.00"), ("new", 3, 1, "3.00"),
             ("new", 4, 2, "8.00"), ("late", 1, 1, "1.00"), ("far", 2, 1, "2.00"), ("lost", 1, 1, "1.00")]
    frame = spark.createDataFrame([(o, p, n, D(price)) for o, p, n, price in lines], SCHEMAS[TRANSACTIONS])
    got = sorted(tuple(map(str, r)) for r in revenue_change_breakdown(frame, orders, products).collect())
    # In the second quarters no product was sold in both years, so all sums over kept ones are 0.
    assert got == [("X", "2023-01-01", "4.00", "6.0", "9.00", "11.00", "11.00"), ("X", "2024-04-01", "0.00", "0.0", "0.00", "1.00", "2.00")]


def test_files_stored_in_part(spark):
    products = spark.createDataFrame([(1, "Tea", D("1.30")), (2, "", D("1.00")), (3, "Tea", D("1.40"))], SCHEMAS[PRODUCTS])
    orders = spark.createDataFrame([(o, "X", NOON, D("1.00")) for o in ("1", "1", "2", "3")], SCHEMAS[ORDERS])
    stored = spark.createDataFrame([("1", 1, 1, D("1.30")), ("1", 3, 1, D("1.30")), ("1", 2, 1, D("1.00"))], SCHEMAS[TRANSACTIONS])
    lines = [("whole", "1", "Tea"), ("whole", "1", "Tea"), ("whole", "1", ""), ("whole", "", "Tea"), ("whole", None, "Tea"), ("whole", "2", None),
             ("headers", "2", "Tea"), ("headers", "3", "Tea"), ("part", "1", "Tea"), ("part", "1", "tea"), ("new", "9", "Tea"), ("blank", None, None)]
    got = half_loaded_files(spark.createDataFrame(lines, "source_file string, order_id string, product_name string"), stored, orders, products)
    assert sorted(map(tuple, got.collect())) == [
        ("blank", 0, 0, 0, 0, "not_loaded"), ("headers", 2, 2, 2, 0, "partial"), ("new", 1, 0, 1, 0, "not_loaded"),
        ("part", 1, 1, 2, 1, "partial"), ("whole", 1, 1, 2, 2, "loaded")]
