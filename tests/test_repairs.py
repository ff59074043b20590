"""Repairs, archives, price periods and reconciliations on small tables worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from basketflow.operators.archive import (clean_rows_from_archive, read_clean_archive, sales_without_personal_data,
                                          write_clean_archive)
from basketflow.operators.raw_checks import customer_return_cohorts, missing_till_days, product_price_history
from basketflow.operators.repair import repair_order_dates, repair_warehouse
from basketflow.operators.transform import transform_sales
from basketflow.session import materialize
from basketflow.sources.tables import till_sales
from basketflow.sources.warehouse import ORDERS, PRODUCTS, SCHEMAS, TRANSACTIONS
from compare import rows_of_spark
from conftest import data_dir

NOON = dt.datetime(2024, 3, 4, 12, 30, 5)


def test_warehouse_repair(spark):
    products = spark.createDataFrame([(1, "Tea", D("1.30")), (2, "Bun", D("2.00")), (5, "Tea", D("1.40")), (7, "tea", D("1.00"))],
                                     SCHEMAS[PRODUCTS])
    orders = spark.createDataFrame([("a", "X", NOON, D("9.00")), ("a", "X", NOON, D("4.00")), ("b", "X", NOON, D("1.00"))], SCHEMAS[ORDERS])
    lines = spark.createDataFrame([
        ("a", 1, None, D("1.30")), ("a", 5, 2, D("2.60")), ("a", 5, 2, D("2.60")), ("a", 2, 1, D("2.00")), ("b", 7, 1, D("1.00")),
        ("b", 5, None, D("1.40")), ("b", 1, None, D("1.50")), ("lost", 1, 1, D("1.30")), ("a", 99, 1, D("0.50")),
        ("lost", 99, 1, D("0.10"))],
        SCHEMAS[TRANSACTIONS])
    fixed = repair_warehouse(products, orders, lines)
    assert sorted(map(tuple, fixed.products.collect())) == [(1, "Tea", D("1.30")), (2, "Bun", D("2.00")), (7, "tea", D("1.00"))]
    assert sorted((r.order_id, r.total_amount_spent) for r in fixed.orders.collect()) == [("a", D("4.00")), ("b", D("1.00"))]
    assert sorted(map(tuple, fixed.transactions.collect()), key=str) == sorted(
        [("a", 1, 2, D("2.60")), ("a", 2, 1, D("2.00")), ("b", 1, None, D("1.50")), ("b", 7, 1, D("1.00"))], key=str)
    assert sorted((r.order_id, r.product_id, r.reason) for r in fixed.orphans.collect()) == [
        ("a", 99, "no_product"), ("lost", 1, "no_order"), ("lost", 99, "no_order")]
    again = repair_warehouse(fixed.products, fixed.orders, fixed.transactions)
    for name in ("products", "orders", "transactions"):
        assert rows_of_spark(getattr(again, name).select(getattr(fixed, name).columns)) == rows_of_spark(getattr(fixed, name))
    assert again.orphans.count() == 0


def test_order_dates_are_swapped_where_both_readings_are_dates(spark):
    stored = [dt.datetime(2024, 3, 4, 12, 30, 5), dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 5, 5), dt.datetime(2023, 1, 12, 7)]
    orders = spark.createDataFrame([(str(i), "X", t, D("1.00")) for i, t in enumerate(stored)], SCHEMAS[ORDERS])
    got = sorted(map(tuple, repair_order_dates(orders).select("order_id", "stored_datetime", "datetime").collect()))
    assert got == list(zip("0123", stored, [dt.datetime(2024, 4, 3, 12, 30, 5), stored[1], stored[2], dt.datetime(2023, 12, 1, 7)]))


def test_clean_archive_holds_each_content_once(spark, tmp_path):
    lines = [("1", "05-01-2024 09:00:00", " Leeds", "7.2", "", None), (None, "", None, "x", " Tea ", "1.30"),
             ("2", "31-02-2024 09:00:00", "L", "1", "T", "1")]
    files = {"long name.csv": lines, "b.csv": lines, "a.csv": lines, "c.csv": lines[:2],
             "d.csv": [lines[0], (None, None, *lines[1][2:]), lines[2]]}
    schema = ("source_file string, line_no int, order_id string, timestamp string, store string, total_price string, "
              "product_name string, price string")
    frame = spark.createDataFrame([(f, i, *line) for f, held in files.items() for i, line in enumerate(held, 1)], schema)
    write_clean_archive(frame, str(tmp_path / "archive"))
    got = {(r.source_file, r.line_no): tuple(r)[2:] for r in read_clean_archive(spark, str(tmp_path / "archive")).collect()}
    months = [dt.date(2024, 1, 1), None, None]
    assert got == {(f, i): (*line, months[i - 1]) for f in ("a.csv", "c.csv", "d.csv") for i, line in enumerate(files[f], 1)}
    folders = [p for p in (tmp_path / "archive").iterdir() if p.is_dir()]
    assert len(folders) == 2 and all(len(list(p.glob("*.parquet"))) == 1 for p in folders)


def test_clean_rows_come_back_from_the_archive_alone(spark):
    raw = till_sales(spark, data_dir("sf0.001"))
    archive = materialize(sales_without_personal_data(raw), "test-archive")
    assert not {"customer_name", "card_number"} & set(archive.columns)
    for got, want in zip(clean_rows_from_archive(archive), transform_sales(raw)):
        assert rows_of_spark(got) == rows_of_spark(want)


def message(i, queue, sent, *keys):
    # Notifications made up for the test.
    import json
    body = json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": k}}} for k in keys]})
    return i, queue, 1, dt.datetime(2024, 1, sent), json.dumps({"Records": [{"receiptHandle": i, "body": body}]})


def test_missing_days_of_each_store(spark):
    paths = ["incoming/A/2024/02/27/x.csv", "incoming/A/2024/03/02/x.csv", "incoming/A/2024/03/02/x (resend).csv", "incoming/B/2024/03/05/x.csv",
             "incoming/A/2024/02/30/x.csv", "incoming/A/2024/03/09", "other/A/2024/03/09/x.csv"]
    got = missing_till_days(spark.createDataFrame([(p,) for p in paths], "source_file string")).collect()
    assert sorted(map(tuple, got)) == [("A", dt.date(2024, 2, 28), dt.date(2024, 3, 1), 3), ("A", dt.date(2024, 3, 3), dt.date(2024, 3, 5), 3)]
    assert missing_till_days(spark.createDataFrame([], "source_file string")).count() == 0
