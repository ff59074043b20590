"""Load jobs on invented clean files that mostly load, against a plain loader that takes one file at a time."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal as D
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketflow.operators import raw_checks, reports
from basketflow.sources.tables import till_sales
from compare import diff, duck, rows_of_duck, rows_of_spark
from conftest import data_dir

MONEY = pa.decimal128(7, 2)


def clean_files(rng):
    """Files of (order_id, timestamp, store, total_price, product_name, price), some copied, some that can't load."""
    files = {}
    for i in range(40):
        lines = []
        for order in rng.sample(range(60), rng.randint(1, 4)):
            head = (f"{order:010d}", f"{order % 28 + 1:02d}-01-2024 09:{order:02d}:00", f"Shop {order % 3}", str(1 + order))
            for _ in range(rng.randint(1, 5)):
                # Now and then an order has a second total, and a product a second price.
                total = head[3] if rng.random() < 0.9 else "0.50"
                name = rng.choice(["Tea", "Bun", "Pie", "", "Caf", "Large Latte", "tea", "Soup"])
                lines.append((*head[:3], total, name, rng.choice(["1.30", "1.30", " 1.4", "2"])))
        if i % 8 == 3:
            lines[-1] = (*lines[-1][:5], rng.choice(["1.234", "x", None]))
        files[f"clean/{i:02d}.csv"] = lines
        if i % 7 == 0:
            files[f"clean/{i:02d} copy.csv"] = lines
    return files


def notification(i, queue, hour, key):
    # Made up for the tests; keys are encoded as they are in real messages.
    body = json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key.replace(" ", "+")}}}]})
    payload = json.dumps({"Records": [{"receiptHandle": str(i), "body": body}]})
    return {"message_id": str(i), "queue_name": queue, "sent_at": dt.datetime(2024, 2, 1, hour), "receive_count": 1, "payload": payload}


def load(files, stored, one_price=False, one_header=False):
    """The tables after loading (name, lines) in turn, and the rows each file added."""
    products, orders, facts = (list(stored[f"wh_{t}"]) for t in ("products", "orders", "transactions"))
    report = {}
    for name, lines in files:
        if any(price in ("1.234", "x", None) for *_, price in lines):
            report[name] = (len(lines), False, 0, 0, 0)
            continue
        staged = [(o, dt.datetime.strptime(t, "%d-%m-%Y %H:%M:%S"), s, D(total), p, D(price.strip())) for o, t, s, total, p, price in lines]
        sizes = [len(products), len(orders), len(facts)]
        known = {p for _, p, _ in products}
        pairs = sorted({(p, price) for *_, p, price in staged if p not in known})
        if one_price:
            pairs = [next(g) for _, g in groupby(pairs, key=lambda pair: pair[0])]
        top = max(i for i, *_ in products)
        products += [(top + k, p, price) for k, (p, price) in enumerate(pairs, 1)]
        known = {o for o, *_ in orders}
        heads = sorted({(o, s, t, total) for o, t, s, total, *_ in staged if o not in known})
        orders += [next(g) for _, g in groupby(heads, key=lambda head: head[0])] if one_header else heads
        known, sums = {f[:2] for f in facts}, defaultdict(lambda: [0, D(0)])
        for o, *_, p, price in staged:
            for i in (i for i, n, _ in products if n == p and (o, i) not in known):
                sums[o, i][0] += 1
                sums[o, i][1] += price
        facts += [(*key, *line) for key, line in sums.items()]
        report[name] = (len(lines), True, len(products) - sizes[0], len(orders) - sizes[1], len(facts) - sizes[2])
    return products, orders, facts, report


def same(got, want):
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want), key=repr)


def test_estimates_stay_within_their_bounds(spark):
    tables = data_dir("sf0.01")
    con = duck(tables)
    raw = till_sales(spark, tables)
    ids = defaultdict(set)
    for r in raw_checks.with_short_ids(raw).select("store", "order_id").collect():
        ids[r.store].add(r.order_id)
    found = {r.store: r.approx_orders for r in raw_checks.approx_distinct_orders(raw).collect()}
    assert set(found) == set(ids) and all(abs(found[s] - len(ids[s])) <= 0.05 * len(ids[s]) for s in ids)

    totals = defaultdict(list)
    for store, total in con.execute("SELECT store_name, total_amount_spent FROM (SELECT DISTINCT ON (order_id) * FROM wh_orders "
                                    "ORDER BY order_id, total_amount_spent, store_name, datetime) ORDER BY 2").fetchall():
        totals[store].append(total)
    orders = spark.read.parquet(f"{tables}/wh_orders.parquet")
    for r in reports.approx_basket_value_quantiles(orders).collect():
        own = totals[r.store_name]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = (own[min(max(int((q + e) * len(own)) + e100, 0), len(own) - 1)] for e, e100 in ((-0.01, -1), (0.01, 1)))
            assert low <= value <= high

    units = con.execute("SELECT product_id, CAST(sum(coalesce(product_quantity, 0)) AS BIGINT) AS units FROM (SELECT DISTINCT * FROM "
                        "wh_transactions) WHERE product_id IN (SELECT product_id FROM wh_products) GROUP BY 1 ORDER BY 2 DESC").fetchall()
    top = reports.top_products_by_units(spark.read.parquet(f"{tables}/wh_transactions.parquet"),
                                        spark.read.parquet(f"{tables}/wh_products.parquet")).collect()
    assert sorted((r.approx_units for r in top), reverse=True) == [n for _, n in units[:10]] and len(top) == 10
    assert all(dict(units)[r.product_id] == r.approx_units for r in top)
