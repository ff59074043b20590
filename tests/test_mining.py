"""Graph clusters against union-find, and forecast and recommendation quality against baselines."""

import collections

from pyspark.sql import functions as F

from basketflow.operators import mining as M
from basketflow.operators import reports as R
from basketflow.operators.components import connected_components
from basketflow.plans import report_jobs
from basketflow.sources.tables import read_table
from conftest import data_dir


def wh(spark, scale):
    t = data_dir(scale)
    return (read_table(spark, t, "wh_transactions"), read_table(spark, t, "wh_orders"),
            read_table(spark, t, "wh_products"))


def test_components_equal_union_find(spark):
    sets = R.order_name_sets(*wh(spark, "sf0.01"))
    got = {r.product_name: (r.component, r.component_size) for r in M.copurchase_components(sets).collect()}
    n = sets.select("order_id").distinct().count()
    per_order = collections.defaultdict(set)
    for r in sets.collect():
        per_order[r.order_id].add(r.product_name)
    pairs = collections.Counter()
    for names in per_order.values():
        s = sorted(names)
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                pairs[(a, b)] += 1
    parent = {x: x for names in per_order.values() for x in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), c in pairs.items():
        if c >= 0.001 * n:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    want = {x: (min(members[find(x)]), len(members[find(x)])) for x in parent}
    assert got == want


def test_forecast_beats_same_weekday_last_week(spark):
    _, orders, _ = wh(spark, "sf0.1")
    daily = M.daily_revenue(orders)
    fc = M.revenue_forecast(orders, "2024-03-18", "2024-03-31")
    lag = daily.select("store_name", F.date_add("sale_date", 7).alias("sale_date"), F.col("revenue").alias("lag"))
    joined = fc.join(daily, ["store_name", "sale_date"]).join(lag, ["store_name", "sale_date"])
    e = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("revenue"))),
                   F.avg(F.abs(F.col("lag") - F.col("revenue"))), F.count("*")).first()
    assert e[2] > 0 and e[0] <= e[1]


def test_recommendations_beat_popularity(spark):
    t, o, p = wh(spark, "sf0.1")
    lines = R.known_lines(t, o, p).select("order_id", "product_id", "datetime")
    recs = M.recommend_next_items(lines, "2024-03-01")
    sets = lines.select("order_id", "product_id", F.to_date("datetime").alias("d")).distinct()
    test = sets.filter(F.col("d") >= "2024-03-01")
    hidden = test.groupBy("order_id").agg(F.count("*").alias("n"), F.max("product_id").alias("hidden")).filter("n >= 2")
    hits = recs.join(hidden, "order_id").filter(F.col("product_id") == F.col("hidden")).count()
    popular = [r[0] for r in sets.filter(F.col("d") < "2024-03-01").groupBy("product_id").count()
               .orderBy(F.desc("count"), "product_id").limit(60).collect()]
    held = (test.join(hidden, "order_id").filter(F.col("product_id") != F.col("hidden"))
            .groupBy("order_id", "hidden").agg(F.collect_set("product_id").alias("held")).collect())
    base = sum(1 for r in held if r.hidden in [x for x in popular if x not in set(r.held)][:5])
    per_order = recs.groupBy("order_id").agg(F.count("*").alias("k")).filter("k != 5").count()
    assert per_order == 0 and len(held) > 0 and hits >= base


def test_variant_groups_join_cut_short_names(spark):
    # Invented names: case and blanks differ, and one is cut short.
    names = spark.createDataFrame([("Large Mocha", 10), ("large  mocha", 2), ("Caf", 1), ("Cafe Latte", 5),
                                   ("Tea", 3), ("Teacake", 1), ("Latte", 9), ("Latte - Vanilla", 20), ("Cafe", 3),
                                   ("7", 1), ("", 2)], "product_name string, lines long")
    got = {r.product_name: r.canonical_name for r in M.name_variant_groups(names).collect()}
    assert got["large  mocha"] == "Large Mocha" and got["Caf"] == "Cafe Latte" and len(got) == 11
    assert all(got[x] == x for x in ("Tea", "Teacake", "Latte", "Latte - Vanilla", "Cafe", "7", ""))


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(f"p{i:03}", f"p{i + 1:03}") for i in range(300)] + [("x", "y")], "a string, b string")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert len(got) == 303 and {v for k, v in got.items() if k[0] == "p"} == {"p000"} and got["y"] == "x"


def test_an_order_of_the_most_popular_products_gets_five_more(spark):
    # Invented orders: 70 products, none bought together before, and an order that holds the first 61.
    rows = [(f"o{i}-{k}", i, "2024-01-01") for i in range(70) for k in range(100 - i)] + [("new", i, "2024-03-05") for i in range(61)]
    got = M.recommend_next_items(spark.createDataFrame(rows, "order_id string, product_id long, datetime string"), "2024-03-01")
    assert [(r["rank"], r.product_id) for r in got.orderBy("rank").collect()] == [(i + 1, 60 + i) for i in range(5)]


def test_pairs_are_counted_over_stored_sets(spark, capsys):
    lines = spark.createDataFrame([("1", 1), ("1", 2), ("1", 2), ("2", 1), ("2", 2), ("3", 2), ("9", 1), ("1", 9)], "order_id string, product_id long")
    orders = spark.createDataFrame([("1",), ("2",), ("3",), ("3",)], "order_id string")
    pairs = R.product_pair_counts(lines, orders, spark.createDataFrame([(1, "Tea"), (2, "Latte")], "product_id long, product_name string"))
    assert list(map(tuple, pairs.collect())) == [("Latte", "Tea", 2)]
    pairs.explain()
    assert "LeftSemi" not in capsys.readouterr().out
