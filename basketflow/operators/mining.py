"""Co-purchase graph clusters, catalogue name repair, a daily revenue forecast and next-item
recommendations, all over the warehouse tables.

Each one is a handful of joins and aggregations: graph components by star contractions, forecasts by
weighted averages per store and weekday, and recommendations by summing co-purchase counts per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.components import connected_components
from basketflow.operators.reports import orders_once, pair_counts
from basketflow.operators.sequence import with_sequence
from basketflow.session import materialize


def copurchase_components(sets: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Clusters of product names linked by pairs bought together in at least ``min_share`` of orders."""
    n_orders = sets.select("order_id").distinct().count()
    links = pair_counts(sets).filter(F.col("orders") >= F.lit(min_share * n_orders))
    nodes = sets.select(F.col("product_name").alias("node")).distinct()
    comp = (nodes.join(connected_components(links.select("a", "b")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
    size = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(size, "component").select(F.col("node").alias("product_name"), "component", "component_size")


def name_key(c) -> F.Column:
    """Letters only, lower case, single blanks: the form in which name variants coincide."""
    letters = F.regexp_replace(F.lower(c), r"[^\p{L}]+", " ")
    return F.trim(F.regexp_replace(letters, r"\s+", " "))


def name_variant_groups(names: DataFrame) -> DataFrame:
    """Group product names (``product_name``, ``lines``) that denote one item.

    Names with equal keys are one group.  A key that breaks off inside a word of a more used key is
    a name cut short and joins that group, the most used one where there are several; a plain drink
    and its flavours stay apart.  A name without letters is its own key.  The canonical name of a
    group is its most used spelling.  Prefixes are generated per key (at most its length), so the
    join is bounded by name length, not by the catalogue size.
    """
    key = name_key("product_name")
    keyed = names.withColumn("key", F.when(key == "", F.col("product_name")).otherwise(key))
    per_key = keyed.groupBy("key").agg(F.sum("lines").alias("key_lines"))
    longer = (per_key.filter(F.length("key") > 1)
              .select(F.col("key").alias("longer"), F.col("key_lines").alias("longer_lines"),
                      F.explode(F.sequence(F.lit(1), F.length("key") - 1)).alias("n"))
              .withColumn("short", F.expr("substring(longer, 1, n)"))
              .filter(F.expr("substring(longer, n, 2) not like '% %'")))
    cut = (longer.join(per_key, longer.short == per_key.key).filter(F.col("key_lines") < F.col("longer_lines"))
           .select("short", "longer", "longer_lines"))
    # A key that is cut short itself takes no others: they join the group that it joins.
    whole = cut.join(cut.select(F.col("short").alias("longer")).distinct(), "longer", "left_anti")
    best = whole.groupBy("short").agg(F.max_by("longer", F.struct("longer_lines", "longer")).alias("longer"))
    target = (per_key.join(best, per_key.key == best.short, "left")
              .select("key", F.coalesce("longer", "key").alias("group_key")))
    grouped = keyed.join(target, "key")
    w = Window.partitionBy("group_key").orderBy(F.desc("lines"), "product_name")
    canonical = (grouped.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
                 .select("group_key", F.col("product_name").alias("canonical_name")))
    sizes = grouped.groupBy("group_key").agg(F.count("*").alias("variants"))
    return (grouped.join(canonical, "group_key").join(sizes, "group_key")
            .select("product_name", "canonical_name", "lines", "variants",
                    F.when(F.col("product_name") == F.col("canonical_name"), "canonical")
                    .when(F.col("key") == F.col("group_key"), "same_key")
                    .otherwise("prefix").alias("match")))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per store and day, 0 on days without orders between the store's first and last day."""
    o = orders_once(orders).withColumn("sale_date", F.to_date("datetime"))
    per_day = o.groupBy("store_name", "sale_date").agg(F.sum("total_amount_spent").alias("revenue"))
    span = per_day.groupBy("store_name").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    days = span.select("store_name", F.explode(F.sequence("first", "last")).alias("sale_date"))
    return (days.join(per_day, ["store_name", "sale_date"], "left")
            .select("store_name", "sale_date", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue")))


def revenue_forecast(orders: DataFrame, first_test_day: str, last_test_day: str, half_life_weeks: float = 3.0) -> DataFrame:
    """Forecast per store and test day: the weighted mean revenue of the same weekday before the
    first test day.

    All earlier days count, with a weight that halves every ``half_life_weeks``.
    """
    daily = daily_revenue(orders)
    start = F.to_date(F.lit(first_test_day))
    weight = F.pow(F.lit(0.5), F.datediff(start, "sale_date") / (7 * half_life_weeks))
    fit = daily.filter(F.col("sale_date") < start).withColumn("weight", weight)
    mean = F.try_divide(F.sum(F.col("revenue") * F.col("weight")), F.sum("weight"))
    profile = fit.groupBy("store_name", F.dayofweek("sale_date").alias("dow")).agg(mean.alias("forecast"))
    level = fit.groupBy("store_name").agg(mean.alias("level"))
    test = daily.filter(F.col("sale_date").between(start, F.to_date(F.lit(last_test_day)))).select(
        "store_name", "sale_date")
    return (test.withColumn("dow", F.dayofweek("sale_date"))
            .join(profile, ["store_name", "dow"], "left").join(level, "store_name", "left")
            .select("store_name", "sale_date",
                    F.coalesce("forecast", "level", F.lit(0.0)).cast("double").alias("forecast")))


def recommend_next_items(lines: DataFrame, split_day: str, k: int = 5) -> DataFrame:
    """Top ``k`` further products for each test order, from co-purchases in earlier orders.

    ``lines`` holds (order_id, product_id, datetime).  Orders before ``split_day`` train; later
    orders with two or more products are tested with their largest product id hidden.  A
    candidate's score is the sum over the order's remaining products p of
    n(p, candidate) / n(p).  The most popular products fill any place left: an order that holds h
    products needs the first h + k of them at most.
    """
    sets = materialize(lines.select("order_id", "product_id", F.to_date("datetime").alias("d")).distinct(), "order-sets")
    day = F.to_date(F.lit(split_day))
    train = sets.filter(F.col("d") < day).select("order_id", "product_id")
    popularity = train.groupBy("product_id").agg(F.count("*").alias("n"))
    co = materialize(pair_counts(train, item="product_id"), "pair-counts")
    co_both = (co.select("a", "b", "orders").unionByName(co.select(F.col("b").alias("a"), F.col("a").alias("b"), "orders"))
               .join(popularity.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a"))
    test = sets.filter(F.col("d") >= day).select("order_id", "product_id")
    sizes = test.groupBy("order_id").agg(F.count("*").alias("size"), F.max("product_id").alias("hidden"))
    held = (test.join(sizes.filter("size >= 2"), "order_id")
            .filter(F.col("product_id") != F.col("hidden")).select("order_id", "product_id", "size"))
    scored = (held.withColumnRenamed("product_id", "a").join(co_both, "a").groupBy("order_id", F.col("b").alias("product_id"))
              .agg(F.struct(F.lit(0).alias("tier"), (-F.sum(F.col("orders") / F.col("n_a"))).alias("place")).alias("rating")))
    ranked = with_sequence(popularity, [F.desc("n"), "product_id"], "place").select("product_id", "place")
    popular = (held.select("order_id", "size").distinct()
               .select("order_id", F.explode(F.expr(f"sequence(1L, size + {k - 1})")).alias("place")).join(ranked, "place")
               .select("order_id", "product_id", F.struct(F.lit(1).alias("tier"), F.col("place").cast("double").alias("place")).alias("rating")))
    best = (scored.unionByName(popular).groupBy("order_id", "product_id").agg(F.min("rating").alias("rating"))
            .join(held.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti"))
    order = Window.partitionBy("order_id").orderBy("rating", "product_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("order_id", "rank", F.col("product_id").cast("bigint").alias("product_id")))
