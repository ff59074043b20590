"""Anonymous order tokens: the permutation is a bijection and tokens are stable and distinct."""

from pyspark.sql import functions as F

from basketflow.operators import tokens as T
from conftest import data_dir


def test_permutation_is_a_bijection_on_a_sample(spark):
    n = 200_000
    df = spark.range(n).select(T.permute(F.col("id"), key=12345).alias("y"))
    stats = df.agg(F.count_distinct("y"), F.min("y"), F.max("y")).first()
    assert stats[0] == n and stats[1] >= 0 and stats[2] < T._BASE ** T.TOKEN_LENGTH


def test_tokens_distinct_stable_and_from_the_alphabet(spark):
    from basketflow.plans.raw_jobs import till_sales
    raw = till_sales(spark, data_dir("sf0.01"))
    a = T.anonymous_sales(raw, key=7).select("source_file", "line_no", "order_token")
    b = T.anonymous_sales(raw, key=7).select("source_file", "line_no", F.col("order_token").alias("again"))
    joined = a.join(b, ["source_file", "line_no"])
    stats = joined.agg(F.count("*"), F.count_distinct("order_token"),
                       F.sum((F.col("order_token") != F.col("again")).cast("int"))).first()
    assert stats[0] > 0 and stats[1] == stats[0] and stats[2] == 0
    bad = a.filter(~F.col("order_token").rlike(f"^[{T.TOKEN_ALPHABET}]{{6}}$")).count()
    assert bad == 0


def test_anonymous_transform_holds_no_personal_data(spark):
    from basketflow.plans.raw_jobs import transform_sales_anonymous
    df = transform_sales_anonymous(spark, data_dir("sf0.001"))
    assert "customer_name" not in df.columns and "card_number" not in df.columns
    per_sale = df.groupBy("source_file", "line_no").agg(F.count_distinct("order_token").alias("n"))
    assert per_sale.filter("n != 1").count() == 0
