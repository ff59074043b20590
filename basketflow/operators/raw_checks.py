"""Checks and profiles of raw till sales: presence, timing, payment, ids, totals and copies.

Unless they say otherwise, they take distinct raw sale lines (one row per ``(source_file, line_no)``) and stay
column expressions plus grouped aggregates, so each is one or two shuffles on small keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.items import anchored_name, anchored_price
from basketflow.functions.keys import order_id_full, with_order_id
from basketflow.functions.text import MISSING_TOKENS, split_basket, title_case
from basketflow.functions.times import format_clean_time, parse_sale_time, utc_date
from basketflow.operators.archive import content_hash
from basketflow.operators.staging import plain_number
from basketflow.operators.transform import REQUIRED, all_present, drop_incomplete_rows, judge_sales
from basketflow.session import materialize
from basketflow.sources.tables import RAW_FIELDS, distinct_lines


def kept_sales(raw: DataFrame) -> DataFrame:
    """Sales whose required fields are all present (payment fields are never judged)."""
    return drop_incomplete_rows(raw)


def sale_timestamp_parse(raw: DataFrame, day_first: bool = False) -> DataFrame:
    t = parse_sale_time("timestamp", day_first=day_first)
    return raw.select("source_file", "line_no", t.alias("sale_time"),
                      format_clean_time(t).alias("shown"), t.isNotNull().alias("parsed"))


def quarantine(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Kept sales whose basket or time cannot be parsed, with the reason; no raw text."""
    judged = judge_sales(kept_sales(raw).withColumn("basket_items", title_case("basket_items")),
                         day_first=day_first)
    reason = (F.when(F.col("bad_item"), F.lit("bad_item"))
               .when(F.col("bad_time"), F.lit("bad_timestamp")))
    return (judged.select("source_file", "line_no", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def file_audit(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """One row per landed file: lines, kept sales, item rows, status, rows output and unreadable kept sales."""
    present = all_present(REQUIRED)
    judged = judge_sales(raw.withColumn("_kept", present)
                         .withColumn("basket_items", title_case("basket_items")), day_first=day_first)
    kept = F.col("_kept")
    per = judged.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("lines"),
        F.count(F.when(kept, 1)).alias("kept_sales"),
        F.coalesce(F.sum(F.when(kept, F.col("n_pieces"))), F.lit(0)).cast("bigint").alias("item_rows"),
        F.count(F.when(kept & (F.col("bad_item") | F.col("bad_time")), 1)).alias("unreadable_sales"),
        F.max(kept & F.col("bad_item")).alias("_bad_item"),
        F.max(kept & F.col("bad_time")).alias("_bad_time"))
    status = (F.when(F.col("_bad_item"), F.lit("bad_item"))
               .when(F.col("_bad_time"), F.lit("bad_timestamp")).otherwise(F.lit("ok")))
    return per.select("source_file", "landed_at", "lines", "kept_sales", "item_rows",
                      status.alias("status"),
                      F.when(status == "ok", F.col("item_rows")).otherwise(F.lit(0)).cast("bigint")
                      .alias("output_rows"), "unreadable_sales")


def payment_mix(raw: DataFrame) -> DataFrame:
    pay = F.upper(F.trim("cash_or_card"))
    payment = F.when(pay.isin("CASH", "CARD"), pay).otherwise(F.lit("UNKNOWN"))
    per = kept_sales(raw).groupBy("store", payment.alias("payment")).agg(F.count("*").alias("sales"))
    store_total = per.groupBy("store").agg(F.sum("sales").alias("_all"))
    return (per.join(store_total, "store")
            .select("store", "payment", "sales", (F.col("sales") / F.col("_all")).alias("share")))


def basket_value_by_payment(raw: DataFrame) -> DataFrame:
    """Number and mean total of kept cash and card sales per raw store text; totals that are no number don't count."""
    sales = kept_sales(raw).select("store", F.upper(F.trim("cash_or_card")).alias("payment"), plain_number("total_price").alias("total"))
    return (sales.filter(F.col("payment").isin("CASH", "CARD") & F.col("total").isNotNull()).groupBy("store", "payment")
            .agg(F.count("*").alias("sales"), F.avg("total").cast("double").alias("avg_basket_value")))


def product_price_history(raw: DataFrame) -> DataFrame:
    """Periods in which a product had one price, from the baskets of kept sales with a readable, day-first time.

    The price of a day is the one on most basket pieces, the lower of equals.  A period ends where the next one begins,
    and the last is open.  Equal pieces of a day are counted before they are parsed.  The windows run over a product's days,
    never over its sales.
    """
    day = parse_sale_time("timestamp", day_first=True).cast("date").alias("day")
    pieces = (kept_sales(raw).select(day, "basket_items").filter("day is not null")
              .select("day", F.explode(split_basket("basket_items")).alias("piece")).groupBy("day", "piece").agg(F.count("*").alias("n")))
    sold = (pieces.withColumn("piece", title_case("piece"))
            .select(anchored_name("piece").alias("product_name"), "day", anchored_price("piece").alias("price"), "n")
            # Spark would move a filter on the price before the count, and parse every piece.
            .groupBy("product_name", "day", "price").agg(F.sum(F.when(F.col("price") > 0, F.col("n"))).alias("n")).filter("n > 0"))
    days = (sold.groupBy("product_name", "day").agg(F.min(F.struct(-F.col("n"), "price")).alias("most"))
            .select("product_name", "day", "most.price"))
    by_day = Window.partitionBy("product_name").orderBy("day")
    changed = (F.lag("price").over(by_day).isNull() | (F.lag("price").over(by_day) != F.col("price"))).cast("int")
    periods = (days.withColumn("changed", changed).withColumn("period", F.sum("changed").over(by_day))
               .groupBy("product_name", "period", "price").agg(F.min("day").alias("valid_from"), F.count("*").alias("sale_days")))
    following = F.lead("valid_from").over(Window.partitionBy("product_name").orderBy("valid_from"))
    return periods.select("product_name", "valid_from", F.date_sub(following, 1).alias("valid_to"), "price", "sale_days")


def customer_return_cohorts(raw: DataFrame) -> DataFrame:
    """How many customers of each first month have a sale so many months later, and their share; no names come back.

    Customers are told apart by name, without case and outer blanks.  Times are read day first.
    """
    month = F.trunc(parse_sale_time("timestamp", day_first=True).cast("date"), "month")
    visits = kept_sales(raw).select(folded("customer_name").alias("customer"), month.alias("month")).filter("month is not null").distinct()
    since = visits.withColumn("first_month", F.min("month").over(Window.partitionBy("customer")))
    later = F.months_between("month", "first_month").cast("int")
    cohorts = since.groupBy("first_month", later.alias("months_later")).agg(F.count("*").alias("customers"))
    # Everyone has a sale in their first month.
    everyone = F.max("customers").over(Window.partitionBy("first_month"))
    return cohorts.withColumn("share", F.col("customers") / everyone)


def missing_till_days(files: DataFrame) -> DataFrame:
    """Runs of days for which no file of a store landed, up to the latest day of any store.

    The path of a file tells store and day: incoming/<store>/<yyyy>/<mm>/<dd>/<name>.  Other paths don't count.
    """
    path = r"^incoming/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$"
    part = [F.regexp_extract("source_file", path, i) for i in range(1, 5)]
    days = (files.select("source_file").distinct().filter(F.col("source_file").rlike(path))
            .select(part[0].alias("store_folder"), F.concat_ws("-", *part[1:]).try_cast("date").alias("day"))
            .filter("day is not null").distinct())
    latest = days.agg(F.max("day")).first()[0]
    following = F.coalesce(F.lead("day").over(Window.partitionBy("store_folder").orderBy("day")), F.date_add(F.lit(latest).cast("date"), 1))
    return (days.withColumn("next", following).withColumn("days", F.datediff("next", "day") - 1).filter("days > 0")
            .select("store_folder", F.date_add("day", 1).alias("missing_from"), F.date_sub("next", 1).alias("missing_to"), "days"))


def missing_value_tokens(raw: DataFrame, columns=RAW_FIELDS) -> DataFrame:
    """Per raw column and missing-value token, how many values equal it exactly."""
    tokens = ("",) + tuple(MISSING_TOKENS)
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in columns])).alias("c"))
    return (cells.select("c.*").filter(F.col("token").isin(*tokens))
            .groupBy("column_name", "token").agg(F.count("*").alias("rows")))


def full_order_ids(raw: DataFrame, salt: str = "") -> DataFrame:
    return kept_sales(raw).select("source_file", "line_no",
                                  order_id_full("timestamp", "store", "customer_name", salt).alias("order_id"))


def with_short_ids(raw: DataFrame) -> DataFrame:
    return with_order_id(kept_sales(raw), "timestamp", "store", "customer_name")


def order_id_collisions(raw: DataFrame) -> DataFrame:
    ids = with_short_ids(raw)
    return (ids.groupBy("order_id")
            .agg(F.count_distinct(F.struct("timestamp", "store", "customer_name")).alias("natural_keys"),
                 F.count("*").alias("sales"))
            .filter("natural_keys > 1"))


def order_header_conflicts(raw: DataFrame) -> DataFrame:
    ids = with_short_ids(raw)
    content = F.struct("timestamp", "store", "customer_name", "basket_items", "total_price")
    return (ids.groupBy("order_id")
            .agg(F.count_distinct(content).alias("sales"),
                 F.count_distinct(F.trim("total_price").try_cast("decimal(38,10)")).alias("distinct_totals"),
                 F.count_distinct("source_file").alias("files"))
            .filter("sales > 1"))


def approx_distinct_orders(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per raw store text, within ``rsd``."""
    ids = with_short_ids(raw)
    return ids.groupBy("store").agg(F.approx_count_distinct("order_id", rsd).cast("double")
                                    .alias("approx_orders"))


def anchored_pieces(raw: DataFrame) -> DataFrame:
    """One row per basket piece of kept sales, parsed with the anchored grammar."""
    pieces = F.posexplode(split_basket(title_case("basket_items")))
    return (kept_sales(raw).select("source_file", "line_no", pieces.alias("pos", "piece"))
            .select("source_file", "line_no", (F.col("pos") + 1).alias("item_pos"),
                    anchored_name("piece").alias("product_name"),
                    anchored_price("piece").alias("price")))


def basket_total_mismatch(raw: DataFrame) -> DataFrame:
    """Sales whose till total differs from the sum of their item prices (signs kept)."""
    prices = F.transform(split_basket(title_case("basket_items")),
                         lambda p: F.struct(anchored_name(p).alias("n"), anchored_price(p).alias("p")))
    sales = (kept_sales(raw)
             .select("source_file", "line_no",
                     F.trim("total_price").try_cast("decimal(10,2)").alias("total"),
                     F.trim("total_price").rlike(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$").alias("numeric"),
                     prices.alias("items")))
    judged = sales.filter(F.col("numeric") & F.col("total").isNotNull()
                          & F.forall("items", lambda s: s["n"].isNotNull() & s["p"].isNotNull()))
    items_total = F.aggregate("items", F.lit(0).cast("decimal(12,2)"),
                              lambda acc, s: (acc + s["p"]).cast("decimal(12,2)"))
    return (judged.select("source_file", "line_no", F.col("total").alias("total_price"),
                          items_total.alias("items_total"))
            .filter(F.col("total_price") != F.col("items_total"))
            .withColumn("difference", (F.col("total_price") - F.col("items_total")).cast("decimal(12,2)")))


def late_sales(raw: DataFrame, min_days: int = 7, day_first: bool = False) -> DataFrame:
    t = parse_sale_time("timestamp", day_first=day_first)
    late = F.datediff(utc_date("landed_at"), F.to_date("sale_time"))
    return (kept_sales(raw).select("source_file", "line_no", t.alias("sale_time"), "landed_at")
            .filter(F.col("sale_time").isNotNull())
            .withColumn("days_late", late.cast("int"))
            .filter(F.col("days_late") > min_days))


def late_revenue_restatement(raw_with_copies: DataFrame, day_first: bool = False) -> DataFrame:
    """Revenue per landing day of sales dated before the day before landing."""
    t = parse_sale_time("timestamp", day_first=day_first)
    total = F.trim("total_price").try_cast("decimal(20,2)")
    numeric = F.trim("total_price").rlike(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    s = (kept_sales(raw_with_copies)
         .select(utc_date("landed_at").alias("landing_date"), F.to_date(t).alias("sale_date"),
                 F.when(numeric, total).alias("total")))
    return (s.filter(F.col("sale_date").isNotNull() & F.col("total").isNotNull()
                     & (F.col("sale_date") < F.date_sub("landing_date", 1)))
            .groupBy("landing_date", "sale_date")
            .agg(F.count("*").alias("sales"), F.sum("total").cast("decimal(20,2)").alias("revenue")))


def folded(text: str) -> Column:
    """A text without outer white space and letter case."""
    # Upper case first, which spells out ligatures and sharp s; lower case alone keeps the final sigma apart.  Blanks
    # are cut between the two, because Spark drops an upper case right inside a lower case.
    return F.translate(F.lower(F.regexp_replace(F.upper(text), r"(?U)^\s+|\s+$", "")), "ς", "σ")


def store_name_variants(raw: DataFrame) -> DataFrame:
    return (raw.filter(F.col("store").isNotNull())
            .groupBy(folded("store").alias("store_key"))
            .agg(F.array_sort(F.collect_set("store")).alias("variants"), F.count("*").alias("rows"))
            .filter(F.size("variants") > 1))


def replayed_files(raw: DataFrame) -> DataFrame:
    """Files whose set of lines repeats an earlier landed file under another name.

    ``raw`` may hold copies of a line.  Each file gets an order-independent fingerprint (line count and two sums of
    64-bit line hashes), for which only hashes are shuffled.  Files sharing a fingerprint are then confirmed line by
    line against their group's original, which makes the answer exact.  These files are stored first, so Spark knows
    how few they are and picks their lines out of the raw ones without shuffling the rest.
    """
    cols = ["line_no", "timestamp", "store", "customer_name", "basket_items", "total_price",
            "cash_or_card", "card_number"]
    hashes = raw.select("source_file", "line_no", "landed_at", content_hash(cols, 17).alias("_h1"), content_hash(cols, 91).alias("_h2"))
    files = materialize(distinct_lines(hashes).groupBy("source_file")
                        .agg(F.count("*").alias("lines"), F.min("landed_at").alias("landed_at"),
                             F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_f1"),
                             F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_f2")), "file-fingerprints")
    fp = ["lines", "_f1", "_f2"]
    first = files.groupBy(*fp).agg(F.min(F.struct("landed_at", "source_file")).alias("_o"),
                                   F.count("*").alias("_members")).filter("_members > 1")
    cand = materialize(files.join(first, fp)
                       .select("source_file", "landed_at", "lines",
                               F.col("_o.source_file").alias("original_file"))
                       .filter(F.col("source_file") != F.col("original_file")), "equal-fingerprints")
    # Exact confirmation: every line of the copy equals the original's line with the same number.
    texts = raw.select("source_file", *cols)
    mine = distinct_lines(texts.join(cand.select("source_file", "original_file"), "source_file"))
    theirs = (distinct_lines(texts.join(cand.select(F.col("original_file").alias("source_file")), "source_file", "left_semi"))
              .select(F.col("source_file").alias("original_file"), "line_no",
                      *[F.col(c).alias(f"o_{c}") for c in cols if c != "line_no"]))
    same = F.lit(True)
    for c in cols:
        if c != "line_no":
            same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    matched = (mine.join(theirs, ["original_file", "line_no"])
               .filter(same)
               .groupBy("source_file", "original_file").agg(F.count("*").alias("_same")))
    return (cand.join(matched, ["source_file", "original_file"])
            .filter(F.col("_same") == F.col("lines"))
            .select("source_file", "original_file", "landed_at", "lines"))
