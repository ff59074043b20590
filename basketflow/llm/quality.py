"""Quality rules in DataFrame operations only: base statistics of each text, then a likelihood ratio.

N-grams are hashed into a fixed number of buckets.  Two multinomials over the buckets, one of
trusted texts and one of the whole corpus, give each n-gram a log ratio, and a text's mean ratio is
its score (after Xie et al., "Data Selection for Language Models via Importance Resampling").
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BUCKETS = 1 << 14
WHITE_SPACE = " \t\n\x0b\f\r"


def text_words(text: Column) -> Column:
    """The words of a text, split at blank, tab, line feed, vertical tab, form feed and carriage return."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(bare) > 0, F.split(bare, "[ \\t\\n\\x0b\\f\\r]+")).otherwise(F.array().cast("array<string>"))


def with_hashes(rows: DataFrame, words: str) -> DataFrame:
    """Add ``hashes`` of the words and ``endings``, hashes of their last three characters."""
    return rows.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w))).withColumn(
        "endings", F.transform(words, lambda w: F.xxhash64(F.substring(w, -3, 3))))


def with_repeated_places(rows: DataFrame, runs: str, upper: Column, name: str) -> DataFrame:
    """Add ``name``: the places of the hashes in ``runs`` that are there more than once, in order.

    Most texts repeat nothing, and their count of distinct hashes tells so.  In the others each place becomes one number
    with the ``upper`` bits of its hash, so equal hashes are neighbours once sorted, and the whole hashes confirm it.  Only
    where different ones share their upper bits is the whole text searched for an equal one.
    """
    top = lambda x: x.bitwiseAND(F.col("_upper"))
    placed = F.sort_array(F.transform(runs, lambda h, i: top(h).bitwiseOR(i.cast("long"))))
    repeats = F.size(F.array_distinct(runs)) < F.size(runs)
    rows = rows.withColumn("_upper", upper)
    rows = rows.withColumn("_sorted", F.when(repeats, placed).otherwise(F.array().cast("array<long>")))
    whole = lambda x: F.get(F.col(runs), (x - top(x)).cast("int"))
    near = lambda x, i: F.coalesce(top(x) == top(F.get(F.col("_sorted"), i)), F.lit(False))
    same = lambda x, i: near(x, i) & (whole(x) == whole(F.get(F.col("_sorted"), i)))
    other = lambda x: F.exists("_sorted", lambda y: (y != x) & (whole(y) == whole(x)))
    found = F.filter("_sorted", lambda x, i: same(x, i + 1) | same(x, i - 1) | ((near(x, i + 1) | near(x, i - 1)) & other(x)))
    return rows.withColumn(name, F.sort_array(F.transform(found, lambda x: x - top(x)))).drop("_upper", "_sorted")


def repeated_words(rows: DataFrame, hashes: str, name: str, window: int = 3) -> DataFrame:
    """Add ``name``: how many words lie in a run of ``window`` words that the text holds more than once.

    The places of repeated runs cover at most ``window`` words each up to the next.
    """
    behind = lambda i: [F.get(F.col(hashes), i + k) for k in range(1, window)]
    first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
    rows = rows.withColumn("_runs", F.transform(first, lambda h, i: F.xxhash64(h, *behind(i))))
    # As many lower bits as the places need.
    upper = F.coalesce(F.expr(f"-shiftleft(1L, length(bin(size({hashes}))))"), F.lit(0).cast("long"))
    rows = with_repeated_places(rows, "_runs", upper, "_places")
    covered = F.transform("_places", lambda p, i: F.least(F.lit(window), F.coalesce(F.get(F.col("_places"), i + 1) - p, F.lit(window))))
    return rows.withColumn(name, F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)).drop("_runs", "_places")


def bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1).cast("long")).cast("int")


def log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, the log of its share in the trusted documents over its share in all.

    The n-grams are single words, and pairs of neighbours' last three characters: endings keep the
    punctuation behind a word, and are frequent enough to be counted in pairs.
    """
    flagged = (documents.join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
               .select("good", text_words(F.coalesce("text", F.lit(""))).alias("word"))
               .withColumn("next", F.slice("word", F.lit(2), F.size("word"))))
    ending = lambda c: F.xxhash64(F.substring(c, -3, 3))
    grams = F.array(bucket(F.xxhash64("word")), bucket(F.xxhash64(ending("word"), ending("next"))))
    counts = (flagged.select("good", F.inline(F.arrays_zip("word", "next"))).select("good", F.explode(grams).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("good").alias("good")).collect())  # at most BUCKETS rows
    all_n, good_n = sum(r["n"] for r in counts), sum(r["good"] for r in counts)
    even, out = 0.01 / BUCKETS, [0.0] * BUCKETS
    for r in counts if good_n else ():
        out[r["bucket"]] = math.log((r["good"] / good_n + even) / (r["n"] / all_n + even))
    return out


def mean_ratio(hashes: str, endings: str, ratios: Column) -> Column:
    """The mean log ratio of a text's n-grams; 0 without words."""
    last = F.xxhash64(F.lit(None).cast("string"))  # as behind the last word there is none
    pair = lambda e, i: F.xxhash64(e, F.coalesce(F.get(F.col(endings), i + 1), last))
    one = F.aggregate(hashes, F.lit(0.0), lambda a, h: a + F.get(ratios, bucket(h)))
    two = F.aggregate(F.transform(endings, pair), F.lit(0.0), lambda a, h: a + F.get(ratios, bucket(h)))
    return F.when(F.size(hashes) > 0, (one + two) / (2 * F.size(hashes))).otherwise(0.0)


def judge_quality(documents: DataFrame, trusted: DataFrame, least_score: float = -0.5, most_trusted: int = 20_000) -> DataFrame:
    """Base statistics, the score and the verdict for each row of documents (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines
    with a word, equal to an earlier one), n_repeat_words (words in 3-word runs that occur
    twice or more), base_failed (under 50 words, or more than half of them repeated), kept and score.
    A text is kept where it passes the base rules and the mean log ratio of its n-grams, between
    trusted documents and the whole corpus, is at least ``least_score``.

    ``trusted`` has the doc_id of trusted documents.  The target statistics come from up to
    ``most_trusted`` of them, chosen by hash; those of the corpus from all documents.  Null and
    empty texts have zeros, score 0, and fail.  Without trusted documents every score is 0.
    Repeated rows come back repeated.
    """
    target = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    # One constant for the plan, as text: thousands of numbers would each be an expression.
    ratios = F.split(F.lit(" ".join(f"{x:.3f}" for x in log_ratios(documents, target))), " ").cast("array<float>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    rows = documents.select("doc_id", text_words(text).alias("words"), lines.alias("lines"),
                            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    rows = with_hashes(rows, "words").select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "hashes", "endings")
    rows = repeated_words(rows.withColumn("score", mean_ratio("hashes", "endings", ratios)).drop("endings"), "hashes", "n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document; those labelled as good are the trusted ones."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1"))
