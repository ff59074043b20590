"""Quality statistics against plain Python, and the verdict on made-up junk."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from basketflow.llm.quality import judge_quality, repeated_words, with_repeated_places
from invented import frame, odd_rows, prose, words


def statistics(text):
    w, text = words(text), text or ""
    runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_statistics_and_verdict(spark):
    rng = random.Random(3)
    clean = [(i, prose(rng, rng.randint(60, 300)), "en", "a", 0) for i in range(200)]
    # Invented junk: symbols behind each word.
    junk = [(500 + i, " ".join(x + rng.choice(["$$$", "###"]) for x in words(prose(rng, 100))), "en", "a", 0) for i in range(20)]
    lines = [(600, "A line here\n\nA line here\n other\nother\n\tA b c a b c a b", "en", "a", 0)]
    rows = clean + junk + lines + odd_rows(rng)
    got = judge_quality(frame(spark, rows), frame(spark, clean[:100])).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter(
        (r[0], *statistics(r[1])) for r in rows)
    kept = {r.doc_id for r in got if r.kept}
    assert {r[0] for r in clean} <= kept and not kept & {r[0] for r in junk}


def test_no_rows_and_nothing_trusted(spark):
    none = frame(spark, [])
    assert judge_quality(none, none).count() == 0
    row = judge_quality(frame(spark, [(1, prose(random.Random(4), 90), None, None, None)]), none).first()
    assert row.score == 0 and row.kept


def test_repeats_are_counted_by_whole_hashes(spark):
    # Hashes of 200,000 words, of which a few runs come again at the end.
    rows = spark.range(1).select(F.transform(F.sequence(F.lit(0), F.lit(200_000)), lambda i: F.xxhash64(i)).alias("hashes"))
    rows = rows.withColumn("hashes", F.concat("hashes", F.slice("hashes", 1000, 4), F.slice("hashes", 1, 2)))
    assert repeated_words(rows, "hashes", "n").first().n == 8

    # With so few upper bits, different hashes look alike and lie between equal ones.
    alike = spark.createDataFrame([([5, 6, 7, 5, 8, 7, 9],), ([1, 2, 3],), ([],)], "runs array<long>")
    found = with_repeated_places(alike, "runs", F.lit(-8).cast("long"), "places").collect()
    assert [r.places for r in found] == [[0, 2, 3, 5], [], []]
