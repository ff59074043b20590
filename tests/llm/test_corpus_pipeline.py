"""Stages of the corpus pipeline: what is dropped is a copy of something that stays."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, drop_repeats, keep_known_languages, keep_one_of_each_group, mix, pack
from invented import frame, odd_rows, prose, words

# Names that the stages use themselves, and one with a dot.
EXTRA = ["time", "slot", "times", "of", "row", "key", "a.b", "size"]


def extended(documents):
    for c in EXTRA:
        documents = documents.withColumn(c, F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))))
    return documents


def test_different_texts_with_one_id_stay(spark):
    rng = random.Random(12)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, d), (3, d), (None, a), (None, a), (4, None)]
    documents = frame(spark, [(i, t, "en", "a", 0) for i, t in rows])
    got = keep_one_of_each_group(spark, documents, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted([(1, a), (2, b), (3, c), (3, d), (0, a), (0, a), (4, "")])


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:-1]])
def test_stages_keep_columns_and_odd_rows(spark, stage):
    rng = random.Random(13)
    # Texts that repeat a passage behind nothing but white space.
    passage = prose(rng, 60)
    rows = odd_rows(rng) + [(i, prose(rng, 90), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100, passage, "en", "s1", 0), (101, "\n" + passage, "en", "s1", 0), (102, "\n", "en", "s1", 0)]
    documents = extended(frame(spark, rows))
    got = stage(spark, documents, "")
    assert got.columns == documents.columns
    kept = got.collect()
    assert {r.doc_id for r in kept} >= set(range(60))
    for r in kept:
        assert [r[c] for c in EXTRA] == [f"{c} of {'none' if r.doc_id is None else r.doc_id}" for c in EXTRA]
    assert stage(spark, documents.limit(0), "").count() == 0


def test_near_copies_leave_one_document_each(spark):
    rng = random.Random(14)
    rows = []
    for group in range(10):
        base = words(prose(rng, 300))
        for copy in range(4):
            text = base.copy()
            for k in range(copy):
                text[rng.randrange(40)] = f"new{copy}{k}"
            rows.append((10 * group + copy, " ".join(text), "en", "a", 0))
    documents = frame(spark, rows)
    assert {r.doc_id for r in keep_one_of_each_group(spark, documents, "").collect()} == set(range(0, 100, 10))
    left = keep_one_of_each_group(spark, drop_repeats(spark, documents, ""), "").collect()
    assert {r.doc_id for r in left} == set(range(0, 100, 10)) and all(len(words(r.text)) == 300 for r in left)


def test_mix_repeats_documents(spark):
    rng = random.Random(15)
    rows = [(i, prose(rng, 100), "en", "ab"[i % 4 == 0], 0) for i in range(200)] + [(999, " ", "en", "a", 0)]
    times = Counter(r.doc_id for r in mix(spark, frame(spark, rows), "").collect())
    assert 999 not in times and max(times.values()) == 2 and abs(sum(times.values()) - 300) <= 5


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(16)
    # Two invented languages, told apart by their letters.
    other = str.maketrans("bdfgklmnprst", "cvwzhjqxcvwz")
    texts = [prose(rng, 80) for _ in range(60)] + [prose(rng, 80).translate(other) for _ in range(60)]
    rows = [(i, t, "xx" if i >= 60 else "yy", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(200 + i, texts[i], "yy", "s0", 0) for i in range(5)] + [(300, "12 34", "yy", "s0", 5), (301, None, None, None, None)]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} <= set(range(120)) and len({r.doc_id for r in got}) > 100
    held = Counter()
    for r in got:
        held[r.sequence_id] += r.n_words
    assert max(held.values()) <= 2048


def test_languages_and_packing_of_no_documents(spark):
    assert keep_known_languages(spark, frame(spark, []), "").count() == pack(spark, frame(spark, []), "").count() == 0
