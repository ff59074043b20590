"""Boosted trees: statistics against plain counts, a rule that they must learn, and held-out documents."""

import random
import re

import numpy as np
import pyarrow as pa

from basketflow.llm.quality_trees import NAMES, document_quality_scores, score_by_trees, text_statistics, train_trees, tree_levels
from conftest import data_dir
from invented import frame, odd_rows, prose, words


def test_statistics_equal_plain_counts():
    rng = random.Random(1)
    texts = [r[1] for r in odd_rows(rng)] + ["Same line.\nother LINE!\n\nsame line.\n", "a a b a a b a a b", "| x | 12 |"]
    got = text_statistics(pa.array(texts))
    whole = np.concatenate([text_statistics(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(got, whole) and text_statistics(pa.array([], pa.string())).shape == (0, len(NAMES))
    for text, row in zip(texts, got):
        own, stats = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)], dict(zip(NAMES, row))
        if not own:
            assert not row.any()
            continue
        lines = [tuple(words(x.lower())) for x in text.split("\n") if words(x)]
        runs = list(zip(own, own[1:], own[2:]))
        want = {"words": np.log1p(len(own)), "words_per_line": np.log1p(len(own) / len(lines)), "distinct_words": len(set(own)) / len(own),
                "repeated_lines": 1 - len(set(lines)) / len(lines), "repeated_trigrams": 1 - len(set(runs)) / len(runs) if runs else 0,
                "doubled_words": sum(a == b for a, b in zip(own, own[1:])) / len(own),
                "sentence_ends": sum(w[-1] in ".!?" for w in own) / len(own),
                "digits": sum(ch in "0123456789" for ch in text) / sum(len(w.encode()) for w in own)}
        assert all(np.isclose(stats[k], v, atol=1e-5) for k, v in want.items()), text[:50]


def test_trees_learn_a_rule_that_needs_two_columns():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 5), np.float32)
    good = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(int)
    trees = train_trees(x[:3000], good[:3000])
    assert ((tree_levels(trees, x[3000:]) > 0) == good[3000:]).mean() > 0.97
    # Down each tree one node at a time.
    for row, level in zip(x[:50], tree_levels(trees, x[:50])):
        total = 0
        for feature, threshold, leaves in zip(*trees):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
            total += leaves[node - len(feature)]
        assert np.isclose(total, level)


def test_held_out_documents(spark):
    tables = data_dir("sf0.1")
    found = document_quality_scores(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    held = found.where("held_out").join(labels, "doc_id").collect()
    good, bad = [r for r in held if r.quality], [r for r in held if not r.quality]
    assert sum(r.predicted for r in good) >= 0.98 * len(good) and sum(r.predicted for r in bad) <= 0.05 * len(bad)


def test_odd_rows(spark):
    rng = random.Random(3)
    rows = odd_rows(rng)
    texts = [prose(rng, 60) for _ in range(100)] + [prose(rng, 60).replace(" ", "## ") for _ in range(100)]
    trees = train_trees(text_statistics(pa.array(texts)), np.repeat([1, 0], 100))
    docs = frame(spark, rows).withColumnRenamed("n_chars", "score").withColumnRenamed("lang", "predicted").withColumnRenamed("source", "a.b")
    got = score_by_trees(docs, trees).collect()
    assert got[0].__fields__ == ["doc_id", "a.b", "score", "predicted"] and len(got) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert len({r.score for r in got if r.doc_id in (900, 901, 902)}) == 1
    none = train_trees(np.zeros((0, len(NAMES)), np.float32), np.zeros(0, int))
    assert {r.score for r in score_by_trees(docs, none).collect()} == {0.5} and score_by_trees(docs.limit(0), none).count() == 0
