"""The toxicity classifier on documents that it was not trained on."""

import random

import numpy as np
import pyarrow as pa

from basketflow.llm.toxicity import best_threshold, document_toxicity, score_toxicity, train_toxicity
from conftest import data_dir
from invented import frame, odd_rows, prose, words


def test_held_out_documents(spark):
    tables = data_dir("sf0.1")
    found = document_toxicity(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    held = found.where("held_out").join(labels, "doc_id").collect()
    toxic, clean = [r for r in held if r.toxic], [r for r in held if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic) and sum(r.predicted for r in clean) <= 0.02 * len(clean)


def test_invented_insults_and_odd_rows(spark):
    rng = random.Random(11)

    def text(insult):
        # Made-up insults stand in for real ones.
        w = words(prose(rng, rng.randint(20, 200)))
        for _ in range(3 * insult):
            w.insert(rng.randrange(len(w)), rng.choice(["Zorkface,", "grumblix"]))
        return " ".join(w)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [text(t) for t in toxic]
    model = train_toxicity(pa.table({"text": texts[:500], "toxic": np.array(toxic[:500]).astype(int), "language": ["en"] * 500}))
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(texts)][500:] + odd_rows(rng)
    got = score_toxicity(frame(spark, rows).withColumnRenamed("n_chars", "score"), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert [r.predicted for r in sorted((r for r in got if r.source == "a"), key=lambda r: r.doc_id)] == [int(t) for t in toxic[500:]]
    assert not any(r.predicted for r in got if r.source != "a")


def test_without_examples_nothing_is_toxic(spark):
    model = train_toxicity(pa.table({"text": pa.array([], pa.string()), "toxic": pa.array([], pa.int64()), "language": pa.array([], pa.string())}))
    assert score_toxicity(frame(spark, odd_rows(random.Random(12))), model).where("predicted = 1").count() == 0


def test_threshold_lies_in_the_widest_gap():
    assert best_threshold(np.array([0.0, 1.0, 5.0, 6.0]), np.array([0, 0, 1, 1])) == 3.0
