"""Language identification on held-out documents, and on odd and mixed texts."""

import numpy as np

from basketflow.llm.language import UNKNOWN, document_languages, identify_languages, label_words, train_languages
from conftest import data_dir
from invented import frame


def test_held_out_accuracy(spark):
    tables = data_dir("sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, tables)
    held = found.where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert found.count() == truth.count() and len(held) > 100
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)


def test_odd_and_mixed_texts(spark):
    # Invented sentences that stand in for three languages, one in a script of its own.
    a, b, c = "the thing that was here and there with them ", "der und die nicht ein zwei auch sich mit ", "это был день и ночь "
    model = train_languages(frame(spark, [(i, t * 5, k) for i, (t, k) in enumerate([(a, "en"), (b, "de"), (c, "ru")] * 3)],
                                  "id long, text string, language string"))
    texts = [(1, None), (2, ""), (3, "12 !? 7"), (4, a), (5, c * 2000), (6, a * 3 + b * 9), (6, a * 3 + b * 9), (None, b)]
    rows = frame(spark, [(i, t, 0.5, "kept") for i, t in texts], "doc_id long, text string, score double, other string")
    got = {r.doc_id: r for r in identify_languages(rows, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == [UNKNOWN] * 3 and got[1].score == 0
    assert [got[i].lang_pred for i in (4, 5, 6, None)] == ["en", "ru", "de", "de"]
    assert got[4].n_spans == 1 and got[6].n_spans == 2 and 0.5 < got[6].score < 1 and got[6].other == "kept"
    assert identify_languages(rows, model).count() == len(texts) and identify_languages(rows.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    model = train_languages(frame(spark, [(1, None, "en")], "id long, text string, language string"))
    assert identify_languages(frame(spark, [(1, "some text", None, None, None)]), model).first().lang_pred == UNKNOWN


def test_more_languages_than_a_byte_counts():
    # Words whose best language is number 140, then 3, of 150.
    scores = np.full((40, 150), -9.0, np.float32)
    scores[:20, 140] = scores[20:, 3] = 0
    assert label_words(scores, np.array([0, 40]), switch=12.0).tolist() == [140] * 20 + [3] * 20
