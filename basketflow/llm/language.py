"""Language identification of whole texts, span by span.

Each word is scored against the character trigrams of every language that is written in its
script.  A Viterbi pass with a price for each change of language then labels the words, so a
passage in another language is found and single odd words are not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from basketflow.llm.words import WHITE_SPACE, Words, by_bytes, per_text

UNKNOWN = "und"
BUCKETS = 1 << 15

# First bytes of UTF-8 characters by script group: 1 Latin, 2 Greek, 3 Cyrillic, 4 Hebrew and
# Arabic, 5 scripts of South and South-East Asia, 6 Japanese and Chinese, 7 Korean.
SCRIPT = np.zeros(256, np.uint8)
for group, ranges in {1: [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)], 2: [(0xCE, 0xCF)], 3: [(0xD0, 0xD4)],
                      4: [(0xD6, 0xDD)], 5: [(0xE0, 0xE1)], 6: [(0xE3, 0xE9)], 7: [(0xEA, 0xED)]}.items():
    for low, high in ranges:
        SCRIPT[low:high + 1] = group


class LanguageModel(NamedTuple):
    """languages; grams: log probability of each trigram bucket by language; scripts: which languages use a script."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def trigrams(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, the trigram bucket at each byte, and the script group of each word."""
    words = Words(texts)
    data = np.where(WHITE_SPACE[words.data], np.uint8(0x20), words.data)
    upper = (data >= 0x41) & (data <= 0x5A)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data = np.pad(data + upper * np.uint8(32), 1, constant_values=0x20).astype(np.uint32)
    mixed = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    script = np.maximum.reduceat(SCRIPT[words.data], words.start) if len(words.start) else np.zeros(0, np.uint8)
    return words, (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17), script


def trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has a trigram bucket, and under BUCKETS + s how often script s."""
    total: dict[str, np.ndarray] = {}
    for batch in by_bytes(batches, "text"):
        words, grams, script = trigrams(batch.column("text"))
        for i, language in enumerate(batch.column("language").to_pylist()):
            held = total.setdefault(language, np.zeros(BUCKETS + 8, np.int64))
            held[:BUCKETS] += np.bincount(grams[words.bounds[i]:words.bounds[i + 1]], minlength=BUCKETS)
            held[BUCKETS:] += np.bincount(script[words.first[i]:words.first[i + 1]], minlength=8)
    for language, held in total.items():
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(held[at])],
                                         ["language", "bucket", "n"])


def train_languages(labelled: DataFrame, most_texts: int = 2000) -> LanguageModel:
    """Fit a model on rows of (id, text, language), about ``most_texts`` of each language.

    Rows are chosen by a hash of their id, so reruns agree.  Null texts and languages teach
    nothing.  Without any row the model has no language and every text is unknown.
    """
    labelled = labelled.where("text is not null and language is not null")
    sizes = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return language_model([])
    share = F.create_map(*(F.lit(x) for k, n in sorted(sizes.items()) for x in (k, min(1.0, most_texts / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)
    counted = (chosen.select("text", "language").mapInArrow(trigram_counts, "language string, bucket long, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")))
    return language_model(counted.toArrow().to_batches())


def language_model(counted: Iterable[pa.RecordBatch]) -> LanguageModel:
    """The model that counts of (language, bucket, n) give; each pair comes once."""
    rows = [row for batch in counted for row in zip(*(c.to_pylist() for c in batch.columns))]
    languages = sorted({language for language, _, _ in rows})
    grams, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((8, len(languages)))
    for language, bucket, n in rows:
        held, at = (grams, bucket) if bucket < BUCKETS else (scripts, bucket - BUCKETS)
        held[at, languages.index(language)] = n
    grams += 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1))


def word_scores(model: LanguageModel, words: Words, grams: np.ndarray, script: np.ndarray) -> np.ndarray:
    """Log probability of each word by language, less its best; a language not written so is out of reach."""
    if not len(words.start):
        return np.zeros((0, len(model.languages)), np.float32)
    held = model.grams[grams]
    held[WHITE_SPACE[words.data]] = 0
    scores = np.add.reduceat(held, words.start, axis=0)
    allowed = model.scripts[script] | ~model.scripts[script].any(axis=1)[:, None]
    scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 20)
    scores[(script == 0) | ~model.scripts[script].any(axis=1)] = 0
    return scores - scores.max(axis=1, keepdims=True)


def label_words(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The most likely language of each word, where each change within a text costs ``switch``."""
    n, texts = np.diff(first), np.arange(len(first) - 1)
    best = per_text(np.add, scores.astype(np.float64), first, 0).argmax(axis=1)
    labels = np.repeat(best, n)
    if not len(scores):
        return labels
    # A text whose every stretch would gain less than half a switch in another language has one label.
    gain = scores - scores[np.arange(len(scores)), labels][:, None]
    far = 4 * (np.abs(gain).sum() + 1)
    run = np.cumsum(gain, axis=0, dtype=np.float64) - np.repeat(texts, n)[:, None] * far
    before = np.concatenate([np.zeros((1, scores.shape[1])), run[:-1]])
    before[first[:-1][n > 0]] = run[first[:-1][n > 0]] - gain[first[:-1][n > 0]]
    rise = per_text(np.maximum, (run - np.minimum.accumulate(before, axis=0)).max(axis=1), first, 0)
    mixed = np.flatnonzero(rise > switch / 2)
    mixed = mixed[np.argsort(-n[mixed], kind="stable")]
    if not len(mixed):
        return labels
    length, at = n[mixed], first[mixed]
    value = scores[at].astype(np.float64)
    back = np.zeros((int(length.sum()), scores.shape[1]), np.int16)
    active = np.searchsorted(-length, -np.arange(length[0]), "left")
    offset = np.concatenate([[0], np.cumsum(active)])
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(1, length[0]):
        k = active[t]
        top = value[:k].argmax(axis=1)
        changed = value[np.arange(k), top][:, None] - switch
        stays = value[:k] >= changed
        back[offset[t]:offset[t + 1]] = np.where(stays, own, top[:, None])
        value[:k] = np.where(stays, value[:k], changed) + scores[at[:k] + t]
    state = value.argmax(axis=1)
    for t in range(length[0] - 1, -1, -1):
        k = active[t]
        labels[at[:k] + t] = state[:k]
        state[:k] = back[offset[t]:offset[t + 1]][np.arange(k), state[:k]]
    return labels


def predict_languages(model, switch: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.value.languages, pa.string())
        for batch in by_bytes(batches, "text", 1 << 21):
            words, grams, script = trigrams(batch.column("text"))
            labels = label_words(word_scores(model.value, words, grams, script), words.first, switch)
            size = np.where(script > 0, words.end - words.start, 0)
            weight = np.zeros((len(labels), len(names)))
            weight[np.arange(len(labels)), labels] = size
            weight = per_text(np.add, weight, words.first, 0)
            top, total = weight.argmax(axis=1), np.maximum(weight.sum(axis=1), 1)
            kept = [c for k, c in zip(batch.schema.names, batch.columns) if k != "text"]
            changes = np.diff(labels, prepend=labels[:1]) != 0
            changes[words.first[:-1][np.diff(words.first) > 0]] = True
            spans = per_text(np.add, changes.astype(np.int64), words.first, 0)
            yield pa.RecordBatch.from_arrays(
                [*kept, names.take(pa.array(top)), pa.array(weight[np.arange(len(top)), top] / total), pa.array(spans)],
                [*(k for k in batch.schema.names if k != "text"), "lang_pred", "score", "n_spans"])
    return run


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(documents: DataFrame, model: LanguageModel, switch: float = 12.0, text_column: str = "text") -> DataFrame:
    """Label every text: the other columns, lang_pred, score and n_spans.

    lang_pred is the language of most of the text's letters, score its share of them, n_spans the
    number of stretches in one language.  Null texts and texts without a letter are ``und`` with
    score 0 and no span, as is everything where the model knows no language.  A column of the
    input that has one of these names is left out.  Repeated rows come back repeated.
    """
    added = ("lang_pred", "score", "n_spans")
    others = [c for c in documents.columns if c not in (*added, text_column)]
    rows = documents.select(*(F.col(f"`{c}`") for c in others), F.col(text_column).alias("text"),
                            has_letter(F.col(text_column)).alias("_letter"))
    if not model.languages:
        return rows.select(*(F.col(f"`{c}`") for c in others), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_spans"))
    schema = T.StructType([f for f in rows.schema if f.name != "text"]).add("lang_pred", "string").add("score", "double").add("n_spans", "long")
    found = rows.mapInArrow(predict_languages(documents.sparkSession.sparkContext.broadcast(model), switch), schema)
    told = lambda name, other: F.when(F.col("_letter"), F.col(name)).otherwise(F.lit(other)).alias(name)
    return found.select(*(F.col(f"`{c}`") for c in others), told("lang_pred", UNKNOWN), told("score", 0.0), told("n_spans", 0))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def corpus_languages(documents: DataFrame) -> LanguageModel:
    """A model learned from the labelled documents that are not held out."""
    return train_languages(documents.where(~_held_out()).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by id, is held out of the training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = documents.select("doc_id", _held_out().alias("held_out"), "text")
    return identify_languages(rows, corpus_languages(documents))
