"""Toxicity of texts by a small convolutional classifier, trained in numpy.

A word's embedding is the sum of the hashed embeddings of the word and of its first letters, so
forms of a known stem count too.  Filters over one, two and three words run along the text, the
highest value of each is kept, and a linear layer weighs them (after Kim, "Convolutional Neural
Networks for Sentence Classification").  Each language has its own threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.language import LanguageModel, language_model, trigram_counts, trigrams, word_scores
from basketflow.llm.words import Words, by_bytes, mix, per_text

BUCKET_BITS, DIMENSIONS = 17, 8
PREFIXES = (4, 6, 8)
WIDTHS, FILTERS = (1, 2, 3), 4
# Rows behind each text, so that no window reaches into the next one.
GAP = max(WIDTHS) - 1
TOXIC = 0.7
# Everything below 0x80 that is neither a digit nor a letter ends a word.
SEPARATORS = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])


class ToxicityModel(NamedTuple):
    """filters: what each bucket adds to each place of each filter; weights, bias: the last layer;
    thresholds: the level that counts as toxic, by language of the text."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float
    languages: LanguageModel
    thresholds: np.ndarray


def word_buckets(words: Words) -> np.ndarray:
    """Buckets of each word and of its first bytes."""
    ranges = words.range_hash(lower=True)
    ends = [words.end, *(np.minimum(words.start + n, words.end) for n in PREFIXES)]
    return np.stack([mix(ranges.of(words.start, end) + np.uint64(k)) >> np.uint64(64 - BUCKET_BITS)
                     for k, end in enumerate(ends)], axis=1).astype(np.int32)


def convolve(added: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The value of each filter at each word, the row of each word, and where the texts begin.

    ``added`` has a row for each word, and a column for each filter at each place of its window.
    """
    n = np.diff(first)
    row = np.arange(first[-1]) + GAP * np.repeat(np.arange(len(n)), n)
    begins = first + GAP * np.arange(len(first))
    rows = np.zeros((begins[-1], added.shape[1]), np.float32)
    rows[row] = added
    values, at = np.zeros((len(rows), len(WIDTHS) * FILTERS), np.float32), 0
    for k, width in enumerate(WIDTHS):
        for shift in range(width):
            values[:len(rows) - shift, k * FILTERS:(k + 1) * FILTERS] += rows[shift:, at:at + FILTERS]
            at += FILTERS
    blank = np.ones(len(rows), bool)
    blank[row] = False
    values[blank] = 0
    return values, row, begins


def train_filters(buckets: np.ndarray, first: np.ndarray, toxic: np.ndarray, epochs: int = 4, batch: int = 64,
                  rate: float = 0.05, seed: int = 5) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit embeddings, filters and the last layer; the first dimension starts as each bucket's log odds."""
    rng = np.random.default_rng(seed)
    texts, held = np.repeat(np.arange(len(toxic)) << BUCKET_BITS, np.diff(first)), np.zeros((2, 1 << BUCKET_BITS))
    for column in buckets.T:
        pairs = np.unique(texts + column)
        np.add.at(held, (toxic[pairs >> BUCKET_BITS], pairs & ((1 << BUCKET_BITS) - 1)), 1)
    sizes = np.maximum(np.bincount(toxic, minlength=2), 1)
    odds = np.log((held[1] + 2 * sizes[1] / sizes.sum()) / sizes[1]) - np.log((held[0] + 2 * sizes[0] / sizes.sum()) / sizes[0])

    embeddings = rng.normal(0, 0.05, (1 << BUCKET_BITS, DIMENSIONS))
    embeddings[:, 0] = odds / 4
    filters = rng.normal(0, 0.1, (DIMENSIONS, sum(WIDTHS) * FILTERS))
    filters[0, 0] = 1
    weights, bias = rng.normal(0, 0.1, len(WIDTHS) * FILTERS), np.array([-2.0])
    weights[0] = 1
    steps = [np.full(p.shape, 0.1) for p in (embeddings, filters, weights, bias)]
    balance = sizes.sum() / (2 * sizes)

    def descend(k: int, parameter: np.ndarray, slope: np.ndarray, at=...) -> None:
        steps[k][at] += slope ** 2
        parameter[at] -= rate * slope / np.sqrt(steps[k][at])

    places = [(k, shift) for k, width in enumerate(WIDTHS) for shift in range(width)]
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(toxic)), -(-len(toxic) // batch)):
            own = np.concatenate([buckets[first[i]:first[i + 1]] for i in chosen])
            begin = np.concatenate([[0], np.cumsum(first[chosen + 1] - first[chosen])])
            inputs = embeddings[own].sum(axis=1)
            values, row, begins = convolve((inputs @ filters).astype(np.float32), begin)
            top = np.maximum.reduceat(values, begins[:-1])
            spans = np.repeat(np.arange(len(chosen)), np.diff(begins))
            where = np.maximum.reduceat(np.where(values == top[spans], np.arange(len(values))[:, None], -1), begins[:-1])
            error = (1 / (1 + np.exp(-np.clip(top @ weights + bias, -30, 30))) - toxic[chosen]) * balance[toxic[chosen]] / len(chosen)
            back = error[:, None] * weights * (top > 0)
            word_at = np.full(len(values) + GAP, -1)
            word_at[row] = np.arange(len(own))
            filter_slope, input_slope = np.zeros_like(filters), np.zeros_like(inputs)
            for j, (k, shift) in enumerate(places):
                f = np.arange(k * FILTERS, (k + 1) * FILTERS)
                columns = slice(j * FILTERS, (j + 1) * FILTERS)
                word = word_at[where[:, f] + shift]
                slope = back[:, f] * (word >= 0)
                filter_slope[:, columns] = np.einsum("tfd,tf->df", inputs[word], slope)
                np.add.at(input_slope, word, slope[:, :, None] * filters[:, columns].T)
            moved = np.flatnonzero(input_slope.any(axis=1))
            at, into = np.unique(own[moved], return_inverse=True)
            slopes = np.zeros((len(at), DIMENSIONS))
            np.add.at(slopes, into.reshape(own[moved].shape), input_slope[moved][:, None])
            descend(0, embeddings, slopes, at)
            descend(1, filters, filter_slope)
            descend(2, weights, error @ top)
            descend(3, bias, error.sum(keepdims=True))
    return (embeddings @ filters).astype(np.float32), weights, float(bias[0])


def levels(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How toxic each text is, without a threshold, and the place of its language in the model's list."""
    words = Words(texts, SEPARATORS)
    added = sum(model.filters[column] for column in word_buckets(words).T)
    values, _, begins = convolve(added, words.first)
    top = np.maximum.reduceat(values, begins[:-1]) if len(texts) else np.zeros((0, len(model.weights)))
    language = np.full(len(texts), len(model.languages.languages))
    if len(model.languages.languages):
        spaced, grams, script = trigrams(texts)
        scores = per_text(np.add, word_scores(model.languages, spaced, grams, script).astype(np.float64), spaced.first, 0)
        language = np.where(np.diff(spaced.first) > 0, scores.argmax(axis=1), language)
    return top @ model.weights + model.bias, language


def best_threshold(level: np.ndarray, toxic: np.ndarray) -> float:
    """The level that separates the classes with the best F1; the middle of the widest gap among equals."""
    order = np.argsort(level)
    level, toxic = level[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic)])
    caught = toxic.sum() - missed
    f1 = 2 * caught / np.maximum(caught + len(toxic) - np.arange(len(toxic) + 1) + toxic.sum(), 1)
    edges = np.concatenate([[level[0] - 1], level, [level[-1] + 1]])
    gap = np.where((f1 == f1.max()) & (np.diff(edges) > 0), np.diff(edges), -1)
    cut = gap.argmax()
    return float(edges[cut] + edges[cut + 1]) / 2


def train_toxicity(sample: pa.Table, least_examples: int = 10) -> ToxicityModel:
    """Fit a model on rows of (text, toxic, language).

    Every fifth row is kept from the training and sets the thresholds.  A language with less than
    ``least_examples`` of either class there has the threshold of all languages together.  Without
    examples of both classes nothing is toxic.
    """
    sample = sample.combine_chunks()
    texts, toxic = sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.int64)
    known = sample.select(["text", "language"]).filter(sample["language"].is_valid())
    languages = language_model(_summed(trigram_counts(iter(known.to_batches()))))
    count = len(languages.languages) + 1
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros((1 << BUCKET_BITS, sum(WIDTHS) * FILTERS), np.float32),
                             np.zeros(len(WIDTHS) * FILTERS), 0.0, languages, np.full(count, 4.0))
    fitted, buckets, sizes = np.arange(len(toxic)) % 5 > 0, [], [[0]]
    for batch in _slices(texts.filter(pa.array(fitted))):
        words = Words(batch, SEPARATORS)
        buckets.append(word_buckets(words))
        sizes.append(np.diff(words.first))
    filters, weights, bias = train_filters(np.concatenate(buckets), np.cumsum(np.concatenate(sizes)), toxic[fitted])
    model = ToxicityModel(filters, weights, bias, languages, np.zeros(count))

    checked = pa.array(~fitted) if len({*toxic[~fitted]}) > 1 else pa.array(np.ones(len(toxic), bool))
    level, language = (np.concatenate(x) for x in zip(*(levels(model, batch) for batch in _slices(texts.filter(checked)))))
    toxic = toxic[np.asarray(checked)]
    model.thresholds[:] = best_threshold(level, toxic)
    for k in range(count):
        own = language == k
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= least_examples:
            model.thresholds[k] = best_threshold(level[own], toxic[own])
    return model


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts that need little memory."""
    return (batch.column("text") for batch in by_bytes(iter([pa.record_batch([texts], ["text"])]), "text", 1 << 18))


def _summed(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    found = list(batches)
    if not found:
        return []
    return pa.Table.from_batches(found).group_by(["language", "bucket"]).aggregate([("n", "sum")]).to_batches()


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 1 << 18):
            level, language = levels(model.value, batch.column("text"))
            above = level - model.value.thresholds[language] + math.log(TOXIC / (1 - TOXIC))
            kept = [k for k in batch.schema.names if k != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(1 / (1 + np.exp(-np.clip(above, -30, 30))))],
                                             [*kept, "score"])
    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from a score of 0.7) to the rows, without their text.

    Whole texts are read.  A null or empty text has the score of a text without words.  A column of
    the input named score or predicted is left out.  Repeated rows come back repeated.
    """
    others = [c for c in documents.columns if c not in ("score", "predicted", text_column)]
    rows = documents.select(*(F.col(f"`{c}`") for c in others), F.col(text_column).alias("text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"), "score double"])
    scored = rows.mapInArrow(_score(documents.sparkSession.sparkContext.broadcast(model)), schema)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def labelled_sample(documents: DataFrame, labels: DataFrame, most_rows: int = 4_000, most_bytes: int = 30_000) -> pa.Table:
    """Up to ``most_rows`` labelled documents of each class, chosen by hash, for the training on the driver.

    Texts over ``most_bytes`` teach nothing, so the sample's size is bounded.  ``labels`` has doc_id and
    toxic (0 or 1), ``documents`` doc_id, text and lang.
    """
    drawn = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").distinct().orderBy(*drawn).limit(most_rows) for k in (0, 1)]
    rows = documents.where(F.octet_length("text") <= most_bytes).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return rows.select("doc_id", "text", "toxic", F.col("lang").alias("language")).orderBy(*drawn).toArrow()


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of them, chosen by id, is held out of the training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~_held_out())
    return score_toxicity(documents.select("doc_id", _held_out().alias("held_out"), "text"),
                          train_toxicity(labelled_sample(documents, labels)))
