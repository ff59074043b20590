"""Quality of texts by gradient-boosted trees over statistics of each document, trained in numpy.

Statistics are sorted into bins once, and each level of a tree takes one histogram of slopes over nodes,
statistics and bins to find its splits.  All trees have the same depth, so they lie in plain arrays, and a batch
of texts goes down every tree at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.words import WORD_BASE, RangeHash, Words, add_to_rows, per_text

GOOD = 0.7
NAMES = ("words", "bytes_per_word", "longest_word", "words_per_line", "repeated_lines", "distinct_words", "repeated_trigrams",
         "doubled_words", "words_without_letters", "capitalised_words", "sentence_ends", "letters", "capitals", "digits",
         "symbols", "other_marks", "exclamations", "beyond_ascii")
# Whether a byte is a letter, a capital, a digit, a symbol, another mark, an exclamation mark, or beyond ASCII.
LETTER, *_ = CLASSES = np.array([[chr(b).isalpha() or b >= 0x80, 65 <= b <= 90, 48 <= b <= 57, chr(b) in "#*$%&|<>{}[]\\^~_=@",
                                       chr(b) in ".,;:?'\"()-/`+", b == 33, b >= 0x80] for b in range(256)]).T


def _distinct(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of different 64-bit values in each text."""
    n = np.diff(first)
    bits = np.uint64(max(1, int(len(n)).bit_length()))
    keys = np.sort(np.repeat(np.arange(len(n), dtype=np.uint64) << (np.uint64(64) - bits), n) | values >> bits)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return per_text(np.add, new.astype(np.int64), first, 0)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row for each text with the values that NAMES lists, mostly shares.  A text without words has zeros."""
    words = Words(texts)
    n = np.diff(words.first).astype(np.float64)
    some = np.maximum(n, 1)
    sizes = words.end - words.start
    hashes = words.hashes(lower=True)

    # Lines with a word: their first words, and a hash of each.
    breaks = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
    line = breaks[words.start]
    opens = np.ones(len(line), bool)
    opens[1:] = line[1:] != line[:-1]
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    begin = np.flatnonzero(opens)
    along = RangeHash(hashes, WORD_BASE)
    lines = np.searchsorted(begin, words.first)
    n_lines = np.maximum(np.diff(lines), 1)
    line_hashes = along.of(begin, np.append(begin[1:], len(hashes))) if len(begin) else np.zeros(0, np.uint64)

    # Windows of three words that lie in one text.
    at = np.arange(len(hashes))
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    window = at[at + 3 <= text_end]
    windows = np.searchsorted(window, words.first)
    n_windows = np.maximum(np.diff(windows), 1)
    same = np.zeros(len(hashes), np.float64)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text_end[1:] == text_end[:-1])

    def share(values: np.ndarray) -> np.ndarray:
        return per_text(np.add, values.astype(np.float64), words.first, 0) / some

    def count(kind: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        running = np.zeros(len(words.data) + 1, np.int64)
        np.cumsum(kind[words.data], out=running[1:])
        return running[end] - running[begin]
    in_words = per_text(np.add, sizes.astype(np.float64), words.first, 0)
    marks = [count(kind, words.bounds[:-1], words.bounds[1:]) / np.maximum(in_words, 1) for kind in CLASSES]
    letters = count(LETTER, words.start, words.end)
    opening, closing = (words.data[words.start], words.data[words.end - 1]) if len(sizes) else (np.zeros(0, np.uint8),) * 2
    columns = [np.log1p(n), in_words / some, np.log1p(per_text(np.maximum, sizes, words.first, 0)), np.log1p(n / n_lines),
               np.where(n > 0, 1 - _distinct(line_hashes, lines) / n_lines, 0), _distinct(hashes, words.first) / some,
               np.where(np.diff(windows) > 0, 1 - _distinct(along.of(window, window + 3), windows) / n_windows, 0), share(same),
               share(letters == 0), share((opening >= 65) & (opening <= 90)), share(np.isin(closing, np.frombuffer(b".!?", np.uint8)))]
    return np.where(n[:, None] > 0, np.column_stack([*columns, *marks]), 0).astype(np.float32)


class Trees(NamedTuple):
    """Complete binary trees.  feature, threshold: of each inner node, level by level; leaves: what each adds to the log odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray


def tree_levels(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The log odds of each row of ``x``: it goes right where its value is above a node's threshold."""
    tree, node = np.arange(len(trees.feature)), np.zeros((len(x), len(trees.feature)), np.int64)
    inner = trees.feature.shape[1]
    for _ in range(inner.bit_length()):
        right = np.take_along_axis(x, trees.feature[tree, node], axis=1) > trees.threshold[tree, node]
        node = 2 * node + 1 + right
    return trees.leaves[tree, node - inner].sum(axis=1)


def train_trees(x: np.ndarray, good: np.ndarray, count: int = 150, depth: int = 4, rate: float = 0.1, bins: int = 64,
                least: float = 1.0) -> Trees:
    """Boost ``count`` trees on rows of statistics and their labels (0 or 1), with the logistic loss.

    Both classes weigh the same.  Without rows of both, every score is 0.5.  ``least`` is the least sum of second derivatives on either side of a split.
    """
    n, width = x.shape
    inner = (1 << depth) - 1
    trees = Trees(np.zeros((count, inner), np.int64), np.full((count, inner), np.inf, np.float32), np.zeros((count, inner + 1)))
    if len(set(good.tolist())) < 2:
        return trees
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(width)], axis=1)
    weight = np.where(good == 1, n / (2 * max(good.sum(), 1)), n / (2 * max(n - good.sum(), 1)))
    level = np.zeros(n)
    for t in range(count):
        chance = 1 / (1 + np.exp(-level))
        slope, curve = weight * (chance - good), weight * chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for d in range(depth):
            first, nodes = (1 << d) - 1, 1 << d
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins) for v in (slope, curve)]
            left = [s.cumsum(axis=2)[:, :, :-1] for s in sums]
            total = [s.sum(axis=2, keepdims=True) for s in sums]
            right = [a - b for a, b in zip(total, left)]
            gain = sum(g ** 2 / (h + 1) for g, h in (left, right)) - total[0] ** 2 / (total[1] + 1)
            gain[(left[1] < least) | (right[1] < least)] = 0
            gain = gain.reshape(nodes, -1)
            best = gain.argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            split = gain[np.arange(nodes), best] > 1e-9
            trees.feature[t, first:first + nodes] = feature
            trees.threshold[t, first:first + nodes] = np.where(split, edges[cut, feature], np.inf)
            own = node - first
            node = 2 * node + 1 + (split[own] & (binned[np.arange(n), feature[own]] > cut[own]))
        leaf = node - inner
        slopes, curves = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        trees.leaves[t] = -rate * slopes / (curves + 1)
        level += trees.leaves[t][leaf]
    return trees


def labelled_statistics(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of up to ``most_rows`` documents of each class, chosen by hash, for the training on the driver.

    ``labels`` has doc_id and quality (0 or 1), ``documents`` doc_id and text.  Texts stay on the executors.
    """
    drawn = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [labels.where(F.col("quality") == k).select("doc_id", "quality").distinct().orderBy(*drawn).limit(most_rows) for k in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def statistics(batch: pa.RecordBatch) -> list[pa.Array]:
        x = text_statistics(batch.column("text"))
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(NAMES), pa.int32()), pa.array(x.ravel()))]
    found = add_to_rows(rows, "text", {"statistics": "array<float>"}, statistics, drop=("text",)).orderBy(*drawn, "statistics").toArrow()
    x = found["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, len(NAMES))
    return x, found["quality"].to_numpy().astype(np.int64)


def score_by_trees(documents: DataFrame, trees: Trees, text_column: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from a score of 0.7) to the rows, without their text.

    Whole texts are read, and nothing but the text counts.  Null, empty and blank texts all have the score of a text
    without words.  A column of the input named score or predicted is left out.  Repeated rows come back repeated.
    """
    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(1 / (1 + np.exp(-tree_levels(trees, text_statistics(batch.column("text"))))))]
    scored = add_to_rows(documents, text_column, {"score": "double"}, score, drop=(text_column, "predicted"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a quarter of them, chosen by id, is held out of the training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~_held_out())
    trees = train_trees(*labelled_statistics(documents, labels))
    return score_by_trees(documents.select("doc_id", _held_out().alias("held_out"), "text"), trees)
