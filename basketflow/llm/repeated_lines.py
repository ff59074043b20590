"""Passages that repeat across documents, found by winnowing over word grams and cut out.

A passage can begin and end at any word.  The smallest gram hash inside each window of words is its
fingerprint.  Where a fingerprint occurs more than once, its gram is extended word by word, both
ways, and what reaches the least length and occurred earlier is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.words import WORD_BASE, RangeHash, Words, by_bytes
from basketflow.session import materialize


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, by the place of the first one."""
    held = 1
    while held < width:
        step = min(held, width - held)
        values = np.minimum(values[:-step], values[step:])
        held += step
    return values


def _stretches(least_words: int):
    """Fingerprints, each with the stretch of text that its gram reaches when extended both ways.

    All windows of ``least_words`` words with the same gram as their smallest one follow each other;
    a stretch is the words from the first window's start up to the last one's end.  So each window
    is in one stretch, and equal windows have equal fingerprints.  A gram has half the words.
    """
    gram = -(-least_words // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words = Words(batch.column("text"))
            ranges = RangeHash(words.hashes(), WORD_BASE)
            at = np.arange(max(len(words.start) - gram + 1, 0))
            grams = ranges.of(at, at + gram)
            smallest = sliding_minimum(grams, least_words - gram + 1) if len(words.start) >= least_words else grams[:0]
            text = np.repeat(np.arange(len(batch)), np.diff(words.first))[:len(smallest)]
            whole = np.arange(len(smallest)) + least_words <= words.first[text + 1]
            begins = whole.copy()
            begins[1:] &= (smallest[1:] != smallest[:-1]) | (grams[:len(smallest)][:-1] == smallest[:-1]) | ~whole[:-1] | (text[1:] != text[:-1])
            start = np.flatnonzero(begins)
            # A stretch ends before the next one or with its text's last window.
            last = np.minimum(np.append(start[1:], len(smallest)), words.first[text[start] + 1] - least_words + 1) - 1
            end, text = last + least_words, text[start]
            begin = words.first[text]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(text)), batch.column("key").take(pa.array(text)),
                pa.array(smallest[start].view(np.int64)), pa.array(ranges.of(start, end).view(np.int64)),
                pa.array(start - begin, pa.int32()), pa.array(end - begin, pa.int32()),
            ], ["id", "key", "print", "stretch", "start", "end"])
    return run


def _windows(least_words: int):
    """Every window of ``least_words`` words inside the given stretches of each text.

    ``head`` is a hash of the window's first half, so windows pass for equal only where both hashes agree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words = Words(batch.column("text"))
            ranges = RangeHash(words.hashes(), WORD_BASE)
            starts, ends = batch.column("starts"), batch.column("ends")
            text = np.repeat(np.arange(len(batch)), np.diff(starts.offsets.to_numpy()))
            first = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            n = ends.flatten().to_numpy(zero_copy_only=False) - first - least_words + 1
            start = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            text = np.repeat(text, n)
            at = start + words.first[text]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(text)), batch.column("key").take(pa.array(text)),
                pa.array(ranges.of(at, at + least_words).view(np.int64)),
                pa.array(ranges.of(at, at + -(-least_words // 2)).view(np.int64)), pa.array(start, pa.int32()),
            ], ["id", "key", "window", "head", "start"])
    return run


def cut_words(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """The texts without the words from each start up to its end, and the white space after them."""
    words = Words(texts)
    runs = np.diff(starts.offsets.to_numpy())
    row = np.repeat(np.arange(len(texts)), runs)
    a = starts.flatten().to_numpy(zero_copy_only=False) + words.first[row]
    b = ends.flatten().to_numpy(zero_copy_only=False) + words.first[row]
    after = np.append(words.start, len(words.data))[b]
    after = np.where(b == words.first[row + 1], words.bounds[row + 1], after)
    change = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(change, words.start[a], 1)
    np.add.at(change, after, -1)
    keep = np.cumsum(change)[:-1] == 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    out = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(words.data[keep]))
    return pc.if_else(texts.is_null(), None, out).cast(pa.string())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        filled = [pc.fill_null(batch.column(k), pa.scalar([], pa.list_(pa.int32()))) for k in ("starts", "ends")]
        yield pa.RecordBatch.from_arrays([batch.column("row"), cut_words(batch.column("text"), *filled)], ["row", "text"])


def drop_repeated_runs(documents: DataFrame, least_words: int = 50, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The documents, less every run of words that occurred earlier and has ``least_words`` words or more.

    Earlier means in a document with a smaller id (null first), or further up in the same text
    without overlap.  The first occurrence stays.  All columns come back; only the text changes, and
    it can become empty.  Null, empty and short texts stay as they are.  Rows that repeat exactly, id
    and text, count as one document and keep the same text.
    """
    key = F.xxhash64(F.col(text_column))
    texts = documents.select(F.col(id_column).alias("id"), key.alias("key"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    stretches = materialize(texts.mapInArrow(
        _stretches(least_words), f"id {id_type}, key long, print long, stretch long, start int, end int"), "stretches")

    # Stored, the small sides of the joins need no partitioning of the large ones, so a passage that
    # a third of all documents share is split over many tasks.
    repeated = materialize(stretches.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print"), "repeated")
    met = materialize(stretches.join(repeated, "print"), "met")
    first = materialize(met.groupBy("print", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "start")).alias("first")), "first")
    earlier = F.expr(f"not (id <=> first.id and key = first.key) or start >= first.start + {least_words}")
    whole = met.join(first.where("n > 1").drop("n"), ["print", "stretch"]).where(earlier).select("id", "key", "start", "end")

    # Where stretches around one gram differ, each window in the first of each kind is looked up by itself.
    varied = first.groupBy("print").agg(F.count("*").alias("kinds")).where("kinds > 1").select("print")
    parts = (met.join(first.join(varied, "print").drop("n"), ["print", "stretch"]).where(~earlier)
             .groupBy("id", "key").agg(F.collect_set(F.struct("start", "end")).alias("runs")))
    windows = materialize(_with_runs(texts, parts).mapInArrow(
        _windows(least_words), f"id {id_type}, key long, window long, head long, start int"), "windows")
    first_window = materialize(windows.groupBy("window", "head").agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "start")).alias("first"))
                               .where("n > 1").drop("n"), "first-windows")
    part = windows.join(first_window, ["window", "head"]).where(earlier).select("id", "key", "start", (F.col("start") + least_words).alias("end"))
    runs = whole.union(part).groupBy("id", "key").agg(F.collect_set(F.struct("start", "end")).alias("runs"))

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != text_column)).alias("row"),
                            F.col(id_column).alias("id"), key.alias("key"), F.col(text_column).alias("text"))
    joined = _with_runs(rows, runs, "left").select("row", "text", "starts", "ends")
    cut = joined.mapInArrow(_cut, joined.select("row", "text").schema)
    return cut.select(*(F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in documents.columns))


def _with_runs(texts: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """``texts``, each with the starts and ends of its runs."""
    of = runs.select(F.col("id").alias("of_id"), F.col("key").alias("of_key"), F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends"))
    return texts.join(of, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")), how).drop("of_id", "of_key")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left of it, and its length in characters."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_runs(documents.select("doc_id", "text", "n_chars")).select(
        "doc_id", "text", F.length("text").cast("long").alias("n_chars"), (F.col("n_chars") - F.length("text")).alias("removed_chars"))
