"""Best-fit packing of documents into training sequences, with conflicts.

Bins are ordered by the room they have left and carry a bitmap of the sources and duplicate
clusters they hold.  A document goes into the tightest bin that has room and no bit in common.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.llm.near_duplicates import near_duplicates
from basketflow.llm.words import Words, by_bytes
from basketflow.session import materialize


def best_fit(sizes: list[int], marks: list[int], capacity: int) -> list[int]:
    """The bin of each item, in the order given; items with a common bit in ``marks`` get different bins."""
    room: dict[int, list[int]] = {}
    rooms, held, bins = 0, [], []  # rooms: bit r is set where a bin has r left
    for size, mark in zip(sizes, marks):
        found, left = None, rooms >> size
        while left and found is None:
            r = size + (left & -left).bit_length() - 1
            found = next((k for k, b in enumerate(room[r]) if not held[b] & mark), None)
            left &= left - 1
        if found is None:
            b, r = len(held), capacity
            held.append(0)
        else:
            b = room[r].pop(found)
            if not room[r]:
                rooms ^= 1 << r
        held[b] |= mark
        if r > size:
            room.setdefault(r - size, []).append(b)
            rooms |= 1 << (r - size)
        bins.append(b)
    return bins


def conflict_marks(columns: list[tuple[pd.Series, int]]) -> list[int]:
    """One bitmap for each row; rows that may not share a bin have a common bit.

    With each column comes how many rows of one value a bin may hold.  A value has so many bits, dealt to its rows in turn.
    """
    marks, bit = [0] * len(columns[0][0]), 0
    for column, most in columns:
        counts, seen, begins = Counter(column), Counter(), {}
        for i, value in enumerate(column):
            if pd.isna(value) or counts[value] <= most:
                continue
            if value not in begins:
                begins[value], bit = bit, bit + most
            marks[i] |= 1 << (begins[value] + seen[value] % most)
            seen[value] += 1
    return marks


def _pack(capacity: int, most_of_source: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["n_words", "cluster", "doc_id", "start_word"], ascending=[False, True, True, True], kind="stable")
        sizes = pieces["n_words"].tolist()
        marks = conflict_marks([(pieces["source"], most_of_source), (pieces["cluster"], 1)])
        bins = np.array(best_fit(sizes, marks, capacity))
        out = pieces[["doc_id", "start_word", "n_words"]].assign(sequence_id=pieces["shard"] * (1 << 32) + bins)
        behind = out.groupby("sequence_id")["n_words"]
        return out.assign(position=behind.cumsum() - out["n_words"])
    return run


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each text."""
    for batch in by_bytes(batches, "text"):
        n = np.diff(Words(batch.column("text")).first)
        yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("doc_id", "source", "key")), pa.array(n)],
                                         ["doc_id", "source", "key", "n_words"])


def document_key() -> Column:
    """16 bytes for each id and text, so that documents without an id, or with the same one, have their own links."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\u0000"),
                                  F.coalesce("text", F.lit("\u0000")))))


def pack_documents(documents: DataFrame, capacity: int = 2048, shard_words: int = 2_000_000, most_of_source: int = 8) -> DataFrame:
    """Pack the words of all documents into sequences of at most ``capacity`` words.

    ``documents`` has doc_id, source and text.  Returns a row for each piece of a document: doc_id,
    start_word, n_words, sequence_id and position (its first word's place in the sequence).  A
    document longer than a sequence is cut into full sequences and a rest.  Pieces of one group of near-duplicates
    always go to different sequences, and at most ``most_of_source`` pieces of one source share one; further
    sequences are opened where that needs more.

    Documents are dealt by hash into shards of about ``shard_words`` words, and each is packed on its
    own.  Null and empty texts come back once, with n_words 0 and no sequence.  Repeated
    rows are packed as often as they are there.  A null source conflicts with nothing.
    """
    fields = {f.name: f.dataType.simpleString() for f in documents.schema}
    keyed = documents.select("doc_id", "source", document_key().alias("key"), "text")
    measured = materialize(keyed.mapInArrow(
        _measure, f"doc_id {fields['doc_id']}, source {fields['source']}, key binary, n_words long"), "measured")
    clusters = near_duplicates(keyed, id_column="key").select("key", F.col("component_id").alias("cluster"))
    shards = (measured.agg(F.sum("n_words")).first()[0] or 0) // shard_words + 1
    pieces = (measured.where("n_words > 0").join(clusters, "key")
              .select("doc_id", "source", "key", "cluster", F.col("n_words").alias("size"),
                      F.explode(F.expr(f"sequence(0L, n_words - 1, {capacity}L)")).alias("start_word"))
              .withColumn("n_words", F.least(F.col("size") - F.col("start_word"), F.lit(capacity)))
              .withColumn("shard", F.pmod(F.xxhash64("key", "start_word"), F.lit(shards))).drop("size", "key"))
    packed = pieces.groupBy("shard").applyInPandas(
        _pack(capacity, most_of_source), f"doc_id {fields['doc_id']}, start_word long, n_words long, sequence_id long, position long")
    empty = measured.where("n_words = 0").selectExpr("doc_id", "0L", "0L", "cast(null as long)", "cast(null as long)")
    return packed.union(empty)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
