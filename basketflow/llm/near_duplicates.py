"""Near-duplicate documents by circulant MinHash, banding and exact confirmation.

Two permutations give all signature coordinates: the first places a document's word shingles on a
circle, the second ranks the places, and each further coordinate turns the circle by one place
(Li & Li, "C-MinHash").  Documents that agree in a band of coordinates are candidates; a link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basketflow.llm.words import WORD_BASE, RangeHash, Words, by_bytes, mix, per_text
from basketflow.operators.components import connected_components
from basketflow.session import materialize

# Documents of one block; two blocks are compared in one step.
BLOCK = 256


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text of fewer than ``size`` words has its whole word sequence as its one shingle; a text
    without words has none.  A-Z count as a-z.
    """
    words = Words(texts)
    ranges = RangeHash(words.hashes(lower=True), WORD_BASE)
    n_words = np.diff(words.first)
    n = np.where(n_words, np.maximum(n_words - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(n)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    shingles = ranges.of(start, start + np.repeat(np.minimum(n_words, size), n))
    for a, b in zip(first[:-1], first[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[first[:-1][n > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[first]


def signatures(shingles: np.ndarray, first: np.ndarray, coordinates: int, block: int = 1 << 16) -> np.ndarray:
    """Circulant MinHash signatures, one row for each set that holds something."""
    place = (mix(shingles ^ np.uint64(WORD_BASE)) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, coordinates), np.uint32)
    at = 0
    while at < len(out):
        upto = max(at + 1, int(np.searchsorted(first, first[at] + block, "right")) - 1)
        part, starts = place[first[at]:first[upto]], first[at:upto] - first[at]
        rank, half = np.empty_like(part), np.empty_like(part)
        for k in range(coordinates):
            np.add(part, np.uint32(k), out=rank)
            for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
                np.right_shift(rank, np.uint32(shift), out=half)
                np.bitwise_xor(rank, half, out=rank)
                np.multiply(rank, np.uint32(factor), out=rank)
            out[at:upto, k] = np.minimum.reduceat(rank, starts)
        at = upto
    return out


def _features(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            shingles, first = shingle_sets(batch.column("text"), size)
            n = np.diff(first)
            filled = np.flatnonzero(n)
            found = signatures(shingles, np.append(first[:-1][filled], first[-1]), bands * rows)
            keys = np.zeros((len(filled), bands), np.uint64)
            for k in range(rows):
                keys = mix(keys * np.uint64(WORD_BASE) + found[:, k::rows])
            keys = mix(keys + np.arange(bands, dtype=np.uint64))
            offsets = np.concatenate([[0], np.cumsum((n > 0) * bands)])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n),
                pa.array(per_text(np.add, mix(shingles), first, 0).view(np.int64)),
                pa.array(per_text(np.bitwise_xor, mix(~shingles), first, 0).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel().view(np.int64))),
            ], ["id", "n_shingles", "sum_key", "xor_key", "bands"])
    return run


def _confirm(size: int, percent: int):
    """Keep the pairs whose similarity reaches ``percent``; pairs with the same b come together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, other = None, None
        for batch in by_bytes(batches, "text"):
            a, b = batch.column("a"), batch.column("b").to_pylist()
            shingles, first = shingle_sets(batch.column("text"), size)
            linked = np.zeros(len(b), bool)
            for i, key in enumerate(b):
                text = batch.column("text_b")[i]
                if held != (key, text):
                    held, other = (key, text), shingle_sets(pa.array([text.as_py()], pa.string()), size)[0]
                own = shingles[first[i]:first[i + 1]]
                if 100 * min(len(own), len(other)) < percent * max(len(own), len(other)):
                    continue
                at = np.searchsorted(other, own)
                shared = int(np.count_nonzero(other[np.minimum(at, len(other) - 1)] == own))
                linked[i] = 100 * shared >= percent * (len(own) + len(other) - shared)
            yield pa.RecordBatch.from_arrays([a, batch.column("b")], ["a", "b"]).filter(pa.array(linked))
    return run


def _compare(size: int, percent: int):
    """Links between members of one bucket that are in different groups; its rows come together."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        shingles, first = shingle_sets(rows["text"].chunk(0), size)
        n = np.diff(first)
        _, column, held = np.unique(shingles, return_inverse=True, return_counts=True)
        column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[column]
        row = np.repeat(np.arange(len(n)), n)[column >= 0]
        column = column[column >= 0]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(n), len(n)), np.float64)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (at, at + 4096))
            held_by = np.zeros((len(n), 4096), np.float32)
            held_by[row[a:b], column[a:b] - at] = 1
            shared += held_by @ held_by.T
        label = np.unique(rows["label"].to_numpy(), return_inverse=True)[1]
        linked = (100 * shared >= percent * (n[:, None] + n - shared)) & (label[:, None] < label)
        a, b = np.nonzero(linked)
        return pa.RecordBatch.from_arrays([rows["node"].chunk(0).take(pa.array(x)) for x in (a, b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in by_bytes(batches, "text"):
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            keys = np.stack([rows[k].to_numpy() for k in ("bucket", "i", "j")])
            cuts = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1]
            for a, b in zip(cuts, cuts[1:]):
                yield links(rows.slice(a, b - a))
            held = rows.slice(cuts[-1])
        if held is not None:
            yield links(held)
    return run


def near_duplicates(documents: DataFrame, percent: int = 75, shingle_words: int = 5, bands: int = 24,
                    band_rows: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents whose word-shingle sets are alike, and name each connected group.

    Returns one row for each id: the id, n_shingles, component_id (the smallest id that links
    reach) and kept (whether it is that id).  Two documents are linked where their sets have a
    Jaccard similarity of ``percent`` / 100 or more.  At 0.75, 24 bands of 4 coordinates miss one
    link in 9,000, and a missed link only matters where no other path joins the two.

    Documents with equal sets are one node.  Each band bucket first compares its members with two
    of them, drawn at random, which joins most of a large group at the cost of two comparisons for
    each member.  Then the buckets that still hold several groups are compared in full, in blocks, so
    no link between groups is left out.

    Null and empty texts have no shingles and are linked with nothing.  Rows that share an id are
    one document with the links of each.  Rows with a null id are linked with nothing and come
    back with a null component_id, kept.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    features = materialize(texts.mapInArrow(
        _features(shingle_words, bands, band_rows),
        f"id {id_type}, n_shingles long, sum_key long, xor_key long, bands array<long>"), "shingles")
    known = features.where("id is not null")

    sets = materialize(known.where("n_shingles > 0").groupBy("sum_key", "xor_key")
                       .agg(F.min("id").alias("node"), F.any_value("bands").alias("bands")), "sets")
    placed = (known.join(sets.select("sum_key", "xor_key", "node"), ["sum_key", "xor_key"], "left")
              .groupBy("id", "node").agg(F.max("n_shingles").alias("n_shingles")))
    placed = materialize(placed.withColumn("first", F.min("node").over(Window.partitionBy("id"))), "members")
    members = placed.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.min("node").alias("node"))
    same_id = placed.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b"))
    groups = _groups(sets, texts, same_id, shingle_words, percent)

    grouped = members.join(groups, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node", "id").alias("component_id"))
    nameless = features.where("id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(nameless).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept"))


def _groups(sets: DataFrame, texts: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """Connected groups of sets: (node, component)."""
    buckets = sets.select("node", F.explode("bands").alias("bucket"))
    drawn = F.struct(F.xxhash64("node", "bucket"), "node")
    heads = buckets.groupBy("bucket").agg(F.min(drawn)["node"].alias("low"), F.max(drawn)["node"].alias("high")).where("low != high")
    shared = materialize(buckets.join(heads, "bucket"), "buckets")
    # Only texts that met another are compared, each once, however often its row repeats.
    content = [F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("other")]
    texts = materialize(texts.select("id", "text", *content).join(shared.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
                        .dropDuplicates(["id", "one", "other"]).select("id", "text"), "texts")
    met = shared.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b")
    groups = connected_components(links.union(_confirmed(met.distinct(), texts, size, percent)))

    labelled = shared.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("label"))
    split = (labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
             .where("low != high").select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    own, other = F.expr("pmod(xxhash64(node), blocks)"), F.explode(F.expr("sequence(0, blocks - 1)"))
    dealt = (labelled.join(split, "bucket").select("bucket", "node", "label", own.alias("own"), other.alias("other"))
             .select("bucket", "node", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .join(texts, F.col("node") == F.col("id")).drop("id")
             .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j"))
    node = sets.schema["node"].dataType.simpleString()
    more = dealt.mapInArrow(_compare(size, percent), f"a {node}, b {node}")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    own = pairs.join(texts, F.col("a") == F.col("id")).drop("id")
    both = own.join(texts.withColumnRenamed("text", "text_b"), F.col("b") == F.col("id")).drop("id")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pairs.schema)
    return both.mapInArrow(_confirm(size, percent), schema)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
