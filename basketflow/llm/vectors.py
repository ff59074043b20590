"""Nearest vectors by inner product, found by counting collisions on single projections.

Each axis of a random rotation has its own sorted array of projections.  A query's windows on the
arrays are centred on the query and widen step by step, which stands in for hashing anew with
wider buckets (Huang et al., "Query-aware locality-sensitive hashing").  A vector that lies in enough
windows is verified with its exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basketflow.session import materialize


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


class Projections:
    """Vectors sorted by their projection on each axis.

    Each vector gets one more coordinate that makes all equally long, so the nearest ones have the largest inner products.
    """

    def __init__(self, vectors: np.ndarray):
        length = np.linalg.norm(vectors, axis=1)
        scaled = np.column_stack([vectors, np.sqrt(np.maximum(length.max() ** 2 - length ** 2, 0))]) / length.max()
        self.axes, self.size = rotation(scaled.shape[1]), len(vectors)
        placed = (scaled @ self.axes).T
        self.order = np.argsort(placed, axis=1)
        self.placed = np.take_along_axis(placed, self.order, axis=1)

    def colliding(self, queries: np.ndarray, enough: int, collisions: float = 0.8, widening: float = 1.05) -> Iterator[np.ndarray]:
        """For each query, the places of the vectors whose share of collisions reaches ``collisions``.

        Windows widen until ``enough`` vectors do.
        """
        axes, order = self.axes, self.order
        centre = (queries / np.linalg.norm(queries, axis=1)[:, None] @ axes[:-1]).T
        # Vectors at a right angle to the query are sqrt(2 / axes) away on an axis, on average; none is over 2.
        reach = [np.sqrt(2 / len(axes))]
        while reach[-1] < 2:
            reach.append(reach[-1] * widening)
        edges: list[np.ndarray] = []

        def edges_at(step: int) -> np.ndarray:
            while len(edges) <= step:
                r = reach[len(edges)]
                sides = [[np.searchsorted(p, c + side) for p, c in zip(self.placed, centre)] for side in (-r, r)]
                edges.append(np.stack(sides).transpose(2, 1, 0))
            return edges[step]

        for query in range(len(queries)):
            # The first windows hold most vectors, so the few outside are counted; then those that each step adds.
            inner = edges_at(0)[query].tolist()
            outside = [x for o, (a, b) in zip(order, inner) for x in (o[:a], o[b:])]
            count = len(axes) - np.bincount(np.concatenate(outside), minlength=self.size)
            for step in range(len(reach)):
                if step:
                    outer = edges_at(step)[query].tolist()
                    new = [x for o, (a, b), (c, d) in zip(order, outer, inner) for x in (o[a:c], o[d:b])]
                    count += np.bincount(np.concatenate(new), minlength=self.size)
                    inner = outer
                found = np.flatnonzero(count >= collisions * len(axes))
                if len(found) >= enough:
                    break
            yield found


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _nearest(ids: np.ndarray, vectors: np.ndarray, index: Projections, asked: pa.Table, k: int, enough: int) -> pa.RecordBatch:
    """The ``k`` nearest of one block for each row of ``asked``."""
    query, vector, score, queries = [], [], [], _matrix(asked)
    for own, q, found in zip(asked["id"].to_numpy(), queries, index.colliding(queries, min(len(ids), enough))):
        found = found[ids[found] != own]
        exact = (vectors[found] * q).sum(axis=1)
        best = np.lexsort((ids[found], -exact))[:k]
        query.append(np.full(len(best), own))
        vector.append(ids[found][best])
        score.append(exact[best])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (query, vector, score)], ["query_id", "vec_id", "score"])


def _search(k: int, verified: float, least_verified: int = 400, query_rows: int = 1024):
    """Rows of one block come together: its vectors first, then all queries, which pass by a few at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("width", "block", "is_query")])
            cuts = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                *block, is_query = keys[:, a].tolist()
                if block != current:
                    current, held, index = block, [], None
                part = pa.Table.from_batches([batch.slice(a, b - a)])
                if not is_query:
                    held.append(part)
                elif held:
                    if index is None:
                        rows = pa.concat_tables(held)
                        ids, vectors = rows["id"].to_numpy(), _matrix(rows)
                        index = Projections(vectors)
                    enough = k + 1 + least_verified + int(verified * len(ids))
                    for at in range(0, len(part), query_rows):
                        yield _nearest(ids, vectors, index, part.slice(at, query_rows), k, enough)
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, verified: float = 0.04,
                    block_rows: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, but for the query itself.

    Both inputs have vec_id (a long) and embedding.  Returns query_id, rank from 1, vec_id and score, the
    exact inner product in double precision; ties go to the smaller vec_id.

    Vectors are dealt by hash into blocks of about ``block_rows``, each of which is sent to one task, once.  The
    queries are sent to every block and pass by it a few at a time.  In each block
    400 vectors and a share ``verified`` of them, at least, are compared exactly, so small blocks are
    searched in full.  A smaller share is faster and finds fewer of the true neighbours.

    Embeddings that are null, empty, all zero, or hold a null or a non-finite component take no
    part, as do rows without an id.  Only vectors of a query's own length are compared with it.
    Rows that share an id are one vector, the smallest of theirs.  Other columns are ignored.
    """
    def usable(rows: DataFrame, job: str) -> DataFrame:
        fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        return materialize(rows.where(F.col("id").isNotNull() & fine).groupBy("id").agg(F.min("vector").alias("vector")), job)

    known, asked = usable(vectors, "vectors"), usable(queries, "queries")
    blocks = max(1, -(-known.count() // block_rows))
    own, every = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    width, key = F.size("vector").alias("width"), ["width", "block"]
    dealt = known.select(width, own.cast("int").alias("block"), F.lit(0).alias("is_query"), "id", "vector")
    asking = asked.select(width, every.alias("block"), F.lit(1).alias("is_query"), "id", "vector")
    found = (dealt.union(asking).repartition(*key).sortWithinPartitions(*key, "is_query")
             .mapInArrow(_search(k, verified), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every row whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
