"""The vector search against the products of all pairs."""

import numpy as np

from basketflow.llm.vectors import embedding_neighbours, nearest_vectors
from conftest import data_dir
from invented import frame

VECTORS = "vec_id long, embedding array<float>, label int"


def truth(ids, vectors, queries, k):
    out = {}
    for i in np.flatnonzero(queries):
        score = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def recall(rows, want):
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(want)
    for q, hits in found.items():
        assert sorted(hits) == list(range(1, len(want[q]) + 1))
        ordered = [hits[i] for i in sorted(hits)]
        assert ordered == sorted(ordered, key=lambda x: (-x[1], x[0])) and len({v for v, _ in ordered}) == len(ordered)
    return np.mean([len({v for v, _ in found[q].values()} & {v for v, _ in want[q]}) / len(want[q]) for q in want])


def test_recall_over_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, (6000, 1))).astype(np.float32)
    vectors[1000:1400] = vectors[1000]  # many copies: the smallest ids come first
    ids = np.arange(6000)
    table = frame(spark, [(int(i), v.tolist(), 0) for i, v in zip(ids, vectors)], VECTORS)
    got = nearest_vectors(table, table.where("vec_id % 20 = 0"), block_rows=3000).collect()
    want = truth(ids, vectors.astype(float), ids % 20 == 0, 20)
    assert recall(got, want) >= 0.9
    exact = {(q, v): s for q, hits in want.items() for v, s in hits}
    assert all(r.score == exact.get((r.query_id, r.vec_id), r.score) for r in got)


def test_all_embeddings(spark):
    tables = data_dir("sf0.1")
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    assert recall(embedding_neighbours(spark, tables).collect(), truth(ids, vectors, ids % 20 == 0, 20)) >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (20, [0.0, 1.0], 1), (3, [2.0, 2.0], 1), (3, [2.0, 2.0], 1), (4, None, 1), (40, [0.0, 0.0], 1), (6, [1.0, None], 1),
            (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [], None), (60, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    table = frame(spark, rows, VECTORS)
    got = [tuple(r) for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 3, 2.0), (0, 2, 20, 0.0), (20, 1, 3, 2.0), (20, 2, 0, 0.0)]
    assert nearest_vectors(table.limit(0), table).count() == 0
