"""Near-duplicate groups against a comparison of all pairs."""

import random

from basketflow.llm.near_duplicates import near_duplicates
from invented import frame, odd_rows, prose, words


def sets(text):
    w = ["".join(c.lower() if c.isascii() else c for c in x) for x in words(text)]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    """Smallest id reachable, by comparing every pair."""
    ids = [r[0] for r in rows]
    shingles = [sets(r[1]) for r in rows]
    parent = {i: i for i in ids if i is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(shingles):
        for j in range(i):
            b = shingles[j]
            if a and b and None not in (ids[i], ids[j]) and 100 * len(a & b) >= 75 * len(a | b):
                x, y = root(ids[i]), root(ids[j])
                parent[max(x, y)] = min(x, y)
    return {(i, len(s), i if i is None else root(i), i is None or root(i) == i) for i, s in zip(ids, shingles)}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    rows, passage = odd_rows(rng), prose(rng, 120)
    for i in range(60):
        rows.append((i, prose(rng, rng.randint(20, 200)), "en", "a", 0))
    for i in range(100, 200):  # copies with a few changed words, of two texts and of a chain
        text = words(rows[15 + (i % 2)][1] if i < 160 else rows[-1][1])
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = "changed"
        rows.append((i, " ".join(text).upper(), "en", "a", 0))
    rows += [(i, passage + " " + prose(rng, 80), "en", "a", 0) for i in range(300, 360)]  # a shared passage
    got = [tuple(r) for r in near_duplicates(frame(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_no_rows_and_no_words(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    rows = near_duplicates(frame(spark, [(1, None, None, None, None), (2, "", None, None, None)])).collect()
    assert {tuple(r) for r in rows} == {(1, 0, 1, True), (2, 0, 2, True)}


def test_an_id_with_many_texts_has_the_links_of_each(spark):
    rng = random.Random(21)
    texts = [prose(rng, 80) for _ in range(5)]
    rows = [(50, t) for t in texts] * 2 + [(i, t + " more") for i, t in enumerate(texts)] + [(60, prose(rng, 80))]
    got = near_duplicates(frame(spark, [(i, t, "en", "a", 0) for i, t in rows])).collect()
    assert {r.doc_id: r.component_id for r in got} == {**dict.fromkeys([0, 1, 2, 3, 4, 50], 0), 60: 60} and len(got) == 7
