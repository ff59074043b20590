"""The source mix against targets worked out one source at a time."""

import random
from collections import Counter, defaultdict

import pytest

from basketflow.llm.mixing import mix_sources
from invented import frame, odd_rows, prose, words


def targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, out, rest = 1.5 * sum(sizes.values()), {}, set(order)
    while rest:
        level = left / sum(weight[s] for s in rest)
        over = {s for s in rest if level * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in rest}
        out |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        rest -= over
    return out


def test_mix_meets_the_targets(spark):
    rng = random.Random(2)
    rows = odd_rows(rng) + [(i, prose(rng, rng.randint(1, 400)), "en", rng.choice(["a", "a", "a", "b", "c", "d"]), 0) for i in range(600)]
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words(r[1]))
    want = targets(sizes)
    mixed = mix_sources(frame(spark, rows), block_words=256)
    got = mixed.collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], len(words(r[1]))) for r in rows)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert Counter(map(tuple, got)) == Counter(map(tuple, mix_sources(frame(spark, rows[::-1]), block_words=256).collect()))
    # A stretch of the schedule holds the sources in their shares.
    slots = sorted((r.slot, r.source, r.taken) for r in got if r.slot is not None)
    early = sum(t for s, _, t in slots if s < max(slots)[0] / 2)
    share = sum(t for s, source, t in slots if s < max(slots)[0] / 2 and source == "a") / early
    assert abs(share - want["a"] / sum(want.values())) < 0.1


def test_no_rows_and_no_words(spark):
    assert mix_sources(frame(spark, [])).count() == 0
    assert mix_sources(frame(spark, [(1, None, None, None, None)])).first().taken == 0
