"""Packed sequences: every word has one place, no sequence overflows, and conflicts are apart."""

import random
from collections import Counter, defaultdict

from basketflow.llm.packing import best_fit, pack_documents
from invented import frame, odd_rows, prose, words


def test_best_fit_takes_the_tightest_compatible_bin():
    assert best_fit([7, 5, 3, 5], [0, 0, 0, 0], 10) == [0, 1, 0, 1]
    # The bin that fits best holds the same mark, so the next larger one is taken.
    assert best_fit([7, 5, 3], [1, 2, 1], 10) == [0, 1, 1]
    assert best_fit([4, 4], [1, 1], 10) == [0, 1]


def test_every_word_has_one_place(spark):
    rng = random.Random(7)
    rows = odd_rows(rng) + [(i, prose(rng, rng.randint(1, 500)), "en", f"s{i % 40}", 0) for i in range(400)]
    got = pack_documents(frame(spark, rows), capacity=256, shard_words=40_000).collect()
    size = Counter()
    for r in rows:
        size[r[0]] += len(words(r[1]))
    placed, held = Counter(), defaultdict(list)
    for r in got:
        placed[r.doc_id] += r.n_words
        if r.n_words:
            held[r.sequence_id].append((r.position, r.n_words))
        else:
            assert r.sequence_id is None
    assert placed == size and set(placed) == set(size)
    for pieces in held.values():
        pieces.sort()
        assert pieces[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and sum(pieces[-1]) <= 256
    assert sum(size.values()) / (256 * len(held)) > 0.85
    assert pack_documents(frame(spark, [])).count() == 0


def test_copies_go_to_different_sequences(spark):
    rng = random.Random(8)
    copy = prose(rng, 40)
    rows = [(i, copy if i < 8 else prose(rng, 200), "en", None, 0) for i in range(80)]
    got = pack_documents(frame(spark, rows), capacity=256).collect()
    assert len({r.sequence_id for r in got if r.doc_id < 8}) == 8


def test_near_copies_go_to_different_sequences(spark):
    rng = random.Random(11)
    rows = []
    for group in range(12):
        base = words(prose(rng, 60))
        for copy in range(6):
            text = base.copy()
            text[copy * 10] = f"x{copy}" if copy else text[0]
            rows.append((group * 6 + copy, " ".join(text), "en", None, 0))
    held = defaultdict(set)
    for r in pack_documents(frame(spark, rows), capacity=512).collect():
        held[r.doc_id // 6].add(r.sequence_id)
    assert [len(held[group]) for group in range(12)] == [6] * 12


def test_copies_never_share_a_sequence_however_few_are_needed(spark):
    rng = random.Random(12)
    copy = prose(rng, 100)
    rows = [(i, copy, "en", "hot", 0) for i in range(10)] + [(10 + i, prose(rng, 10), "en", "hot", 0) for i in range(30)]
    got = pack_documents(frame(spark, rows), capacity=1000, most_of_source=3).collect()
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append(r.doc_id)
    assert all(sum(i < 10 for i in ids) <= 1 and len(ids) <= 3 for ids in held.values()) and len(held) == 14


def test_best_fit_equals_a_search_through_all_bins():
    rng = random.Random(13)
    for _ in range(200):
        sizes = [rng.randint(1, 20) for _ in range(60)]
        marks = [rng.choice([0, 0, 1, 2, 4, 3]) for _ in sizes]
        left, held = [], []
        for size, mark, found in zip(sizes, marks, best_fit(sizes, marks, 20)):
            fits = [r for r, h in zip(left, held) if r >= size and not h & mark]
            if found == len(left):
                assert not fits
                left.append(20)
                held.append(0)
            assert not held[found] & mark and left[found] == min(fits, default=20)
            left[found] -= size
            held[found] |= mark
