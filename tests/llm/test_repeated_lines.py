"""Repeated passages: the first occurrence stays, later ones go, and all else is kept."""

import random

from basketflow.llm.repeated_lines import drop_repeated_runs
from invented import frame, odd_rows, prose, words


def test_later_passages_go(spark):
    rng = random.Random(5)
    passage, short = prose(rng, 79) + " End.", prose(rng, 30) + " End."
    own = [prose(rng, rng.randint(10, 90), 1700) + f" End{i}." for i in range(60)]
    rows = [(i, f"{t} {passage} {own[i - 1] if i else ''}".strip() if i % 3 == 0 else f"{t}\n{short}", "en", "a", 0) for i, t in enumerate(own)]
    got = {r.doc_id: r.text for r in drop_repeated_runs(frame(spark, rows)).collect()}
    assert passage in got[0]
    for i, t in enumerate(own):
        assert words(got[i])[:len(words(t))] == words(t)
        if i % 3:
            assert got[i] == rows[i][1]
        elif i:
            assert passage not in got[i] and len(words(got[i])) <= len(words(t)) + len(words(own[i - 1]))


def test_within_a_text_and_odd_rows(spark):
    rng = random.Random(6)
    line = prose(rng, 60) + " End."
    rows = [(1, f"{line}\n{line}\n{line}", "en", "a", 0), *odd_rows(rng)]
    documents = frame(spark, rows).selectExpr("*", "1 as id", "2 as key", "3 as row", "4 as starts")
    found = drop_repeated_runs(documents)
    got = found.collect()
    assert found.columns == documents.columns and len(got) == len(rows) and {(r.id, r.key, r.row, r.starts) for r in got} == {(1, 2, 3, 4)}
    assert [r.text for r in got if r.doc_id == 1][0].strip() == line
    texts = {r[0]: r[1] for r in rows[1:]}
    kept = {r.doc_id: r.text for r in got}
    assert all(kept[i] == t for i, t in texts.items() if i not in (908, 910))
    assert len({r.text for r in got if r.doc_id == 909}) == 1
    assert drop_repeated_runs(frame(spark, [])).count() == 0


def runs_left(texts: list[list[str]], least: int = 50) -> list[list[str]]:
    """The words that stay, by comparing every window with all earlier ones."""
    seen, out = {}, []
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - least + 1):
            of, at = seen.setdefault(tuple(text[k:k + least]), (i, k))
            if of != i or k >= at + least:
                gone.update(range(k, k + least))
        out.append([w for k, w in enumerate(text) if k not in gone])
    return out


def test_passages_pasted_in_mid_sentence_go_to_their_last_word(spark):
    rng = random.Random(9)
    passage = [f"p{i}" for i in range(70)]  # no sentence ends or begins in it
    own = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    texts = [own(30) + passage + own(30), own(7) + passage + own(5), own(20) + passage[9:59] + own(20),
             own(20) + passage[9:58] + own(20), own(80) + passage[:30] + own(40)]
    rows = [(i, " ".join(t), "en", "a", 0) for i, t in enumerate(texts)]
    got = {r.doc_id: words(r.text) for r in drop_repeated_runs(frame(spark, rows)).collect()}
    assert [got[i] for i in range(5)] == [texts[0], texts[1][:7] + texts[1][-5:], texts[2][:20] + texts[2][-20:], *texts[3:]]


def test_runs_are_those_of_a_full_comparison(spark):
    rng = random.Random(10)
    source = [words(prose(rng, 300)) for _ in range(4)] + [["same"] * 170, ["a", "b", "c"] * 60]
    texts = []
    for _ in range(150):
        text = []
        for _ in range(rng.randint(1, 5)):
            s = rng.choice(source)
            k = rng.randrange(len(s))
            text += s[k:k + rng.randint(10, 120)] + words(prose(rng, rng.randint(0, 20)))
        texts.append(text)
    got = {r.doc_id: words(r.text) for r in drop_repeated_runs(frame(spark, [(i, " ".join(t), "en", "a", 0) for i, t in enumerate(texts)])).collect()}
    left = runs_left(texts)
    assert [got[i] for i in range(len(texts))] == left and sum(map(len, left)) < sum(map(len, texts)) / 2
