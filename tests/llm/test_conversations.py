"""Repaired conversations against a plain search over all edits."""

import hashlib
import random
from collections import defaultdict
from itertools import product

from basketflow.llm import conversations as c
from invented import words

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def every_repair(rows, most_inserts=3):
    """(cost, edits, repaired turns) of all ways to repair a few rows (role, text, fault)."""
    for length in range(len(rows), len(rows) + 2 * most_inserts + 1):
        for edits in product("DIKR", repeat=length):
            if edits.count("I") != length - len(rows):
                continue
            ways = [(0, [])]
            left = iter(rows)
            for edit in edits:
                role, text, fault = (None, "", None) if edit == "I" else next(left)
                more = {"D": 3, "K": 0, "R": 2, "I": 2}[edit] + (fault == "truncated" and edit != "D")
                if edit != "D" and fault in ("blank", "duplicate"):
                    ways = []
                roles = {"D": [None], "K": [role]}.get(edit, ["user", "assistant"])
                ways = [(cost + more, out + ([(r, text)] if r is not None else [])) for cost, out in ways for r in roles]
            for cost, out in ways:
                initials = "".join(r[:1] or " " for r, _ in out)
                body = initials[1:] if initials[:1] == "s" else initials
                if not initials or body and body == "ua" * (len(body) // 2):
                    yield cost, "".join(edits), out


def faults(rows):
    """The first fault of each (role, text), in order."""
    seen, out = set(), []
    for role, text in rows:
        last = words(text)[-1][-1] if words(text) else ""
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def simple_search(kinds, begin=c.START, ends=(c.START, c.ASSISTANT)):
    """The cheapest and least edits, state by state over the rows, with whole strings."""
    def inserted(found):
        for _ in range(3):
            for state, (cost, edits) in list(found.items()):
                way = (cost + 2, edits + "I")
                found[c.NEXT[state]] = min(way, found.get(c.NEXT[state], way))
        return found
    found = inserted({begin: (0, "")})
    for kind in kinds:
        after = {}
        for more, edit, state, then in c.row_edits(kind):
            if state in found:
                way = (found[state][0] + more, found[state][1] + edit)
                after[then] = min(way, after.get(then, way))
        found = inserted(after)
    return min((found[e] for e in ends if e in found), default=(float("inf"), ""))


def test_short_conversations_against_all_edits():
    rng = random.Random(1)
    for n in [0, 1, 1, 2, 2, 2, 3, 3, 3, 3]:
        # Made-up turns, some blank, cut off or repeated.
        rows = faults([(rng.choice(["system", "user", "assistant", ""]), rng.choice(["Yes.", "No!", "and", " \n"])) for _ in range(n)])
        cost, audit, turns = min(every_repair(rows, most_inserts=2), key=lambda way: way[:2])
        kinds = "".join(c.row_kind(role, fault) for role, _, fault in rows)
        assert c.cheapest_edits(kinds) == (cost, audit)
        got = list(c.repair_rows((1, i, role, text, fault) for i, (role, text, fault) in enumerate(rows)))
        assert "".join(e[1] for e in got) == audit and [(e[5], e[6]) for e in got if e[1] != "D"] == turns


def test_searches_meet_on_the_least_edits():
    rng = random.Random(2)
    for _ in range(3000):
        kinds = "".join(rng.choices("suaxSUAX-", [1, 5, 5, 1, 1, 2, 2, 1, 3], k=rng.randint(0, 14)))
        begin, ends = rng.randrange(4), rng.choice([(c.START, c.ASSISTANT), (c.USER,), (c.START,), (c.SYSTEM,)])
        assert c.cheapest_edits(kinds, begin, ends) == simple_search(kinds, begin, ends), (kinds, begin, ends)


def test_blocks_do_not_show():
    rng = random.Random(4)
    for n in (0, 5, 40, 200):
        rows = [(7, i, rng.choice(["system", "user", "assistant", "user", "assistant"]), f"{i}",
                 rng.choice([None, None, None, "blank", "truncated"])) for i in range(n)]
        whole = list(c.repair_rows(iter(rows), most_rows=1000))
        assert all(list(c.repair_rows(iter(rows), most_rows=k)) == whole for k in (1, 2, 7))
        assert "".join(e[1] for e in whole) == simple_search("".join(c.row_kind(r[2], r[4]) for r in rows))[1]


def test_odd_rows(spark):
    # Made-up conversations: nulls everywhere, repeated rows, equal and missing turn numbers, one long conversation.
    rng = random.Random(5)
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Well"), (2, None, None, None), (2, None, "user", "So?"),
            (None, 1, "user", "No id."), (None, None, "system", ""), (3, 5, "assistant", "Only me."), (4, 2, "user", "   ")]
    rows += [(5, i, rng.choice(["user", "assistant"]), f"Turn {rng.randrange(2500)}" + "." * rng.randrange(2)) for i in range(3000)]
    held = defaultdict(list)
    for conv_id, turn, role, text in rows:
        held[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    frame = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).withColumnRenamed("note", "fault")
    report = {r.conv_id: r for r in c.repair_report(frame).collect()}
    edits = defaultdict(list)
    for r in c.repair_conversations(frame).collect():
        edits[r.conv_id].append(r)
    assert set(report) == set(held) == set(edits)
    for conv_id, own in held.items():
        judged = faults([(role, text) for _, role, text in sorted(own)])
        cost, audit = simple_search("".join(c.row_kind(role, fault) for role, _, fault in judged))
        r = report[conv_id]
        assert (r.cost, r.audit) == (cost, audit)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == k for *_, f in judged) for k in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        turns = {t for t, *_ in own if t >= 0}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        steps = sorted(edits[conv_id], key=lambda e: e.step)
        assert "".join(e.edit for e in steps) == audit
        lines = "\n".join(f"{e.role}:{e.text}" for e in steps if e.edit != "D")
        assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert c.repair_report(frame.limit(0)).count() == c.repair_conversations(frame.limit(0)).count() == 0
