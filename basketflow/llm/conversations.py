"""Repair of conversations whose turns are blank, repeated, cut off or in the wrong order.

A repaired conversation is empty, or has turns of user and assistant in alternation, the assistant's last,
behind an optional system turn.  Each way to repair one is a path through a lattice: a node says how
many rows are dealt with and whose turn came last.  Two Dijkstra searches, one from either end, meet on
the cheapest paths.

The edits are K (keep), R (give the row the role whose turn it is), D (delete) and I (insert an empty turn).
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, RENAME, INSERT, LEFT_TRUNCATED = 3, 2, 2, 1
WHITE_SPACE = " \t\n\x0b\f\r"

# Whose turn came last.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = (None, "system", "user", "assistant")
NEXT = (USER, USER, ASSISTANT, USER)
# Where keeping a row leads, by the first letter of its role.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}


def row_kind(role: str, fault: str | None) -> str:
    """What counts about a row: the first letter of its role, as a capital if it is truncated; "-" if it must go."""
    if fault in (BLANK, DUPLICATE):
        return "-"
    initial = role[:1] if role[:1] in KEPT else "x"
    return initial.upper() if fault == TRUNCATED else initial


@lru_cache(maxsize=None)
def row_edits(kind: str) -> list[tuple[int, str, int, int]]:
    """(cost, edit, state before, state after) of all edits of one row."""
    edits = [(DELETE, "D", state, state) for state in STATES]
    if kind != "-":
        more = LEFT_TRUNCATED if kind.isupper() else 0
        edits += [(more, "K", state, after) for state, after in KEPT.get(kind.lower(), {}).items()]
        edits += [(RENAME + more, "R", state, NEXT[state]) for state in STATES]
    return edits


@lru_cache(maxsize=20_000)
def cheapest_edits(rows: str, begin: int = START, ends: tuple[int, ...] = (START, ASSISTANT)) -> tuple[float, str]:
    """The least cost of leading ``rows`` (the kind of each) from one state to one of ``ends``, and the edits.

    Of equally cheap edits, those that come first in ASCII order; an infinite cost if there is no way.
    """
    def steps(node: tuple[int, int], back: bool) -> Iterator[tuple[int, str, tuple[int, int]]]:
        at, state = node
        for before in STATES if back else (state,):
            if not back or NEXT[before] == state:
                yield INSERT, "I", (at, before if back else NEXT[state])
        if 0 <= at - back < len(rows):
            for cost, edit, before, after in row_edits(rows[at - back]):
                if state == (after if back else before):
                    yield (cost, edit, (at - 1, before)) if back else (cost, edit, (at + 1, after))

    reached = {(0, begin): 0}, {(len(rows), end): 0 for end in ends}
    # Among equal costs the node nearest to its own end comes first, so that steps without cost keep their order.
    heaps = [(0, 0, begin)], [(0, -len(rows), end) for end in ends]
    settled: tuple[dict, dict] = {}, {}
    best = reached[1].get((0, begin), inf)
    # Until the fronts are further apart than the best path: then they have met on every path of that cost.
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = len(settled[0]) > len(settled[1])
        cost, at, state = heappop(heaps[side])
        node = abs(at), state
        if node in settled[side]:
            continue
        settled[side][node] = cost
        for more, _, other in steps(node, back=side):
            if cost + more < reached[side].get(other, inf):
                reached[side][other] = cost + more
                heappush(heaps[side], (cost + more, -other[0] if side else other[0], other[1]))
                best = min(best, cost + more + reached[not side].get(other, inf))
    if best == inf:
        return inf, ""

    ahead, behind = reached
    leading = {node for node, cost in ahead.items() if cost + behind.get(node, inf) == best}
    for node in reversed(settled[0]):
        if any(other in leading and ahead[node] + more == ahead[other] for more, _, other in steps(node, back=False)):
            leading.add(node)
    node, cost, edits = (0, begin), 0, []
    while cost < best or node[0] < len(rows):
        edit, more, node = min((edit, more, other) for more, edit, other in steps(node, back=False)
                               if cost + more + behind.get(other, inf) == best or other in leading and cost + more == ahead[other])
        cost += more
        edits.append(edit)
    return best, "".join(edits)


def in_blocks(rows: Iterable[tuple], most_rows: int, most_chars: int = 1 << 22) -> Iterator[tuple[list[tuple], bool]]:
    """The rows in blocks that fit into memory, each with whether it is the last."""
    block, size = [], 0
    for row in rows:
        if len(block) == most_rows or size > most_chars:
            yield block, False
            block, size = [], 0
        block.append(row)
        size += len(row[3])
    yield block, True


def repair_rows(rows: Iterable[tuple], most_rows: int = 1024) -> Iterator[tuple]:
    """The edits of one conversation, from its rows (conv_id, turn, role, text, fault) in order.

    Yields (conv_id, step, edit, fault, turn, old_role, role, text).  A long conversation is searched block by block.
    For each state that it can be in after a block the cheapest edits are held, and those that all
    of them begin with are final.
    """
    held, paths, step, state = deque(), {START: (0, "")}, 0, START
    for block, last in in_blocks(rows, most_rows):
        held.extend(block)
        kinds, found = "".join(row_kind(row[2], row[4]) for row in block), {}
        for ends in [(START, ASSISTANT)] if last else [(end,) for end in STATES]:
            ways = ((begin, cheapest_edits(kinds, begin, ends)) for begin in paths)
            found[ends[0]] = min((paths[begin][0] + cost, paths[begin][1] + edits) for begin, (cost, edits) in ways)
        if not last:
            # What follows a start or a system turn can follow an assistant's turn too; only a system turn must go then.
            limit = found[ASSISTANT][0]
            found = {end: way for end, way in found.items() if way[0] <= limit + {START: DELETE, SYSTEM: 0}.get(end, INSERT)}
        sure = os.path.commonprefix([edits for _, edits in found.values()])
        paths = {end: (cost, edits[len(sure):]) for end, (cost, edits) in found.items()}
        for edit in sure:
            step += 1
            conv_id, turn, old, text, fault = (None, None, None, "", None) if edit == "I" else held.popleft()
            if edit == "K":
                state = KEPT[old[:1]][state]
            elif edit != "D":
                state = NEXT[state]
            role = {"K": old, "D": None}.get(edit, ROLES[state])
            yield step, edit, fault, turn, old, role, text


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        for edit in repair_rows(own):
            yield conv_id, *edit


def _report(conv_id, edits: Iterator[tuple]) -> tuple:
    """The figures of one conversation, from its edits."""
    counts, cost, audit, illegal, turns, before = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), 0, [], 0, 0, None
    digest, first, last, lines = hashlib.sha256(), None, None, 0
    for _, _, edit, fault, turn, old, role, text in edits:
        audit.append(edit)
        cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit] + (LEFT_TRUNCATED if fault == TRUNCATED and edit != "D" else 0)
        if edit != "I":
            if fault:
                counts[fault] += 1
            illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
            before = old[:1]
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        if edit != "D":
            digest.update(("\n" if lines else "").encode() + f"{role}:{text}".encode())
            lines += 1
    gaps = last - first + 1 - turns if turns else 0
    return conv_id, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, edits in groupby(_edits(rows), key=itemgetter(0)):
        yield _report(conv_id, edits)


def _map_rows(rows: DataFrame, make: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """conv_id and ``columns`` of what ``make`` yields from the rows of each task, in batches of about a megabyte."""
    arrow = {"long": pa.int64(), "string": pa.string()}
    texts = [i for i, kind in enumerate(columns.values(), 1) if kind == "string"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [*map(arrow.get, columns.values())]

        def read() -> Iterator[tuple]:
            for batch in batches:
                types[:-len(columns)] = [batch.schema.field("conv_id").type]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], ["conv_id", *columns])
        held, size = [], 0
        for row in make(read()):
            held.append(row)
            size += 100 + sum(len(row[i] or "") for i in texts)
            if size > 1 << 20:
                yield written()
                held, size = [], 0
        if held:
            yield written()
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"conv_id {id_type}", *(f"{name} {kind}" for name, kind in columns.items())]))


def with_faults(conversations: DataFrame) -> DataFrame:
    """The rows of each conversation together and in order, each with its first fault.

    blank: nothing but white space; duplicate: the same role and text came earlier; truncated: the last character
    is no full stop, exclamation or question mark.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    # One exchange by conversation serves the search for repeats and the repair.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.col("again"), DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    return (rows.repartition("conv_id").withColumn("again", earlier)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "again")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation, and its repaired turns.

    ``conversations`` has conv_id, turn, role and text; further columns are ignored.  Returns a row for each edit: conv_id,
    step (from 1), edit, fault, turn, old_role, role and text.  The repaired conversation is the rows whose edit isn't D.

    Blank and repeated rows must go.  Deleting costs 3; a new role or a new turn 2; a truncated row that stays 1.
    Rows without a turn number come first, and rows with the same one are ordered by role and text.  A null text
    is blank, a null role is none of the three, and rows without a conv_id are one conversation.

    The rows of a conversation pass through one task in order, a block at a time, so its length is not bound by memory.
    """
    return _map_rows(with_faults(conversations), _edits, {
        "step": "long", "edit": "string", "fault": "string", "turn": "long", "old_role": "string", "role": "string", "text": "string"})


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong with it, and a digest of the result of ``repair_conversations``.

    gaps: missing turn numbers; blank, duplicate, truncated: rows by first fault; illegal: neighbouring rows whose roles
    can't follow each other; cost and audit (initials) of the edits; repaired_sha256: of the lines "role:text".
    """
    figures = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), "long")
    return _map_rows(with_faults(conversations), _reports, figures | {"audit": "string", "repaired_sha256": "string"})
