"""Repairing the structure of chat conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns
in strict alternation, ending with the assistant: ``(s?(ua)+)?`` in initials.
Every turn can be kept, given another role or deleted, and empty turns can be
inserted.  The edits form a lattice: a node says how many turns are dealt with
and which role came last.  The cheapest way through it is searched from both
ends at once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"

# What came last: nothing yet, the system, the user, the assistant.  Each allows
# one of the two speakers next, and a conversation may end after the first or last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_BEFORE = ((), (_NOTHING,), (_NOTHING, _SYSTEM, _ASSISTANT), (_USER,))
_INITIAL = " sua"
_ROLES = (None, "system", "user", "assistant")
_STATES = len(_NEXT)


@dataclass(frozen=True)
class Turn:
    """What an edit has to know of a turn: its role's initial, and its first fault."""

    initial: str
    fault: str | None = None  # blank, duplicate or truncated

    def use(self, state: int) -> tuple[str, int] | None:
        """The edit, with its cost, that lets this turn lead to ``state``; None if no edit does."""
        if self.fault in ("blank", "duplicate"):
            return None
        extra = TRUNCATED if self.fault else 0
        if self.initial == _INITIAL[state]:
            return "K", extra
        return None if state == _SYSTEM else ("R", REROLE + extra)


class EditLattice:
    """Cheapest edits of one conversation, by Dijkstra's search from both ends.

    Node ``4 * i + state`` stands before turn i with ``state`` last.
    """

    def __init__(self, turns: list[Turn]) -> None:
        self.turns = turns
        self.goals = [_STATES * len(turns) + s for s in (_NOTHING, _ASSISTANT)]

    def onward(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edits possible at a node: letter, cost and the node reached."""
        i, state = divmod(node, _STATES)
        speaker = _NEXT[state]
        if i < len(self.turns):
            yield "D", DELETE, node + _STATES
            for then in (speaker, _SYSTEM) if state == _NOTHING else (speaker,):
                if edit := self.turns[i].use(then):
                    yield *edit, _STATES * (i + 1) + then
        yield "I", INSERT, _STATES * i + speaker

    def back(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edits that lead to a node: letter, cost and the node they start from."""
        i, state = divmod(node, _STATES)
        edit = self.turns[i - 1].use(state) if i and state != _NOTHING else None
        if i:
            yield "D", DELETE, node - _STATES
        for before in _BEFORE[state]:
            if edit:
                yield *edit, _STATES * (i - 1) + before
            if state != _SYSTEM:
                yield "I", INSERT, _STATES * i + before

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and of all edits that have it the least in ASCII order, a letter each."""
        size = _STATES * (len(self.turns) + 1)
        from_start, to_goal = [math.inf] * size, [math.inf] * size
        from_start[0] = 0
        for goal in self.goals:
            to_goal[goal] = 0
        ahead, behind = [(0, 0)], [(0, goal) for goal in self.goals]
        best = to_goal[0]
        # Both searches go on while they can still meet at the best cost, so that no equally cheap way is missed.
        while ahead and behind and ahead[0][0] + behind[0][0] <= best:
            forward = ahead[0][0] <= behind[0][0]
            heap, known, other, moves = (ahead, from_start, to_goal, self.onward) if forward else (behind, to_goal, from_start, self.back)
            cost, node = heapq.heappop(heap)
            if cost > known[node]:
                continue
            for _, more, then in moves(node):
                if cost + more < known[then]:
                    known[then] = cost + more
                    heapq.heappush(heap, (cost + more, then))
                best = min(best, cost + more + other[then])
        return int(best), self._least(from_start, to_goal, best)

    def _least(self, from_start: list[float], to_goal: list[float], best: float) -> str:
        """Of all ways that cost ``best``, the one with the least letters.

        The searches met on some edges.  From there the nodes on a best way
        back to the start are marked; then the least letter that stays on a
        best way is taken at each node, first over marked ones, then beyond.
        Two edits of a node never share a letter, so none has to be undone.
        """
        crossings = [
            u for u, cost in enumerate(from_start) if cost <= best and any(cost + more + to_goal[v] == best for _, more, v in self.onward(u))
        ]
        marked = set(crossings)
        while crossings:
            v = crossings.pop()
            for _, more, u in self.back(v):
                if u not in marked and from_start[u] + more == from_start[v]:
                    marked.add(u)
                    crossings.append(u)
        node, cost, letters = 0, 0, []
        while not (node in self.goals and cost == best):
            letter, cost, node = min(
                (letter, cost + more, v)
                for letter, more, v in self.onward(node)
                if cost + more + to_goal[v] == best or (v in marked and cost + more == from_start[v])
            )
            letters.append(letter)
        return "".join(letters)


def lines(audit: str, turns: list[Turn]) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: for each of its turns the original's number, None if inserted, and a new role, if any."""
    found, i, state = [], 0, _NOTHING
    for letter in audit:
        if letter in "KR":
            state = _SYSTEM if letter == "K" and state == _NOTHING and turns[i].initial == "s" else _NEXT[state]
            found.append((i, None if letter == "K" else _ROLES[state]))
        elif letter == "I":
            state = _NEXT[state]
            found.append((None, _ROLES[state]))
        i += letter != "I"
    return found


def examine(rows: list[dict]) -> list[Turn]:
    """The turns of a conversation with the first fault of each."""
    seen, turns = set(), []
    for row in rows:
        role, text = row["role"], row["text"]
        said = (text or "").rstrip(BLANKS)
        if not said:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append(Turn((role or "")[:1], fault))
    return turns


_SOUND_PAIRS = {"su", "ua", "au"}
_MENDED = (
    "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,lines:array<struct<turn:int,role:string>>>"
)


def _mended(rows: Column) -> Column:
    @F.arrow_udf(_MENDED)
    def mend(conversations: pa.Array) -> pa.Array:
        out = []
        for rows in conversations.to_pylist():
            turns = examine(rows)
            faults = [t.fault for t in turns]
            cost, audit = EditLattice(turns).cheapest()
            out.append({
                **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
                "illegal": sum(a.initial + b.initial not in _SOUND_PAIRS for a, b in zip(turns, turns[1:])),
                "cost": cost, "audit": audit, "lines": [{"turn": i, "role": role} for i, role in lines(audit, turns)],
            })
        counts = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
        line = pa.struct([("turn", pa.int32()), ("role", pa.string())])
        return pa.array(out, pa.struct([*counts, ("audit", pa.string()), ("lines", pa.list_(line))]))

    return mend(rows)


def repair(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``turns`` has the columns ``turn``, ``role`` and ``text``.  Turns stand by
    number, NULLs first, and those that share one by role and text.  A turn is
    blank (nothing but white space, or NULL), a duplicate (an earlier turn has
    its role and text), truncated (it doesn't end in ``.``, ``!`` or ``?``), or
    sound; its first fault counts.  ``gaps`` counts missing turn numbers and
    ``illegal`` the neighbours whose roles can't follow each other.

    Keeping a turn costs nothing, another role 1, deleting it 2, inserting one
    5, and each truncated turn that stays 5 more; blank turns and duplicates
    have to go.  ``audit`` names the edits in order by their initials K, R, D
    and I, the first in ASCII order among equally cheap ones.  ``repaired`` is
    the result, an array of role and text.

    Turns without a conversation form one.  A conversation is handled whole, as
    its repair is a single record; no turns give no rows.  Other columns are
    ignored.
    """
    row = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    whole = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    found = whole.withColumn("_found", _mended(F.transform("_rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))))
    numbers = F.array_distinct(F.filter(F.transform("_rows", lambda r: r["turn"]), lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")

    def line(part: Column) -> Column:
        original = F.get("_rows", part["turn"])
        return F.struct(F.coalesce(part["role"], original["role"]).alias("role"), F.coalesce(original["text"], F.lit("")).alias("text"))

    return found.select(
        conversation, gaps.alias("gaps"), "_found.blank", "_found.duplicate", "_found.truncated", "_found.illegal", "_found.cost", "_found.audit",
        F.transform("_found.lines", line).alias("repaired"),
    )
