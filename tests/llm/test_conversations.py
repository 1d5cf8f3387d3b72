"""Conversation repair against dynamic programming over all edits.  All chat turns here are made up."""

import random

from transitflow.llm import conversations
from transitflow.llm.conversations import EditLattice, Turn

STEPS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}


def plain(turns):
    """The least (cost, edits) of all ways to a sound conversation, turn by turn."""

    def put(ways, state, cost, edits):
        if state is not None and (state not in ways or (cost, edits) < ways[state]):
            ways[state] = (cost, edits)

    ways = {0: (0, "")}
    for turn in [*turns, None]:
        for _ in range(3):  # more insertions in a row never pay
            for state, (cost, edits) in list(ways.items()):
                for role in "ua":
                    put(ways, STEPS.get((role, state)), cost + 5, edits + "I")
        if turn is None:
            return min(ways[s] for s in (0, 3) if s in ways)
        after = {}
        for state, (cost, edits) in ways.items():
            put(after, state, cost + 2, edits + "D")
            if turn.fault not in ("blank", "duplicate"):
                more = 5 if turn.fault else 0
                put(after, STEPS.get((turn.initial, state)), cost + more, edits + "K")
                for role in "ua":
                    put(after, STEPS.get((role, state)), cost + more + 1, edits + "R")
        ways = after


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(2)
    for _ in range(4000):
        faults = [None, None, None, "truncated", "blank", "duplicate"]
        turns = [Turn(rng.choice(["s", "u", "u", "a", "a", "x", ""]), rng.choice(faults)) for _ in range(rng.randint(0, 10))]
        assert EditLattice(turns).cheapest() == plain(turns), turns


SCHEMA = "conv_id long, turn long, role string, text string, _rows string, audit string"


def repaired(spark, rows):
    found = conversations.repair(spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)).collect()
    return {r["conv_id"]: ([r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], r["audit"], [tuple(x) for x in r["repaired"]]) for r in found}


def test_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 5, "tool", "It rains.\n"),
        (3, 0, "user", "A question?"),
        (4, 0, "user", "One."), (4, 1, "assistant", "Two"),
    ]
    assert repaired(spark, rows) == {
        1: ([0, 0, 0, 0, 0, 0], "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]),
        2: ([3, 0, 1, 0, 2, 3], "KDR", [("user", "Hi!"), ("assistant", "It rains.\n")]),
        3: ([0, 0, 0, 0, 0, 2], "D", []),
        4: ([0, 0, 0, 1, 0, 4], "DD", []),
    }


def test_odd_turns(spark):
    long = "word " * 300_000 + "."
    rows = [(None, None, None, None), (None, 2, "user", long), (None, 2, "assistant", long), (7, None, "user", " \t"), (7, None, "user", " \t")]
    rows += [(8, 1, "user", "\u00a0")]  # a no-break space is text
    # Two turns share a number, and the assistant's comes first by its role.
    assert repaired(spark, rows) == {
        None: ([0, 1, 0, 0, 1, 4], "DRR", [("user", long), ("assistant", long)]),
        7: ([0, 2, 0, 0, 1, 4], "DD", []),
        8: ([0, 0, 0, 1, 0, 2], "D", []),
    }
    assert repaired(spark, []) == {}


def test_a_long_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    assert repaired(spark, rows)[1][:2] == ([0] * 6, "K" * 5000)
