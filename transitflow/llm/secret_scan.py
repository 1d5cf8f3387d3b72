"""Finding passwords, keys and tokens in texts with a trigram index.

A rule is a regular expression.  From each one a Boolean query over trigrams is
derived: three-letter pieces that every match must contain.  Each block of texts
gets an inverted index of those trigrams, the rules' queries intersect and unite
its postings, and only texts that remain run the expression.  A rule without
mandatory trigrams, such as a long run of hexadecimal digits, reads every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from transitflow.llm import textblocks


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a secret of this kind; matches whose ``group`` has under ``least`` characters are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.any_case else 0)

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags)


# Published forms of credentials: a value given to a name, cloud access keys, long
# hexadecimal keys, then forms that single services and formats use.
RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:[^-]+-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
)

# Strings that are followed at once while a pattern is read; beyond that the pattern counts as open there.
_MOST_STRINGS = 64

# A query is a conjunction of clauses.  A clause is a set of alternatives, and an
# alternative a set of trigrams that stand in the text together.
Clause = frozenset[frozenset[bytes]]


def _characters(items: Iterable[tuple]) -> set[str] | None:
    """The characters of a class in brackets; None if it is negated, named or large."""
    found: set[str] = set()
    for kind, value in items:
        if kind is sre.LITERAL:
            found.add(chr(value))
        elif kind is sre.RANGE and value[1] - value[0] < _MOST_STRINGS:
            found.update(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return found


def _language(item: tuple) -> set[str] | None:
    """All strings that one part of a pattern matches, in lower case; None if they are too many."""
    kind, value = item
    if kind is sre.LITERAL:
        strings = {chr(value)}
    elif kind is sre.IN:
        strings = _characters(value)
    elif kind in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):
        strings = {""}
    elif kind is sre.SUBPATTERN:
        strings = _joined(value[3])
    elif kind is sre.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        strings = None if None in parts else set().union(*parts)
    elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] != sre.MAXREPEAT:
        least, most, inner = value
        once, strings, power = _joined(inner), set(), {""}
        for times in range(most + 1):
            if times >= least:
                strings |= power
            power = None if once is None else {a + b for a in power for b in once}
            if power is None or len(power) > _MOST_STRINGS:
                return None if times < most else strings
    else:
        strings = None
    if strings is None or len(strings) > _MOST_STRINGS:
        return None
    return {s.translate(_LOWER) for s in strings}


_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _joined(items: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for item in items:
        more = _language(item)
        if more is None or len(strings) * len(more) > _MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def _clause(strings: set[str]) -> list[Clause]:
    """That one of the strings stands in the text; nothing if one is too short to have a trigram."""
    found = {frozenset(b[i : i + 3] for i in range(len(b) - 2)) for b in (s.encode() for s in strings)}
    if frozenset() in found:
        return []
    return [frozenset(a for a in found if not any(b < a for b in found))]


def _clauses(items: Iterable[tuple]) -> list[Clause]:
    """What must stand in every text that a sequence of pattern parts matches."""
    found, strings = [], {""}
    for item in items:
        more = _language(item)
        if more is not None and len(strings) * len(more) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
            continue
        found += _clause(strings)
        strings = more or {""}
        kind, value = item
        if more is None and kind is sre.SUBPATTERN:
            found += _clauses(value[3])
        elif more is None and kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0]:
            found += _clauses(value[2])
        elif more is None and kind is sre.BRANCH:
            branches = [_clauses(branch) for branch in value[1]]
            if all(branches):  # one clause of every branch, any of which may hold
                found.append(frozenset().union(*(b[0] for b in branches)))
    return found + _clause(strings)


def trigram_query(rule: SecretRule) -> tuple[Clause, ...]:
    """The trigrams, in lower case, that a text must hold for the rule to match; empty if none is mandatory."""
    return tuple(dict.fromkeys(_clauses(_parser.parse(rule.pattern, rule.flags))))


class TrigramIndex:
    """Postings of a block of texts: for each wanted trigram the numbers of the texts that hold it, ascending."""

    def __init__(self, wanted: Iterable[bytes]) -> None:
        self._wanted = sorted(set(wanted))
        self._number = np.zeros(1 << 24, np.uint16)
        for i, t in enumerate(self._wanted, 1):
            self._number[t[0] | t[1] << 8 | t[2] << 16] = i
        self.postings: dict[bytes, np.ndarray] = {}

    def read(self, block: textblocks.TextBlock) -> None:
        data = np.where((block.data >= 65) & (block.data <= 90), block.data | 32, block.data).astype(np.int32)
        numbers = self._number[data[:-2] | data[1:-1] << 8 | data[2:] << 16]
        at = np.flatnonzero(numbers)
        text = np.searchsorted(block.offsets, at, "right") - 1
        whole = at + 3 <= np.append(block.offsets, 0)[text + 1]  # none runs on into the next text
        count = len(block.offsets)
        both = np.unique(numbers[at[whole]].astype(np.int64) * count + text[whole])
        cut = np.searchsorted(both, np.arange(1, len(self._wanted) + 2) * count)
        self.postings = {t: both[a:b] % count for t, a, b in zip(self._wanted, cut, cut[1:])}

    def texts_for(self, query: Sequence[Clause], count: int) -> np.ndarray:
        """The texts that satisfy a query; all of them if it asks for nothing."""
        left = np.arange(count)
        for clause in query:
            fits = [self._together(alternative) for alternative in clause]
            left = np.intersect1d(left, np.concatenate(fits), assume_unique=False)
        return left

    def _together(self, trigrams: frozenset[bytes]) -> np.ndarray:
        rarest_first = sorted((self.postings[t] for t in trigrams), key=len)
        found = rarest_first[0]
        for more in rarest_first[1:]:
            found = np.intersect1d(found, more, assume_unique=True)
        return found


_BLOCK_BYTES = 4 << 20
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Every secret in a text: an array of structs kind, start and end, in code points, end exclusive.

    Matches of one kind are the leftmost ones and don't overlap; those of
    different kinds may.  They are ordered by start, then as the rules are.
    A NULL or empty text has none.  Texts of any length are read whole.
    """
    rules = tuple(rules)
    queries = [trigram_query(rule) for rule in rules]
    wanted = {t for query in queries for clause in query for alternative in clause for t in alternative}

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        index, patterns = TrigramIndex(wanted), [rule.compiled() for rule in rules]
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, last in textblocks.slices(texts, _BLOCK_BYTES):
            part = texts[first:last]
            index.read(textblocks.block_of(part))
            found: dict[int, list[tuple]] = {}
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for i in index.texts_for(query, len(part)).tolist():
                    for m in pattern.finditer(part[i].as_py() or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found.setdefault(i, []).append((m.start(), order, m.end()))
            for i, matches in found.items():
                out[first + i] = [{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(matches)]
        return pa.array(out, _SPANS)

    return spans(text)
