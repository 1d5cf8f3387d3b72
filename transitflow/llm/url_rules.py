"""Allow and block rules for URLs, found by the rarest word that each rule needs.

A rule is a regular expression together with whole words that every matching URL
contains.  The words are counted over all URLs and each rule is filed under its
rarest one, so a URL runs only the few expressions filed under its own words.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_WORD = re.compile("[a-z0-9]+")

# Words that mark a site as selling what no corpus wants.
UNWANTED = ("ads", "adult", "bets", "betting", "casino", "escort", "jackpot", "pills", "poker", "porn", "spam", "viagra", "xxx")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; ``words`` stand whole in every address that it matches."""

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    exact: bool = False  # names a site: outranks every rule that does not


@functools.cache  # a worker compiles a rule when a URL first needs it, and keeps it
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern)


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host, its subdomains, and the paths that start as the site's does: ``example.org/news/``."""
    host, slash, path = site.partition("/")
    whole = _WORD.findall(host.lower())
    for word in re.finditer("[A-Za-z0-9]+", path):
        if word.end() < len(path):  # the last word may go on in the URL
            whole.append(word[0].lower())
    return UrlRule(site, r"^(?:[^/]*\.)?" + re.escape(host.lower() + slash + path), tuple(whole), verdict, exact=True)


def word_rule(word: str, verdict: str = BLOCK) -> UrlRule:
    """A rule for addresses that hold a word or hyphenated phrase as a whole, in any case."""
    return UrlRule(word, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", tuple(_WORD.findall(word.lower())), verdict)


def read_rules(table: DataFrame, max_rules: int = 1_000_000) -> list[UrlRule]:
    """Rules from a table with the columns kind (``site`` or ``word``), name and verdict, such as a published block list.

    Repeated rows count once.  Rows with another kind or verdict, without a
    name, or beyond ``max_rules`` raise an error, as every task holds all rules.
    """
    rows = table.select("kind", "name", "verdict").distinct().limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(f"more than {max_rules} URL rules")
    kinds = {"site": site_rule, "word": word_rule}
    for kind, name, verdict in rows:
        if kind not in kinds or verdict not in (ALLOW, BLOCK) or not name:
            raise ValueError(f"no URL rule: {kind}, {name}, {verdict}")
    return [kinds[kind](name, verdict) for kind, name, verdict in rows]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def word_counts(addresses: DataFrame, column: str, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How often each word of the rules occurs in all addresses."""
    wanted = sorted({w for r in rules for w in r.words})
    if not wanted:
        return {}
    spark = addresses.sparkSession
    words = addresses.select(F.explode(F.split(F.lower(column), "[^a-z0-9]+")).alias("word"))
    known = spark.createDataFrame([(w,) for w in wanted], "word string")
    counted = words.join(F.broadcast(known), "word").groupBy("word").count()
    return {w: n for w, n in counted.collect()}  # a number for each word of the rules


def file_rules(rules: Sequence[UrlRule], counts: dict[str, int]) -> dict[str, list[int]]:
    """Rule numbers by their rarest word; a rule without words is filed under the empty one."""
    filed = defaultdict(list)
    for i, rule in enumerate(rules):
        filed[min(rule.words, key=lambda w: (counts.get(w, 0), w), default="")].append(i)
    return dict(filed)


def judge(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Adds host, path, rule, verdict and pattern to every row.

    Rules that name a site come first, the longest of them winning; rule is
    its name.  Without one, the longest other rule that matches decides, and
    pattern is its name; without any, the verdict is ``default``.  Of equally
    long rules the first in alphabetical order wins.  NULL URLs and those
    without ``://`` have an empty host and path.  Columns of the input that
    have one of the new names are replaced.
    """
    rules = sorted(rules, key=lambda r: (not r.exact, -len(r.name), r.name))
    address = F.concat(host_of(F.col(url)), path_of(F.col(url)))
    filed = file_rules(rules, word_counts(pages.select(address.alias("address")), "address", rules))

    @F.arrow_udf("rule string, verdict string, pattern string")
    def first_match(addresses: pa.Array) -> pa.Array:
        always = filed.get("", [])
        found = []
        for text in addresses.to_pylist():
            candidates = set(always).union(*(filed.get(w, ()) for w in set(_WORD.findall(text.lower()))))
            rule = next((rules[i] for i in sorted(candidates) if _compiled(rules[i].pattern).search(text)), None)
            if rule is None:
                found.append({"verdict": default})
            else:
                found.append({"rule" if rule.exact else "pattern": rule.name, "verdict": rule.verdict})
        return pa.array(found, pa.struct([(name, pa.string()) for name in ("rule", "verdict", "pattern")]))

    judged = pages.withColumn("_judged", first_match(address))
    new = {"host": host_of(F.col(url)), "path": path_of(F.col(url))}
    return judged.withColumns(new | {name: F.col("_judged")[name] for name in ("rule", "verdict", "pattern")}).drop("_judged")
