"""Dataset trees against a plain tree over sorted rows."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from transitflow.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, rank long, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([digest(*rows[-1][i : i + 16]) for i in range(0, len(rows[-1]), 16)])
    return rows


def plain_siblings(rows, place):
    for row in rows[:-1]:
        start = place - place % 16
        yield row[start:place], row[place + 1 : start + 16]
        place //= 16


def plain_proofs(rows):
    """(doc_id, leaf, subroot, root, proof, folded root) of each (doc_id, source, text, new text)."""
    trees, leaves = {}, defaultdict(list)
    for doc_id, source, text, now in rows:
        field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        leaves[source].append((doc_id is not None, doc_id or 0, digest(field(doc_id), field(text)), digest(field(doc_id), field(now))))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        leaves[source].sort()
        trees[source] = plain_tree([leaf for _, _, leaf, _ in leaves[source]])
    top = plain_tree([trees[s][-1][0] for s in order])
    for k, source in enumerate(order):
        for i, (known, doc_id, leaf, now) in enumerate(leaves[source]):
            ways = [*plain_siblings(trees[source], i), *plain_siblings(top, k)]
            for left, right in ways:
                now = digest(*left, now, *right)
            proof = digest(*(x for left, right in ways for x in left + right))
            yield doc_id if known else None, leaf, trees[source][-1][0], top[-1][0], proof, now


def proofs(spark, rows):
    table = spark.createDataFrame([(*r, "a", 1, "b") for r in rows], SCHEMA.replace("text string", "text string, now string"))
    found = merkle.prove(table, merkle.field_digest(F.col("doc_id"), F.col("text")), merkle.field_digest(F.col("doc_id"), F.col("now")))
    return found.collect()


CASES = {
    "one row": [(1, "a", "x", "y")],
    "one source of 17 rows": [(i, "a", f"é{i}", f"é{i % 9}") for i in range(17)],
    "a tree higher than a task builds, and small ones": [(i, "big", str(i), str(i // 2 * 2)) for i in range(5000)]
    + [(i, f"s{i % 40}", None, None if i % 3 else "") for i in range(300)],
    "NULL and repeated keys, repeated rows, long text": [(None, None, "x", "x"), (3, None, "x", "x"), (3, None, "x", "x"), (3, "", None, "")]
    + [(3, "b", "long " * 300_000, "long")],
}


@pytest.mark.parametrize("name", CASES)
def test_proofs_equal_those_of_a_plain_tree(spark, name):
    got = proofs(spark, CASES[name])
    order = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted((tuple(r)[:6] for r in got), key=order) == sorted(plain_proofs(CASES[name]), key=order)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)


def test_no_rows(spark):
    assert merkle.prove(spark.createDataFrame([], SCHEMA), F.sha2("text", 256)).count() == 0


def test_unchanged_rows_are_verified(spark):
    rows = spark.createDataFrame([(i, None, "t", "", 0, "") for i in range(20)], SCHEMA)
    assert {r["verified"] for r in merkle.prove(rows, merkle.field_digest(F.col("doc_id"))).collect()} == {True}
