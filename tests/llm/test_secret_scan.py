"""The secret scan against running every rule over every text.  All credentials here are made up."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from transitflow.llm import queries, secret_scan
from transitflow.llm.secret_scan import SecretRule, secret_spans, trigram_query

PIECES = [
    "password", "PassWD", "secret", "Token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "hunter2hunter2", "abc", "AKIA", "AKIAQ2W3E4R5T6Y7",
    "0123456789abcdef" * 2, "deadbeef", "é", "😀", "\n", "xoxb-123456789012", "ghp_" + "a1" * 18, "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl", "K", "ſecret=12345678",
]


def plain(text, rules=secret_scan.RULES):
    """Every rule over the whole text."""
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", rule.flags):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, m.end()))
    return [(rules[k].kind, a, b) for a, k, b in sorted(found)]


def scanned(spark, texts, rules=secret_scan.RULES):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", secret_spans(F.col("text"), rules).alias("s"))
    return [[(s["kind"], s["start"], s["end"]) for s in r["s"]] for r in rows.orderBy("i").collect()]


def test_random_texts_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(3000)]
    found = scanned(spark, texts)
    assert found == [plain(t) for t in texts]
    assert {kind for spans in found for kind, _, _ in spans} >= {"assign", "access", "hex", "github", "slack", "jwt"}


def test_odd_rows(spark):
    far = "word " * 400_000 + "token=abcdefgh"
    assert scanned(spark, [None, "", far, far, "to", "ken=abcdefgh"]) == [[], [], plain(far), plain(far), [], []]
    assert spark.createDataFrame([], "text string").select(secret_spans(F.col("text"))).count() == 0


def test_queries_are_necessary_conditions():
    cases = {
        r"abcd": "abcd", r"(?:ab|cd)ef+g": "cdeffg", r"x?abc{2,3}": "abcc", r"(abc|[0-9]+def)z": "12defz", r"(?i)HeLLo": "hello", r"a.c": "axc",
        r"(?<=key)[a-c]{3}": "keyabc", r"(foo\d+bar)+": "foo1barfoo2bar", r"[^a]bcd$": "xbcd",
    }
    for pattern, text in cases.items():
        query = trigram_query(SecretRule("k", pattern))
        assert re.search(pattern, text)
        assert all(any(all(t.decode() in text for t in alternative) for alternative in clause) for clause in query), pattern
    assert trigram_query(SecretRule("k", "abcd")) == (frozenset([frozenset([b"abc", b"bcd"])]),)
    assert trigram_query(SecretRule("k", "[0-9a-f]{32,}")) == trigram_query(SecretRule("k", "a.c")) == ()


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_stored_documents_equal_a_plain_search(spark, table):
    root = os.path.join(data_dir(), table)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r["doc_id"] or -1, ",".join(f"{k}:{a}:{b}" for k, a, b in plain(r["text"]))) for r in texts)
    rows = queries.document_secrets(spark, root).collect()
    assert sorted((r["doc_id"] or -1, r["spans"]) for r in rows) == want
    assert any(r["n_assign"] for r in rows)
