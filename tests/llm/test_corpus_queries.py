"""Corpus queries over stored tables against plain Python versions and held-out labels."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitflow.llm import queries, url_rules
from transitflow.sources.tables import read_table


def held_out(doc_id) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_token_index_equals_the_tokenizers_library(spark, sf0001):
    plain = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    want, start = [], 0
    for doc_id, text in read_table(spark, sf0001, "documents").select("doc_id", "text").orderBy("doc_id").collect():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = queries.token_file_index(spark, sf0001).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, got.collect())) == want


def test_languages_of_held_out_documents(spark, sf001):
    found = {r["doc_id"]: r for r in queries.document_languages(spark, sf001).collect()}
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang").collect()
    assert len(found) == len(docs) and all(r["held_out"] == held_out(i) and 0 <= r["score"] <= 1 for i, r in found.items())
    asked = [(lang, found[i]["lang_pred"]) for i, text, lang in docs if held_out(i) and lang and re.search(r"[^\W\d_]", text or "")]
    assert len(asked) > 100 and sum(a == b for a, b in asked) >= 0.97 * len(asked)


def test_quality_of_held_out_documents(spark, sf001):
    found = {r["doc_id"]: r for r in queries.document_quality(spark, sf001).collect()}
    assert all(r["held_out"] == held_out(i) and r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for i, r in found.items())
    labels = read_table(spark, sf001, "labels").where("quality IS NOT NULL").select("doc_id", "quality").collect()
    good, bad = ([found[i]["score"] for i, q in labels if q == wanted and i in found and held_out(i)] for wanted in (1, 0))
    assert good and bad
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert ranked >= 0.9 * len(good) * len(bad)


def plain_verdict(url, rules):
    """Every rule tried on the URL, without an index or an expression of the library's."""
    _, mark, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if mark else ""
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule in rules:
        site, slash, start = rule.name.partition("/")
        if rule.exact:
            fits = (host == site or host.endswith("." + site)) and path.startswith(slash + start)
        else:
            fits = f" {rule.name} " in f" {' '.join(re.findall('[a-z0-9]+', (host + path).lower()))} "
        if fits and (best is None or (-rule.exact, -len(rule.name), rule.name) < (-best.exact, -len(best.name), best.name)):
            best = rule
    return host, path, best.name if best and best.exact else None, best.verdict if best else "allow"


def test_page_verdicts_equal_every_rule_tried(spark, sf001):
    urls = dict(read_table(spark, sf001, "pages").select("page_id", "url").collect())
    for r in queries.page_verdicts(spark, sf001).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain_verdict(urls[r["page_id"]], queries.CRAWL_RULES)


def test_thousands_of_rules_from_a_table(spark):
    """Rules and URLs are made up; the URLs include empty, very long and repeated ones."""
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    sites = {f"{rng.choice(words)}.{rng.choice(words)}/{rng.choice(['', rng.choice(words), rng.choice(words)[:2]])}" for _ in range(4000)}
    rows = [("site", s, rng.choice(["allow", "block"])) for s in sorted(sites)] + [("word", w, "block") for w in words[:20]]
    table = spark.createDataFrame(rows + rows[:5], "kind string, name string, verdict string")
    rules = url_rules.read_rules(table)
    assert len(rules) == len(rows) > 3000

    def url():
        host = ".".join(rng.choices(words, k=rng.randint(1, 3)))
        return f"http://{host if rng.random() < 0.8 else host.upper()}/{'/'.join(rng.choices(words, k=rng.randint(0, 3)))}{rng.choice(['', '?q=bal', '#bal'])}"

    urls = [url() for _ in range(1500)] + [None, "", "://", "no url", "http://bal.bal/" + "x/" * 100_000] + ["http://bal.bal/"] * 3
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()]
    assert got == [plain_verdict(u, rules) for u in urls]
    assert sum(r is not None for _, _, r, _ in got) > 20
    assert url_rules.judge(pages.where("false"), rules).count() == 0


@pytest.mark.parametrize("row", [("host", "a.org/", "block"), ("site", None, "block"), ("word", "a", "maybe")])
def test_broken_rules_are_refused(spark, row):
    with pytest.raises(ValueError, match="no URL rule"):
        url_rules.read_rules(spark.createDataFrame([row], "kind string, name string, verdict string"))


def test_rule_tables_have_a_bound(spark):
    table = spark.range(5).select(F.lit("word").alias("kind"), F.concat(F.lit("w"), "id").alias("name"), F.lit("block").alias("verdict"))
    with pytest.raises(ValueError, match="more than 4"):
        url_rules.read_rules(table, max_rules=4)
