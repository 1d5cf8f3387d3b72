"""Stages of the corpus pipeline, in order and each alone, with odd rows among stored documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from transitflow.plans.workspace import fresh_dir
from transitflow.sources.tables import read_table

# Columns that stages might use for themselves.
EXTRA = ("key", "row", "doc", "hash", "words", "group", "score")


def with_odd_rows(spark, root):
    """Stored documents and made-up ones: the same English words in each, as a text must have a language."""
    docs = read_table(spark, root, "documents")
    english = docs.where("lang = 'en' AND length(text) > 300").orderBy("doc_id").limit(40).select("text").collect()
    words = [w for r in english for w in r["text"].split()]
    item = read_table(spark, root, "benchmark").where("length(text) > 60").orderBy("item_id").first()["text"]
    clean, other = " ".join(words[7:2000:13]), " ".join(words[3:2000:11])
    long = " ".join(words[i * 7919 % len(words)] for i in range(60_000))
    odd = [(None, clean), (None, f"{other} {item}"), (-1, None), (-2, ""), (-3, "?! 12"), (-4, long), (-4, long), (None, None)]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in odd], "doc_id long, text string, lang string, source string, n_chars long")
    return docs.unionByName(rows).withColumns({name: F.lit("kept") for name in EXTRA}), clean, long


def test_all_stages_in_order(spark, sf0001):
    docs, clean, long = with_odd_rows(spark, sf0001)
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{fresh_dir(spark, 'pipeline-test')}"
        stage(spark, docs, sf0001).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == (["doc_id", "ids", "text"] if name == "tokens" else columns), name
        kept[name] = docs.select("doc_id", "text").collect()
    by_language = [r["doc_id"] for r in kept["language"]]
    assert by_language.count(None) == 2 and by_language.count(-4) == 2 and not {-1, -2, -3} & set(by_language)
    stored = read_table(spark, sf0001, "documents").where(F.col("text").rlike(r"\p{L}{3}") & F.col("lang").isNotNull()).count()
    assert len(by_language) - 4 >= 0.98 * stored
    assert len(kept["repeated passages"]) == len(by_language)
    assert [r["doc_id"] for r in kept["near-duplicates"]].count(-4) == 1
    # Both rows without an id are there until the one with the benchmark's item goes.
    assert [r["doc_id"] for r in kept["near-duplicates"]].count(None) == 2
    assert [r["text"] for r in kept["benchmark items"] if r["doc_id"] is None] == [clean]
    assert sorted(map(str, kept["tokens"])) == sorted(map(str, kept["benchmark items"]))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_tables_without_texts(spark, sf0001, name, stage):
    """No rows give no rows; without texts, only the language stage drops anything."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = spark.createDataFrame([(1, None, "en", "s", None), (2, "", None, None, 0), (None, None, None, None, None)], schema)
    assert stage(spark, rows.where("false"), sf0001).count() == 0
    left = sorted((r["doc_id"] or 0, r["text"] or "") for r in stage(spark, rows, sf0001).collect())
    assert left == ([] if name == "language" else [(0, ""), (1, ""), (2, "")])
