"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, root), works on everything its predecessor kept,
and is written as Parquet before the next one reads it.  All but the last return
the columns that they get.

NULL and empty texts go at the first stage, having no language; the later stages
keep them.  Of repeated rows one stays, as they are near-duplicates.  A missing or
repeated doc_id is no reason to go.  Texts of any length are read whole, and an
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm import bpe, decontamination, language, line_dedup, near_duplicates
from transitflow.llm.queries import tokenizer_file
from transitflow.plans.workspace import fresh_dir
from transitflow.sources.tables import read_table

LEAST_CONFIDENCE = 0.4  # of the language; even texts in two languages have more


def in_a_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without letters go, as do those in which no language is likely."""
    found = language.identify(language.fit(docs), F.col("text"))
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= LEAST_CONFIDENCE))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Passages that an earlier document has are cut out; every document stays."""
    return line_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates the first document stays."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark go."""
    return decontamination.without_leaks(docs, read_table(spark, root, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    encoded = bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return encoded.select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", in_a_known_language),
    ("repeated passages", without_repeated_passages),
    ("near-duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = read_table(spark, root, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
