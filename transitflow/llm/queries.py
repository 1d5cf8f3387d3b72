"""The corpus operators applied to stored tables: one function (spark, root) per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm import bpe, decontamination, language, line_dedup, near_duplicates, quality, secret_scan, surrogates, token_files, url_rules, vector_search
from transitflow.plans.workspace import fresh_dir
from transitflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as counts and digests."""
    ranks_file = ranks_file or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(read_table(spark, root, "documents"), ranks_file, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenise every document into a stored token table and read each one's place, length and checksum back."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_table(read_table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_token_index(spark, path)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored embeddings nearest to every hundredth one by inner product."""
    vectors = vector_search.scaled_vectors(read_table(spark, root, "embeddings"))
    return vector_search.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, 10)


def _held_out(key: str) -> Column:
    """A fifth of all documents, fixed by their ids, is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every whole document, by a network trained on four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    tagger = language.fit(docs.where(~_held_out("doc_id")))
    return docs.select("doc_id", _held_out("doc_id").alias("held_out"), language.identify(tagger, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each whole document is of good quality, by trees trained on four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    trees = quality.fit(docs, read_table(spark, root, "labels").where(~_held_out("doc_id")))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), quality.score(trees, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


# Which sites of the web crawl are wanted; the longest rule that fits decides.
CRAWL_RULES = (
    url_rules.site_rule("org/", url_rules.ALLOW),
    url_rules.site_rule("example.org/es/", url_rules.BLOCK),
    url_rules.site_rule("example.org/en/1", url_rules.BLOCK),
    url_rules.site_rule("com/fr/", url_rules.ALLOW),
    url_rules.site_rule("com/de/", url_rules.BLOCK),
    *map(url_rules.word_rule, url_rules.UNWANTED),
)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge(pages, CRAWL_RULES).drop("url")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return line_dedup.remove_repeats(read_table(spark, root, "documents")).select("doc_id", "text")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near-duplicates, named by the smallest id in it."""
    docs = read_table(spark, root, "documents")
    groups = near_duplicates.near_duplicate_groups(docs)
    alone = docs.where(F.col("text").isNull()).select("doc_id", F.col("doc_id").alias("group_id"))
    return groups.select(F.col("doc.key").alias("doc_id"), F.col("first.key").alias("group_id")).union(alone)


def documents_with_surrogates(spark: SparkSession, root: str, secret: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced; a real release passes a secret of its own."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents"), secret).select("doc_id", "text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or reworded, with the item."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: how many of the common kinds, a digest of their places, and the places of all."""
    found = read_table(spark, root, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    common = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*common))
    return found.select(
        "doc_id", *map(count, common), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
