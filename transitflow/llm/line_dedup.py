"""Removal of passages that repeat across a corpus, wherever they begin and end, by winnowing.

A gram is a run of GRAM_WORDS words.  Of all grams that begin within each stretch
of a text, the one whose first word has the smallest hash is kept as a fingerprint, so any
repeated passage of PASSAGE_WORDS words shares a fingerprint with an earlier
occurrence.  From there the match is extended both ways, word by word, and the
later copy is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.plans.workspace import fresh_dir

PASSAGE_WORDS = 50  # repeated runs at least this long are always found
GRAM_WORDS = 25  # repeated runs shorter than this are never deleted
_BLANKS = " \t\n\r\f\v"
_PLACE_BITS = 24  # enough to number a text's words


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _pieces(text: Column) -> Column:
    """The words of a text, each with the blanks before it; blanks at the end are a piece of their own."""
    return F.split(text, r"(?<=\S)(?=\s)")


def _words(text: Column) -> Column:
    """A text's words, one for each of its pieces."""
    return F.split(F.btrim(text, F.lit(_BLANKS)), r"\s+")


def _document(key: Column, text: Column) -> Column:
    # The hash can be NULL, as in stored tables: only equal types are joined without dealing rows out anew.
    return F.struct(key.alias("key"), F.when(text.isNotNull(), F.xxhash64(text)).alias("hash"))


def _least_ahead(values: Column, width: int) -> Column:
    """The least of each value and those after it, ``width`` in all.

    Each step joins three neighbouring spans, so a few steps cover any width.
    """

    def joined(values: Column, step: int, last: int) -> Column:
        return _let(values, lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + step), F.get(v, i + last))))

    span = 1
    while span < width:
        step, last = min(span, width - span), min(2 * span, width - span)
        values = joined(values, step, last)
        span += last
    return values


def fingerprints(words: Column, passage_words: int = PASSAGE_WORDS, gram_words: int = GRAM_WORDS) -> Column:
    """The selected grams of a text's words: structs of gram (its hash), i (the word that begins it) and before.

    ``before`` is where the text had the same gram last, NULL if it is new.
    """

    def found(words: Column) -> Column:
        # Grams rank by their first word.  A gram's place stands in the last digits of its rank and so tells where the least is.
        begins = F.slice(words, F.lit(1), F.greatest(F.size(words) - gram_words + 1, F.lit(0)))
        ranks = F.transform(begins, lambda word, i: F.shiftleft(F.hash(word).cast("long"), _PLACE_BITS) + i)
        places = F.transform(
            F.array_distinct(_least_ahead(ranks, passage_words - gram_words + 1)), lambda rank: F.pmod(rank, F.lit(1 << _PLACE_BITS)).cast("int")
        )
        marks = F.transform(places, lambda i: F.struct(F.xxhash64(F.slice(words, i + 1, F.lit(gram_words))).alias("gram"), i.alias("i")))
        return _let(F.array_sort(marks), with_last)

    def with_last(marks: Column) -> Column:
        def mark(m: Column, j: Column) -> Column:
            last = F.get(marks, j - 1)
            return F.struct(m["gram"].alias("gram"), m["i"].alias("i"), F.when(last["gram"] == m["gram"], last["i"]).alias("before"))

        return F.transform(marks, mark)

    return _let(words, found)


def _stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table that later steps read more than once."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _words_of(docs: DataFrame, dealt: DataFrame, text: str) -> DataFrame:
    """The hashes of the words of some documents (doc), from all rows as they were dealt out."""
    words = _let(F.col("row"), lambda row: F.transform(_words(row[text]), lambda word: F.hash(word)))
    asked = dealt.join(docs.distinct(), "doc").select("doc", words.alias("words"))
    return asked.groupBy("doc").agg(F.any_value("words").alias("words"))


def repeated_runs(texts: DataFrame, dealt: DataFrame, text: str, passage_words: int = PASSAGE_WORDS, gram_words: int = GRAM_WORDS) -> DataFrame:
    """Runs of words that stand in an earlier place as well: doc, and the first and last word of each.

    ``texts`` has the columns doc and text, and ``dealt`` holds the rows they
    come from, partitioned by doc.
    """
    marks = texts.select("doc", F.explode(fingerprints(_words(F.col("text")), passage_words, gram_words)).alias("m")).select("doc", "m.*")
    folder = fresh_dir(texts.sparkSession, "grams")
    marks = _stored(marks, f"{folder}/all")
    # Most grams occur once.  Their bare hashes are counted first, so that what follows deals with the others alone.
    often = marks.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    marks = _stored(marks.join(often, "gram"), f"{folder}/repeated")
    first = marks.groupBy("gram").agg(F.min(F.struct("doc", "i")).alias("first"))
    later = marks.join(first, "gram").where(F.struct("doc", "i") > F.col("first"))
    # Words of two documents that match in step have the same shift; one comparison extends all of them.
    # Within a document a gram is compared with the one before it, so that a short text said over and over has one shift.
    inside = F.col("before").isNotNull()
    pairs = later.select(
        "doc", F.when(inside, F.col("doc")).otherwise(F.col("first.doc")).alias("origin"), (F.col("i") - F.coalesce("before", "first.i")).alias("shift")
    ).groupBy("doc", "origin").agg(F.collect_set("shift").alias("shifts"))
    pairs = _stored(pairs, f"{folder}/pairs")
    own, others = (_words_of(pairs.select(F.col(side).alias("doc")), dealt, text) for side in ("doc", "origin"))
    both = pairs.join(own, "doc").join(others.toDF("origin", "others"), "origin").withColumn("shift", F.explode("shifts"))
    size = F.size("words")
    differs = F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~F.get("words", i).eqNullSafe(F.get("others", i - F.col("shift"))))
    runs = _let(
        F.concat(F.array(F.lit(-1)), differs, F.array(size)),
        lambda d: F.zip_with(F.slice(d, F.lit(1), F.size(d) - 1), F.slice(d, F.lit(2), F.size(d) - 1), lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last"))),
    )
    long = F.filter(runs, lambda run: run["last"] - run["first"] + 1 >= gram_words)
    return both.select("doc", F.explode(long).alias("run")).select("doc", "run.first", "run.last").distinct()


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", passage_words: int = PASSAGE_WORDS, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """All rows and columns of ``docs``, the text without passages that an earlier document or place already has.

    Documents count in ascending order of their keys (NULL first), then by the
    hash of their text; repeated rows are one document and come out alike.
    Words are what stands between blanks.  A later passage goes if it has at
    least ``gram_words`` words, and is sure to be found from ``passage_words``
    on, also inside a line.  Every passage keeps its first occurrence; a text
    whose words all go becomes empty, and NULL and empty texts stay as they are.

    A passage is compared with the first places that have its fingerprints.  If
    such a place holds only a part of the passage, later copies may keep the
    rest.  A text may have up to 16 million words.
    """
    rows = docs.select(F.struct("*").alias("row"), _document(F.col(key), F.col(text)).alias("doc"))
    texts = docs.where(F.col(text).isNotNull()).select(_document(F.col(key), F.col(text)).alias("doc"), F.col(text).alias("text"))
    # Texts are dealt out by document once: for their words, those of the origins, and the cuts.  Rows stay whole so
    # that the three uses share what was dealt.
    dealt = rows.repartition("doc")
    runs = repeated_runs(texts, dealt, text, passage_words, gram_words)
    cuts = runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    joined = dealt.join(cuts, "doc", "left")
    old = F.col("row")[text]
    kept = F.array_join(F.filter(_pieces(old), lambda _, i: ~F.exists("cuts", lambda cut: i.between(cut["first"], cut["last"]))), "")
    # What follows a cut at the start begins with the blank that parted them.
    kept = F.when(F.exists("cuts", lambda cut: cut["first"] == 0), F.regexp_replace(kept, r"\A\s", "")).otherwise(kept)
    cleaned = F.when(F.col("cuts").isNull(), old).otherwise(kept)
    return joined.select(_let(F.col("row"), lambda row: row.withField(f"`{text}`", cleaned)).alias("row")).select("row.*")
