"""Benchmark passages in a corpus, paraphrases included, by latent semantic retrieval.

Passages are TF-IDF vectors over the benchmark's words.  A randomised singular
value decomposition of all of them, whose products with the matrix are summed up
over all partitions, gives the directions that words of related passages share.
A passage with too few of an item's rarest words nearby can't hold the item, so
only those that may hold one are compared with the items.  Pairs with a high
cosine are candidates, and so is every item whose rarest words are near a
passage; they are leaks if the passage has enough of the item's words in the
item's order, and its answer.  The closer the
two are in meaning, the fewer words have to be in order, so an item whose clauses
have changed places is found as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm import textblocks
from transitflow.plans.workspace import stored

STEP = 32  # words between passages, which are two steps long
CONTEXT = 4 * STEP  # words around a passage in which an item is looked for
ITEM_WORDS = 2 * STEP  # longer items are looked for in pieces
LEAST_WORDS = 5  # shorter items are no evidence
ITEM_BLOCK = 4096  # pieces of items searched together
COMPONENTS = 256
RARE_SHARE = 0.15  # of an item's words that must be among its rarest and near a passage
COSINE = 0.5
CLOSE, REORDERED = 0.7, 0.4  # from this cosine on, this share of an item's words in order is enough
WHOLE, PARAPHRASE, ANSWER = 0.75, 0.6, 0.8  # shares of words found in order: of an item, of a reworded one, of its answer
_SLICE_BYTES = 2 << 20
_TOGETHER = 256  # passages multiplied at once
_CELLS = 1 << 18  # of passages and lists of words counted at once
_SLOTS = 1 << 20  # of the table that rules out most words before they are looked up


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    block = textblocks.block_of(texts)
    starts, ends, before = textblocks.words(block)
    return textblocks.hashes(block.data, starts, ends), before


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct integers in order.  For many of them a plain sort takes a fraction of the time of ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Vocabulary:
    """Distinct words, as sorted hashes; a word's place among them is its term."""

    def __init__(self, words: np.ndarray) -> None:
        self.hashes = np.unique(words)
        self._slots = np.zeros(_SLOTS, bool)
        self._slots[self.hashes & np.uint64(_SLOTS - 1)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the known words are, and the term of each."""
        at = np.flatnonzero(self._slots[hashed & np.uint64(_SLOTS - 1)])
        term = np.minimum(np.searchsorted(self.hashes, hashed[at]), len(self) - 1)
        known = self.hashes[term] == hashed[at]
        return at[known], term[known]


def known_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The words of each text (key, text) as terms of four bytes, -1 for a word that the vocabulary lacks: key, terms."""
    held = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in textblocks.slices(batch.column(1), _SLICE_BYTES):
                hashed, before = _hashed_words(batch.column(1)[a:b])
                terms = np.full(len(hashed), -1, np.int32)
                at, term = held.value.find(hashed)
                terms[at] = term
                ends = pa.py_buffer((4 * before).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.Array.from_buffers(pa.binary(), b - a, [None, ends, pa.py_buffer(terms)])], ["key", "terms"])

    return texts.select("key", "text").mapInArrow(look_up, f"key {texts.schema['key'].dataType.simpleString()}, terms binary")


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The terms of some texts one after the other, and how many come before each text."""
    before = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 4)])
    return np.frombuffer(b"".join(x.as_buffer() for x in column), np.int32), before


def term_weights(words: DataFrame, terms: int) -> np.ndarray:
    """Inverse document frequency of each term, counted over every text of ``known_words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms + 1, np.int64)  # the last one counts texts
        for batch in batches:
            for a, b in textblocks.slices(batch.column(0), _SLICE_BYTES):
                term, before = _terms(batch.column(0)[a:b])
                owner = np.repeat(np.arange(b - a), np.diff(before))
                found[:terms] += np.bincount(pd.unique((owner * terms + term)[term >= 0]) % terms, minlength=terms)
                found[terms] += b - a
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["term", "n"])

    counted = words.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # a row per term
    frequency = np.zeros(terms + 1)
    frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return np.log((frequency[-1] + 1) / (frequency[:-1] + 0.5)).clip(0.1).astype(np.float32)


@dataclass
class Items:
    """Pieces of benchmark items: their words, and the vocabulary that they make up."""

    keys: list
    words: list[np.ndarray]
    vocabulary: Vocabulary
    weight: np.ndarray  # of each term

    @cached_property
    def terms(self) -> list[np.ndarray]:
        """The words of each piece as terms."""
        return [self.vocabulary.find(words)[1] for words in self.words]

    def matrix(self, row: np.ndarray, term: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """So many passages as rows of unit length over the terms that they have, and these terms, given each word's row and term."""
        known = term >= 0
        row, term = row[known], term[known]
        present = np.zeros(len(self.vocabulary), bool)
        present[term] = True
        terms, column = np.flatnonzero(present), np.cumsum(present) - 1
        rows = np.zeros((count, len(terms)), np.float32)
        rows.reshape(-1)[row * len(terms) + column[term]] = self.weight[term]
        return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None], terms

    def project(self, passages: list[np.ndarray], basis: np.ndarray) -> np.ndarray:
        """Passages, as terms, times a matrix with a row per term."""
        rows, terms = self.matrix(np.repeat(np.arange(len(passages)), list(map(len, passages))), np.concatenate(passages), len(passages))
        return rows @ basis[terms]


def _together(passages: list) -> Iterator[list]:
    """Few passages at once, since each is a row of numbers."""
    for a in range(0, len(passages), _TOGETHER):
        yield passages[a : a + _TOGETHER]


def _pieces(batch_keys: list, texts: pa.Array) -> tuple[list, list[np.ndarray]]:
    keys, pieces = [], []
    hashed, before = _hashed_words(texts)
    for key, a, b in zip(batch_keys, before[:-1], before[1:], strict=True):
        if b - a < LEAST_WORDS:
            continue
        for start in range(a, max(b - STEP, a + 1), ITEM_WORDS):
            start = max(a, min(start, b - ITEM_WORDS))
            keys.append(key)
            pieces.append(hashed[start : min(start + ITEM_WORDS, b)])
    return keys, pieces


@dataclass
class RareWords:
    """Lists of words of every item, by term, and how many of them must be near a passage that holds the item.

    An item may lack some of its words.  Of so many of its rarest words and a few more, at least the few are there.  A
    reordered item may lack more of them, but its answer is nearly whole, so the words of answers are lists as well, which
    stand after those of all items.
    """

    before: np.ndarray  # how many entries of ``item`` precede those of each term
    item: np.ndarray
    least: np.ndarray  # by item

    @classmethod
    def of(cls, items: Items) -> RareWords:
        terms, owners, least = [], [], []
        for i, words in enumerate(items.words):
            lacking = len(words) - math.ceil(PARAPHRASE * len(words) - 1e-9)
            own = np.unique(items.vocabulary.find(words)[1])
            own = own[np.argsort(-items.weight[own], kind="stable")][: lacking + math.ceil(RARE_SHARE * len(words))]
            terms.append(own)
            owners.append(np.full(len(own), i))
            least.append(max(1, len(own) - lacking))
        for i, words in enumerate(items.words, len(items.words)):
            own = answer_of(words)
            lacking = len(own) - math.ceil(ANSWER * len(own) - 1e-9)
            own = np.unique(items.vocabulary.find(own)[1])
            terms.append(own)
            owners.append(np.full(len(own), i))
            least.append(max(1, len(own) - lacking))
        term = np.concatenate(terms)
        order = np.argsort(term, kind="stable")
        return cls(np.searchsorted(term[order], np.arange(len(items.vocabulary) + 1)), np.concatenate(owners)[order], np.array(least))

    def related(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The passages that may hold an item, and the list that says so, in order, given the terms near each passage."""
        terms, count = len(self.before) - 1, np.diff(self.before)
        use = count[term] > 0
        distinct = _distinct(passage[use] * terms + term[use])
        passage, term = distinct // terms, distinct % terms
        lists = len(self.least)
        found = [(np.zeros(0, np.int64),) * 2]
        # A few passages at once, so that a table of how many words each shares with every list stays small.
        edges = np.arange(0, passage[-1] + 1 if len(passage) else 0, max(1, _CELLS // lists))
        cuts = np.append(np.searchsorted(passage, edges), len(passage))
        for first, a, b in zip(edges, cuts[:-1], cuts[1:], strict=True):
            own = count[term[a:b]]
            entry = np.arange(own.sum()) + np.repeat(self.before[term[a:b]] - np.cumsum(own) + own, own)
            cell = np.repeat((passage[a:b] - first) * lists, own) + self.item[entry]
            shared = np.bincount(cell, minlength=(passage[b - 1] - first + 1) * lists if b > a else 0)
            near, item = np.nonzero(shared.reshape(-1, lists) >= self.least)
            found.append((near + first, item))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def related_passages(texts: DataFrame, items: Items) -> DataFrame:
    """Passages near which enough rare words of an item, or of its answer, are for it to be there: key, the terms at and
    around each, and the numbers of the items whose rare words are.  Texts have a key and their text or ``known_words``."""
    words = texts if "terms" in texts.columns else known_words(texts, items.vocabulary)
    held = texts.sparkSession.sparkContext.broadcast(RareWords.of(items))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = held.value
        for batch in batches:
            for a, b in textblocks.slices(batch.column(1), _SLICE_BYTES):
                terms, before = _terms(batch.column(1)[a:b])
                step_before = np.concatenate([[0], np.cumsum(-(-np.diff(before) // STEP))])
                at = np.flatnonzero(terms >= 0)
                term, owner = terms[at], np.repeat(np.arange(b - a), np.diff(before))[at]
                # A word is near the passages that begin up to two steps before its own step, or one after it.
                passage = (step_before[owner] + (at - before[owner]) // STEP)[:, None] + np.arange(2 - CONTEXT // STEP, 2)
                inside = (passage >= step_before[owner][:, None]) & (passage < step_before[owner + 1][:, None])
                near, item = rare.related(passage[inside], np.broadcast_to(term[:, None], passage.shape)[inside])
                if not len(near):
                    continue
                whole = item < len(rare.least) // 2  # an answer alone makes the passage take part, and no item a candidate
                near, passage = np.unique(near, return_inverse=True)
                listed = np.concatenate([[0], np.cumsum(np.bincount(passage[whole], minlength=len(near)))])
                may_hold = pa.ListArray.from_arrays(pa.array(listed, pa.int32()), pa.array(item[whole], pa.int32()))
                owner = np.searchsorted(step_before, near, "right") - 1
                start = before[owner] + (near - step_before[owner]) * STEP
                begin, end = np.maximum(start - STEP, before[owner]), np.minimum(start + CONTEXT - STEP, before[owner + 1])
                around = [terms[x:y].tobytes() for x, y in zip(begin, end, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b].take(pa.array(owner)), pa.array((start - begin).astype(np.int32)), pa.array(around, pa.binary()), may_hold],
                    ["key", "at", "terms", "items"],
                )

    kind = texts.schema["key"].dataType.simpleString()
    return words.select("key", "terms").mapInArrow(find, f"key {kind}, at int, terms binary, items array<int>")


def _passages(batch: pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
    around = [np.frombuffer(x, np.int32) for x in batch.column("terms").to_pylist()]
    return [x[i : i + 2 * STEP] for x, i in zip(around, batch.column("at").to_pylist(), strict=True)], around


def _summed(words: DataFrame, terms: int, partial) -> np.ndarray:
    """The sum over all partitions of a matrix that ``partial`` makes of some passages, a few rows per group.

    Texts are cut into passages without overlap, so each word counts once.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for a, b in textblocks.slices(batch.column(0), _SLICE_BYTES):
                term, before = _terms(batch.column(0)[a:b])
                length = np.diff(before)
                passages = -(-length // (2 * STEP))
                row = np.repeat(np.cumsum(passages) - passages, length) + (np.arange(len(term)) - np.repeat(before[:-1], length)) // (2 * STEP)
                edges = np.append(np.arange(0, passages.sum(), _TOGETHER), passages.sum())
                cuts = np.searchsorted(row, edges)
                for first, last, x, y in zip(edges[:-1], edges[1:], cuts[:-1], cuts[1:], strict=True):
                    named, part = partial(row[x:y] - first, term[x:y], last - first)
                    total = np.zeros((terms, part.shape[1]), np.float32) if total is None else total
                    total[named] += part
        if total is not None:
            for i in range(0, len(total), 1024):
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([total[i : i + 1024].astype(np.float32).tobytes()])], ["part", "sums"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for batch in parts for x in batch.column("sums"))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.astype(np.float32).tobytes()])], ["part", "sums"])

    rows = words.select("terms").mapInArrow(multiply, "part long, sums binary").groupBy("part").applyInArrow(add, "part long, sums binary").collect()
    return np.frombuffer(b"".join(bytes(r["sums"]) for r in sorted(rows)), np.float32)


def latent_basis(words: DataFrame, items: Items, components: int = COMPONENTS, seed: int = 11) -> np.ndarray:
    """Randomised SVD of the TF-IDF rows of the items and all passages of ``known_words``: the leading right singular vectors."""
    terms, width = len(items.vocabulary), min(components, len(items.vocabulary))
    rng = np.random.default_rng(seed)
    start = rng.standard_normal((terms, width)).astype(np.float32)
    # All items' own directions take part from the start, however rare they are in the corpus: each column but the
    # random ones is a sum of items with random signs, or a single item if there are few.
    mixed = max(1, width - width // 8)
    start[:, :mixed] = 0
    for i, own_terms in enumerate(items.terms):
        (own,), named = items.matrix(np.zeros(len(own_terms), np.int64), own_terms, 1)
        start[named, i % mixed] += own * rng.choice([-1, 1])
    empty = ~start.any(axis=0)
    start[:, empty] = rng.standard_normal((terms, int(empty.sum())))
    sampled = np.linalg.qr(start)[0].astype(np.float32)

    def times(row: np.ndarray, term: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Transposed matrix times matrix times sample, for some passages: the terms that they have, and a row for each."""
        rows, named = items.matrix(row, term, count)
        return named, rows.T @ (rows @ sampled[named])

    own, corpus = np.zeros((terms, width), np.float32), _summed(words, terms, times)
    for pieces in _together(items.terms):
        named, part = times(np.repeat(np.arange(len(pieces)), list(map(len, pieces))), np.concatenate(pieces), len(pieces))
        own[named] += part
    if len(corpus):  # an item counts as much as all passages together
        corpus = corpus.reshape(terms, width)
        own = own + corpus / max(1.0, float(np.sum(sampled * corpus)))
    # The sample and what the matrix makes of it give the singular vectors without another pass (Nystrom's method).
    values, vectors = np.linalg.eigh(sampled.T.astype(np.float64) @ own)
    kept = values > 1e-6 * values[-1]
    root = own @ (vectors[:, kept] / np.sqrt(values[kept]))
    values, vectors = np.linalg.eigh(root.T @ root)
    kept = values > 1e-6 * values[-1]
    return (root @ (vectors[:, kept] / np.sqrt(values[kept]))).astype(np.float32)


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for place in map(places.get, filter(places.__contains__, passage.tolist())):
        hit = free & place
        free = (free + hit | free - hit) & full
    return len(item) - free.bit_count()


def answer_of(item: np.ndarray) -> np.ndarray:
    """The last quarter of an item."""
    return item[-max(3, len(item) // 4) :]


def is_leak(item: np.ndarray, passage: np.ndarray, cosine: float) -> tuple[bool, float]:
    """Whether a passage holds an item, and the share of its words found in order.  A reworded item must have its
    answer, the last quarter of it, nearly whole."""
    share = common_words(item, passage) / len(item)
    if share >= WHOLE or share < (REORDERED if cosine >= CLOSE else PARAPHRASE):
        return share >= WHOLE, share
    answer = answer_of(item)
    return common_words(answer, passage) >= ANSWER * len(answer), share


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold benchmark items: ``key``, ``item``, cosine and the share of the item's words found in order.

    Words are compared in lower case.  Items of fewer than five words are
    passed over; one of more than 64 is found by any piece of 64.  NULL and
    empty texts hold nothing; repeated rows count once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.lower(F.col(text).cast("string")).alias("text")).where(F.col("text").isNotNull())
    wanted = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("item"), F.lower(F.col(item_text)).alias("text")).distinct()
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((texts, "key"), (wanted, "item")))
    # Benchmarks of any size are searched in blocks of bounded size.
    blocks = -(-wanted.agg(F.sum(F.length("text") / 100 + 1)).first()[0] // ITEM_BLOCK) if not wanted.isEmpty() else 0
    leaks = None
    for number in range(int(blocks)):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(int(blocks))) == number).orderBy("item", "text").toArrow()
        keys, pieces = _pieces(rows.column("item").to_pylist(), rows.column("text"))
        if not pieces:
            continue
        vocabulary = Vocabulary(np.concatenate(pieces))
        words = stored(known_words(texts, vocabulary), "benchmark-words")
        items = Items(keys, pieces, vocabulary, term_weights(words, len(vocabulary)))
        basis = latent_basis(words, items)
        found = related_passages(words, items).mapInArrow(_searcher(spark.sparkContext.broadcast((items, basis)), rows.schema.field("item").type), f"key {kind}, item {item_kind}, cosine double, share double")
        leaks = found if leaks is None else leaks.union(found)
    if leaks is None:
        leaks = spark.createDataFrame([], f"key {kind}, item {item_kind}, cosine double, share double")
    return leaks.groupBy("key", "item").agg(F.max("cosine").alias("cosine"), F.max("share").alias("share")).toDF(key, item, "cosine", "share")


def _searcher(held, item_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, basis = held.value
        unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
        wanted = unit(np.concatenate([items.project(pieces, basis) for pieces in _together(items.terms)]))
        for batch in batches:
            for a in range(0, len(batch), _TOGETHER):
                part = batch.slice(a, _TOGETHER)
                passages, around = _passages(part)
                cosine = unit(items.project(passages, basis)) @ wanted.T
                out = []
                candidate = cosine >= COSINE
                may_hold = part.column("items")
                candidate[np.repeat(np.arange(len(part)), may_hold.value_lengths().to_numpy()), may_hold.flatten().to_numpy()] = True
                for p, i in zip(*np.nonzero(candidate), strict=True):
                    leak, share = is_leak(items.terms[i], around[p], cosine[p, i])
                    if leak:
                        out.append((p, items.keys[i], float(cosine[p, i]), share))
                if out:
                    rows, keys, cosines, shares = zip(*out, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(rows)), pa.array(keys, item_type), pa.array(cosines), pa.array(shares)], ["key", "item", "cosine", "share"]
                    )

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    # Keys may be missing or repeated, so a document is its key and the hash of its text.
    document = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("doc")
    leaks = find_leaks(docs.select(document, F.col(text).alias("text")), benchmark, "doc").select("doc").distinct()
    return docs.select(F.struct("*").alias("row"), document).join(leaks, "doc", "left_anti").select("row.*")
