"""Near-duplicate documents by BagMinHash over multisets of five-word shingles.

A shingle that occurs w times has weight w.  Its weight is cut into unit levels,
and a Poisson process over levels and signature slots, drawn from the shingle's
hash alone, scatters points.  Levels are grouped into ranges that double in
length; a point falls into a range first and into a level of it second, and
counts if that level lies below the weight.  The first point in a slot then is
the same in two documents with a probability equal to their weighted Jaccard
similarity.  Signatures are cut into bands, documents that share a band are
compared by their real multisets, and links are closed to groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm import textblocks
from transitflow.operators.components import connected_components
from transitflow.plans.workspace import fresh_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SLOTS, BAND_SLOTS = 64, 4
COUNTED = 8  # one text in so many tells which shingles are common
COMMON = 1 << 20  # shingles at most that are known as common
SPREAD = 1_000  # texts of a shingle that are joined in one place
_SLICE_BYTES = 2 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: textblocks.TextBlock) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Hashes of all runs of five words, how many come before each text, and a digest of each text's words.

    A text with fewer words has one shingle of all its words.  A text without a word has none, and its digest is that
    of its bytes."""
    starts, ends, before = textblocks.words(block)
    hashed = np.concatenate([textblocks.hashes(block.data, starts, ends), np.zeros(SHINGLE_WORDS, np.uint64)])
    count = np.diff(before)
    shingle_count = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    shingle_before = np.concatenate([[0], np.cumsum(shingle_count)])
    at = np.repeat(before[:-1] - shingle_before[:-1], shingle_count) + np.arange(shingle_before[-1])
    end = np.repeat(before[1:], shingle_count)
    out = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        out = textblocks.mix(out + _GOLDEN + np.where(at + k < end, hashed[at + k], np.uint64(0)))
    contents = []
    for i in range(len(count)):
        words = hashed[before[i] : before[i + 1]].tobytes() or b"text" + block.piece(block.offsets[i], block.offsets[i + 1])
        contents.append(hashlib.blake2b(words, digest_size=16).digest())
    return out, shingle_before, contents


def signatures(element: np.ndarray, weight: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """BagMinHash signatures (count x SLOTS) of weighted elements, given each element's document."""
    total = np.bincount(owner, weight, count)
    # Points beyond this are not needed unless a slot stays empty, which is rare.
    limit = (np.log(SLOTS) + 5) / np.maximum(total, 1)
    earliest = np.full(count * SLOTS, np.inf)
    winner = np.zeros(count * SLOTS, np.uint64)
    todo = np.flatnonzero(total > 0)
    while len(todo):
        wanted = np.zeros(count, bool)
        wanted[todo] = True
        which = np.flatnonzero(wanted[owner])
        start, length = 0, 1  # of a range of levels
        while len(which):
            seed = textblocks.mix(element[which] + _GOLDEN * np.uint64(start + 1))
            _scatter(seed, owner[which], weight[which] - start, length, limit, earliest, winner)
            start, length = start + length, max(start + length, 1)
            which = which[weight[which] > start]
        todo = todo[np.isinf(earliest.reshape(count, SLOTS)[todo]).any(axis=1)]
        limit[todo] *= 2
    return winner.reshape(count, SLOTS)


def _scatter(seed, owner, weight, length, limit, earliest, winner) -> None:
    """Draw the points of one range of levels in order of time, up to each document's limit."""
    time = np.zeros(len(seed))
    step = np.uint64(0)
    while len(seed):
        step += np.uint64(1)
        point = textblocks.mix(seed + step * _GOLDEN)
        time = time - np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (SLOTS * length)
        alive = time <= limit[owner]
        seed, owner, weight, time, point = seed[alive], owner[alive], weight[alive], time[alive], point[alive]
        place = textblocks.mix(point)
        level = (place >> np.uint64(32)).astype(np.int64) * length >> 32
        counts = level < weight
        slot = owner[counts] * SLOTS + (place[counts] % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(earliest, slot, time[counts])
        first = earliest[slot] == time[counts]
        winner[slot[first]] = point[counts][first]


def describe(texts: pa.Array) -> pa.Array:
    """Of each text: its digest, its number of shingles, and its signature's bands."""
    content, sizes, bands = [], [], []
    for a, b in textblocks.slices(texts, _SLICE_BYTES):
        block = textblocks.block_of(texts[a:b])
        found, before, own = shingles(block)
        content += own
        size = np.diff(before)
        owner = np.repeat(np.arange(b - a), size)
        codes, _ = pd.factorize(textblocks.mix(found + owner.astype(np.uint64) * _GOLDEN))
        weight = np.bincount(codes)
        first = textblocks.first_of_each(codes, len(weight))
        slots = signatures(found[first], weight, owner[first], b - a).reshape(b - a, SLOTS // BAND_SLOTS, BAND_SLOTS)
        band = np.broadcast_to(np.arange(SLOTS // BAND_SLOTS, dtype=np.uint64), slots.shape[:2])
        for k in range(BAND_SLOTS):
            band = textblocks.mix(band + _GOLDEN + slots[:, :, k])
        sizes.append(size)
        bands += [x if n else [] for x, n in zip(band.astype(np.int64), size, strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array(content, pa.binary()), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int32)), pa.array(bands, pa.list_(pa.int64()))],
        ["content", "size", "bands"],
    )


def multisets(texts: pa.Array) -> pa.Array:
    """Each text's digest and its shingles as sorted 32-bit hashes, the repeats of a shingle told apart."""
    content, packed = [], []
    for a, b in textblocks.slices(texts, _SLICE_BYTES):
        found, before, own = shingles(textblocks.block_of(texts[a:b]))
        content += own
        for i in range(b - a):
            own = np.sort(found[before[i] : before[i + 1]])
            new = np.ones(len(own), bool)
            new[1:] = own[1:] != own[:-1]
            repeat = np.arange(len(own)) - np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
            packed.append(np.sort((textblocks.mix(own + repeat.astype(np.uint64)) >> np.uint64(32)).astype("<u4")).tobytes())
    return pa.StructArray.from_arrays([pa.array(content, pa.binary()), pa.array(packed, pa.binary())], ["content", "shingles"])


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed multisets."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(len(both) - shared, 1)


def _stored(table: DataFrame, path: str) -> DataFrame:
    """Write a table that later steps read more than once."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _links(pairs: DataFrame, contents: DataFrame, similar: float) -> DataFrame:
    """The pairs (a, b) of digests whose texts are similar enough by their whole multisets."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())

    both = pairs.join(contents.toDF("a", "x"), "a").join(contents.toDF("b", "y"), "b")
    return both.where(compared("x", "y") >= similar).select("a", "b")


def _placed(banded: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Banded texts with the component that each belongs to so far."""
    if groups is None:
        return banded.withColumn("component", F.col("content"))
    known = groups.select(F.col("node").alias("content"), "component")
    return banded.join(known, "content", "left").withColumn("component", F.coalesce("component", "content"))


def _crowded(banded: DataFrame) -> DataFrame:
    """The rows whose band holds more than one text, with ``company``: how many texts their text meets in all its bands."""
    met = banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    return met.join(met.groupBy("content").agg(F.sum("n").alias("company")), "content").drop("n")


def _mixed(placed: DataFrame) -> DataFrame:
    """The bands that hold several components."""
    return placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")


def leading_shingles(packed: bytes, common: np.ndarray, seen: np.ndarray, similar: float) -> np.ndarray:
    """The rarest shingles of a text, of which it shares one with every similar text, rarest first.

    All texts order their shingles alike, so two texts that share enough of them share one of the first.  The order
    decides only how many dissimilar texts meet."""
    own = np.frombuffer(packed, "<u4")
    count = np.zeros(len(own), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
        count = np.where(common[at] == own, seen[at], 0)
    return own[np.lexsort((own, count))][: len(own) - math.ceil(similar * len(own) - 1e-9) + 1]


def least_shared(sizes: Column, similar: float) -> Column:
    """How many shingles two texts of ``sizes`` together must share to be similar enough."""
    return F.ceil(sizes * F.lit(similar / (1 + similar)) - F.lit(1e-9))


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most texts have, sorted, and how often each was seen."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["shingle", "n"])

    some = texts.where(F.pmod(F.xxhash64("content"), F.lit(COUNTED)) == 0).select("shingles")
    counted = some.mapInArrow(unpacked, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    rows = counted.orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    shingle, n = rows["shingle"].to_numpy().astype(np.uint32), rows["n"].to_numpy()
    order = np.argsort(shingle)
    return shingle[order], n[order]


def _possible_pairs(texts: DataFrame, similar: float, folder: str) -> DataFrame:
    """All pairs (a, b) of texts of different components that can be similar enough.  ``texts``: content, component, shingles."""
    held = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("shingles").to_pylist()
            found = [leading_shingles(x, *held.value, similar) for x in packed]
            owner = np.repeat(np.arange(len(packed)), [len(x) for x in found])
            rank = np.concatenate([np.zeros(0, np.int32), *(np.arange(len(x), dtype=np.int32) for x in found)])
            shingle = np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int64)
            size = np.array([len(x) // 4 for x in packed], np.int32)[owner]
            named = [batch.column(c).take(pa.array(owner)) for c in ("content", "component")]
            yield pa.RecordBatch.from_arrays([*named, pa.array(size), pa.array(shingle), pa.array(rank)], ["content", "component", "size", "shingle", "rank"])

    leading = texts.mapInArrow(lead, "content binary, component binary, size int, shingle long, rank int")
    leading = _stored(leading, f"{folder}/leading")
    # Of two components, one is not the shingle's largest: its texts look for the others.
    shares = leading.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
    shares = shares.agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("components"))
    places = (F.col("n") / SPREAD).cast("int") + 1
    met = leading.join(shares.where("components > 1").select("shingle", "largest", places.alias("places")), "shingle")
    met = _stored(met, f"{folder}/met")
    columns = ["content", "component", "size", "rank"]
    here = met.select("shingle", F.pmod(F.xxhash64("content"), "places").cast("int").alias("place"), *columns)
    seekers = met.where("component <> largest").select("shingle", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"), F.struct(*columns).alias("s"))
    size, other = F.col("size"), F.col("s.size")
    # Their rarest common shingle leaves room for all the others behind it, in both texts.
    shared = least_shared(size + other, similar)
    fits = (F.col("rank") <= size - shared) & (F.col("s.rank") <= other - shared)
    near = F.least(size, other) >= F.greatest(size, other) * F.lit(similar)
    pairs = here.join(seekers, ["shingle", "place"]).where((F.col("component") != F.col("s.component")) & near & fits)
    return pairs.select(F.greatest("content", "s.content").alias("a"), F.least("content", "s.content").alias("b")).distinct()


def document(key: Column, text: Column) -> Column:
    return F.struct(key.alias("key"), F.xxhash64(text).alias("hash"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILARITY) -> DataFrame:
    """Each distinct document (doc: its key and the hash of its text) with the first document of its group.

    Texts with the same words, in any case, are copies.  Two different texts are linked if the
    weighted Jaccard similarity of their five-word shingles is at least
    ``similar``, and groups are closed over links.  The first document is the
    one with the smallest key (NULL first), then text hash.  Texts without any
    word are copies only of identical ones, and NULL texts stand alone and are
    left out.

    In each band every text is compared with one other, the band's centre, which
    catches a group of thousands of copies with one comparison for each.  Where
    a band still holds several groups, all pairs of its texts that can be similar
    enough are compared, unless they are in one group by then: such a pair
    shares a shingle that is rare in both texts.
    """
    folder = fresh_dir(docs.sparkSession, "near-duplicates")
    described = F.arrow_udf(describe, "content binary, size int, bands array<bigint>")
    texts = docs.where(F.col(text).isNotNull()).select(document(F.col(key), F.col(text)).alias("doc"), F.lower(F.col(text).cast("string")).alias("text"))
    seen = _stored(texts.select("doc", described("text").alias("d")).select("doc", "d.content", "d.size", "d.bands"), f"{folder}/described")

    distinct = seen.groupBy("content").agg(F.any_value("size").alias("size"), F.any_value("bands").alias("bands"))
    banded = _stored(_crowded(distinct.select("content", "size", F.explode("bands").alias("band"))), f"{folder}/bands")

    # The texts to compare are read again: of each, one document that holds it.
    wanted = seen.join(banded.select("content").distinct(), "content").groupBy("content").agg(F.min("doc").alias("doc")).select("doc")
    packed = F.arrow_udf(multisets, "content binary, shingles binary")
    contents = texts.join(wanted, "doc").dropDuplicates(["doc"]).select(packed("text").alias("m")).select("m.content", "m.shingles")
    contents = _stored(contents, f"{folder}/shingles")

    # The centre of a band is the text that meets most others: what a group of copies was made from, or close to it.
    centre = banded.groupBy("band").agg(F.max_by(F.struct("content", "size"), F.struct("company", "content")).alias("c"))
    # Texts whose sizes differ too much can't be similar enough.
    near = F.least("size", "c.size") >= F.greatest("size", "c.size") * F.lit(similar)
    met = banded.join(centre, "band").where((F.col("content") != F.col("c.content")) & near)
    pairs = met.select(F.greatest("content", "c.content").alias("a"), F.least("content", "c.content").alias("b")).distinct()
    links = _stored(_links(pairs, contents, similar), f"{folder}/links")
    groups = None if links.isEmpty() else connected_components(links)

    placed = _placed(banded, groups)
    unsettled = placed.join(_mixed(placed), "band").select("content", "component").distinct()
    pairs = _possible_pairs(unsettled.join(contents, "content"), similar, folder)
    more = _stored(_links(pairs, contents, similar), f"{folder}/more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    named = seen.select("doc", F.col("content").alias("node"))
    if groups is not None:
        named = named.join(groups, "node", "left").select("doc", F.coalesce("component", "node").alias("node"))
    first = named.groupBy("node").agg(F.min("doc").alias("first"))
    return named.distinct().join(first, "node").select("doc", "first")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILARITY) -> DataFrame:
    """The first document of each group, with all its columns; rows with a NULL text all stay."""
    groups = near_duplicate_groups(docs, key, text, similar)
    kept = groups.where(F.col("doc") == F.col("first")).select("doc")
    rows = docs.select(F.struct("*").alias("row"), document(F.col(key), F.col(text)).alias("doc"))
    single = rows.where(F.col("row")[text].isNotNull()).join(kept, "doc").dropDuplicates(["doc"])
    return single.union(rows.where(F.col("row")[text].isNull()).select("doc", "row")).select("row.*")
