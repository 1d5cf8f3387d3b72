"""A Merkle tree over a dataset, with a proof for every row.

The rows of each source are the leaves of a tree, in key order; the sources'
trees hang under one root.  Sixteen consecutive nodes make a parent, whose
digest is the SHA-256 of theirs, as hexadecimal text.

A parent keeps copies of its hash state from before each of its children.
Whether a changed row would be noticed is then cheap to say: its digest is fed
to the state kept for its place, then its right siblings, and so on upwards;
what stands to its left is never hashed again.

Trees are built a few levels at a time.  One task gets a block of 256 nodes and
gives back one, so that a source with any number of rows is spread over the
cluster, and what travels between tasks is digests only.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from transitflow.operators.network import broadcast_if_small
from transitflow.plans.workspace import fresh_dir

FAN = 16
LEVELS = 2  # levels of a tree that one task builds
BLOCK = FAN**LEVELS


def field_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each written as its length in UTF-8 bytes, ``:`` and its text, or ``-`` if NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Subtree:
    """Some levels over a run of neighbouring nodes.

    ``levels`` says how many; None builds up to a single node.
    """

    def __init__(self, nodes: list[bytes], levels: int | None) -> None:
        self.rows: list[list[bytes]] = [nodes]
        self._before: list[list[hashlib._Hash]] = []  # per level, the parent's state from before each child
        while len(self.rows[-1]) > 1 if levels is None else len(self._before) < levels:
            states, parents = [], []
            for start in range(0, len(self.rows[-1]), FAN):
                state = hashlib.sha256()
                for child in self.rows[-1][start : start + FAN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self._before.append(states)
            self.rows.append(parents)

    @property
    def top(self) -> bytes:
        return self.rows[-1][0]

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """For each level from a node upwards, the digests to its left and to its right under the same parent."""
        found = []
        for row in self.rows[:-1]:
            start = place - place % FAN
            found.append((b"".join(row[start:place]), b"".join(row[place + 1 : start + FAN])))
            place //= FAN
        return found

    def folded(self, place: int, digest: bytes) -> bytes:
        """The top as it would be with another digest in a node's place."""
        for row, states in zip(self.rows, self._before):
            state = states[place].copy()
            state.update(digest)
            state.update(b"".join(row[place + 1 : place - place % FAN + FAN]))
            digest, place = state.hexdigest().encode(), place // FAN
        return digest


@dataclass
class Above:
    """The way from a subtree to the root: at each level the state with the left siblings in it, and the right ones."""

    states: list[tuple[hashlib._Hash, bytes]]
    siblings: bytes

    @classmethod
    def of(cls, lefts: list[str], rights: list[str]) -> Above:
        pairs = [(a.encode(), b.encode()) for a, b in zip(lefts, rights)]
        return cls([(hashlib.sha256(left), right) for left, right in pairs], b"".join(a + b for a, b in pairs))

    def folded(self, digest: bytes) -> bytes:
        for before, right in self.states:
            state = before.copy()
            state.update(digest)
            state.update(right)
            digest = state.hexdigest().encode()
        return digest


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Rows with ``rank``, their place from 0 in their tree, and ``total``, how many rows that has.

    Rows are sorted over the whole cluster and written; places count within a
    written part first and then over the few numbers that the parts give.
    """
    spread = rows.withColumn("any", F.monotonically_increasing_id())  # rows that are equal may part
    ordered = spread.repartitionByRange("tree", *order, "any").sortWithinPartitions("tree", *order, "any").drop("any")
    ordered = ordered.withColumn("at", F.monotonically_increasing_id())
    ordered.write.parquet(folder)
    written = rows.sparkSession.read.schema(ordered.schema).parquet(folder).withColumn("part", F.shiftright("at", 33))
    parts = written.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    placed = written.join(broadcast_if_small(shifts), ["tree", "part"])
    return placed.withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _block_of(rows: pa.Table) -> tuple[pa.Table, Subtree]:
    rows = rows.sort_by("rank")
    levels = LEVELS if rows["total"][0].as_py() > BLOCK else None
    return rows, Subtree([d.encode() for d in rows["digest"].to_pylist()], levels)


_NODES = "tree string, rank long, total long, digest string"


def _top(rows: pa.Table) -> pa.Table:
    """The node above a block."""
    rows, subtree = _block_of(rows)
    return pa.table({
        "tree": rows["tree"].slice(0, 1), "rank": [rows["rank"][0].as_py() // BLOCK],
        "total": [-(-rows["total"][0].as_py() // BLOCK)], "digest": [subtree.top.decode()],
    })


_WAYS = "tree string, rank long, lefts array<string>, rights array<string>, subroot string, root string"


def _ways_below(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The ways to the root of a block's nodes, from that of the node above them."""
    rows, subtree = _block_of(rows)
    way = above.to_pylist()[0]
    own = [subtree.siblings(i) for i in range(len(rows))]
    texts = pa.list_(pa.string())
    return pa.table({
        "tree": rows["tree"], "rank": rows["rank"],
        "lefts": pa.array([[left.decode() for left, _ in x] + way["lefts"] for x in own], texts),
        "rights": pa.array([[right.decode() for _, right in x] + way["rights"] for x in own], texts),
        "subroot": pa.array([way["subroot"]] * len(rows), pa.string()), "root": pa.array([way["root"]] * len(rows), pa.string()),
    })


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("rank") / BLOCK).alias("block"))


def _above(ways: DataFrame) -> GroupedData:
    """Grouped so that each block's nodes meet the way of the node above them."""
    return ways.groupBy("tree", F.col("rank").alias("block"))


def _tops(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Ever smaller tables: the tops of the nodes' blocks, their tops, and so on until each tree has one node."""
    most, found = nodes.agg(F.max("total")).first()[0] or 0, []
    while not found or most > 1:
        path = f"{folder}/{len(found)}"
        _blocks(nodes.select("tree", "rank", "total", "digest")).applyInArrow(_top, _NODES).write.parquet(path)
        nodes = nodes.sparkSession.read.schema(_NODES).parquet(path)
        found.append(nodes)
        most = -(-most // BLOCK)
    return found


def _descend(tables: list[DataFrame], ways: DataFrame) -> DataFrame:
    """From the ways of the last table's nodes to those of the first one's."""
    for nodes in reversed(tables[:-1]):
        ways = _blocks(nodes).cogroup(_above(ways)).applyInArrow(_ways_below, _WAYS)
    return ways


def _proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
    rows, subtree = _block_of(rows)
    way = above.to_pylist()[0]
    upwards = Above.of(way["lefts"], way["rights"])
    proofs, roots = [], []
    for i, (leaf, found) in enumerate(zip(rows["digest"].to_pylist(), rows["found"].to_pylist())):
        proof = hashlib.sha256(b"".join(left + right for left, right in subtree.siblings(i)))
        proof.update(upwards.siblings)
        proofs.append(proof.hexdigest())
        roots.append(upwards.folded(subtree.folded(i, (found or leaf).encode())).decode())
    same = [way["root"]] * len(rows)
    return pa.table({
        "key": rows["key"], "leaf": rows["digest"], "subroot": pa.array([way["subroot"]] * len(rows), pa.string()),
        "root": pa.array(same, pa.string()), "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string()),
        "verified": pa.array([a == b for a, b in zip(roots, same)], pa.bool_()),
    })


def prove(rows: DataFrame, leaf: Column, found: Column | None = None, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Build the tree over all rows and check each row's digest against its root.

    ``leaf`` is a row's digest (see :func:`field_digest`) and ``found``
    the digest of what is stored now, NULL or absent if that is the same.  One
    row comes back for each: its key, leaf, subroot (the top of its source's
    tree), root, proof_sha256 (the digest of its siblings' digests, from the
    leaf to the root and left to right), folded_root (what the root would be
    with ``found``) and verified, whether that is still the root.

    Leaves stand by key and those of equal keys by digest; NULL keys and the
    NULL source come first, and a repeated row is a leaf each time.  A lone
    leaf is its source's top, and a lone source's top the root.  No rows give
    no rows.  Other columns are ignored.
    """
    spark, folder = rows.sparkSession, fresh_dir(rows.sparkSession, "merkle")
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # orders NULL first
    named = rows.select(
        tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), (F.lit(None) if found is None else found).cast("string").alias("found")
    )
    leaves = _numbered(named, ["key", "digest"], f"{folder}/leaves")
    tables = _tops(leaves, f"{folder}/tops")
    subroots = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    subroots = _numbered(subroots, ["of"], f"{folder}/subroots")
    above = _tops(subroots, f"{folder}/above")
    nothing = F.array().cast("array<string>")
    root = above[-1].select("tree", "rank", nothing.alias("lefts"), nothing.alias("rights"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    ways = _descend([subroots.select("tree", "rank", "total", "digest"), *above], root)
    sources = subroots.select("rank", "of", F.col("digest").alias("top")).join(ways.drop("tree", "subroot"), "rank")
    ways = sources.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("rank"), "lefts", "rights", F.col("top").alias("subroot"), "root")
    ways_path = f"{folder}/ways"
    _descend(tables, ways).write.parquet(ways_path)
    ways = spark.read.schema(_WAYS).parquet(ways_path)
    kind = named.schema["key"].dataType.simpleString()
    result = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _blocks(leaves).cogroup(_above(ways)).applyInArrow(_proofs, result).withColumnRenamed("key", key)
