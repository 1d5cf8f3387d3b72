"""Byte-level BPE over a whole corpus: each distinct word is encoded once.

Texts are cut into pre-tokens, and a block of texts is described by its distinct
words and, for each text, the word at every position.  The words of all blocks
meet in one shuffle, where each distinct word is encoded by the merge ranks; the
ids go back to the blocks that asked, which put them in place by position.  A
word is shuffled once per block instead of once per occurrence.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from transitflow.llm import textblocks

BLOCK_BYTES = 16 << 20  # of text that share one list of distinct words
_SLICE_BYTES = 4 << 20
_PACKED_WORDS = 1 << 19  # words whose ids travel back together


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _piece_encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in id order, and where each begins."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return np.frombuffer(b"".join(table), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in table])])


def _id_type(path: str) -> str:
    return "<u2" if max(read_ranks(path).values()) < 1 << 16 else "<u4"


def ship(docs: DataFrame, path: str) -> str:
    """Copy a small local file to every executor; the name to find it under."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def _varint(codes: np.ndarray) -> np.ndarray:
    """Seven bits to a byte, the lowest first; the top bit marks that more follow."""
    width = 1 + (codes >= 1 << 7) + (codes >= 1 << 14) + (codes >= 1 << 21)
    at = np.cumsum(width) - width
    out = np.zeros(int(width.sum()), np.uint8)
    for k in range(4):
        has = width > k
        if not has.any():
            break
        out[at[has] + k] = (codes[has] >> (7 * k)) & 0x7F | (width[has] > k + 1) * 0x80
    return out


def _unvarint(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 0x80)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    out = (data[starts] & 0x7F).astype(np.int64)
    for k in range(1, 4):
        has = np.flatnonzero(ends - starts >= k)
        if not len(has):
            break
        out[has] |= (data[starts[has] + k] & 0x7F).astype(np.int64) << (7 * k)
    return out


@dataclass
class _Slice:
    """Some texts of a block, their words as numbers in the block's list, and the words that are new to it."""

    block: int
    keys: pa.Array
    text: textblocks.TextBlock
    codes: np.ndarray
    before: np.ndarray
    first_slot: int
    new_starts: np.ndarray
    new_ends: np.ndarray
    listed: int  # words in the list so far
    mark: int  # of all of them


def _mark(slots: np.ndarray, widths: np.ndarray) -> int:
    """A checksum of a word list that grows with every word."""
    return int(np.sum((slots + 1) * widths))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    number, size, mark, listed = TaskContext.get().partitionId() << 32, 0, 0, textblocks.HashNumbers()
    for batch in batches:
        for start, stop in textblocks.slices(batch.column(1), _SLICE_BYTES):
            text = textblocks.block_of(batch.column(1)[start:stop])
            if size and size + text.size > BLOCK_BYTES:
                number, size, mark, listed = number + 1, 0, 0, textblocks.HashNumbers()
            size += text.size
            starts, before = textblocks.pretokens(text)
            codes, distinct = pd.factorize(textblocks.hashes(text.data, starts[:-1], starts[1:]))
            new = np.flatnonzero(listed.of(distinct) < 0)
            # Frequent words are listed first and so have short numbers.
            new = new[np.argsort(-np.bincount(codes, minlength=len(distinct))[new], kind="stable")]
            first = textblocks.first_of_each(codes, len(distinct))[new]
            slot = len(listed)
            listed.add(distinct[new])
            mark += _mark(np.arange(slot, len(listed)), starts[first + 1] - starts[first])
            yield _Slice(
                number, batch.column(0)[start:stop], text, listed.of(distinct)[codes], before, slot, starts[first], starts[first + 1], len(listed), mark
            )


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for s in _slices(batches):
        width = s.new_ends - s.new_starts
        offsets = np.concatenate([[0], np.cumsum(width)]).astype(np.int32)
        letters = s.text.data[np.repeat(s.new_starts - offsets[:-1], width) + np.arange(offsets[-1])]
        words = pa.Array.from_buffers(pa.binary(), len(width), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        slots = np.arange(s.first_slot, s.first_slot + len(width), dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(width), s.block)), pa.array(slots), words], ["block", "slot", "word"])


def _coded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for s in _slices(batches):
        pack = zstandard.ZstdCompressor(level=1)
        coded = [pack.compress(_varint(s.codes[a:b]).tobytes()) for a, b in zip(s.before[:-1], s.before[1:], strict=True)]
        n = len(coded)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, s.block)), pa.array(np.full(n, s.mark)), pa.array(np.full(n, s.listed)), s.keys, pa.array(coded, pa.binary())],
            ["block", "mark", "listed", "key", "codes"],
        )


def _encoder(ranks_name: str):
    def packed(blocks: list, slots: list, ids: list[bytes]) -> pa.RecordBatch:
        """One row per block: its words' numbers, how many ids each has, and the ids."""
        block, slot = np.concatenate(blocks), np.concatenate(slots)
        order = np.lexsort((slot, block))
        own, first = np.unique(block[order], return_index=True)
        rows = []
        for part in np.split(order, first[1:]):
            rows.append((
                _varint(np.diff(slot[part], prepend=0)).tobytes(),
                _varint(np.array([len(ids[i]) for i in part])).tobytes(),
                b"".join([ids[i] for i in part]),
            ))
        return pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(x, pa.binary()) for x in zip(*rows, strict=True))], ["block", "slots", "widths", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words arrive sorted, so equal ones are neighbours and each is encoded once."""
        name = SparkFiles.get(ranks_name)
        encoding, kind = _piece_encoder(name), _id_type(name)
        last, current, blocks, slots, ids = None, b"", [], [], []
        for batch in batches:
            for word in batch.column(2).to_pylist():
                if word != last:
                    last, current = word, np.array(encoding.encode_ordinary(word.decode()), kind).tobytes()
                ids.append(current)
            blocks.append(batch.column(0).to_numpy())
            slots.append(batch.column(1).to_numpy().astype(np.int64))
            if len(ids) >= _PACKED_WORDS:
                yield packed(blocks, slots, ids)
                blocks, slots, ids = [], [], []
        if ids:
            yield packed(blocks, slots, ids)

    return encode


def _assembler(ranks_name: str, key_type: pa.DataType, decoded: bool):
    def assemble(words: pa.Table, texts: pa.Table) -> pa.Table:
        """One block: its words' ids, put in place by position."""
        name = SparkFiles.get(ranks_name)
        kind = np.dtype(_id_type(name))
        slot, width, flat = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, kind)]
        for slots, widths, ids in zip(*(words.column(c).to_pylist() for c in ("slots", "widths", "ids")), strict=True):
            slot.append(np.cumsum(_unvarint(np.frombuffer(slots, np.uint8))))
            width.append(_unvarint(np.frombuffer(widths, np.uint8)) // kind.itemsize)
            flat.append(np.frombuffer(ids, kind))
        slot, found, flat = np.concatenate(slot), np.concatenate(width), np.concatenate(flat)
        begin, width = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
        # The texts were read twice: both times they must have been the same.
        token_width = np.diff(_token_bytes(name)[1])
        at = np.cumsum(found) - found
        mark = _mark(slot, np.add.reduceat(token_width[flat], at)) if len(flat) else 0
        if not len(texts) or (len(slot), mark) != (pc.max(texts["listed"]).as_py(), pc.max(texts["mark"]).as_py()):
            raise ValueError("the texts changed between two reads; store them in a table before encoding")
        begin[slot], width[slot] = at, found
        unpack = zstandard.ZstdDecompressor()
        out, count = [np.zeros(0, np.int32)], []
        for coded in texts.column("codes").to_pylist():
            codes = _unvarint(np.frombuffer(unpack.decompress(coded), np.uint8))
            n = width[codes]
            out.append(flat[np.repeat(begin[codes] - np.cumsum(n) + n, n) + np.arange(n.sum())].astype(np.int32))
            count.append(len(out[-1]))
        offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(out)))
        columns = {"key": texts.column("key").combine_chunks().cast(key_type), "ids": ids}
        if decoded:
            columns["decoded"] = pa.array([_decoded(x, name) for x in out[1:]], pa.binary())
        return pa.table(columns)

    return assemble


def encode(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """The token ids of every whole text: columns ``key`` and ids, and if asked for decoded, the bytes they stand for.

    The ids equal those of the tiktoken library with its usual split pattern,
    special tokens being ordinary text.  A NULL or empty text has no ids;
    repeated rows and NULL keys give a row each; other columns are ignored.
    ``docs`` is read twice and must give the same rows both times, as a stored
    table does; a difference is noticed and stops the job.
    """
    ranks_name = ship(docs, ranks_file)
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType
    words = (
        source.mapInArrow(_distinct_words, "block long, slot int, word binary")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_encoder(ranks_name), "block long, slots binary, widths binary, ids binary")
    )
    texts = source.mapInArrow(_coded_texts, f"block long, mark long, listed long, key {kind.simpleString()}, codes binary")
    encoded = words.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(
        _assembler(ranks_name, to_arrow_type(kind), decoded), f"key {kind.simpleString()}, ids array<int>" + ", decoded binary" * decoded
    )
    return encoded.withColumnRenamed("key", key)


def _decoded(tokens: np.ndarray, ranks_file: str) -> bytes:
    table, begin = _token_bytes(ranks_file)
    width = np.diff(begin)[tokens]
    return table[np.repeat(begin[tokens] - np.cumsum(width) + width, width) + np.arange(width.sum())].tobytes()


def decode(ids: Column, ranks_name: str) -> Column:
    """The bytes that arrays of token ids stand for, looked up in the table of token bytes.

    ``ranks_name`` is a rank file shipped with :func:`ship`.  A NULL array gives
    NULL, an empty one no bytes.
    """

    @F.arrow_udf("binary")
    def decoded(arrays: pa.Array) -> pa.Array:
        name = SparkFiles.get(ranks_name)
        return pa.array([_decoded(x.values.to_numpy(zero_copy_only=False), name) if x.is_valid else None for x in arrays], pa.binary())

    return decoded(ids)
