"""Tokenised documents as concatenated id arrays with Elias-Fano document boundaries.

A stored token table has one row per segment: the ids of consecutive documents
in one binary value, two bytes each where the vocabulary allows, and the end of
every document as an Elias-Fano code of about two bits plus log2(ids / documents)
bits.  Segments follow each other in the order of document keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm import textblocks

SEGMENT_BYTES = 8 << 20  # of text per segment; a longer text has one of its own
KNOWN_WORDS = 4_000_000  # remembered per Python worker before it starts afresh
_SAMPLE = 512

SEGMENT_SCHEMA = (
    "part int, segment int, doc_ids array<bigint>, n_ids bigint, low_width int, low binary, high binary, id_width int, ids binary"
)


@dataclass
class EliasFano:
    """Ascending integers: the low bits of each packed, the high parts as gaps in unary."""

    count: int
    low_width: int
    low: np.ndarray  # packed bits
    high: np.ndarray  # packed bits; the i-th one stands at (value >> low_width) + i
    _samples: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        most = int(values[-1]) if n else 0
        width = max(0, (most // max(n, 1)).bit_length() - 1)
        bits = np.zeros((n, width), np.uint8)
        for k in range(width):
            bits[:, k] = values >> k & 1
        high = np.zeros((most >> width) + n + 1, np.uint8)
        high[(values >> width) + np.arange(n)] = 1
        return cls(n, width, np.packbits(bits.ravel()), np.packbits(high))

    def _low_bits(self, first: int, last: int) -> np.ndarray:
        a, b = first * self.low_width, last * self.low_width
        bits = np.unpackbits(self.low[a // 8 : (b + 7) // 8])[a % 8 : a % 8 + b - a].reshape(last - first, self.low_width)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_width, dtype=np.int64))

    def all(self) -> np.ndarray:
        at = np.flatnonzero(np.unpackbits(self.high))[: self.count]
        return (at - np.arange(self.count)) << self.low_width | self._low_bits(0, self.count)

    def select(self, i: int) -> int:
        """The i-th value, reading only the bits between two samples."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        if self._samples is None:  # the byte that holds every 512th one, and the ones before it
            ones = np.cumsum(np.bitwise_count(self.high), dtype=np.uint32)
            byte = np.searchsorted(ones, np.arange(0, self.count, _SAMPLE), "right").astype(np.uint32)
            before = np.where(byte > 0, ones[np.maximum(byte, 1) - 1], 0).astype(np.uint32)
            self._samples = np.stack([byte, before])
        byte, before = (int(x) for x in self._samples[:, i // _SAMPLE])
        while True:
            chunk = np.flatnonzero(np.unpackbits(self.high[byte : byte + _SAMPLE]))
            if i - before < len(chunk):
                at = byte * 8 + int(chunk[i - before])
                return (at - i) << self.low_width | int(self._low_bits(i, i + 1)[0])
            byte, before = byte + _SAMPLE, before + len(chunk)


class WordIds:
    """Token ids of words by their hash, so that a worker encodes a word once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.clear()

    def clear(self) -> None:
        self.numbers = textblocks.HashNumbers()
        self.begin, self.width = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def learn(self, hashed: np.ndarray, words: list[str]) -> None:
        """Encode distinct words that are not known yet."""
        # One call cuts and encodes all words; each keeps its own number.
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        width = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.begin = np.concatenate([self.begin, self.used + np.cumsum(width) - width])
        self.width = np.concatenate([self.width, width])
        self.used += len(ids)
        self.numbers.add(hashed)

    def encode(self, block: textblocks.TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and how many each has."""
        starts, before = textblocks.pretokens(block)
        codes, distinct = pd.factorize(textblocks.hashes(block.data, starts[:-1], starts[1:]))
        if len(self.numbers) + len(distinct) > KNOWN_WORDS:
            self.clear()
        new = np.flatnonzero(self.numbers.of(distinct) < 0)
        if len(new):
            first = textblocks.first_of_each(codes, len(distinct))[new]
            self.learn(distinct[new], [block.piece(a, b).decode() for a, b in zip(starts[first], starts[first + 1], strict=True)])
        at = self.numbers.of(distinct)[codes]
        begin, width = self.begin[at], self.width[at]
        total = np.concatenate([[0], np.cumsum(width)])
        ids = self.ids[np.repeat(begin - total[:-1], width) + np.arange(total[-1])]
        return ids, np.diff(total[before])


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def _segments(tokenizer_name: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(SparkFiles.get(tokenizer_name))
        id_width = 2 if max(known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, stop in textblocks.slices(batch.column(1), SEGMENT_BYTES):
                plain, count = known.encode(textblocks.block_of(batch.column(1)[start:stop]))
                ends = np.cumsum(count + 1)
                ids = np.full(ends[-1], end_id, f"<u{id_width}")
                text = np.ones(len(ids), bool)
                text[ends - 1] = False
                ids[text] = plain
                code = EliasFano.of(ends)
                row = {
                    "part": part, "segment": segment, "doc_ids": batch.column(0)[start:stop].to_pylist(), "n_ids": len(ids),
                    "low_width": code.low_width, "low": code.low.tobytes(), "high": code.high.tobytes(),
                    "id_width": id_width, "ids": ids.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], _ARROW_SEGMENT)
                segment += 1

    return write


_ARROW_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("low_width", pa.int32()),
    ("low", pa.binary()), ("high", pa.binary()), ("id_width", pa.int32()), ("ids", pa.binary()),
])


def write_token_table(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and store them at ``path`` in ascending key order.

    NULL and empty texts hold the end id alone.  A NULL key comes first, and
    rows that share a key are ordered by their text.  Special tokens' strings
    in a text are ordinary text.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(_segments(tokenizer_file.rsplit("/", 1)[-1], end_id), SEGMENT_SCHEMA).write.parquet(path)


def boundaries(row: dict) -> EliasFano:
    """The ends of a stored segment's documents."""
    return EliasFano(len(row["doc_ids"]), row["low_width"], np.frombuffer(row["low"], np.uint8), np.frombuffer(row["high"], np.uint8))


def document_ids(row: dict, i: int) -> np.ndarray:
    """The ids of the i-th document of a stored segment."""
    code = boundaries(row)
    return np.frombuffer(row["ids"], f"<u{row['id_width']}")[code.select(i - 1) if i else 0 : code.select(i)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = boundaries(row).all()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['id_width']}").astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document's place among all ids, its length, and the crc32 of its ids as 32-bit integers."""
    table = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # A few numbers per segment are summed first within a part, then over the parts.
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    over = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(over), F.lit(0)).alias("parts_before"))
    places = table.select("part", "segment", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("segments_before"))
    before = places.join(parts, "part").select("part", "segment", (F.col("parts_before") + F.col("segments_before")).alias("before"))
    # The small side is hashed; the ids themselves stay where they are read if it can be broadcast.
    return table.join(before, ["part", "segment"]).mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
