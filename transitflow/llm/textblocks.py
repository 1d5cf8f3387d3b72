"""Vectorised access to the UTF-8 bytes of a column of texts inside a task.

Arrow hands a task its texts as one byte buffer with offsets.  The functions
here classify characters, cut words and hash them with numpy over that whole
buffer, so no Python object is made for a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
_PAD = 8
_LONG_WORD = 256


@dataclass
class TextBlock:
    """Some texts: their bytes, and where each begins and ends (NULL texts are empty)."""

    data: np.ndarray  # uint8, padded with zeros past the last text
    offsets: np.ndarray  # int64, one more than there are texts

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    def piece(self, start: int, end: int) -> bytes:
        return self.data[start:end].tobytes()


def block_of(texts: pa.Array) -> TextBlock:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not wide and not pa.types.is_string(texts.type):
        texts, wide = texts.cast(pa.large_string()), True
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + _PAD, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return TextBlock(data, offsets - offsets[0])


def slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` of text each; a longer text is a range of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield start, stop
        start = stop


@lru_cache(maxsize=1)
def _class_of_codepoint() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        chars = "".join(map(chr, range(first, last)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for m in regex.finditer(pattern, chars):
                table[first + m.start() : first + m.end()] = kind
    return table


def character_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character each byte belongs to."""
    table = _class_of_codepoint()
    kinds = np.take(np.concatenate([table[:128], np.full(128, OTHER, np.uint8)]), data)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        b = [np.take(data, lead + k, mode="clip").astype(np.int32) for k in range(4)]
        two, three = b[0] < 0xE0, b[0] < 0xF0
        code = np.where(
            two,
            (b[0] & 0x1F) << 6 | b[1] & 0x3F,
            np.where(
                three,
                (b[0] & 0x0F) << 12 | (b[1] & 0x3F) << 6 | b[2] & 0x3F,
                (b[0] & 0x07) << 18 | (b[1] & 0x3F) << 12 | (b[2] & 0x3F) << 6 | b[3] & 0x3F,
            ),
        )
        kind = table[np.minimum(code, 0x10FFFF)]
        kinds[lead] = kind
        kinds[lead + 1] = kind
        for k, more in ((2, ~two), (3, ~three)):
            kinds[lead[more] + k] = kind[more]
    return kinds


def words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters and digits, and how many words come before each text."""
    inside = np.zeros(block.size + 1, bool)
    inside[:-1] = character_classes(block.data)[: block.size] <= NUMBER
    edge = inside.copy()
    edge[1:] ^= inside[:-1]
    # A text's first byte starts a word even where the text before ended in one.
    joint = block.offsets[1:-1]
    joint = np.unique(joint[(joint > 0) & (joint < block.size)])
    joint = joint[inside[joint] & inside[joint - 1]]
    edges = np.flatnonzero(edge)
    if len(joint):
        edges = np.sort(np.concatenate([edges, joint, joint]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, block.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes at a time."""
    at_every_byte = np.ndarray((len(data) - _PAD + 1,), "<u8", data, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    todo = np.flatnonzero(length <= _LONG_WORD)
    done = 0
    while len(todo):
        left = np.minimum(length[todo] - done, 8).astype(np.uint64)
        chunk = at_every_byte[starts[todo] + done]
        chunk &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * np.maximum(left, np.uint64(1)))
        out[todo] = mix(out[todo] ^ chunk)
        done += 8
        todo = todo[length[todo] > done]
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def pretokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts as the byte-level BPE split pattern does: ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.  Gives the start of every piece, with the block's size appended,
    and how many pieces come before each text."""
    size, data = block.size, block.data
    if not size:
        return np.zeros(1, np.int64), np.zeros(len(block.offsets), np.int64)
    kinds = character_classes(data)[:size]
    first = np.zeros(size + 1, bool)
    first[block.offsets] = True  # a text begins here (or all have ended)
    cut = first[:size].copy()
    cut[1:] |= kinds[1:] != kinds[:-1]
    # A run of white space leaves its last character to what follows it in the text.
    after = np.flatnonzero(cut & ~first[:size] & (kinds != SPACE))
    after = after[kinds[after - 1] == SPACE]
    last = after - 1
    wide = (data[last] & 0xC0) == 0x80
    while wide.any():
        last = np.where(wide, last - 1, last)
        wide = (data[last] & 0xC0) == 0x80
    cut[last] = True
    blank = data[last] == 0x20
    cut[after[blank]] = False
    # An apostrophe that begins a piece takes a contraction's letters with it.
    mark = np.flatnonzero((data[:size] == 0x27) & cut)
    mark = mark[(mark + 1 < size)]
    mark = mark[(kinds[mark + 1] == LETTER) & ~first[mark + 1]]
    taken = np.zeros(len(mark), bool)
    for tail in _CONTRACTIONS:
        fits = ~taken & (mark + len(tail) < size)
        for k, letter in enumerate(tail.encode(), 1):
            fits &= data[mark + k] == letter
            if k > 1:
                fits &= ~first[np.minimum(mark + k, size)]
        at = mark[fits]
        cut[at + 1] = False
        cut[at[at + 1 + len(tail) < size] + 1 + len(tail)] = True
        taken |= fits
    starts = np.append(np.flatnonzero(cut), size)
    return starts, np.searchsorted(starts, block.offsets)


def first_of_each(codes: np.ndarray, count: int) -> np.ndarray:
    """Where each of the codes 0 to count - 1 occurs first."""
    first = np.empty(count, np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return first


class HashNumbers:
    """Numbers hashes in the order in which they are added."""

    def __init__(self) -> None:
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._hashes)

    def of(self, hashed: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 where it is new."""
        if not len(self._hashes):
            return np.full(len(hashed), -1)
        at = np.minimum(np.searchsorted(self._hashes, hashed), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashed, self._numbers[at], -1)

    def add(self, hashed: np.ndarray) -> None:
        """Give the next numbers to distinct hashes that have none."""
        order = np.argsort(hashed)
        at = np.searchsorted(self._hashes, hashed[order])
        self._numbers = np.insert(self._numbers, at, len(self._hashes) + order)
        self._hashes = np.insert(self._hashes, at, hashed[order])
