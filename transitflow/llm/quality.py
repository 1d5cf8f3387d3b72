"""Quality scores from statistics of a text, by histogram gradient-boosted trees.

The trees are complete binary trees, flattened into arrays: all rows walk down
all trees together, one level per numpy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitflow.llm import textblocks

_SLICE_BYTES = 4 << 20
_BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".",
    "comma": b",",
    "exclaim": b"!?",
    "symbol": b"#$%&*+<=>@^_~\\/",
    "bar": b"|[]{}()",
    "line": b"\n",
    "blank": b" \t",
}
FEATURES = [
    "bytes", *(f"{name}_share" for name in _BYTE_GROUPS), "non_ascii_share",
    "words", "word_length", "distinct_share", "repeat_share", "long_share", "line_words", "worst_symbols", "worst_upper", "worst_repeat",
]
_PART = 512  # bytes of the stretches that the worst_ features look at


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def features(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text (FEATURES); NULL and empty texts have zeros."""
    out = np.zeros((len(texts), len(FEATURES)))
    for start, stop in textblocks.slices(texts, _SLICE_BYTES):
        block = textblocks.block_of(texts[start:stop])
        data, bounds = block.data[: block.size], block.offsets
        size = np.diff(bounds)
        some = np.maximum(size, 1)
        group = np.full(256, len(_BYTE_GROUPS), np.uint8)
        group[128:] += 1
        for i, members in enumerate(_BYTE_GROUPS.values()):
            group[list(members)] = i
        kinds = group[data]
        names = list(_BYTE_GROUPS)
        shares = [_sums(kinds == i, bounds) / some for i in [*range(len(names)), len(names) + 1]]
        begins, ends, before = textblocks.words(block)
        length = ends - begins
        hashed = textblocks.hashes(block.data, begins, ends)
        count = np.diff(before)
        several = np.maximum(count, 1)
        repeats = np.zeros(len(hashed), bool)
        repeats[1:] = hashed[1:] == hashed[:-1]
        owner = np.repeat(np.arange(len(size)), count)
        new = np.unique(textblocks.mix(hashed + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        distinct = np.bincount(owner[new], minlength=len(size))
        # The worst stretch of a text tells more than its mean when only some lines are junk.
        parts = -(-size // _PART)
        part_before = np.concatenate([[0], np.cumsum(parts)])
        cuts = np.repeat(bounds[:-1] - part_before[:-1] * _PART, parts) + np.arange(part_before[-1]) * _PART
        cuts = np.append(cuts, block.size)
        worst = []
        noisy = np.isin(kinds, [names.index("symbol"), names.index("bar"), names.index("exclaim")])
        repeated = np.zeros(block.size, bool)
        repeated[begins[repeats]] = True
        for flags in (noisy, kinds == names.index("upper"), repeated):
            share = np.append(_sums(flags, cuts), 0)
            top = np.maximum.reduceat(share, np.minimum(part_before[:-1], len(share) - 1))
            worst.append(np.where(parts > 0, top, 0))
        lines = _sums(kinds == names.index("line"), bounds) + 1
        out[start:stop] = np.column_stack([
            size, *shares, count, _sums(length, before) / several, distinct / several, _sums(repeats, before) / several,
            _sums(length > 20, before) / several, count / lines, *worst,
        ])
    return out


@dataclass
class BoostedTrees:
    """Complete trees of one depth: node i's children are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 1.0) -> BoostedTrees:
    """Boost on the logistic loss; splits are searched in histograms of gradients over quantile bins."""
    n, width = x.shape
    mean = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if n else 0.5
    base = float(np.log(mean / (1 - mean)))
    inner, leaves = 2**depth - 1, 2**depth
    out = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not n:
        return out
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)])  # x > edge k: bin > k
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            local = node - first
            best = np.full(count, 1e-6)
            for j in range(width):
                if not len(edges[j]):
                    continue
                cell = local * bins + binned[j]
                gl = np.bincount(cell, g, count * bins).reshape(count, bins).cumsum(axis=1)
                hl = np.bincount(cell, h, count * bins).reshape(count, bins).cumsum(axis=1)
                gt, ht = gl[:, -1:], hl[:, -1:]
                gain = gl**2 / (hl + ridge) + (gt - gl) ** 2 / (ht - hl + ridge) - gt**2 / (ht + ridge)
                gain = gain[:, : len(edges[j])]
                k = gain.argmax(axis=1)
                better = gain[np.arange(count), k] > best
                best = np.where(better, gain[np.arange(count), k], best)
                out.feature[t, first + np.flatnonzero(better)] = j
                out.threshold[t, first + np.flatnonzero(better)] = edges[j][k[better]]
            node = 2 * node + 1 + (x[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.leaf[t] = -rate * np.bincount(leaf, g, leaves) / (np.bincount(leaf, h, leaves) + ridge)
        margin += out.leaf[t, leaf]
    return out


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    x = features(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, len(FEATURES), dtype=np.int32)), pa.array(x.ravel()))


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, key: str = "doc_id", text: str = "text", label: str = "quality") -> BoostedTrees:
    """Train on a bounded sample of about ``most_rows`` labelled documents; rows without a label are passed over."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    share = min(1.0, most_rows / max(known.count(), 1))
    sample = known.where((F.xxhash64("key") / F.lit(float(2**64))) + 0.5 < share)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")
    rows = rows.select("key", "label", _features("text").alias("x")).orderBy("key", "label").toPandas()
    return train(np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES)), rows["label"].to_numpy(float))


def score(trees: BoostedTrees, text: Column) -> Column:
    """The probability that a whole text is good; NULL counts as empty."""

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(trees.predict(features(texts)))

    return predict(text)
