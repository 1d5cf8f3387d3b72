"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, forwards and backwards, and gives
every position a probability for each language; a text's probabilities are the
means over all its positions.  It is trained here in numpy by backpropagation
through time on windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.llm import textblocks

UNDETERMINED = "und"
WINDOW = 64
_SLICE_BYTES = 1 << 20
_TOGETHER = 1024  # windows read side by side


@dataclass
class ByteTagger:
    """Weights of both directions: a column per byte for the three gates, and the recurrent matrix.

    Windows lie side by side: bytes are steps x windows, states steps x units x windows.
    """

    languages: list[str]
    inputs: np.ndarray  # 2 x 3h x 256: update gate, reset gate, candidate
    recurrent: np.ndarray  # 2 x 3h x h
    output: np.ndarray  # languages x 2h
    bias: np.ndarray  # languages x 1

    @classmethod
    def random(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> ByteTagger:
        def draw(*shape: int, size: float) -> np.ndarray:
            return (rng.standard_normal(shape) * size).astype(np.float32)

        n = len(languages)
        return cls(
            languages,
            draw(2, 3 * hidden, 256, size=0.3),
            draw(2, 3 * hidden, hidden, size=hidden**-0.5),
            draw(n, 2 * hidden, size=0.3),
            np.zeros((n, 1), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def states(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Both directions' states at every position; ``keep`` collects what backpropagation needs."""
        steps, n = windows.shape
        h = self.recurrent.shape[2]
        windows = windows.astype(np.intp)
        out = np.empty((steps, 2 * h, n), np.float32)
        x, u, rest = np.empty((3 * h, n), np.float32), np.empty((3 * h, n), np.float32), np.empty((h, n), np.float32)
        for way, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            state = np.zeros((h, n), np.float32)
            for t in order:
                np.matmul(self.recurrent[way], state, out=u)
                np.take(self.inputs[way], windows[t], axis=1, out=x, mode="clip")
                gates, new = x[: 2 * h], u[2 * h :]
                gates += u[: 2 * h]
                gates *= 0.5  # the logistic function as a hyperbolic tangent
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5
                if keep is not None:
                    keep.append([way, t, state, gates.copy(), new.copy()])
                new *= gates[h:]
                new += x[2 * h :]
                np.tanh(new, out=new)
                if keep is not None:
                    keep[-1].append(new.copy())
                np.subtract(state, new, out=rest)
                rest *= gates[:h]
                state = out[t, way * h : (way + 1) * h]
                np.add(rest, new, out=state)
        return out

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        score = np.matmul(self.output, states)
        score += self.bias
        np.clip(score, -30, 30, out=score)
        np.exp(score, out=score)
        score /= score.sum(axis=1, keepdims=True)
        return score

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Each position's probability of each language (steps x languages x windows)."""
        return self._softmax(self.states(windows))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross entropy over all positions, and its gradient by backpropagation through time."""
        keep: list = []
        states = self.states(windows, keep)
        steps, _, n = states.shape
        h = self.recurrent.shape[2]
        p = self._softmax(states)
        loss = -np.log(p[:, labels, np.arange(n)] + 1e-9).mean()
        p[:, labels, np.arange(n)] -= 1
        p /= steps * n
        recurrent = np.zeros_like(self.recurrent)
        output = np.matmul(p, states.transpose(0, 2, 1)).sum(axis=0)
        from_output = np.matmul(self.output.T, p)
        to_inputs = np.empty((2, steps, n, 3 * h), np.float32)
        back = np.zeros((h, n), np.float32)
        for i, (way, t, before, gates, u, new) in enumerate(reversed(keep)):
            if i == steps:  # the other direction begins
                back = np.zeros((h, n), np.float32)
            z, r = gates[:h], gates[h:]
            d = from_output[t, way * h : (way + 1) * h] + back
            d_new = d * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([d * (before - new) * z * (1 - z), d_new * u * r * (1 - r)])
            through = np.concatenate([d_gates, d_new * r])
            recurrent[way] += through @ before.T
            to_inputs[way, t] = np.concatenate([d_gates, d_new]).T
            back = d * z + self.recurrent[way].T @ through
        # What each byte value received is added up in one sorted pass.
        order = np.argsort(windows.ravel(), kind="stable")
        values, first = np.unique(windows.ravel()[order], return_index=True)
        inputs = np.zeros_like(self.inputs)
        inputs[:, :, values] = np.add.reduceat(to_inputs.reshape(2, -1, 3 * h)[:, order], first, axis=1).transpose(0, 2, 1)
        return float(loss), [inputs, recurrent, output, p.sum(axis=(0, 2))[:, None]]


def _windows(block: textblocks.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts in windows (steps x windows, zeros after a text's end), each window's length, and how
    many windows come before each text."""
    length = np.diff(block.offsets)
    count = -(-length // WINDOW)
    before = np.concatenate([[0], np.cumsum(count)])
    within = np.arange(before[-1]) - np.repeat(before[:-1], count)
    start = np.repeat(block.offsets[:-1], count) + within * WINDOW
    size = np.minimum(np.repeat(length, count) - within * WINDOW, WINDOW)
    at = start[None, :] + np.arange(WINDOW)[:, None]
    windows = np.take(block.data, at, mode="clip")
    windows[np.arange(WINDOW)[:, None] >= size] = 0
    return windows, size, before


def train(texts: list[str], labels: list[str], hidden: int = 8, rounds: int = 400, batch: int = 256, seed: int = 7) -> ByteTagger:
    """Fit a tagger to labelled pieces of text."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, _, before = _windows(textblocks.block_of(pa.array(texts, pa.string())))
    target = np.repeat([languages.index(x) for x in labels], np.diff(before))
    tagger = ByteTagger.random(languages, hidden, rng)
    if not windows.shape[1] or len(languages) < 2:
        return tagger
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in tagger.parameters()]
    for step in range(1, rounds + 1):
        pick = rng.integers(0, windows.shape[1], batch)
        _, grads = tagger.gradients(windows[:, pick], target[pick])
        rate = 0.02 * min(1.0, 2 * (1 - step / (rounds + 1)))
        for weight, grad, (m, v) in zip(tagger.parameters(), grads, moments, strict=True):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return tagger


def fit(docs: DataFrame, per_language: int = 1500, piece: int = 256, text: str = "text", lang: str = "lang") -> ByteTagger:
    """Train on a bounded sample: about ``per_language`` pieces of ``piece`` characters in each language.

    Rows without a label or a letter are passed over.  Without any labelled
    row there is no language to learn, and the tagger knows none.
    """
    x = F.col(text).cast("string")
    labelled = docs.where(F.col(lang).isNotNull() & x.rlike(r"\p{L}")).select(F.col(lang).alias("lang"), x.alias("text"))
    counts = labelled.groupBy("lang").count()
    # Texts that sort low by hash are taken, as many in a large corpus as in a small one.
    unit = (F.xxhash64("text") / F.lit(float(2**64))) + 0.5
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - piece, F.lit(1))).cast("int") + 1
    taken = labelled.join(F.broadcast(counts), "lang").where(unit * F.col("count") < per_language)
    rows = taken.select("lang", F.substring("text", start, F.lit(piece)).alias("piece")).orderBy("lang", "piece").collect()
    return train([r["piece"] for r in rows], [r["lang"] for r in rows])


def positions(tagger: ByteTagger, text: str) -> Iterator[str]:
    """The likeliest language at every byte of one text."""
    windows, size, _ = _windows(textblocks.block_of(pa.array([text])))
    best = tagger.probabilities(windows).argmax(axis=1)
    for window, n in enumerate(size):
        yield from (tagger.languages[i] for i in best[:n, window])


def pooled(tagger: ByteTagger, texts: pa.Array) -> np.ndarray:
    """Mean position probabilities of every text (texts x languages); an empty text has zeros."""
    out = np.zeros((len(texts), len(tagger.languages)))
    for start, stop in textblocks.slices(texts, _SLICE_BYTES):
        block = textblocks.block_of(texts[start:stop])
        windows, size, before = _windows(block)
        sums = np.zeros((len(size) + 1, len(tagger.languages)))
        for a in range(0, len(size), _TOGETHER):
            p = tagger.probabilities(windows[:, a : a + _TOGETHER])
            for k in np.flatnonzero(size[a : a + _TOGETHER] < WINDOW):
                p[size[a + k] :, :, k] = 0
            sums[a : a + p.shape[2]] = p.sum(axis=0).T
        total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[:-1], axis=0)])
        out[start:stop] = (total[before[1:]] - total[before[:-1]]) / np.maximum(np.diff(block.offsets), 1)[:, None]
    return out


def identify(tagger: ByteTagger, text: Column) -> Column:
    """A struct of lang_pred, the likeliest language of the whole text, and score, its mean probability.

    A text that is NULL or has no letter is ``und`` with score 0.  Ties go to
    the language first in alphabetical order.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        p = pooled(tagger, texts)
        best = p.argmax(axis=1) if len(tagger.languages) else np.zeros(len(p), int)
        names = pa.array([*tagger.languages, UNDETERMINED]).take(pa.array(best))
        score = p.max(axis=1, initial=0.0)
        return pa.StructArray.from_arrays([names, pa.array(np.minimum(score, 1.0))], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(lettered, predict(text)).otherwise(unknown)
