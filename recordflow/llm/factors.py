"""Text quality by a factorisation machine.

A text's features are its hashed words, bins of structure statistics and bins of
metadata columns. Every feature has a weight and a short vector; a pair of
features adds the product of their vectors, so "many symbols" can mean one thing
in short texts and another in long ones. The sum over all pairs is half of
(sum of vectors) squared less the sum of squared vectors, which takes time linear
in the number of features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 17
BINS = 16
RANK = 8
# Labelled texts that the machine is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 8000
PASSES, BATCH, RATE, DECAY = 8, 16, 0.1, 1e-4

# Kinds of bytes: other, capital, small or non-ASCII letter, digit, symbol, mark, blank, line end.
_OTHER, _CAPITAL, _SMALL, _DIGIT, _SYMBOL, _MARK, _BLANK, _LINE = range(8)
_KIND = np.full(256, _OTHER, np.uint8)
for _kind, _members in {
    _CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _SMALL: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    _DIGIT: b"0123456789",
    _SYMBOL: b"#$%&*+/<=>@[\\]^_`{|}~",
    _MARK: b"!\"'(),-.:;?",
    _BLANK: b" \t\r\x0b\x0c",
    _LINE: b"\n",
}.items():
    _KIND[list(_members)] = _kind


def structure(text: bytes, words: list[bytes], distinct: int) -> np.ndarray:
    """Statistics of a text, each scaled so that whole numbers part it into bins."""
    again, words = sum(map(eq, words, islice(words, 1, None))), len(words)
    n = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=8)
    letters, size = max(1, n[_CAPITAL] + n[_SMALL]), max(1, len(text))
    lines = Counter(text.split(b"\n")) if n[_LINE] else {text: 1}
    return np.array(
        [
            np.log2(1 + words),
            BINS * n[_CAPITAL] / letters,
            3 * np.log2(1 + 100 * n[_SYMBOL] / size),
            3 * np.log2(1 + 100 * n[_DIGIT] / size),
            3 * np.log2(1 + 100 * n[_MARK] / size),
            letters / max(1, words),
            BINS * distinct / max(1, words),
            3 * np.log2(1 + 30 * again / max(1, words)),
            2 * np.log2(1 + 100 * n[_LINE] / max(1, words)),
            BINS * (1 - len(lines) / max(1, sum(lines.values()))),
        ]
    )


def features(text: str | None, metadata: Sequence[float] = ()) -> tuple[np.ndarray, np.ndarray]:
    """(feature, value) of a whole text; null is empty.

    Words count by the logarithm of their number. ``metadata`` are numbers of
    any size, binned by powers of two; a missing one has its own bin.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.lower().split()
    counts = Counter(words)
    at = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) & ((1 << WORD_BITS) - 1)
    x = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    x /= max(1.0, float(np.sqrt(x @ x)))
    known = np.array([-1.0 if m is None or np.isnan(m) else np.log2(1 + abs(m)) for m in metadata])
    bins = np.clip(np.concatenate([structure(raw, words, len(counts)), known]), -1, BINS - 1).astype(np.int64) + 1
    own = (1 << WORD_BITS) + np.arange(len(bins)) * (BINS + 1) + bins
    return np.append(at, own), np.append(x, np.full(len(own), len(own) ** -0.5, np.float32))


@dataclass(frozen=True)
class Machine:
    """Weights and vectors per feature; ``bias`` alone decides when nothing was learned."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw_score(self, at: np.ndarray, x: np.ndarray) -> float:
        v = self.vectors[at] * x[:, None]
        total = v.sum(0)
        return float(self.bias + self.weights[at] @ x + 0.5 * (total @ total - (v * v).sum()))


def probability(score: float) -> float:
    return float(0.5 * (1 + np.tanh(0.5 * score)))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], columns: int = 0) -> Machine:
    """Learn from (feature, value, label) examples by adaptive gradient steps on the log loss."""
    rng = np.random.default_rng(11)
    size = (1 << WORD_BITS) + (len(structure(b"", [], 0)) + columns) * (BINS + 1)
    good = sum(y for *_, y in examples)
    bias = float(np.log((good + 1) / (len(examples) - good + 1)))
    weights, vectors = np.zeros(size, np.float32), rng.normal(0, 0.05, (size, RANK)).astype(np.float32)
    w_speed, v_speed = np.full(size, 1e-2, np.float32), np.full((size, RANK), 1e-2, np.float32)
    for _ in range(PASSES):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), BATCH):
            w_steps, v_steps, places, slope = [], [], [], 0.0
            machine = Machine(bias, weights, vectors)
            for i in order[start : start + BATCH]:
                at, x, y = examples[i]
                miss = probability(machine.raw_score(at, x)) - y
                v = vectors[at]
                total = x @ v
                w_steps.append(miss * x)
                v_steps.append(miss * x[:, None] * (total - v * x[:, None]))
                places.append(at)
                slope += miss
            places, first = np.unique(np.concatenate(places), return_inverse=True)
            for all_values, speed, steps in ((weights, w_speed, w_steps), (vectors, v_speed, v_steps)):
                g = np.zeros((len(places), *all_values.shape[1:]), np.float32)
                np.add.at(g, first, np.concatenate(steps))
                g += DECAY * all_values[places]
                speed[places] += g * g
                all_values[places] -= RATE * g / np.sqrt(speed[places])
            bias -= RATE * slope / BATCH
    return Machine(bias, weights, vectors)


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", metadata: Sequence[str] = (), rows: int = TRAINING_ROWS
) -> Machine:
    """Fit a machine on at most ``rows`` labelled texts.

    ``labels`` holds 0 or 1 per id; null ids and labels are passed over and of
    contrary labels the higher counts. Of rows that share an id one is used.
    Only the chosen labels travel to the tasks, which turn whole texts into
    features. Without labels every text scores one half.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("l_id")).agg(F.max(label).alias("y"))
    share = 0.9 * rows / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("l_id", F.lit("quality")), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>").alias("metadata"))
    texts = texts.join(F.broadcast(chosen), F.col("id") == F.col("l_id")).groupBy("id").agg(F.min_by(F.struct("text", "metadata"), F.xxhash64("text")).alias("t"), F.max("y").alias("y"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            pairs = [features(t, m) for t, m in zip(f["text"], f["metadata"])]
            yield pd.DataFrame({"id": f["id"].astype(str), "at": [a.tobytes() for a, _ in pairs], "x": [x.tobytes() for _, x in pairs], "y": f["y"]})

    found = texts.select("id", "t.text", "t.metadata", F.col("y").cast("int").alias("y")).mapInPandas(count, "id string, at binary, x binary, y int").collect()
    found.sort(key=lambda r: r["id"])
    return fit([(np.frombuffer(r["at"], np.int64), np.frombuffer(r["x"], np.float32), r["y"]) for r in found], len(metadata))


def score(machine: Machine, text: Column, metadata: Sequence[Column] = ()) -> Column:
    """Probability from 0 to 1 that a text would be labelled 1; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series, *columns: pd.Series) -> pd.Series:
        rows = zip(*columns) if columns else ((),) * len(texts)
        return pd.Series([probability(machine.raw_score(*features(t, m))) for t, m in zip(texts, rows)], dtype="float64")

    return scored(text, *[m.cast("double") for m in metadata])
