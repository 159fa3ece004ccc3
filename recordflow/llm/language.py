"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become hashed counts of one to three letters, weighted by TF-IDF. The
weights are learned with the follow-the-regularised-leader rule under an
elastic-net penalty, which leaves most of them exactly zero, and the scores are
then calibrated with one temperature on rows kept out of the learning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 15
# Labelled rows the classifier is fitted on, shared among the languages and chosen by a hash of their id.
TRAINING_ROWS = 6000
PASSES = 3
UNKNOWN = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(feature, count) over the whole text: hashed runs of one, two and three characters.

    Case is ignored and every character that is not a letter counts as one blank.
    """
    letters = _letters(text)
    total = np.zeros(1 << BITS, np.int64)
    for start in range(0, len(letters), 1 << 20):  # bounded memory for very long texts
        part = letters[start : start + (1 << 20) + 2]
        mine = min(len(part), 1 << 20)
        key = np.zeros(len(part), np.uint32)
        for n in range(3):
            if len(part) <= n:
                break
            key = (key[: len(part) - n] * np.uint32(0x01000193)) ^ (part[n:] + np.uint32(n + 1))
            mixed = (key[:mine] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
            total += np.bincount(mixed, minlength=1 << BITS)
    at = np.flatnonzero(total)
    return at.astype(np.int32), total[at].astype(np.float32)


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, 32 wherever there is no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).copy()
    codes[(codes < 97) | ((codes > 122) & (codes < 170)) | (codes == 215) | (codes == 247) | ((codes >= 0x2000) & (codes < 0x2C00)) | (codes >= 0x1F000) & (codes < 0x1FB00)] = 32
    return codes


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # per feature
    weights: np.ndarray  # feature by language
    bias: np.ndarray
    temperature: float

    def scores(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _features(self.idf, at, counts) @ self.weights[at] + self.bias


def _features(idf: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf[at]
    return x / max(1e-9, float(np.sqrt(x @ x)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray, str]], alpha=0.5, beta=1.0, l1=2e-3, l2=1e-3) -> LanguageModel:
    """Learn from (feature, count, language) examples; every fifth one only sets the temperature."""
    languages = sorted({x[2] for x in examples})
    place = {name: i for i, name in enumerate(languages)}
    size, k = 1 << BITS, len(languages)
    seen = np.zeros(size)
    for at, _, _ in examples:
        seen[at] += 1
    idf = np.log((1 + len(examples)) / (1 + seen)) + 1
    learn = [x for i, x in enumerate(examples) if i % 5 or len(examples) < 20]
    rest = [x for i, x in enumerate(examples) if i % 5 == 0] or learn
    z, n = np.zeros((size + 1, k)), np.zeros((size + 1, k))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(PASSES):
        for at, counts, name in learn:
            at, x = np.append(at, size), np.append(_features(idf, at, counts), 1.0)
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            p = _softmax(x @ w)
            p[place[name]] -= 1
            g = x[:, None] * p[None, :]
            square = g * g
            z[at] = zi + g - (np.sqrt(ni + square) - np.sqrt(ni)) / alpha * w
            n[at] = ni + square
    w = weights(z, n)
    model = LanguageModel(languages, idf, w[:size].astype(np.float32), w[size], 1.0)
    scores = np.array([model.scores(at, counts) for at, counts, _ in rest]).reshape(len(rest), k)
    right = np.array([place[x[2]] for x in rest], int)

    def loss(t: float) -> float:
        return -np.log(_softmax(scores / t)[np.arange(len(rest)), right] + 1e-12).mean() if len(rest) else 0.0

    temperature = min((float(t) for t in np.geomspace(0.02, 20, 121)), key=loss)
    return LanguageModel(languages, idf, model.weights, model.bias, temperature)


def rows_each(sizes: list[int], rows: int) -> int:
    """The most rows that each language can give for ``rows`` in all; what small languages leave goes to the others."""
    share, left = 0, rows
    for i, n in enumerate(sorted(sizes)):
        share = max(1, left // (len(sizes) - i))
        left -= min(n, share)
    return share


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on at most ``rows`` labelled rows (but one of each language), chosen by a hash of their id.

    Each language gives up to an equal share, so that rare ones are learned too.
    Rows with a null language or text are passed over. Tasks turn whole texts
    into counts; the driver receives at most ``rows`` times 2**15 of these.
    Without any labelled row the model knows no language and every
    prediction is ``und``.
    """
    able = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = F.xxhash64(F.col(doc_id), F.lit("language"))
    # Choose ids first, so that sorting moves no text.
    each = rows_each([r["count"] for r in able.groupBy(lang).count().collect()], rows)
    place = F.row_number().over(Window.partitionBy("l").orderBy("o"))
    lowest = able.select(F.col(lang).alias("l"), order.alias("o")).withColumn("place", place).where(F.col("place") <= each)
    bounds = lowest.groupBy("l").agg(F.max("o").alias("bound"))
    if not each:
        return fit([])
    chosen = able.join(F.broadcast(bounds), (able[lang] == bounds["l"]) & (order <= bounds["bound"])).select(F.col(text).alias("text"), F.col(lang).alias("lang"), order.alias("o"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            pairs = [ngram_counts(t) for t in f["text"]]
            yield pd.DataFrame({"o": f["o"], "at": [p[0].tobytes() for p in pairs], "n": [p[1].tobytes() for p in pairs], "lang": f["lang"]})

    found = chosen.mapInPandas(count, "o long, at binary, n binary, lang string").collect()
    found.sort(key=lambda r: (r["o"], r["lang"], r["at"]))
    taken, examples = Counter(), []
    for r in found:
        taken[r["lang"]] += 1
        if taken[r["lang"]] <= each:  # repeated ids share a hash
            examples.append((np.frombuffer(r["at"], np.int32), np.frombuffer(r["n"], np.float32), r["lang"]))
    return fit(examples)


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct (lang_pred, score) for each text; ``und`` with score 1 where it is null or has no letter."""
    result = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.pandas_udf(result)
    def guess(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            if not model.languages or not t or not any(map(str.isalpha, t)):
                out.append((UNKNOWN, 1.0))
                continue
            p = _softmax(model.scores(*ngram_counts(t)) / model.temperature)
            out.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return guess(text)
