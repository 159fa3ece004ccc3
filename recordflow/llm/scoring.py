"""Score documents with a gated recurrent language model over words.

Word counts come from all training documents. The most frequent words have
their own place in the model; every other word belongs to a class given by its
ending, inside which it is as likely as its count says. The output softmax is
factored: first the class, then the word in it. Training and scoring go through
every window of a text and carry the state from one to the next; only the
back-propagation ends at a window's start.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import ascii_lower, blank_words, stored

UNITS = 16
GROUP = 32  # words in a class of frequent words
HEAD = 1024  # frequent words, END among them
ENDINGS = 32  # classes of the other words
LISTED = 100_000  # at most so many words' counts travel to every task
SMOOTHING = 0.1
END = b""  # no word is empty

BATCH, WINDOW = 256, 16
ROUNDS = 2
RATE = 0.1
SCORED_TOGETHER = 1024
HIGHEST = 80  # keeps exponentials within single precision


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def ending_class(word: bytes) -> int:
    """Class of a word (UTF-8) outside the head, from its last two characters."""
    return zlib.crc32(word.decode("utf-8", "replace")[-2:].encode()) % ENDINGS


@dataclass(frozen=True)
class Model:
    """``inputs`` rows: head words, ending classes, then the start of a text."""

    inputs: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def run(self, ids: np.ndarray, h: np.ndarray) -> np.ndarray:
        """The state after reading one more token per text."""
        x = self.inputs[ids] + self.gates
        g = h @ self.recurrent
        zr = _sigmoid(x[:, : 2 * UNITS] + g[:, : 2 * UNITS])
        n = np.tanh(x[:, 2 * UNITS :] + zr[:, UNITS:] * g[:, 2 * UNITS :])
        return n + zr[:, :UNITS] * (h - n)

    def log_probs(self, h: np.ndarray, ids: np.ndarray, grads: list[np.ndarray] | None = None) -> np.ndarray:
        """Natural log of the probability of ``ids`` after states ``h``: class, and word in class for head words.

        With ``grads``, the gradients of the output weights are added to it
        and those of the states are returned in place of the probabilities.
        """
        heads = len(self.words) // GROUP
        cls = np.where(ids < len(self.words), ids // GROUP, ids - len(self.words) + heads)
        logits = np.minimum(h @ self.classes + self.class_bias, HIGHEST)
        e = np.exp(logits)
        total = e @ np.ones(e.shape[1], e.dtype)
        at = np.arange(len(ids))
        out = logits[at, cls] - np.log(total)
        if grads is not None:
            e /= total[:, None]
            e[at, cls] -= 1
            grads[3] += h.T @ e
            grads[4] += e.sum(0)
            dh = e @ self.classes.T
        # Head words in the order of their class, so that each class is one slice.
        order = np.argsort(cls.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(cls[order], np.arange(heads + 1))
        order = order[: cuts[-1]]
        own, inside = h[order], np.empty((len(order), GROUP), h.dtype)
        slices = [(slice(i, j), slice(c * GROUP, (c + 1) * GROUP)) for c, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
        for rows, block in slices:
            np.matmul(own[rows], self.words[block].T, out=inside[rows])
        logits = np.minimum(inside + self.word_bias.reshape(-1, GROUP)[cls[order]], HIGHEST)
        e = np.exp(logits)
        total = e @ np.ones(GROUP, e.dtype)
        mine = (np.arange(len(order)), ids[order] % GROUP)
        out[order] += logits[mine] - np.log(total)
        if grads is not None:
            e /= total[:, None]
            e[mine] -= 1
            back = np.empty_like(own)
            for rows, block in slices:
                grads[5][block] += e[rows].T @ own[rows]
                grads[6][block] += e[rows].sum(0)
                np.matmul(e[rows], self.words[block], out=back[rows])
            dh[order] += back
        return out if grads is None else dh


def new_model(head_counts: np.ndarray, ending_counts: np.ndarray) -> Model:
    """A model that starts from word frequencies and knows no context yet."""
    rng = np.random.default_rng(7)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    groups = head_counts.reshape(-1, GROUP)
    of_class = np.concatenate([groups.sum(1), ending_counts]) + 1.0
    in_class = np.log((groups + SMOOTHING) / (groups + SMOOTHING).sum(1, keepdims=True)).ravel()
    size = len(head_counts) + ENDINGS + 1
    return Model(
        small(size, 3 * UNITS), small(UNITS, 3 * UNITS), np.zeros(3 * UNITS, np.float32), 0.1 * small(UNITS, len(of_class)),
        np.log(of_class / of_class.sum()).astype(np.float32), 0.1 * small(len(head_counts), UNITS), in_class.astype(np.float32),
    )


def learn_window(model: Model, ids: np.ndarray, want: np.ndarray, h: np.ndarray, speeds: list[np.ndarray]) -> np.ndarray:
    """One step on a window (time by text; ``want`` is -1 past an end); returns the state to go on from."""
    # Inside a window arrays are laid out by time, unit and text, so that each operation runs over whole rows of texts.
    u, by_unit = UNITS, (0, 2, 1)
    halved = np.repeat(np.float32([0.5, 1]), [2 * u, u])  # what the sigmoid of z and r does to its argument
    x = np.multiply((model.inputs.take(ids, 0) + model.gates).transpose(by_unit), halved[:, None], order="C")
    recurrent = np.ascontiguousarray((model.recurrent * halved).T)
    states = np.empty((len(ids) + 1, u, len(h)), h.dtype)
    zr, n, g = np.empty_like(x[:, : 2 * u]), np.empty_like(states[1:]), np.empty_like(states[1:])
    states[0] = h.T
    for t in range(len(ids)):
        through = recurrent @ states[t]
        np.tanh(np.add(x[t, : 2 * u], through[: 2 * u], out=zr[t]), out=zr[t])
        zr[t] += 1
        zr[t] *= 0.5
        g[t] = through[2 * u :]
        np.multiply(zr[t, u:], g[t], out=n[t])
        n[t] += x[t, 2 * u :]
        np.tanh(n[t], out=n[t])
        np.subtract(states[t], n[t], out=states[t + 1])
        states[t + 1] *= zr[t, :u]
        states[t + 1] += n[t]
    z, r = zr[:, :u], zr[:, u:]
    grads = [np.zeros_like(a) for a in model.arrays()]
    real = want >= 0
    d_states = np.zeros((*ids.shape, u), h.dtype)
    d_states[real] = model.log_probs(np.ascontiguousarray(states[1:].transpose(by_unit))[real], want[real], grads)
    d_states = np.ascontiguousarray(d_states.transpose(by_unit))
    # What a change of the state does to each gate, for all times at once.
    to_n = (1 - z) * (1 - n * n)
    to_r = to_n * r
    back = np.stack([(states[:-1] - n) * z * (1 - z), to_r * g * (1 - r), to_r], 1)
    d = np.zeros_like(states[0])
    for t in range(len(ids) - 1, -1, -1):
        d_states[t] += d
        back[t] *= d_states[t]
        np.multiply(d_states[t], z[t], out=d)
        d += model.recurrent @ back[t].reshape(3 * u, -1)
    grads[1] += np.matmul(states[:-1], back.reshape(x.shape).transpose(by_unit)).sum(0)
    np.multiply(d_states, to_n, out=back[:, 2])
    pushed = np.ascontiguousarray(back.reshape(x.shape).transpose(by_unit)).reshape(-1, 3 * u)
    grads[2] += back.sum((0, 3)).ravel()
    read = ids.ravel().astype(np.uint16)  # short integers are sorted in linear time
    order = np.argsort(read, kind="stable")
    read = read[order]
    first = np.flatnonzero(np.diff(read, prepend=-1))
    used = read[first]
    grads[0] = np.add.reduceat(pushed.take(order, 0), first)
    scale = np.float32(1 / np.sqrt(max(1, real.sum())))  # a double would turn whole arrays into doubles
    for k, (a, g, speed) in enumerate(zip(model.arrays(), grads, speeds)):
        g *= scale
        if k:
            speed += g * g
            a -= RATE * g / np.sqrt(speed)
        else:  # only the inputs that were read have a gradient
            speed[used] = faster = speed.take(used, 0) + g * g
            a[used] -= RATE * g / np.sqrt(faster)
    return states[-1].T


@dataclass(frozen=True)
class Vocabulary:
    """Places of the listed words, head first, and what their counts add to a score."""

    place: dict[bytes, int]
    model_id: np.ndarray  # per listed word: its own id or that of its ending class
    log_count: np.ndarray
    head: int

    def ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(model id, place or -1) per word."""
        at = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        out = self.model_id[at]
        for i in np.flatnonzero(at < 0):
            out[i] = self.head + ending_class(words[i])
        return out, at


def _words(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def _texts(frames: Iterator[pd.DataFrame], start: int) -> Iterator[np.ndarray]:
    """``start`` and all tokens of each text."""
    for f in frames:
        for ids in f["ids"]:
            yield np.concatenate([[start], np.frombuffer(ids, np.uint16)]).astype(np.int32)


def train_replica(model: Model, frames: Iterator[pd.DataFrame]) -> tuple[Model, int]:
    """``model`` after one pass over every token of a task's texts, and how many there were.

    Up to ``BATCH`` texts are read side by side, each with its own state. The
    next text takes the place of one that has ended, so long texts hold up none.
    """
    model = Model(*[a.copy() for a in model.arrays()])
    speeds = [np.full_like(a, 1e-2) for a in model.arrays()]
    coming, seen = _texts(frames, len(model.inputs) - 1), 0
    texts, h = [], np.zeros((0, UNITS), np.float32)
    while True:
        fresh = list(islice(coming, BATCH - len(texts)))
        texts += fresh
        if not texts:
            return model, seen
        h = np.concatenate([h, np.zeros((len(fresh), UNITS), np.float32)])
        ids = np.full((WINDOW + 1, len(texts)), -1)
        for i, text in enumerate(texts):
            part = text[: WINDOW + 1]
            ids[: len(part), i] = part
        seen += int((ids[1:] >= 0).sum())
        h = learn_window(model, np.maximum(ids[:-1], 0), ids[1:], h, speeds)
        unread = [i for i, text in enumerate(texts) if len(text) > WINDOW + 1]
        texts, h = [texts[i][WINDOW:] for i in unread], h[unread]


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    blobs = np.stack([np.frombuffer(b, np.float32) for b in rows["weights"]])
    mean = np.average(blobs, axis=0, weights=rows["seen"]).astype(np.float32)
    return pd.DataFrame({"team": [0], "seen": [int(rows["seen"].sum())], "weights": [mean.tobytes()]})


def fit(texts: DataFrame, model: Model) -> Model:
    """Each round every task trains a copy on its whole texts; the copies' mean starts the next."""
    context = texts.sparkSession.sparkContext
    shapes = [a.shape for a in model.arrays()]
    schema = "team int, seen long, weights binary"
    for _ in range(ROUNDS):
        start = context.broadcast(model)

        def replica(frames: Iterator[pd.DataFrame], start=start) -> Iterator[pd.DataFrame]:
            trained, seen = train_replica(start.value, frames)
            if seen:
                blob = np.concatenate([a.ravel() for a in trained.arrays()]).astype(np.float32).tobytes()
                yield pd.DataFrame({"team": [zlib.crc32(blob) % 16], "seen": [seen], "weights": [blob]})

        teams = texts.mapInPandas(replica, schema).groupBy("team").applyInPandas(_average, schema).toPandas()
        if not len(teams):
            break
        flat = np.frombuffer(_average(teams)["weights"][0], np.float32)
        parts = np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
        model = Model(*[p.reshape(s) for p, s in zip(parts, shapes)])
    return model


def score_ids(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Natural-log probability of each whole text, its state carried from window to window."""
    out = np.zeros(len(texts))
    order = np.argsort([-len(t) for t in texts], kind="stable")
    for s in range(0, len(order), SCORED_TOGETHER):
        group = order[s : s + SCORED_TOGETHER]
        lengths = np.array([len(texts[i]) for i in group])
        h = np.zeros((len(group), UNITS), np.float32)
        last = np.full(len(group), len(model.inputs) - 1)
        for w in range(0, lengths[0], 64):
            active = int((lengths > w).sum())
            ids = np.full((min(64, lengths[0] - w), active), -1)
            for i in range(active):
                part = texts[group[i]][w : w + 64]
                ids[: len(part), i] = part
            h, last, states = h[:active], last[:active], []
            for row in ids:
                live = int((row >= 0).sum())  # longest first, so the live texts come first
                h = model.run(last[:live], h[:live])
                last = row[:live]
                states.append(h)
            real = ids >= 0
            got = model.log_probs(np.concatenate(states), ids[real])
            out[group[:active]] += np.bincount(np.nonzero(real)[1], got, active)
    return out


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    Tokens are the lower-cased (A-Z) words and one end of text; null text is
    empty. ``base_score`` is the text's log10 probability by smoothed word
    counts alone, ``score`` that by the model. Both learn from the whole texts of
    all rows for which ``training`` holds. Only ``LISTED`` words travel to the tasks; counts of all others
    are joined by a shuffle.
    """
    spark = docs.sparkSession
    learn = docs.where(training).select(F.col(text).alias("text"))
    words = learn.select(F.explode(blank_words(ascii_lower(F.col("text")))).alias("word"))
    counts = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "lm_counts")
    n_docs = learn.count()
    ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int")
    classes = {r[0]: (r[1], r[2]) for r in counts.groupBy(ending).agg(F.sum("n"), F.count(F.lit(1))).collect()}
    total = sum(c[0] for c in classes.values()) + n_docs
    distinct = sum(c[1] for c in classes.values()) + (n_docs > 0)

    # The least count a listed word must have, from how many words have how large a count.
    step = F.floor(8 * F.log2("n"))
    sizes = sorted(counts.groupBy(step).count().collect(), reverse=True)
    fitting = [r[0] for r, words in zip(sizes, np.cumsum([r[1] for r in sizes])) if words <= LISTED]
    listed = counts.where(step >= (fitting[-1] if fitting else 1 << 30))
    top = [(r["word"].encode(), r["n"]) for r in listed.collect()]
    top = sorted([*top, (END, n_docs)], key=lambda x: (-x[1], x[0]))
    cut = next(i for i, x in enumerate(top) if x[0] == END)
    if cut >= HEAD:  # the end of text always has its own place
        top.insert(HEAD - 1, top.pop(cut))
    head = -(-min(HEAD, len(top)) // GROUP) * GROUP
    tail = np.array([classes.get(c, (0, 0)) for c in range(ENDINGS)], float)
    for w, n in top[:head]:
        if w != END:
            tail[ending_class(w)] -= (n, 1)
    n_top = np.array([n for _, n in top], float)
    model_id = np.array([i if i < head else head + ending_class(w) for i, (w, _) in enumerate(top)])
    vocabulary = Vocabulary({w: i for i, (w, _) in enumerate(top)}, model_id, np.log10(n_top + SMOOTHING), head)
    start = new_model(np.concatenate([n_top[:head], np.zeros(max(0, head - len(top)))]), tail[:, 0])

    sent = spark.sparkContext.broadcast(vocabulary)
    # What a word's own count is divided by inside its ending class.
    share = np.log10(tail[:, 0] + SMOOTHING * (tail[:, 1] + 1))
    kind = docs.schema[doc_id].dataType.simpleString()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = sent.value
        for f in frames:
            rows = []
            for text in f["text"]:
                words = _words(text)
                ids, at = vocabulary.ids(words)
                listed = at[at >= 0]
                outside = ids[ids >= head] - head
                plain = vocabulary.log_count[listed]
                rare = [words[i].decode("utf-8", "replace") for i in np.flatnonzero(at < 0)]
                rows.append((ids.astype(np.uint16).tobytes(), len(words), int((n_top[listed] > 0).sum()), plain.sum(), plain[listed >= head].sum() - share[outside].sum(), rare))
            out = pd.DataFrame(rows, columns=["ids", "n_tokens", "n_known", "base", "in_class", "rare"])
            out.insert(0, "id", f["id"])
            yield out.assign(learn=f["learn"])

    # Each text is cut into words once here; training and scoring read the ids.
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    own = "n_tokens long, n_known long, base double, in_class double"
    texts = texts.mapInPandas(read, f"id {kind}, ids binary, {own}, rare array<string>, learn boolean")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "lm_words")
    model = spark.sparkContext.broadcast(fit(texts.where("learn").select("ids"), start))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            texts = [np.frombuffer(ids, np.uint16).astype(np.int32) for ids in f["ids"]]
            yield f.drop(columns="ids").assign(score=f["in_class"] + score_ids(model.value, texts) / np.log(10))

    scored = texts.select("id", "ids", "n_tokens", "n_known", "base", "in_class", "row").mapInPandas(score, f"id {kind}, {own}, row long, score double")
    rare = texts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"), F.count("n").alias("found"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
