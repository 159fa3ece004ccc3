import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from corpus_rows import odd_rows, table
from recordflow.llm import queries, scoring


def small_model(rng):
    model = scoring.new_model(rng.integers(1, 50, 64).astype(float), rng.integers(1, 50, scoring.ENDINGS).astype(float))
    return scoring.Model(*[a.astype(np.float64) + rng.normal(0, 0.2, a.shape) for a in model.arrays()])


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    model = small_model(rng)
    ids, want = rng.integers(0, 64 + scoring.ENDINGS, (2, 5, 3))
    want[3:, 1] = -1

    def loss(m):
        h, total = np.zeros((3, scoring.UNITS)), 0.0
        for x, y in zip(ids, want):
            h = m.run(x, h)
            total -= m.log_probs(h[y >= 0], y[y >= 0]).sum()
        return total

    moved = scoring.Model(*[a.copy() for a in model.arrays()])
    speeds = [np.full_like(a, 1e12) for a in model.arrays()]  # so slow that the step shows the gradient
    scoring.learn_window(moved, ids, want, np.zeros((3, scoring.UNITS)), speeds)
    scale = -1e6 / scoring.RATE * math.sqrt((want >= 0).sum())
    for k, (a, b) in enumerate(zip(model.arrays(), moved.arrays())):
        at = np.unravel_index(np.abs(b - a).argmax(), a.shape)
        shifted = [scoring.Model(*[x.copy() for x in model.arrays()]) for _ in range(2)]
        for m, step in zip(shifted, (1e-5, -1e-5)):
            m.arrays()[k][at] += step
        assert (loss(shifted[0]) - loss(shifted[1])) / 2e-5 == pytest.approx((b - a)[at] * scale, rel=1e-3)


def test_probabilities_sum_to_one_and_texts_are_scored_as_a_whole():
    rng = np.random.default_rng(2)
    model = small_model(rng)
    n = 64 + scoring.ENDINGS
    h = rng.normal(0, 1, (1, scoring.UNITS)).repeat(n, 0)
    assert np.exp(model.log_probs(h, np.arange(n))).sum() == pytest.approx(1)
    texts = [rng.integers(0, n, size) for size in (1, 700, 64, 65, 130)]
    for text, got in zip(texts, scoring.score_ids(model, texts)):
        h, last, want = np.zeros((1, scoring.UNITS)), np.array([n]), 0.0
        for i in text:
            h = model.run(last, h)
            last = np.array([i])
            want += model.log_probs(h, last)[0]
        assert got == pytest.approx(want, rel=1e-5)


def test_training_reads_every_token_and_carries_the_state(monkeypatch):
    rng = np.random.default_rng(3)
    words = [b"w%d" % i for i in range(64)]
    vocabulary = scoring.Vocabulary({w: i for i, w in enumerate([*words[:63], scoring.END])}, np.arange(64), np.zeros(64), 64)
    sizes = [0, 1, 15, 16, 17, 900, *rng.integers(0, 60, 150)]
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 63, n)) for n in sizes]
    learned, open_texts = [], {}

    def learn(model, ids, want, h, speeds):
        after = np.zeros_like(h)
        for i, state in enumerate(h[:, 0]):
            own = open_texts.pop(state) if state else []
            assert ids[0, i] == (own[-1] if own else 64 + scoring.ENDINGS)
            own = own + want[want[:, i] >= 0, i].tolist()
            if own[-1] == 63:
                learned.append(own)
            after[i] = learn.last = learn.last + 1
            open_texts[learn.last] = own
        return after

    learn.last = 0
    monkeypatch.setattr(scoring, "learn_window", learn)
    ids = [vocabulary.ids(scoring._words(t))[0].astype(np.uint16).tobytes() for t in texts]
    _, seen = scoring.train_replica(small_model(rng), iter([pd.DataFrame({"ids": i}) for i in (ids[:50], ids[50:])]))
    assert sorted(learned) == sorted(vocabulary.ids(scoring._words(t))[0].tolist() for t in texts)
    assert seen == sum(sizes) + len(sizes)


def check_base(docs, rows, training):
    words = {i: [w.decode() for w in (t or "").encode().lower().split()] + [""] for i, t in docs.items()}
    counts = Counter(w for i, ws in words.items() if training(i) for w in ws)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = words[r["doc_id"]]
        want = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(want, rel=1e-9)


def test_counts_are_exact_with_few_listed_words(spark, monkeypatch):
    monkeypatch.setattr(scoring, "LISTED", 9)
    docs = {r[0]: r[1] for r in odd_rows() if r[0] is not None}
    rows = scoring.score_documents(table(spark, [(i, t, "", "", 1) for i, t in docs.items()]), F.col("doc_id") % 3 > 0).withColumnRenamed("id", "doc_id").collect()
    assert len(rows) == len(docs)
    check_base(docs, rows, lambda i: i % 3 > 0)


def test_odd_rows_and_empty_table(spark):
    assert scoring.score_documents(table(spark, odd_rows()), F.lit(True)).where("score < 0").count() == len(odd_rows())
    assert scoring.score_documents(table(spark, odd_rows()), F.lit(False)).count() == len(odd_rows())
    assert scoring.score_documents(table(spark, []), F.lit(True)).count() == 0


def test_model_beats_word_counts_on_held_out_documents(spark):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(data_dir() + "/documents.parquet").collect()}
    rows = queries.document_scores(spark, data_dir()).collect()
    assert len(rows) == len(docs)
    check_base(docs, rows, lambda i: zlib.crc32(str(i).encode()) % 10 != 0)
    held = [r for r in rows if r["held_out"]]
    base, score, tokens = (sum(r[c] for r in held) for c in ("base_score", "score", "n_tokens"))
    print("log10 per token", base / tokens, score / tokens)
    assert score > base and 50 < len(held) < 150
