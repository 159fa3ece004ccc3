import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from corpus_rows import odd_rows, table
from recordflow.llm import factors, queries


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    machine = factors.Machine(0.3, rng.normal(size=50), rng.normal(size=(50, factors.RANK)))
    at, x = rng.choice(50, 12, replace=False), rng.normal(size=12)
    pairs = sum(machine.vectors[at[i]] @ machine.vectors[at[j]] * x[i] * x[j] for i in range(12) for j in range(i))
    assert machine.raw_score(at, x) == pytest.approx(0.3 + machine.weights[at] @ x + pairs)


def test_pairs_of_words_are_learned_that_single_words_do_not_tell():
    rng = np.random.default_rng(3)
    texts = [(a, b) for a in ("red", "blue") for b in ("round", "square")] * 150
    examples = [(*factors.features(f"{a} {b}"), int((a == "red") == (b == "round"))) for a, b in texts]
    machine = factors.fit([examples[i] for i in rng.permutation(len(examples))])
    assert all((machine.raw_score(at, x) > 0) == y for at, x, y in examples[:4])


def test_odd_rows_and_labels(spark):
    docs = table(spark, odd_rows()).withColumnRenamed("lang", "y").withColumnRenamed("source", "l_id")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60)] + [(3, 1), (3, 0), (None, 1), (200, 0), (201, 1), (7, None), (9999, 1)], "doc_id long, quality int")
    machine = factors.train(docs, labels, metadata=["n_chars"])
    rows = docs.select(factors.score(machine, docs.text, [docs.n_chars]).alias("s")).collect()
    assert len(rows) == len(odd_rows()) and all(0 <= r["s"] <= 1 for r in rows)
    nothing = factors.train(docs, labels.limit(0))
    scores = [r[0] for r in docs.select(factors.score(nothing, docs.text)).collect()]
    assert scores == pytest.approx([0.5] * len(scores), abs=0.05)
    assert table(spark, []).select(factors.score(machine, F.col("text"), [F.col("n_chars")])).count() == 0


def test_the_number_of_fitted_texts_is_bounded(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(factors, "fit", lambda examples, columns: seen.append(len(examples)))
    docs = spark.range(5000).selectExpr("id % 4000 AS doc_id", "concat('text ', id) AS text")
    factors.train(docs, docs.selectExpr("doc_id", "1 AS quality"), rows=500)
    assert 300 < seen[0] <= 500


def test_held_out_labels_are_predicted(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    got = queries.document_worth(spark, data_dir("sf0.1")).join(labels, "doc_id").toPandas()
    held = got[got.held_out]
    assert len(held) > 700 and (held.predicted == held.quality).mean() > 0.98
    assert held.score[held.quality == 0].mean() < 0.1
