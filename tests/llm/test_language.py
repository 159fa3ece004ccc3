import numpy as np

from conftest import data_dir
from corpus_rows import odd_rows, table
from recordflow.llm import language, queries


def test_counts_of_long_texts_do_not_depend_on_where_they_are_cut():
    text = "Abc défg. " * 120_000
    at, n = language.ngram_counts(text)
    codes = language._letters(text)
    assert n.sum() == 3 * len(codes) - 3


def test_learned_weights_are_sparse_and_separate_alphabets():
    rng = np.random.default_rng(0)
    make = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(12))
    examples = [(*language.ngram_counts(make(a)), a) for _ in range(60) for a in ("abcdef", "fghijk", "ñöxyz")]
    model = language.fit(examples)
    assert (model.weights == 0).mean() > 0.9
    hits = [model.languages[int(model.scores(*language.ngram_counts(make(a))).argmax())] == a for _ in range(30) for a in model.languages]
    assert np.mean(hits) > 0.97


def test_odd_rows_and_no_labels(spark):
    docs = table(spark, odd_rows() + [(400, "12 + 34 = 46", "en", "s", 1)])
    model = language.train(docs)
    rows = docs.select("doc_id", language.predict(model, docs.text).alias("g")).collect()
    assert len(rows) == len(odd_rows()) + 1
    assert {r["doc_id"] for r in rows if r["g"]["lang_pred"] == "und"} == {200, 201, 202, 400}
    assert all(0 <= r["g"]["score"] <= 1 for r in rows)
    none = language.train(table(spark, []))
    assert {r[0] for r in docs.select(language.predict(none, docs.text)["lang_pred"]).collect()} == {"und"}


def test_held_out_documents_are_recognised(spark):
    truth = spark.read.parquet(data_dir() + "/documents.parquet").select("doc_id", "lang")
    got = queries.document_languages(spark, data_dir()).join(truth, "doc_id").toPandas()
    known = got[got.held_out & got.lang.notna() & (got.lang_pred != "und")]
    assert len(got) == 1000 and (known.lang == known.lang_pred).mean() > 0.95
    assert abs(known.score.mean() - (known.lang == known.lang_pred).mean()) < 0.06


def test_rare_languages_are_learned(spark):
    assert [language.rows_each(s, 10) for s in ([], [3], [100, 2], [100, 100, 1])] == [0, 10, 8, 5]
    rows = [(i, f"the stone by the river {i}", "en", "s", 1) for i in range(3000)] + [(5000 + i, "el río junto a la piedra", "es", "s", 1) for i in range(5)]
    assert language.train(table(spark, rows), rows=40).languages == ["en", "es"]
