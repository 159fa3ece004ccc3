import math
import re
from collections import Counter

import numpy as np
import pytest

from conftest import data_dir
from corpus_rows import odd_rows, table
from recordflow.llm import queries, treap

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, most=20):
    """Scores of all documents for each item."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for (i, c), size in zip(counts, sizes):
            m = 75 + (25 * size * n_docs // n_terms if n_terms else 0)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in plain_terms(text) if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, k + 1, i, -s) for k, (s, _, _, i) in enumerate(sorted(scored)[:most])]
    return sorted(out, key=str)


@pytest.mark.parametrize("opened", [256, 3])
def test_tree_finds_the_best_columns_of_a_grid(monkeypatch, opened):
    monkeypatch.setattr(treap, "OPENED_TOGETHER", opened)
    rng = np.random.default_rng(4)
    for rows, columns in ((1, 1), (3, 50), (70, 9), (40, 300)):
        grid = rng.integers(1, 999, (rows, columns)) * (rng.random((rows, columns)) < 0.3)
        grid[0, 0] = 5
        at = np.nonzero(grid)
        tree = treap.Tree.unpack(*treap.pack(*at, grid[at]))
        for _ in range(5):
            asked = rng.choice(rows, min(rows, 4), replace=False)
            weights = rng.integers(1, 9, len(asked))
            sums = weights @ grid[asked]
            found, scores = tree.best(asked, weights, 7, 0)
            least = max(1, np.sort(sums)[-7] if columns >= 7 else 0)
            assert sorted(found) == np.flatnonzero(sums >= least).tolist() and (scores == sums[found]).all()


@pytest.mark.parametrize("rows_each", [4096, 7])
def test_search_equals_scoring_every_document(spark, monkeypatch, rows_each):
    monkeypatch.setattr(treap, "SEGMENT_ROWS", rows_each)
    rows = odd_rows()
    items = [(1, "the stone river ÉVIDENT évident"), (2, rows[3][1]), (3, "nothing-known here"), (4, None), (5, ""), (6, "lamp lamp, 4711"), (6, "lamp lamp, 4711"), (None, "garden 🙂"), (8, rows[88][1])]
    docs = table(spark, rows).withColumnRenamed("lang", "search").withColumnRenamed("source", "score")
    got = treap.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    want = plain_search([r[:2] for r in rows], list(dict.fromkeys(items)))
    assert sorted(map(tuple, got.collect()), key=str) == want and len({w[0] for w in want}) > 4


def test_searches_in_several_blocks_give_the_same(spark, monkeypatch):
    docs, items = table(spark, odd_rows()), spark.createDataFrame([(i, f"stone lamp {i} garden") for i in range(9)], "item_id long, text string")
    whole = sorted(treap.search(docs, items, 5).collect())
    monkeypatch.setattr(treap, "TERMS_TOGETHER", 30)
    assert sorted(treap.search(docs, items, 5).collect()) == whole and len(whole) == 45


def test_a_task_holds_few_segments_at_once(spark, monkeypatch):
    monkeypatch.setattr(treap, "SEGMENT_ROWS", 1)
    held, answer = [], treap._answer

    def watched(segments, *rest):
        sizes = segments.coalesce(1).select("ids").mapInPandas(lambda frames: (f.assign(n=len(f))[["n"]] for f in frames), "n long")
        held.extend(r["n"] for r in sizes.collect())
        return answer(segments, *rest)

    monkeypatch.setattr(treap, "_answer", watched)
    found = treap.search(table(spark, odd_rows()), spark.createDataFrame([(1, "stone")], "item_id long, text string"))
    assert len(held) > 50 and max(held) <= 4
    assert found.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "stone")], "item_id long, text string")
    assert treap.search(table(spark, []), items).count() == 0
    assert treap.search(table(spark, odd_rows()), items.limit(0)).count() == 0


def test_benchmark_items_find_their_documents(spark):
    folder = data_dir("sf0.001")
    rows = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    want = plain_search(rows("documents", "doc_id"), rows("benchmark", "item_id"))
    assert sorted(map(tuple, queries.benchmark_search(spark, folder).collect()), key=str) == want
