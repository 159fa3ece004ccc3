"""Similar documents against a comparison of every pair in plain Python."""

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from recordflow.plans import words
from textrules import file_lines


def similarities(docs: dict[str, Counter]) -> dict[str, dict[str, float]]:
    docs = {d: c for d, c in docs.items() if c}
    df = Counter(w for c in docs.values() for w in c)
    weights = {d: {w: n * math.log(len(docs) / df[w]) for w, n in c.items() if df[w] < len(docs)} for d, c in docs.items()}
    length = {d: math.hypot(*v.values()) for d, v in weights.items()}
    out = {}
    for a, v in weights.items():
        dots = {b: sum(x * u[w] for w, x in v.items() if w in u) for b, u in weights.items() if b != a}
        out[a] = {b: s / length[a] / length[b] for b, s in dots.items() if s > 0}
    return out


def check(rows, want, k):
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc"], r["rank"])):
        got[r["doc"]].append(r)
    assert set(got) == {d for d, s in want.items() if s}
    for doc, found in got.items():
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
        assert len({r["related"] for r in found}) == len(found)
        assert [r["similarity"] for r in found] == pytest.approx([want[doc][r["related"]] for r in found])
        assert [r["similarity"] for r in found] == pytest.approx(sorted(want[doc].values(), reverse=True)[:k])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_related_documents_are_the_most_similar_of_all(spark, sf):
    docs = defaultdict(Counter)
    for path, content in duckdb.sql(f"SELECT DISTINCT path, content FROM read_parquet('{data_dir(sf)}/text_files.parquet')").fetchall():
        for line in file_lines(content):
            docs[path.rsplit("/", 1)[-1]].update(w for w in line.split(" ") if w)
    check(words.related_documents(spark, data_dir(sf)).collect(), similarities(docs), 10)
