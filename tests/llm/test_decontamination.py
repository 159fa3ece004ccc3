import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.llm import decontamination, queries
from conftest import data_dir
from corpus_rows import odd_rows, table


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in lengths:
                if i + n <= len(w) and (own := windows.get(tuple(w[i : i + n]))):
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("small", [True, False])
def test_every_occurrence_is_found_as_by_looking_at_every_place(spark, monkeypatch, small):
    if not small:  # as if no table were small enough to travel to every task
        monkeypatch.setattr(decontamination, "fits_broadcast", lambda *args: False)
    text = {r[0]: r[1] for r in odd_rows()}
    long = text[203].split()
    items = [(1, " ".join(long[100:130])), (2, " ".join(long[5:13])), (3, "THE, of"), (4, None), (5, "..."), (6, "no text has zyzzyva here"), (7, "a Évident")]
    items += [(8, " ".join(long[100:130])), (9, "the"), (10, " ".join(long[-20:]) + " beyond")]
    rows = [r for r in odd_rows() if r[0] is not None]
    docs = table(spark, rows)
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = brute([(r[0], r[1]) for r in rows], items)
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_words"], r["n_hit"], r["items"]) == want[r["doc_id"]], r["doc_id"]


def test_empty_tables_null_ids_and_clashing_columns(spark):
    items = spark.createDataFrame([(1, "without an id"), (2, "quiet garden")], "item_id long, text string")
    assert decontamination.contamination(table(spark, []), items).count() == 0
    docs = table(spark, odd_rows()).withColumns({"word": F.lit(1), "items": F.lit(2), "n": F.lit(3), "w": F.lit(4)})
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit = 0 and n = 3").count() == len(odd_rows())
    got = decontamination.contamination(docs, items).where("doc_id is null").collect()
    assert [r["items"] for r in got] == [["1"]]


def test_documents_against_the_benchmark(spark):
    read = lambda name: spark.read.parquet(f"{data_dir()}/{name}.parquet").collect()
    want = brute([(r["doc_id"], r["text"]) for r in read("documents")], [(r["item_id"], r["text"]) for r in read("benchmark")])
    got = queries.document_contamination(spark, data_dir()).collect()
    assert len(got) == len(want) and sum(r["contaminated"] for r in got) > 0
    for r in got:
        n, hit, found = want[r["doc_id"]]
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r)[1:] == (n, hit, len(found), digest, hit > 0 and 20 * hit >= n)
