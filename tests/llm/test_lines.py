import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from corpus_rows import odd_rows, table
from recordflow.llm import lines, queries


def slow_clean(docs, min_docs=5, min_chars=40):
    blanks = " \t\n\x0b\x0c\r"
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(blanks))
    holders = defaultdict(set)
    for d, t in docs.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(d)
    out = {}
    for d, t in docs.items():
        all_ = (t or "").split("\n")
        kept = [x for x in all_ if len(holders[key(x)]) < min_docs or d == max(holders[key(x)])]
        out[d] = (len(all_), len(all_) - len(kept), "\n".join(kept))
    return out


LONG = "This line is long enough to be compared, number {}."


def sample(extra=0):
    docs = {i: "\n".join([LONG.format(i % 3), "short", f"  {LONG.format('A').upper()}\t", LONG.format(i), LONG.format(i % 3)]) for i in range(14)}
    docs |= {20: None, 21: "", 22: "\n\n", 23: LONG.format("a")}
    return docs | {100 + i: LONG.format(7) + "\nmore" for i in range(extra)}


def cleaned(spark, docs, index):
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"]) for r in lines.drop_repeated_lines(df, index).collect()}


def test_inserting_and_deleting_documents_is_reversible(spark):
    frame = lambda d: spark.createDataFrame(list(d.items()), "doc_id long, text string")
    first, more = sample(), {k: v for k, v in sample(6).items() if k >= 100}
    index = lines.LineIndex.empty(spark).insert(frame(first))
    assert cleaned(spark, first, index) == slow_clean(first)
    both = index.insert(frame(more))
    assert cleaned(spark, first | more, both) == slow_clean(first | more) != slow_clean(first)
    back = both.delete(frame(more))
    assert cleaned(spark, first, back) == slow_clean(first)
    fewer = {k: v for k, v in first.items() if k not in (12, 13)}
    assert cleaned(spark, fewer, back.delete(spark.createDataFrame([(12,), (13,)], "doc_id long"))) == slow_clean(fewer)


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    own = lines.CuckooFilter.of(keys)
    assert own.contains(keys).all()
    assert own.contains(np.random.default_rng(2).integers(-(2**63), 2**63, 20000)).mean() < 0.002
    for k in keys[:4000]:
        own.remove(k)
    assert own.contains(keys[4000:]).all() and own.contains(keys[:4000]).mean() < 0.01


def test_odd_rows_and_empty_table(spark):
    docs = table(spark, odd_rows()).withColumn("drop", F.lit(1))
    got = lines.drop_repeated_lines(docs, lines.LineIndex.empty(spark).insert(docs))
    assert got.count() == len(odd_rows()) and "drop" in got.columns
    none = table(spark, [])
    assert lines.drop_repeated_lines(none, lines.LineIndex.empty(spark).insert(none)).count() == 0


def test_documents_lose_shared_lines_only(spark):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(data_dir() + "/documents.parquet").collect()}
    want = {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (n, k, t) in slow_clean(docs).items()}
    got = {r[0]: tuple(r)[1:] for r in queries.document_lines(spark, data_dir()).collect()}
    assert got == want and sum(x[1] for x in got.values()) > 0
