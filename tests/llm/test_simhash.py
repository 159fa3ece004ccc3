from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from conftest import data_dir
from corpus_rows import odd_rows, table
from recordflow.llm import queries, simhash


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    """(id -> smallest id reachable) by comparing every pair."""
    home = {i: i for i in prints}

    def top(i):
        while home[i] != i:
            i = home[i]
        return i

    for a, b in combinations(prints, 2):
        if bin(prints[a] ^ prints[b]).count("1") <= max_bits:
            low, high = sorted((top(a), top(b)))
            home[high] = low
    return {i: top(i) for i in prints}


def test_groups_equal_comparing_every_pair(spark):
    got = queries.document_near_copies(spark, data_dir()).collect()
    docs = spark.read.parquet(data_dir() + "/documents.parquet").collect()
    prints = {r["doc_id"]: slow_fingerprint(r["text"]) for r in docs}
    want = slow_groups(prints, 2)
    assert {r[0]: (r[1], r[2]) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(got) == len(docs) and len(set(want.values())) < len(docs)


def test_cells_lose_no_pair_among_dense_and_scattered_fingerprints(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 400, dtype=np.uint64)
    near = base[:40].repeat(30) ^ (np.uint64(1) << rng.integers(0, 64, 1200, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 1200, dtype=np.uint64))
    prints = np.unique(np.concatenate([base, near]))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    for max_bits in (0, 2, 3):
        links = simhash.fingerprint_links(df, max_bits).collect()
        want = slow_groups(dict(enumerate(int(p) for p in prints)), max_bits)
        place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
        home = {i: i for i in want}
        for _ in range(20):
            for r in links:
                a, b = place[r["a"]], place[r["b"]]
                home[a] = home[b] = min(home[a], home[b])
        assert len({*home.values()}) == len({*want.values()}) and all(want[home[i]] == want[i] for i in want)


def test_odd_rows_and_one_row_of_each_group(spark):
    docs = table(spark, odd_rows()).withColumn("component", F.lit("x"))
    groups = simhash.near_copies(docs)
    rows = groups.collect()
    assert len(rows) == len(odd_rows())
    empty = {r["id"]: r for r in rows if r["fingerprint"] == "0" * 16}
    assert set(empty) == {200, 201, 202} and {r["component"] for r in empty.values()} == {200}
    kept = simhash.keep_one_per_group(docs, groups).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted({r["component"] for r in rows if r["component"] is not None})
    assert simhash.near_copies(table(spark, [])).count() == 0


def test_different_texts_without_an_id_or_under_one_id_stay(spark):
    texts = [" ".join(f"{w}{i}" for i in range(60)) for w in ("oak", "elm", "ash", "fir", "yew")]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[1]), (2, texts[2]), (2, texts[3]), (3, texts[3]), (None, texts[4]), (None, texts[4])]
    docs = table(spark, [(i, t, "en", "s", 1) for i, t in rows])
    kept = simhash.keep_one_per_group(docs, simhash.near_copies(docs)).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
