import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from recordflow.functions.text import content_lines, tokens
from recordflow.plans import words as P
from textrules import file_lines, java_split, word_counts


@pytest.fixture(scope="module")
def contents(spark):
    return {r["path"]: bytes(r["content"]) for r in spark.read.parquet(data_dir() + "/text_files.parquet").collect()}


def test_tokens_follow_record_split_rules(spark):
    # '·' in the spec reads as a space: "a··b··", "·a", "", "··", plus a tab.
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("x\ty z",)], "v string")
    got = [r[0] for r in df.select(tokens("v")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty", "z"]]


def test_content_lines_handles_breaks_bom_and_bad_bytes(spark):
    samples = [b"a b\r\na\r\n", b"", b"\xef\xbb\xbfx\ry\n\nz", b"bad\xff\xfe byte\n", b"\n", b"  \n"]
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "c binary")
    got = [r[0] for r in df.select(content_lines("c")).collect()]
    assert got == [file_lines(s) for s in samples]


def test_word_count_job_matches_brute_force(spark, contents, scratch):
    got = {r["word"]: r["count"] for r in P.word_count_job(spark, data_dir(), scratch + "/wc").collect()}
    assert got == dict(word_counts(contents.values()))
    # A rerun replaces the earlier output rather than adding to it.
    again = P.word_count_job(spark, data_dir(), scratch + "/wc")
    assert again.count() == len(got)


def test_parity_buckets(spark, contents, scratch):
    rows = P.word_count_by_parity(spark, data_dir(), scratch + "/par").collect()
    expected = word_counts(contents.values())
    assert {r["word"]: r["count"] for r in rows} == dict(expected)
    for r in rows:
        assert r["bucket"] == (ord(r["word"][0]) % 2 if r["word"] else 0)
    assert {"bucket=0", "bucket=1"} <= set(os.listdir(scratch + "/par"))


def test_compressed_and_small_files_counts_equal_plain(spark, contents, scratch):
    expected = dict(word_counts(contents.values()))
    comp = P.compressed_word_count(spark, data_dir(), scratch + "/bz")
    assert {r["word"]: r["count"] for r in comp.collect()} == expected
    assert any(f.endswith(".bz2") for f in os.listdir(scratch + "/bz"))
    small = P.small_files_word_count(spark, data_dir(), scratch + "/small")
    assert {r["word"]: r["count"] for r in small.collect()} == expected


def test_pack_round_trip_and_packed_count(spark, contents, scratch):
    packed = P.pack_small_files(spark, data_dir(), scratch + "/pack")
    assert {r["path"]: bytes(r["content"]) for r in packed.collect()} == contents
    got = {r["word"]: r["count"] for r in P.packed_word_count(spark, data_dir(), scratch + "/pack2").collect()}
    assert got == dict(word_counts(contents.values()))


def _tf(contents):
    tf = defaultdict(Counter)
    for path, content in contents.items():
        doc = path.rsplit("/", 1)[-1]
        for line in file_lines(content):
            tf[doc].update(java_split(line, " "))
    return tf


def test_term_frequencies_and_index(spark, contents, scratch):
    tf = _tf(contents)
    rows = P.inverted_index(spark, data_dir(), scratch + "/idx").collect()
    expected = defaultdict(list)
    for doc, counter in tf.items():
        for word, n in counter.items():
            expected[word].append((n, doc))
    assert len(rows) == len(expected)
    for r in rows:
        want = sorted(expected[r["word"]], reverse=True)
        assert [(p["count"], p["doc"]) for p in r["postings"]] == want
    tf_rows = spark.read.parquet(scratch + "/idx/term_frequencies").collect()
    assert sum(r["count"] for r in tf_rows) == sum(sum(c.values()) for c in tf.values())


def test_ranked_postings_match_window_numbering(spark, contents):
    tf = _tf(contents)
    rows = P.inverted_index_ranked(spark, data_dir()).collect()
    expected = defaultdict(list)
    for doc, counter in tf.items():
        for word, n in counter.items():
            expected[word].append((n, doc))
    want = {}
    for word, posts in expected.items():
        for i, (n, doc) in enumerate(sorted(posts, reverse=True), 1):
            want[(word, doc)] = (n, i)
    assert {(r["word"], r["doc"]): (r["count"], r["position"]) for r in rows} == want


def test_group_position_splits_hot_group_over_partitions(spark):
    from recordflow.operators.ordering import with_group_position, with_global_position

    # One hot key holds most rows; small partitions force it across tasks.
    rows = [("hot", i) for i in range(500)] + [("a", i) for i in range(7)] + [("z", 3)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(13)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = with_group_position(df, ["k"], [F.desc("v")]).collect()
        glob = with_global_position(df, [F.asc("k"), F.desc("v")]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for r in got:
        n = {"hot": 500, "a": 7, "z": 1}[r["k"]]
        assert r["position"] == n - r["v"] if r["k"] != "z" else r["position"] == 1
    order = sorted(rows, key=lambda kv: (kv[0], -kv[1]))
    assert [(r["k"], r["v"]) for r in sorted(glob, key=lambda r: r["position"])] == order
    assert sorted(r["position"] for r in glob) == list(range(1, len(rows) + 1))


def test_top_words_and_document_frequency(spark, contents):
    tf = _tf(contents)
    top = P.top_words_per_document(spark, data_dir()).collect()
    want = {}
    for doc, counter in tf.items():
        ranked = sorted(((-n, w) for w, n in counter.items() if w != ""))[:3]
        for i, (negn, w) in enumerate(ranked, 1):
            want[(doc, i)] = (w, -negn)
    assert {(r["doc"], r["rank"]): (r["word"], r["count"]) for r in top} == want
    df_rows = P.document_frequency(spark, data_dir()).collect()
    docs, total = Counter(), Counter()
    for counter in tf.values():
        for w, n in counter.items():
            docs[w] += 1
            total[w] += n
    assert {r["word"]: (r["docs"], r["count"]) for r in df_rows} == {w: (docs[w], total[w]) for w in docs}


def test_approximate_words(spark, contents):
    exact = word_counts(contents.values())
    est = P.approx_distinct_words(spark, data_dir()).collect()[0]["words"]
    assert abs(est - len(exact)) <= 0.02 * len(exact)
    top = P.approx_top_words(spark, data_dir()).collect()
    nonempty = Counter({w: n for w, n in exact.items() if w != ""})
    total = sum(nonempty.values())
    c100 = sorted(nonempty.values(), reverse=True)[99]
    assert len(top) == 100
    for r in top:
        assert abs(r["count"] - nonempty[r["word"]]) <= 0.001 * total
    reported = {r["word"] for r in top}
    for w, n in nonempty.items():
        if n > c100 + 0.002 * total:
            assert w in reported


def test_folder_entry_point_reads_files_by_line(spark, scratch):
    # Invented files: CR LF ends, a BOM, an empty file and no final newline.
    src = os.path.join(scratch, "in")
    os.makedirs(os.path.join(src, "sub"))
    files = {"a.txt": b"\xef\xbb\xbfa b\r\na\r\n", "sub/b c.txt": b"b  b\rx", "e.txt": b""}
    for name, data in files.items():
        with open(os.path.join(src, name), "wb") as fh:
            fh.write(data)
    got = {r["word"]: r["count"] for r in P.word_count_folder(spark, src, scratch + "/out").collect()}
    assert got == dict(word_counts(files.values()))
    with pytest.raises(ValueError):
        P.word_count_folder(spark, src, src + "/out")
