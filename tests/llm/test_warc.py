import hashlib
import random

from pyspark.sql import functions as F

from conftest import data_dir
from recordflow.llm import queries, warc
from recordflow.session import fresh_path

DATE = "2026-03-01T00:00:00Z"


def expected(pages):
    """(bytes, digest, type, refers_to) per page id, by comparing payloads."""
    largest, copies = {}, {}
    for i, html in pages.items():
        data = (html or "").encode()
        largest[data] = max(i, largest.get(data, i))
        copies[i] = data
    out = {}
    for i, data in copies.items():
        own = len(data) < 1000 or largest[data] == i
        out[i] = (len(data), hashlib.sha1(data).hexdigest(), "response" if own else "revisit", None if own else largest[data])
    return out


def test_merging_sorted_runs_equals_sorting_everything():
    rng = random.Random(3)
    for k in range(9):
        make = lambda r, i: (rng.choice("abc"), "t", rng.choice([None, 1, 2, 3]), *[""] * 5, f"{r}", i, 0)
        runs = [sorted((make(r, i) for i in range(rng.randrange(12))), key=warc.order) for r in range(k)]
        assert list(warc.merge([iter(r) for r in runs])) == sorted((c for r in runs for c in r), key=warc.order)


def test_odd_pages_survive_the_round_trip_in_order(spark):
    body = "<p>é WARC/1.1\r\n\r\n" * 90
    pages = {i: f"{body}{i % 7}" for i in range(300)} | {400: None, 401: "", 402: "short", 403: "short", 404: "x" * 3_000_000}
    urls = [None, "", "http://[bad", "not a url\nat all", "https://a.example.com/x?y=1", "https://b.example.com:8080/"]
    rows = [(i, urls[i % 6], html) for i, html in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6).withColumn("digest", F.lit(1))
    folder = fresh_path(spark, "warc")
    archives = warc.write_archives(df, folder, F.lit(DATE))
    for fan_in in (2, 100):
        got = warc.capture_index(spark, archives, folder, fan_in).collect()
        assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got} == expected(pages)
        assert len(got) == len(pages) and [warc.order(r) for r in got] == sorted(warc.order(r) for r in got)


def test_empty_table_and_repeated_rows(spark):
    schema = "page_id long, url string, html string"
    assert warc.archive_pages(spark.createDataFrame([], schema), F.lit(DATE)).count() == 0
    twice = [(1, "u", "y" * 2000), (1, "u", "y" * 2000), (None, "u", "y" * 2000), (None, None, None)]
    got = warc.archive_pages(spark.createDataFrame(twice, schema), F.lit(DATE)).collect()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in got)
    assert kinds == [(0, "response", 0), (0, "revisit", 1), (1, "response", 0), (1, "response", 0)]


def test_pages_are_listed_once_each(spark):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(data_dir() + "/pages.parquet").collect()}
    got = queries.page_captures(spark, data_dir()).collect()
    assert len(got) == len(pages) and {r[0]: tuple(r)[1:] for r in got} == expected(pages)
