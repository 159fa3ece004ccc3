"""Loading raw files, and jobs that start from a folder of them. Invented lines are made up for the tests."""

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from conftest import data_dir
from oracle import assert_matches_sql
from recordflow.plans import load, words
from recordflow.sources.files import read_delimited
from textrules import file_lines

TYPED = [
    (load.traffic_records_load, load.TRAFFIC_RECORDS_LOAD_SQL),
    (load.access_log_warehouse_load, load.ACCESS_LOG_WAREHOUSE_LOAD_SQL),
    (load.app_log_entries_load, load.APP_LOG_ENTRIES_LOAD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", TYPED, ids=[c[0].__name__ for c in TYPED])
def test_typed_load_matches_sql(spark, job, sql, sf):
    assert_matches_sql(job(spark, data_dir(sf)), sql, data_dir(sf))


def test_lines_and_places_of_awkward_files(spark, scratch):
    files = {
        "mark": b"\xef\xbb\xbfa\r\nb\rc\n\n d ", "only mark": b"\xef\xbb\xbf", "empty": b"", "bad": b"\xff\xe4\xb8x\n\xed\xa0\x80",
        "mark and end": b"\xef\xbb\xbf\n", "inner": "ü\nb﻿\n".encode(),
    }
    os.makedirs(scratch + "/in/deep")
    for name, content in files.items():
        Path(scratch, "in/deep", name).write_bytes(content)
    got = load.land_folder(spark, scratch + "/in", scratch, "lines").collect()
    found = {(os.path.basename(r["file"]), r["offset"], r["value"]) for r in got}
    assert found == {
        ("mark", 0, "a"), ("mark", 6, "b"), ("mark", 8, "c"), ("mark", 10, ""), ("mark", 11, " d "),
        ("bad", 0, "��x"), ("bad", 5, "�" * 3), ("mark and end", 0, ""), ("inner", 0, "ü"), ("inner", 3, "b﻿"),
    }
    assert len(got) == len(found)


def test_stored_files_give_the_lines_of_the_word_jobs(spark):
    root = data_dir()
    stored = duckdb.sql(f"SELECT path, content FROM read_parquet('{root}/text_files.parquet')").fetchall()
    want = Counter((p, line) for p, c in stored for line in file_lines(c))
    assert Counter((r["file"], r["value"]) for r in load.load_raw_folder(spark, root).collect()) == want


def test_delimited_fields_count_from_both_ends(spark, scratch):
    Path(scratch, "a.tsv").write_text("x\t 7\t\ty\t\t\nz\tno\n")
    fields = [("first", 0, "string"), ("number", 1, "int"), ("last", -1, "string"), ("fourth", 3, "string")]
    got = [tuple(r)[1:] for r in read_delimited(spark, scratch, fields).collect()]
    assert got == [(0, "x\t 7\t\ty\t\t", "x", 7, "y", "y"), (10, "z\tno", "z", None, "no", None)]


def test_requests_keep_their_inner_spaces(spark, scratch):
    head = "1.2.3.4 - {} [05/Mar/2026:23:30:00 -0100] "
    lines = [
        head.format("ann") + '"GET /a  b HTTP/1.1" 404 12 "-" "A b"', head.format("-") + '"-" 400 - "r" ""',
        head.format('q"t') + '"A B" 200 1 "" "-"', head.format("x") + '"GET / H" 200 1 "r" "a" ', "",
    ]
    spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file string, offset long, value string").write.parquet(scratch + "/access_log.parquet")
    got = {r["offset"]: tuple(r)[4:] for r in load.access_log_warehouse_load(spark, scratch, scratch + "/out").collect()}
    assert got == {
        0: ("1.2.3.4", "ann", "GET", "/a  b", "HTTP/1.1", 404, 12, None, "A b"),
        1: ("1.2.3.4", None, None, None, None, 400, None, "r", ""),
        2: ("1.2.3.4", 'q"t', None, None, None, 200, 1, "", None),
    }
    assert {r["offset"] for r in spark.read.parquet(scratch + "/out/quarantine").collect()} == {3, 4}
    assert os.path.isdir(scratch + "/out/rows/day=2026-03-06")


def test_entries_keep_their_traces_and_every_line_is_accounted_for(spark, scratch):
    # Lines made up for the test: impossible times, a bare start and an empty logger are no entries.
    lines = [
        "early", "2026-02-30 10:00:00,000 INFO [a] - no such day", "2026-03-01 10:00:00,007 WARN [a b] - x ] - y", " at z", "", "2026-03-01 10:00:60,000 INFO [a] - second",
        "2026-03-01 24:00:00,000 INFO [a] - hour", "2026-03-01 10:00:00,008 INFO [] - logger", "2026-03-02 00:00:00,000 I [ü] - ", "2026-03-02 00:00:00,000 I [ü] -",
    ]
    rows = [("f", 100 * i, v) for i, v in enumerate(lines)] + [("f", 300, " at z"), ("g", 0, "2026-03-01 10:00:00,007 WARN [a b] - x ] - y")]
    spark.createDataFrame(rows, "file string, offset long, value string").write.parquet(scratch + "/app_log.parquet")
    for _ in range(2):
        got = load.app_log_entries_load(spark, scratch, scratch + "/out").collect()
    assert sorted((r["file"], r["offset"], str(r["time"]), *tuple(r)[4:]) for r in got) == [
        ("f", 200, "2026-03-01 10:00:00.007000", "WARN", "a b", "x ] - y", 5, "\n".join(lines[3:8])),
        ("f", 800, "2026-03-02 00:00:00", "I", "ü", "", 1, lines[9]),
        ("g", 0, "2026-03-01 10:00:00.007000", "WARN", "a b", "x ] - y", 0, None),
    ]
    assert {tuple(r) for r in spark.read.parquet(scratch + "/out/quarantine").collect()} == {("f", 0, lines[0]), ("f", 100, lines[1])}
    assert os.path.isdir(scratch + "/out/rows/day=2026-03-02")


def test_search_scores_match_plain_python(spark):
    root = data_dir()
    docs: dict[str, Counter] = {}
    for path, content in duckdb.sql(f"SELECT path, content FROM read_parquet('{root}/text_files.parquet')").fetchall():
        found = docs.setdefault(path.rsplit("/", 1)[-1], Counter())
        for line in file_lines(content):
            found.update(w for w in line.split(" ") if w)
    docs = {d: c for d, c in docs.items() if c}
    mean = sum(c.total() for c in docs.values()) / len(docs)
    want = []
    for search in words.SEARCHES:
        scores = Counter()
        for w in search.split(" "):
            df = sum(w in c for c in docs.values())
            for d, c in docs.items():
                if w in c:
                    scores[d] += math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * c.total() / mean)
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))[:10]
        want += [(search, i + 1, d, round(s, 6)) for i, (d, s) in enumerate(best)]
    got = sorted((tuple(r) for r in words.document_search(spark, root).collect()), key=lambda r: (words.SEARCHES.index(r[0]), r[1]))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(got, want))
