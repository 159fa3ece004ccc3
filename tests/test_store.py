import gzip
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_matches_sql
from recordflow.operators import filestore as S
from recordflow.plans import store as P

ORACLE_CASES = [
    (P.file_inventory, P.FILE_INVENTORY_SQL),
    (P.directory_usage, P.DIRECTORY_USAGE_SQL),
    (P.directory_usage_by_zone, P.DIRECTORY_USAGE_BY_ZONE_SQL),
    (P.verify_checksums, P.VERIFY_CHECKSUMS_SQL),
    (P.snapshot_diff, P.SNAPSHOT_DIFF_SQL),
    (P.checksum_manifest_build, P.CHECKSUM_MANIFEST_BUILD_SQL),
    (P.duplicate_file_detection, P.DUPLICATE_FILE_DETECTION_SQL),
    (P.extract_packed, P.EXTRACT_PACKED_SQL),
    (P.copy_dataset, P.COPY_DATASET_SQL),
    (P.compact_access_logs, P.COMPACT_ACCESS_LOGS_SQL),
    (P.manifest_refresh_upsert, P.MANIFEST_REFRESH_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_store_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_matches_sql(job(spark, root), sql, root)


def test_parent_dirs_example(spark):
    df = spark.createDataFrame([("/a/x", 3), ("/a/b/y", 4), ("/top", 1)], "path string, length long")
    got = sorted(tuple(r) for r in S.directory_usage(df).collect())
    assert got == [("/", 3, 8), ("/a", 2, 7), ("/a/b", 1, 4)]


def test_zone_day_usage_example(spark):
    # Made-up listing: a zone with a slash, a file outside the root, one that
    # does not fit the layout, and a null length.
    rows = [
        ("/s/news/20240105/f1/a.txt", 3, "2024-01-05 10:00:00"),
        ("/s/news/20240105/f2/b.txt", None, "2024-01-05 11:00:00"),
        ("/s/wiki/de/20240106/f/c.txt", 5, "2024-01-06 09:00:00"),
        ("/other/x/20240107/f/d.txt", 7, "2024-01-07 09:00:00"),
        ("/s/loose.txt", 2, "2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "path string, length long, modified string").withColumn(
        "modified", F.to_timestamp("modified")
    )
    got = sorted(
        (r["zone"] or "", r["day"] or "", r["files"], r["bytes"]) for r in S.zone_day_usage(df, "/s/").collect()
    )
    assert got == [
        ("", "", 1, 2),
        ("/other/x", "20240107", 1, 7),
        ("news", "20240105", 2, 3),
        ("wiki/de", "20240106", 1, 5),
    ]


def test_manifest_merge_counts_and_rerun(spark, scratch):
    # Made-up manifest and listing: one unchanged entry (upper-case md5), one
    # changed, one with a null length, one deleted, one new path.
    old = spark.createDataFrame(
        [("/k", 1, "AA"), ("/c", 1, "bb"), ("/n", None, "cc"), ("/gone", 5, "dd")],
        "path string, length long, md5 string",
    )
    new = spark.createDataFrame(
        [("/k", 1, "aa"), ("/c", 1, "b2"), ("/n", 2, "cc"), ("/new", 3, "ee")],
        "path string, length long, md5 string",
    )
    merged, counts = S.merge_listing(old, new)
    assert counts.first().asDict() == {"inserted": 1, "replaced": 2, "deleted": 1}
    again, counts2 = S.merge_listing(merged, new)
    assert counts2.first().asDict() == {"inserted": 0, "replaced": 0, "deleted": 0}
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in new.collect())


def test_manifest_upsert_twice_is_stable(spark, scratch):
    root = data_dir("odd")
    table = scratch + "/manifest"
    first = sorted(tuple(r) for r in P.manifest_refresh_upsert(spark, root, table).collect())
    counts = spark.read.json(table + "_counts").first()
    assert counts["inserted"] > 0 and counts["deleted"] > 0 and counts["replaced"] > 0
    second = sorted(tuple(r) for r in P.manifest_refresh_upsert(spark, root, table).collect())
    assert first == second


def test_copy_refuses_overlapping_target(spark, scratch):
    src = os.path.join(data_dir("sf0.01"), "access_log.parquet")
    with pytest.raises(ValueError):
        S.copy_table(spark, src, src + "/copy")


def test_reconcile_counts_multiplicity(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "v string")
    b = spark.createDataFrame([("x",), ("y",), ("y",), ("z",)], "v string")
    assert tuple(S.reconcile(a, b).first()) == (3, 4, 3)


def test_compaction_writes_one_file_at_small_scale(spark, scratch):
    src = os.path.join(data_dir("sf0.01"), "access_log.parquet")
    S.compact(spark, src, scratch + "/compact")
    files = [f for f in os.listdir(scratch + "/compact") if f.endswith(".parquet")]
    assert len(files) == 1


def test_glob_filter_forms(spark):
    df = spark.createDataFrame([("/d/legal/a",), ("/d/legal/x/b",), ("/d/legalese",), ("/d/other/a",)], "path string")
    assert sorted(r[0] for r in df.where(S.glob_filter("/d/legal/**")).collect()) == ["/d/legal/a", "/d/legal/x/b"]
    assert sorted(r[0] for r in df.where(S.glob_filter("/d/*/a")).collect()) == ["/d/legal/a", "/d/other/a"]


def test_recompress_reads_by_extension(spark, scratch):
    # Made-up lines with a tab and non-ASCII text, one file gzip, one plain.
    src = scratch + "/src"
    os.makedirs(src + "/x")
    with gzip.open(src + "/x/a.log.gz", "wt", encoding="utf-8") as f:
        f.write("one\ttab\nzwei ü\n")
    with open(src + "/b.log", "w", encoding="utf-8") as f:
        f.write("three\n\nfour")
    back = P.recompress_folder(spark, src, scratch + "/out")
    assert sorted(r[0] for r in back.collect()) == sorted(["one\ttab", "zwei ü", "three", "", "four"])
    written = [n for n in os.listdir(scratch + "/out") if n.startswith("part-")]
    assert written and all(n.endswith(".bz2") for n in written)


def test_folder_inventory_lists_nested_and_empty_files(spark, scratch):
    root = scratch + "/store"
    os.makedirs(root + "/a b/c")
    with open(root + "/a b/c/f.txt", "wb") as f:
        f.write(b"12345")
    open(root + "/e.txt", "wb").close()
    got = {os.path.basename(r["path"]): r["length"] for r in S.folder_inventory(spark, root).collect()}
    assert got == {"f.txt": 5, "e.txt": 0}
