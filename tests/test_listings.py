import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_matches_sql
from recordflow.operators import filestore as S
from recordflow.operators import listings as L
from recordflow.plans import store as P


@pytest.mark.parametrize("name", ["file_moves", "file_version_history", "last_night_changes"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_listing_job_matches_sql(spark, name, sf):
    assert_matches_sql(getattr(P, name)(spark, data_dir(sf)), getattr(P, name.upper() + "_SQL"), data_dir(sf))


def plain_digests(files):
    """Digests from a tree of nested dicts."""
    dirs = {}
    parent = lambda p: p.rpartition("/")[0] or "/"
    for path, md5 in files.items():
        dirs.setdefault(parent(path), set()).add(f"f {md5} {path.rpartition('/')[2]}\n")
        while path != "/":
            path = parent(path)
            dirs.setdefault(path, set())
    for d in sorted(dirs, key=lambda d: (d != "/") + d.count("/") * (d != "/"), reverse=True):
        digest = hashlib.md5("".join(sorted(dirs[d])).encode()).hexdigest()
        if d != "/":
            dirs[parent(d)].add(f"d {digest} {d.rpartition('/')[2]}\n")
        dirs[d] = digest
    return dirs


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_directory_digests_equal_a_plain_tree(spark, sf):
    files = {r["path"]: r["md5"] for r in S.digests(spark.read.parquet(data_dir(sf) + "/text_files.parquet")).collect()}
    assert {r["dir"]: r["digest"] for r in P.directory_digests(spark, data_dir(sf)).collect()} == plain_digests(files)


def test_tree_comparison_equals_a_full_one_and_skips_equal_folders(spark):
    rows = [(f"/s/{a}/{b}/f{i}", f"{a}{b}{i}") for a in "xyz" for b in "pq" for i in range(4)] + [("/top", "t"), ("bare", "b")]
    listing = lambda rows: spark.createDataFrame(rows, "path string, md5 string")
    after = [(p, "NEW" if p == "/s/x/p/f1" else m.upper()) for p, m in rows if p not in ("/s/y/q/f0", "bare")] + [("/s/n/f", "n")]
    got = {tuple(r) for r in S.compare_trees(listing(rows), listing(after)).collect()}
    assert got == {("/s/x/p/f1", "M"), ("/s/y/q/f0", "-"), ("bare", "-"), ("/s/n/f", "+")}
    # A row slipped in behind the stored digests: its folder counts as equal, so nobody looks at it.
    digests = S.directory_digests(listing(rows)), S.directory_digests(listing(after))
    unseen = after + [("/s/z/p/hidden", "h")]
    assert {tuple(r) for r in S.compare_trees(listing(rows), listing(unseen), digests).collect()} == got
    assert S.directory_digests(listing([])).count() == 0


def test_adding_nights_one_by_one_equals_the_history_of_all(spark, scratch):
    night = lambda n: datetime.datetime(2026, 3, n, 23)
    # Made-up listings: edited and undone, missing for a night, null lengths.
    rows = [("/a", 1, 5, "AA"), ("/a", 2, 5, "bb"), ("/a", 3, None, "aa"), ("/a", 4, 6, "aa"), ("/b", 1, None, "cc"), ("/b", 3, 3, "cc"), ("/b", 4, None, "CC"), ("/c", 4, 0, "dd"), ("/c", 4, 0, "dd")]
    listings = spark.createDataFrame([(p, night(n), length, md5) for p, n, length, md5 in rows], "path string, listed timestamp, length long, md5 string")
    history = L.version_history(listings.where(F.col("listed") == F.lit(night(1))))
    for n in (2, 3, 4):
        history = L.add_listing(history, listings.where(F.col("listed") == F.lit(night(n))), night(n))
    whole = sorted(map(str, L.version_history(listings).collect()))
    assert sorted(map(str, history.select(*L.version_history(listings).columns).collect())) == whole and len(whole) == 6
    listings.write.parquet(scratch + "/file_listings.parquet")
    for _ in range(2):
        assert sorted(map(str, P.file_version_history(spark, scratch, scratch + "/history").collect())) == whole
