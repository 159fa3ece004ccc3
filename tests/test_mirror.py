import pytest

from recordflow.operators.mirror import read_mirror, sync_mirror

FILES = "path string, content binary"


def store(spark, **files):
    return spark.createDataFrame([("/s/" + k, v) for k, v in files.items()], FILES)


def test_only_differing_files_move(spark, scratch):
    first = store(spark, a=b"1", b=b"", c=b"three", **{"d ä%20.txt": b"\x00\xff"})
    assert read_mirror(spark, scratch).count() == 0
    assert {r["action"] for r in sync_mirror(first, scratch).collect()} == {"added"}
    second = store(spark, a=b"1", b=b"filled", A=b"1", **{"d ä%20.txt": b""}, e=None)
    got = {tuple(r) for r in sync_mirror(second, scratch).collect()}
    assert got == {("/s/a", "kept", 0), ("/s/A", "added", 1), ("/s/b", "replaced", 6), ("/s/c", "deleted", 0), ("/s/d ä%20.txt", "replaced", 0), ("/s/e", "added", 0)}
    held = {r["path"]: bytes(r["content"]) for r in read_mirror(spark, scratch).collect()}
    assert held == {r["path"]: bytes(r["content"] or b"") for r in second.collect()}
    moved = spark.read.parquet(scratch + "/packs").groupBy("pack").count().collect()
    assert sorted(r["count"] for r in moved) == [4, 4]
    assert {(r["action"], r["bytes"]) for r in sync_mirror(second, scratch).collect()} == {("kept", 0)}


def test_an_emptied_store_empties_the_mirror(spark, scratch):
    sync_mirror(store(spark, a=b"1"), scratch)
    assert [tuple(r) for r in sync_mirror(spark.createDataFrame([], FILES), scratch).collect()] == [("/s/a", "deleted", 0)]
    assert read_mirror(spark, scratch).count() == 0
    assert sync_mirror(spark.createDataFrame([], FILES), scratch).count() == 0


def test_a_path_that_occurs_twice_is_refused_before_anything_moves(spark, scratch):
    sync_mirror(store(spark, a=b"1"), scratch)
    with pytest.raises(ValueError):
        sync_mirror(store(spark, b=b"1").union(store(spark, b=b"2")), scratch)
    assert [r["path"] for r in read_mirror(spark, scratch).collect()] == ["/s/a"]
