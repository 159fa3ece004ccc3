"""Results that have to survive changed inputs, long chains and awkward names. All rows are made up."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from recordflow.operators.components import connected_components
from recordflow.plans import orders, store, traffic, words
from recordflow.sinks.text import refuse_overlap
from recordflow.sources.files import read_whole_files


def text_files(spark, root, files):
    rows = [(p, None, bytearray(t.encode())) for p, t in files.items()]
    spark.createDataFrame(rows, "path string, modified timestamp, content binary").write.mode("overwrite").parquet(root + "/text_files.parquet")
    return root


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(500)] + [(2000, 2000), (3001, 3000), (None, 3000)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(501)} | {3000: 3000, 3001: 3000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_word_that_starts_with_a_byte_order_mark_survives(spark, scratch):
    root = text_files(spark, scratch, {"/a": "x \ufefffoo \ufefffoo"})
    for job in (words.word_count_job, words.small_files_word_count, words.compressed_word_count):
        assert {(r["word"], r["count"]) for r in job(spark, root).collect()} == {("x", 1), ("\ufefffoo", 2)}


def test_results_of_two_datasets_can_be_read_side_by_side(spark, scratch):
    one = words.word_count_job(spark, text_files(spark, scratch + "/1", {"/a": "one"}))
    two = words.word_count_job(spark, text_files(spark, scratch + "/2", {"/a": "two"}))
    assert [r["word"] for r in one.collect() + two.collect()] == ["one", "two"]


def test_manifest_follows_files_that_change_back(spark, scratch):
    schema = "path string, length long, md5 string"
    spark.createDataFrame([], schema).write.parquet(scratch + "/file_manifest.parquet")
    lengths = []
    for text in ("a", "bbb", "a"):
        text_files(spark, scratch, {"/f": text})
        lengths.append(store.manifest_refresh_upsert(spark, scratch).first()["length"])
    assert lengths == [1, 3, 1]


def test_upserts_without_a_table_follow_changed_inputs(spark, scratch):
    for up in ("5", "7"):
        line = f"1772323200000 \t1380000000001\tmac\tip\thost\tc\t1\t1\t{up}\t1\t200"
        spark.createDataFrame([("t-20260301.log", 0, line)], "file string, offset long, value string").write.mode("overwrite").parquet(scratch + "/traffic_records.parquet")
        spark.createDataFrame([("1", up, 1)], "product_id string, name string, line_no long").write.mode("overwrite").parquet(scratch + "/products.parquet")
        assert traffic.traffic_totals_upsert(spark, scratch).first()["up"] == int(up)
        assert orders.products_dimension_upsert(spark, scratch).first()["name"] == up


def test_whole_files_keep_their_names(spark, scratch):
    for name in ("100%.txt", "a%20b.txt", "c d+e.txt", "empty %.txt"):
        Path(scratch, name).write_text("" if "empty" in name else name)
    got = {os.path.basename(r["path"]): bytes(r["content"]).decode() for r in read_whole_files(spark, scratch).collect()}
    assert got == {"100%.txt": "100%.txt", "a%20b.txt": "a%20b.txt", "c d+e.txt": "c d+e.txt", "empty %.txt": ""}


def test_overlap_is_found_across_spellings_of_a_path(spark):
    for out, source in (("file:///a/b", "/a"), ("/a/b/../c", "file:/a/c"), ("file:/a", "/a/x")):
        with pytest.raises(ValueError):
            refuse_overlap(out, source)
    refuse_overlap("/ab", "/a")


def test_hot_product_is_counted_before_it_is_joined(spark):
    from recordflow.operators.orders import missing_products

    lines = spark.createDataFrame([("1", "p")] * 5 + [("2", "p"), ("2", "q")], "order_id string, product_id string")
    catalog = spark.createDataFrame([("q",)], "product_id string")
    assert [tuple(r) for r in missing_products(lines, catalog).collect()] == [("p", 6, 2)]
