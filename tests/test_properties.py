"""Cross-job properties and plan checks."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from recordflow.operators import orders as O
from recordflow.plans import logs, orders, traffic, words
from recordflow.sources.tables import read_table

ROOT_SF = "sf0.01"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_term_frequencies_sum_to_word_count(spark):
    root = data_dir(ROOT_SF)
    tf = words.term_frequencies(spark, root)
    summed = tf.groupBy("word").agg(F.sum("count").cast("long").alias("count"))
    direct = words.word_counts_of_files(read_table(spark, root, "text_files").select("path", "content"))
    assert _rows(summed) == _rows(direct.select("word", F.col("count").cast("long")))


def test_packed_and_compressed_counts_equal_plain_count(spark, scratch):
    root = data_dir("odd")
    plain = _rows(words.word_count_job(spark, root, scratch + "/plain"))
    assert _rows(words.packed_word_count(spark, root, scratch + "/packed")) == plain
    assert _rows(words.compressed_word_count(spark, root, scratch + "/bz2")) == plain


def test_pack_round_trip_keeps_every_file(spark, scratch):
    root = data_dir("odd")
    packed = words.pack_small_files(spark, root, scratch + "/pack")
    original = read_table(spark, root, "text_files").select("path", "content")
    assert _rows(packed) == _rows(original)


def test_shuffle_and_broadcast_joins_agree_but_for_the_miss_value(spark):
    root = data_dir("odd")
    shuffled = orders.order_product_shuffle_join(spark, root)
    broadcast = orders.order_product_broadcast_join(spark, root).withColumn("name", F.coalesce("name", F.lit("")))
    assert _rows(shuffled) == _rows(broadcast)


def test_sorts_keep_every_valid_record(spark, scratch):
    root = data_dir("odd")
    valid = traffic.traffic_record_quality_counts(spark, root).first()["valid"]
    assert traffic.traffic_global_sort(spark, root, scratch + "/g").count() == valid
    assert traffic.traffic_partitioned_sort(spark, root, scratch + "/p").count() == valid


@pytest.mark.parametrize("job", [words.document_frequency, logs.access_log_client_totals])
def test_results_do_not_depend_on_partition_count(spark, job):
    root = data_dir(ROOT_SF)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_join_broadcasts_the_catalog(spark):
    root = data_dir(ROOT_SF)
    lines, products = read_table(spark, root, "order_lines"), read_table(spark, root, "products")
    assert "BroadcastHashJoin" in _plan(O.broadcast_lookup_join(lines, products))


def test_word_count_aggregates_partially(spark):
    root = data_dir(ROOT_SF)
    plan = _plan(words.word_counts_of_files(read_table(spark, root, "text_files").select("path", "content")))
    assert "partial_count" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
