from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.llm import queries, sharding
from conftest import data_dir
from corpus_rows import odd_rows, table


def place(df, shards):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    return sharding.shard_by_bytes(df, shards, size, F.col("text"))


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))


@pytest.mark.parametrize("shards", [1, 7])
def test_every_odd_row_gets_one_place(spark, shards):
    rows = odd_rows()
    got = place(table(spark, rows), shards).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(rows)
    assert all(0 <= r["shard"] < shards for r in got)
    check_slots(got)


def test_a_group_larger_than_a_shard_is_spread_and_small_groups_stay_together(spark):
    rows = [(i, "same text " * 20 if i % 3 else f"text {i // 6} " * 25, "en", "s", 1) for i in range(3000)]
    got = place(table(spark, rows), 10).collect()
    bytes_, homes = Counter(), defaultdict(set)
    for r in got:
        bytes_[r["shard"]] += len(r["text"]) + 8
        homes[r["text"]].add(r["shard"])
    assert len(bytes_) == 10 and max(bytes_.values()) < 1.03 * min(bytes_.values())
    split = [t for t, s in homes.items() if len(s) > 1]
    assert len(homes["same text " * 20]) >= 6 and len(split) <= 10
    check_slots(got)


def test_empty_table_and_clashing_column(spark):
    assert place(table(spark, []), 4).count() == 0
    got = place(table(spark, odd_rows()).withColumn("slot", F.lit("x")).withColumn("key", F.lit(1)), 4)
    assert got.columns[-3:] == ["key", "shard", "slot"] and got.count() == len(odd_rows())


def test_documents_fill_the_shards_evenly(spark):
    got = queries.document_shards(spark, data_dir()).toPandas()
    assert len(got) == got.doc_id.nunique() == 1000
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() <= 2 * got["size"].max()


def test_groups_up_to_a_fifth_of_a_shard_are_never_cut(spark):
    rows = [(i, f"text {i // 10} " * 25, "en", "s", 1) for i in range(900)]
    homes, sizes = defaultdict(set), Counter()
    for r in place(table(spark, rows), 9).collect():
        homes[r["text"]].add(r["shard"])
        sizes[r["shard"]] += 1
    assert all(len(s) == 1 for s in homes.values()) and 90 <= min(sizes.values()) <= max(sizes.values()) <= 110
