import heapq
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import mixing, queries
from conftest import data_dir
from corpus_rows import odd_rows, table


def one_by_one(votes, seats, limits):
    won, heap = [0] * len(votes), [(-v, i) for i, v in enumerate(votes)]
    heapq.heapify(heap)
    for _ in range(seats):
        while heap and won[heap[0][1]] >= limits[heap[0][1]]:
            heapq.heappop(heap)
        if not heap:
            break
        i = heapq.heappop(heap)[1]
        won[i] += 1
        heapq.heappush(heap, (-votes[i] / (2 * won[i] + 1), i))
    return won


@pytest.mark.parametrize("seats", [0, 1, 7, 50, 51, 400, 10_000])
def test_apportionment_equals_handing_out_seats_one_by_one(seats):
    votes, limits = np.array([53.0, 24.0, 23.0, 5.5, 5.5]), np.array([90, 60, 500, 3, 9])
    assert mixing.apportion(votes, seats, limits).tolist() == one_by_one(votes, seats, limits)


def test_targets_stop_at_the_limit_and_pass_on_the_excess():
    got = mixing.targets([100, 1000, 400], [5, 2, 1], 1.5, 2.0)
    assert got[0] == 200 and np.isclose(got.sum(), 2250) and np.isclose(got[1], 2050 * 2 / 3)


def test_odd_rows_keep_their_limits_and_sources_their_targets(spark):
    df = table(spark, odd_rows()).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)))
    got = mixing.mix_sources(df, F.col("source"), F.col("size"), (5, 2, 1), 1.5).collect()
    assert len(got) == len(odd_rows())
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["taken"] == sum(d["words"] for d in r["draws"])
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(0 < r["taken"] % max(1, r["size"]) for r in got) <= len(target)


def test_empty_table(spark):
    df = table(spark, []).withColumn("size", F.lit(1))
    assert mixing.mix_sources(df, F.col("source"), F.col("size"), (1,)).count() == 0


def test_shards_of_the_mix_are_equal_and_reruns_agree(spark):
    got = queries.document_mix(spark, data_dir()).toPandas()
    again = queries.document_mix(spark, data_dir()).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    by = got.groupby(got.source_size).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken - by.target) <= 0.002 * by.target + 1).all()
    assert abs(got.taken.sum() - 1.5 * got["size"].sum()) < 0.002 * got["size"].sum()
