from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_matches_sql, duck_rows
from recordflow.operators import traffic as T
from recordflow.operators.snapshots import SnapshotTable
from recordflow.plans import traffic as P

ORACLE_CASES = [
    (P.traffic_totals, P.TRAFFIC_TOTALS_SQL),
    (P.traffic_totals_by_prefix, P.TRAFFIC_TOTALS_BY_PREFIX_SQL),
    (P.traffic_global_sort, P.TRAFFIC_GLOBAL_SORT_SQL),
    (P.traffic_partitioned_sort, P.TRAFFIC_PARTITIONED_SORT_SQL),
    (P.traffic_totals_ranked, P.TRAFFIC_TOTALS_RANKED_SQL),
    (P.traffic_top_phones_per_bucket, P.TRAFFIC_TOP_PHONES_PER_BUCKET_SQL),
    (P.traffic_totals_by_day, P.TRAFFIC_TOTALS_BY_DAY_SQL),
    (P.traffic_record_quality_counts, P.TRAFFIC_RECORD_QUALITY_COUNTS_SQL),
    (P.traffic_totals_by_host, P.TRAFFIC_TOTALS_BY_HOST_SQL),
    (P.traffic_record_quarantine, P.TRAFFIC_RECORD_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_traffic_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_matches_sql(job(spark, root), sql, root)


def test_record_rules_on_invented_rows(spark):
    # Made-up records: a complete one, one whose empty status shifts fields,
    # padded and signed numbers, a short row and a copy of the first row.
    rows = [
        ("f", 0, "t\t1360\ta\tb\th\tc\t1\t2\t5\t1\t200"),
        ("f", 0, "t\t1360\ta\tb\th\tc\t1\t2\t5\t1\t200"),
        ("f", 1, "t\t1360\ta\tb\th\tc\t1\t2\t3\t2\t90\t"),
        ("f", 2, "t\t1390\ta\tb\th\tc\t1\t2\t 5\t0 \t200"),
        ("f", 3, "t\t150\ta\tb\th\tc\t1\t2\t+7\t0\t200"),
        ("f", 4, "t\t150\ta\tb"),
    ]
    raw = spark.createDataFrame(rows, "file string, offset bigint, value string")
    totals = {r["phone"]: (r["up"], r["down"], r["total"]) for r in T.totals(T.valid_records(raw)).collect()}
    # The empty last field of offset 1 is dropped, so its up and down are 3 and 2.
    assert totals == {"1360": (8, 3, 11), "1390": (5, 0, 5)}
    reasons = {r["offset"]: r["reason"] for r in T.quarantine(raw).collect()}
    assert reasons == {3: "bad_number", 4: "too_few_fields"}


def test_quantiles_within_rank_tolerance(spark):
    root = data_dir()
    got = {r["bucket"]: r for r in P.approx_traffic_quantiles(spark, root).collect()}
    _, rows = duck_rows(P.VALID_TRAFFIC_SQL + f"SELECT {P._BUCKET_SQL} AS bucket, up + down AS b FROM valid", root)
    by_bucket = {}
    for b, v in rows:
        by_bucket.setdefault(b, []).append(v)
    assert set(got) == set(by_bucket)
    for b, values in by_bucket.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[b][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_per_bucket_uses_group_limit_before_shuffle(spark):
    plan = P.traffic_top_phones_per_bucket(spark, data_dir())._jdf.queryExecution().executedPlan().toString()
    ranked, limited = plan.index("Window ["), plan.index("WindowGroupLimit")
    # Plans list the last step first: each task keeps its ten heaviest before rows move.
    assert ranked < limited and "Partial" in plan[limited:]


def test_sorted_files_hold_rows_in_order(spark, scratch):
    P.traffic_global_sort(spark, data_dir(), scratch + "/sorted")
    seen = []
    for file in sorted(Path(scratch, "sorted").glob("part-*.parquet")):
        seen += pq.read_table(file)["position"].to_pylist()
    assert seen == list(range(1, len(seen) + 1)) and len(seen) > 100


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_totals_upsert_equals_totals_and_rerun_is_noop(spark, scratch, sf):
    root = data_dir(sf)
    table = scratch + "/totals"
    assert_matches_sql(P.traffic_totals_upsert(spark, root, table), P.TRAFFIC_TOTALS_SQL, root)
    versions = len(SnapshotTable(spark, table).versions())
    assert_matches_sql(P.traffic_totals_upsert(spark, root, table), P.TRAFFIC_TOTALS_SQL, root)
    assert len(SnapshotTable(spark, table).versions()) == versions == 2
