import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_matches_sql
from recordflow.operators import orders as O
from recordflow.operators.joins import hot_keys, salted_left_join
from recordflow.plans import orders as P

ORACLE_CASES = [
    (P.order_product_shuffle_join, P.ORDER_PRODUCT_SHUFFLE_JOIN_SQL),
    (P.order_product_broadcast_join, P.ORDER_PRODUCT_BROADCAST_JOIN_SQL),
    (P.order_totals_by_product, P.ORDER_TOTALS_BY_PRODUCT_SQL),
    (P.orders_missing_products, P.ORDERS_MISSING_PRODUCTS_SQL),
    (P.top_price_per_order, P.TOP_PRICE_PER_ORDER_SQL),
    (P.write_joined_orders_text, P.WRITE_JOINED_ORDERS_TEXT_SQL),
    (P.products_bought_together, P.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (P.products_dimension_upsert, P.PRODUCTS_DIMENSION_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_matches_sql(job(spark, root), sql, root)


def test_lookup_rules_on_invented_rows(spark):
    orders = spark.createDataFrame(
        [("o1", "01", 1, 1.0), ("o2", "09", 2, 2.0), ("o3", "01 ", 3, None)],
        "order_id string, product_id string, quantity int, price float",
    )
    products = spark.createDataFrame(
        [("01", "old", 1), ("01", "new", 2), ("02", "x", 3)], "product_id string, name string, line_no bigint"
    )
    shuffle = {r["order_id"]: r["name"] for r in O.shuffle_lookup_join(orders, products).collect()}
    bcast = {r["order_id"]: r["name"] for r in O.broadcast_lookup_join(orders, products).collect()}
    assert shuffle == {"o1": "new", "o2": "", "o3": ""}
    assert bcast == {"o1": "new", "o2": None, "o3": None}


def test_salted_join_spreads_hot_key_and_keeps_every_row(spark):
    facts = spark.createDataFrame([(i, "hot" if i % 10 else f"k{i}") for i in range(2000)], "id int, k string")
    dim = spark.createDataFrame([("hot", "H"), ("k10", "ten")], "k string, name string")
    joined = salted_left_join(facts, dim, "k", {"hot": 8})
    rows = joined.collect()
    assert len(rows) == 2000
    assert sum(1 for r in rows if r["name"] == "H") == 1800
    assert {r["name"] for r in rows if r["k"] == "k10"} == {"ten"}


def test_top_price_bucket_matches_string_hash(spark):
    # Bucket of ids 0000001..0000003 under the 31*h string hash is 0, 1, 2.
    df = spark.createDataFrame(
        [("0000001", 2.5), ("0000001", 2.5), ("0000001", 1.0), ("0000002", 4.0), ("0000003", None)],
        "order_id string, price float",
    )
    got = sorted(tuple(r) for r in O.top_price_per_order(df).collect())
    assert got == [(0, "0000001", 2.5), (1, "0000002", 4.0)]


def test_broadcast_join_does_not_shuffle_order_lines(spark):
    df = P.order_product_broadcast_join(spark, data_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    join, catalog = plan.index("BroadcastHashJoin"), plan.index("BroadcastExchange")
    # The order lines are the join's first input; only the catalog, after it, may be exchanged.
    assert "order_lines" not in plan[catalog:] and "Exchange" not in plan[join:catalog]


def test_upsert_rerun_changes_nothing(spark, scratch):
    first = sorted(tuple(r) for r in P.products_dimension_upsert(spark, data_dir(), scratch + "/t").collect())
    again = sorted(tuple(r) for r in P.products_dimension_upsert(spark, data_dir(), scratch + "/t").collect())
    assert first == again


def test_template_lines(spark, scratch):
    from recordflow.sinks.text import template_line, write_template

    df = spark.createDataFrame([("136", 1, None)], "phone string, up long, down long")
    line = df.select(template_line("{phone}\tFlow[up:{up}\tdown:{down}] {{x}}").alias("v")).first()["v"]
    assert line == "136\tFlow[up:1\tdown:null] {x}"
    write_template(df, scratch + "/t", "{phone}:{up}")
    assert [r[0] for r in spark.read.text(scratch + "/t").collect()] == ["136:1"]


def test_a_key_with_most_rows_is_spread_evenly_over_tasks_by_its_size(spark):
    facts = spark.range(20_000).selectExpr("id", "CASE WHEN id % 5 > 0 THEN 'hot' WHEN id % 50 = 0 THEN 'warm' ELSE concat('k', id) END AS k")
    dim = spark.createDataFrame([("hot", "H"), ("warm", "W")], "k string, name string")
    hot = hot_keys(facts, "k", part_rows=40)
    assert hot == {"hot": 400, "warm": 10} and hot_keys(facts, "k") == {}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # tasks as planned
    try:
        joined = salted_left_join(facts, dim, "k", hot)
        per_task = [r["count"] for r in joined.where("name = 'H'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(per_task) == 16_000 and len(per_task) == 8 and max(per_task) < 1.5 * 16_000 / 8
    assert joined.count() == 20_000
