"""Order and catalog jobs over ``order_lines`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import orders as O
from recordflow.operators.snapshots import SnapshotTable
from recordflow.session import dataset_key, fresh_path, work_path
from recordflow.sinks.text import delimited_line, write_bucketed, write_lines
from recordflow.sources.tables import read_table

CURRENT_PRODUCTS_SQL = """
WITH cur AS (
  SELECT product_id, arg_max(name, line_no) AS name, max(line_no) AS line_no
  FROM products GROUP BY product_id)
"""

ORDER_PRODUCT_SHUFFLE_JOIN_SQL = CURRENT_PRODUCTS_SQL + """
SELECT o.order_id, o.product_id, o.quantity, coalesce(c.name, '') AS name
FROM order_lines o LEFT JOIN cur c ON o.product_id = c.product_id
"""

ORDER_PRODUCT_BROADCAST_JOIN_SQL = CURRENT_PRODUCTS_SQL + """
SELECT o.order_id, o.product_id, o.quantity, c.name
FROM order_lines o LEFT JOIN cur c ON o.product_id = c.product_id
"""

PRODUCTS_DIMENSION_UPSERT_SQL = CURRENT_PRODUCTS_SQL + """
SELECT product_id, name, line_no FROM cur
"""

ORDER_TOTALS_BY_PRODUCT_SQL = CURRENT_PRODUCTS_SQL + """
SELECT o.product_id, c.name, o.lines, o.quantity, o.revenue
FROM (
  SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
         sum(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL
                  THEN CAST(quantity AS DOUBLE) * CAST(price AS DOUBLE) END) AS revenue
  FROM order_lines GROUP BY product_id) o
LEFT JOIN cur c ON o.product_id = c.product_id
"""

ORDERS_MISSING_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM order_lines
WHERE product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
"""

# 32-bit string hash of order ids (31*h + code unit, wrapping), masked and taken mod 3.
TOP_PRICE_PER_ORDER_SQL = """
SELECT CAST((list_reduce(list_prepend(0::BIGINT, list_transform(string_split(order_id, ''), lambda c: ascii(c)::BIGINT)),
                         lambda h, c: (h * 31 + c) % 4294967296) & 2147483647) % 3 AS INTEGER) AS bucket,
       order_id, max(price) AS price
FROM order_lines WHERE price IS NOT NULL GROUP BY order_id
"""

WRITE_JOINED_ORDERS_TEXT_SQL = CURRENT_PRODUCTS_SQL + """
SELECT concat_ws(chr(9), o.order_id, o.product_id, coalesce(CAST(o.quantity AS VARCHAR), 'null'),
                 coalesce(c.name, 'null')) AS value
FROM order_lines o LEFT JOIN cur c ON o.product_id = c.product_id
"""


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
per AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS orders
  FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT a, b, orders, pa.n AS orders_a, pb.n AS orders_b,
       orders * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (pa.n::DOUBLE * pb.n) AS lift
FROM pairs JOIN per pa ON pa.product_id = a JOIN per pb ON pb.product_id = b
"""


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "order_lines"), read_table(spark, root, "products")


def order_product_shuffle_join(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its current product name, '' on a miss, by a shuffled join."""
    return O.shuffle_lookup_join(*_tables(spark, root))


def order_product_broadcast_join(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its current product name, null on a miss, catalog broadcast."""
    return O.broadcast_lookup_join(*_tables(spark, root))


def order_totals_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Lines, quantity and revenue per product id with the current name."""
    return O.totals_by_product(*_tables(spark, root))


def orders_missing_products(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose product id is absent from the catalog, per id."""
    return O.missing_products(*_tables(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    return O.bought_together(read_table(spark, root, "order_lines"))


def top_price_per_order(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Highest price per order in three outputs ``bucket=0..2``, each ordered by order id."""
    base = out or work_path(spark, "top_price_per_order", dataset_key(root))
    top = O.top_price_per_order(read_table(spark, root, "order_lines"))
    top.write.mode("overwrite").parquet(base + "/rows")
    rows = spark.read.parquet(base + "/rows")
    write_bucketed(rows, base + "/text", "bucket", delimited_line(["order_id", "price"]), [F.asc("order_id")])
    return rows


def write_joined_orders_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Joined order lines written as tab-separated text, nulls as 'null'; read back."""
    out = out or work_path(spark, "write_joined_orders_text", dataset_key(root))
    joined = O.broadcast_lookup_join(*_tables(spark, root))
    write_lines(joined, out, delimited_line(["order_id", "product_id", "quantity", "name"]))
    return spark.read.text(out)


def products_dimension_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Build the current product table from two catalog batches merged in place.

    Batch 1 is the catalog lines up to the median line number, batch 2 the
    rest. An id takes an incoming row only when its ``line_no`` is higher.
    The split point does not change the result, so an approximate median is
    used; re-merging a batch is skipped. Without ``table`` every run builds
    a new one from the catalog as it is now.
    """
    path = table or fresh_path(spark, "products_dimension_upsert")
    products = read_table(spark, root, "products").select("product_id", "name", "line_no")
    median = products.agg(F.percentile_approx("line_no", 0.5, 10000).alias("m")).collect()[0]["m"]
    t = SnapshotTable(spark, path)

    def combine(current, updates):
        incoming = O.current_products(updates)
        if current is None:
            return incoming
        return O.current_products(current.unionByName(incoming)).select("product_id", "name", "line_no")

    batch1 = products.where(F.col("line_no") <= F.lit(median))
    batch2 = products.where(F.col("line_no") > F.lit(median))
    t.merge(f"products<= {median}", batch1, combine)
    t.merge(f"products> {median}", batch2, combine)
    return t.read().select("product_id", "name", "line_no")
