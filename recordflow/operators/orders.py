"""Order lines and the product catalog: current names, lookups and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.hashing import hash_bucket
from recordflow.operators.joins import fits_broadcast, hot_keys, lookup_join, salted_left_join


def current_products(products: DataFrame) -> DataFrame:
    """(product_id, name, line_no): the highest-``line_no`` row of each id.

    A later catalog line for an id is a rename and replaces the earlier one.
    Rows sharing a ``line_no`` are copies, so the choice is deterministic.
    """
    return products.groupBy("product_id").agg(
        F.max_by("name", "line_no").alias("name"), F.max("line_no").alias("line_no")
    )


def tagged_union(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order and product records in one schema, tagged by ``kind``."""
    orders = order_lines.select(
        F.lit("order").alias("kind"), "order_id", "product_id", "quantity",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("long").alias("line_no"),
    )
    prods = products.select(
        F.lit("product").alias("kind"), F.lit(None).cast("string").alias("order_id"), "product_id",
        F.lit(None).cast("int").alias("quantity"), "name", "line_no",
    )
    return orders.unionByName(prods)


def shuffle_lookup_join(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, product_id, quantity, name): every order line with its product name.

    Reads both tables as one tagged union, reduces the product records to the
    current name per id and joins them to the order records with a shuffled
    left join; ids holding a large share of lines are salted across tasks. A
    miss gives ''.
    """
    union = tagged_union(order_lines, products)
    facts = union.where(F.col("kind") == "order").select("order_id", "product_id", "quantity")
    dim = current_products(union.where(F.col("kind") == "product")).select("product_id", "name")
    joined = salted_left_join(
        facts, dim, "product_id", hot_keys(facts.select("product_id"), "product_id"),
        salt_source=["order_id", "product_id", "quantity"],
    )
    return joined.select("order_id", "product_id", "quantity", F.coalesce("name", F.lit("")).alias("name"))


def broadcast_lookup_join(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, product_id, quantity, name) with the catalog broadcast; a miss gives null.

    The reduced catalog is measured first and broadcast when it fits; a
    catalog too large for that falls back to the salted shuffle join.
    """
    dim = current_products(products).select("product_id", "name")
    facts = order_lines.select("order_id", "product_id", "quantity")
    return lookup_join(facts, dim, "product_id", ["product_id", "name"]).select(
        "order_id", "product_id", "quantity", "name"
    )


def totals_by_product(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, name, lines, quantity, revenue) per ordered product id.

    Aggregates first, then attaches names, so the join sees one row per
    product rather than one per order line.
    """
    both = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    per = order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum(F.when(both, F.col("quantity").cast("double") * F.col("price").cast("double"))).alias("revenue"),
    )
    dim = current_products(products).select("product_id", "name")
    return lookup_join(per, dim, "product_id", ["product_id", "name"]).select(
        "product_id", "name", "lines", "quantity", "revenue"
    )


def missing_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, lines, orders) for order lines whose id is not in the catalog."""
    ids = products.select("product_id").distinct()
    # One row per product before the join, so a hot product is not shuffled line by line.
    per_order = order_lines.groupBy("product_id", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    per = per_order.groupBy("product_id").agg(F.sum("lines").alias("lines"), F.count("order_id").alias("orders"))
    return per.join(ids, "product_id", "left_anti")


def top_price_per_order(order_lines: DataFrame, buckets: int = 3) -> DataFrame:
    """(bucket, order_id, price): each order's highest non-null price.

    One row per order even on a tie; the price keeps its single-precision
    type. ``bucket`` is the order id's 32-bit string hash, masked to 31 bits,
    modulo ``buckets``.
    """
    per = order_lines.where(F.col("price").isNotNull()).groupBy("order_id").agg(F.max("price").alias("price"))
    return per.select(hash_bucket("order_id", buckets).alias("bucket"), "order_id", "price")


def bought_together(order_lines: DataFrame) -> DataFrame:
    """(a, b, orders, orders_a, orders_b, lift) for products a < b that share an order.

    ``lift`` tells how much more often than chance both are in one order. The
    pairs of a popular product are counted in each task before they meet.
    """
    held = order_lines.select("order_id", "product_id").distinct().checkpoint(eager=True)
    n = held.select("order_id").distinct().count()
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    small = fits_broadcast(per_product, ["product_id"])
    first = held.select("order_id", F.col("product_id").alias("a"))
    second = held.select("order_id", F.col("product_id").alias("b"))
    pairs = first.join(second, "order_id").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        counts = per_product.select(F.col("product_id").alias(side), F.col("n").alias(f"orders_{side}"))
        pairs = pairs.join(F.broadcast(counts) if small else counts.checkpoint(eager=True), side)
    lift = F.col("orders") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("a", "b", "orders", "orders_a", "orders_b", lift.alias("lift"))
