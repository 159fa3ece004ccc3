"""Lookup joins of a large fact table against a keyed dimension.

Two physical strategies, both left outer and many-to-one:

* broadcast: the dimension is shipped to every task and the facts are not
  shuffled. Used only after the dimension's size has been measured against
  a limit.
* salted shuffle: both sides are shuffled on the key, and keys that hold a
  large share of the facts are split over several tasks by a salt, the
  matching dimension rows being copied once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many estimated bytes are broadcast.
BROADCAST_LIMIT_BYTES = 256 << 20
# Keys with fewer fact rows are never worth splitting.
MIN_PART_ROWS = 100_000


def estimated_bytes(df: DataFrame, text_cols: Sequence[str]) -> int:
    """Upper estimate of ``df``'s in-memory size from its text columns' lengths.

    Runs one aggregate over ``df``; each row is charged 32 bytes of overhead
    plus the byte length of its text columns.
    """
    size = F.lit(32)
    for c in text_cols:
        size = size + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    row = df.agg(F.coalesce(F.sum(size), F.lit(0)).alias("b")).collect()[0]
    return int(row["b"])


def fits_broadcast(df: DataFrame, text_cols: Sequence[str], limit: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Whether ``df`` is small enough to ship to every task."""
    return estimated_bytes(df, text_cols) <= limit


def hot_keys(facts: DataFrame, key: str, part_rows: int | None = None) -> dict:
    """Keys with more than ``part_rows`` fact rows, and into how many parts of that size each falls.

    By default a part is a quarter of an even share of all rows for one shuffle
    task, so that parts dealt by hash fill tasks evenly, but no less than
    ``MIN_PART_ROWS``. At most four keys per shuffle task can exceed that, so the
    result is bounded.
    """
    counts = facts.groupBy(key).count().where(F.col(key).isNotNull())
    if part_rows is None:
        tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        part_rows = max(MIN_PART_ROWS, facts.count() // (4 * tasks))
    return {r[key]: -(-r["count"] // part_rows) for r in counts.where(F.col("count") > part_rows).collect()}


def salted_left_join(facts: DataFrame, dim: DataFrame, key: str, hot: dict, salt_source: Sequence[str] | None = None) -> DataFrame:
    """``facts`` left-joined to ``dim`` on ``key``, each key of ``hot`` spread over its number of parts.

    A fact row of a hot key gets a salt from a hash of its own columns
    (deterministic, so a retried task sees the same salts); each dimension
    row of a hot key is copied once per part. Other keys use salt 0.
    """
    if not hot:
        return facts.join(dim.hint("shuffle_merge"), key, "left")
    kind = facts.schema[key].dataType.simpleString()
    parts = F.broadcast(facts.sparkSession.createDataFrame(list(hot.items()), f"_key {kind}, _parts int"))
    src = [F.col(c) for c in (salt_source or facts.columns)]
    tagged = facts.join(parts, F.col(key) == F.col("_key"), "left")
    salted_facts = tagged.withColumn("_salt", F.coalesce(F.pmod(F.xxhash64(*src), F.col("_parts")), F.lit(0)).cast("int")).drop("_key", "_parts")
    copies = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    salted_dim = dim.join(parts, F.col(key) == F.col("_key"), "left").withColumn("_salt", F.explode(copies)).drop("_key", "_parts")
    joined = salted_facts.join(salted_dim.hint("shuffle_merge"), [key, "_salt"], "left")
    return joined.drop("_salt")


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    dim_text_cols: Sequence[str],
    limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join choosing broadcast when the dimension measures under ``limit``."""
    if fits_broadcast(dim, dim_text_cols, limit):
        return facts.join(F.broadcast(dim), key, "left")
    return salted_left_join(facts, dim, key, hot_keys(facts.select(key), key))
