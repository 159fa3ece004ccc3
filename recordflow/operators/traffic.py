"""Subscriber traffic: per-phone totals, region buckets, sorts and quality checks.

Input is the raw record table (file, offset, value). Rows with the same
(file, offset) are copies of one record. Parsing is projected first and the
copies removed after, so the de-duplicating shuffle carries only the parsed
fields a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.records import phone_prefix_bucket, split_traffic, traffic_fields
from recordflow.functions.text import evaluated_once
from recordflow.operators.ordering import with_global_position

RECORD_KEY = ("file", "offset")


def parse_records(raw: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (file, offset) with the named parsed ``fields``.

    ``fields`` are keys of ``traffic_fields`` (phone, host, up, down, valid,
    reason, epoch_ms, n_fields); ``keep`` are raw columns to carry along.
    """
    split = raw.select("file", "offset", "value", evaluated_once(split_traffic("value")).alias("_f"))
    parsed = traffic_fields("value", F.col("_f"))
    cols = [F.col(c) for c in RECORD_KEY] + [F.col(c) for c in keep if c not in RECORD_KEY]
    cols += [parsed[f].alias(f) for f in fields]
    return split.select(*cols).distinct()


def valid_records(raw: DataFrame, fields: Sequence[str] = ("phone", "up", "down")) -> DataFrame:
    """Distinct records that parse, with ``fields``."""
    return parse_records(raw, list(fields) + ["valid"]).where("valid").drop("valid")


def quarantine(raw: DataFrame) -> DataFrame:
    """(file, offset, value, reason) of every distinct record that does not parse."""
    return (
        parse_records(raw, ["reason"], keep=["value"])
        .where(F.col("reason").isNotNull())
        .select("file", "offset", "value", "reason")
    )


def quality_counts(raw: DataFrame) -> DataFrame:
    """One row: (valid, invalid) counts of distinct records."""
    recs = parse_records(raw, ["valid"])
    return recs.agg(
        F.count_if(F.col("valid")).cast("long").alias("valid"),
        F.count_if(~F.col("valid")).cast("long").alias("invalid"),
    )


def totals(records: DataFrame, key: Sequence[str] = ("phone",)) -> DataFrame:
    """(key..., up, down, total): sums per key, 64-bit; total = up + down."""
    return records.groupBy(*key).agg(
        F.sum("up").cast("long").alias("up"), F.sum("down").cast("long").alias("down")
    ).withColumn("total", F.col("up") + F.col("down"))


def with_bucket(df: DataFrame, phone: str = "phone") -> DataFrame:
    """Add ``bucket``: 136 -> 0, 137 -> 1, 138 -> 2, 139 -> 3, other prefixes -> 4."""
    return df.withColumn("bucket", phone_prefix_bucket(phone))


def totals_by_day(raw: DataFrame) -> DataFrame:
    """(phone, day, up, down, total) by the UTC day of each record's own time."""
    recs = parse_records(raw, ["phone", "up", "down", "valid", "epoch_ms"])
    # Whole days since the epoch, independent of the session time zone.
    days = F.floor(F.col("epoch_ms") / 86400000).try_cast("int")
    recs = recs.where(F.col("valid")).withColumn("day", F.date_from_unix_date(days)).where(F.col("day").isNotNull())
    return totals(recs, ["phone", "day"]).select("phone", "day", "up", "down", "total")


def totals_by_host(raw: DataFrame) -> DataFrame:
    """(host, records, up, down, total) over valid records; an empty host is ''."""
    recs = valid_records(raw, ["host", "up", "down"])
    return recs.groupBy("host").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("up").cast("long").alias("up"),
        F.sum("down").cast("long").alias("down"),
    ).withColumn("total", F.col("up") + F.col("down"))


def record_order(bucketed: bool = False) -> list:
    """Sort key of raw records: upload descending, then phone, then download."""
    order = [F.desc("up"), F.asc("phone"), F.asc("down")]
    return ([F.asc("bucket")] if bucketed else []) + order


def global_sort(records: DataFrame) -> DataFrame:
    """(position, phone, up, down, total): every record in one total order."""
    rows = records.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    return with_global_position(rows, record_order()).select("position", "phone", "up", "down", "total")


def partitioned_sort(records: DataFrame) -> DataFrame:
    """(bucket, position, phone, up, down, total): the record order inside each bucket.

    One global range-partitioned sort on (bucket, order); a position within a
    bucket is the global position less the rows of the buckets before it,
    from a five-row count table. A large bucket is sorted by many tasks.
    """
    rows = with_bucket(records.select("phone", "up", "down")).withColumn("total", F.col("up") + F.col("down"))
    ranked = with_global_position(rows, record_order(bucketed=True), "gpos")
    sizes = rows.groupBy("bucket").count()
    starts = sizes.select(
        "bucket",
        (F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
    ).fillna(0, ["before"])
    return ranked.join(F.broadcast(starts), "bucket").select(
        "bucket",
        (F.col("gpos") - F.col("before")).cast("long").alias("position"),
        "phone",
        "up",
        "down",
        "total",
    )


def ranked_phones(per_phone: DataFrame) -> DataFrame:
    """(rank, phone, up, down, total): phones by total descending, then phone."""
    ranked = with_global_position(per_phone, [F.desc("total"), F.asc("phone")], "rank")
    return ranked.select("rank", "phone", "up", "down", "total")


def top_phones_per_bucket(per_phone: DataFrame, k: int = 10) -> DataFrame:
    """(bucket, rank, phone, total): the ``k`` heaviest phones of each bucket.

    The ``row_number() <= k`` filter is planned as a per-task group limit
    before the shuffle, so a bucket holding most phones sends only ``k`` rows
    per task.
    """
    w = Window.partitionBy("bucket").orderBy(F.desc("total"), F.asc("phone"))
    return (
        with_bucket(per_phone)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("bucket", F.col("rank").cast("int").alias("rank"), "phone", "total")
    )


def bytes_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(bucket, p50, p90, p99) of up + down per record, by region bucket.

    ``percentile_approx`` merges fixed-size per-task summaries; with the
    default accuracy the rank error is at most n / 10000.
    """
    rows = with_bucket(records).select("bucket", (F.col("up") + F.col("down")).alias("bytes"))
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("bucket").agg(q.alias("q")).select(
        "bucket",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
