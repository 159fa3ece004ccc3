"""Numbering rows in a total order without funnelling data through one task.

A window without ``partitionBy`` sorts everything in a single task, and a
window partitioned by a hot key sorts that whole key in one task. Both fail
when one key holds a large share of a very large table. The helpers here
range-partition the rows on the full sort key instead, so a hot group is
spread over as many tasks as its size needs, checkpoint the sorted result so
that its partitioning is fixed, and then number rows from per-partition
counts: a tiny table with one row per partition. Everything runs as JVM
expressions; no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROW_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row


def sort_and_fix(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order`` and checkpoint the result.

    The checkpoint goes to the session's checkpoint directory, which on a
    cluster is a shared, fault-tolerant folder; it pins the partition
    boundaries so the counting pass and the numbering pass see the same rows
    in the same partitions.
    """
    return df.orderBy(*order).checkpoint(eager=True)


def _partition_offsets(spark, counts: list[tuple[int, int]]) -> DataFrame:
    rows = []
    offset = 0
    for pid, n in sorted(counts):
        rows.append((pid, offset))
        offset += n
    schema = T.StructType(
        [T.StructField("_pid", T.IntegerType(), False), T.StructField("_offset", T.LongType(), False)]
    )
    return spark.createDataFrame(rows, schema)


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row in the total order ``order``.

    Rows with equal sort keys get distinct consecutive positions in an
    arbitrary order among themselves. The result is sorted by position.
    """
    fixed = sort_and_fix(df, order)
    tagged = fixed.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # One row per partition: bounded by the partition count, not the data.
    counts = [(r["_pid"], r["count"]) for r in fixed.groupBy(F.spark_partition_id().alias("_pid")).count().collect()]
    offsets = _partition_offsets(df.sparkSession, counts)
    row_in_part = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + row_in_part + 1
    )
    return out.drop("_pid", "_mono", "_offset")


def with_group_position(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name``: 1-based position of each row inside its ``group``, by ``order``.

    Equivalent to ``row_number()`` over a window partitioned by ``group``,
    without putting a whole group in one task: rows are numbered in the
    total order (group, order) by ``with_global_position``, where each
    group occupies one run of consecutive positions, and the group's first
    position (one row per group, from partial aggregation) is subtracted.
    That table is broadcast when measured small and joined by a shuffle
    otherwise; it is checkpointed first, because adaptive execution splits a
    hot group's side only if the other side is not aggregated on the same
    key. Group keys must be non-null.
    """
    from recordflow.operators.joins import fits_broadcast

    group = list(group)
    ranked = with_global_position(df, [F.col(g) for g in group] + list(order), "_gpos")
    firsts = ranked.groupBy(*group).agg(F.min("_gpos").alias("_gfirst"))
    text_cols = [f.name for f in firsts.schema.fields if f.dataType.simpleString() == "string"]
    if fits_broadcast(firsts, text_cols):
        firsts = F.broadcast(firsts)
    else:
        firsts = firsts.checkpoint(eager=True)
    joined = ranked.join(firsts, group)
    out = joined.withColumn(name, F.col("_gpos") - F.col("_gfirst") + 1)
    return out.select(*df.columns, name)


def fill_forward_in_chunks(
    df: DataFrame,
    group: str,
    position: str,
    value: Column,
    name: str,
    chunk: int = 8 << 20,
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` at or before each row of its group.

    Rows are ordered by the numeric ``position`` (a byte offset, say) inside
    ``group`` (a file). A window over a whole group would put one huge file in
    one task, so positions are cut into chunks of ``chunk`` units: the fill
    runs inside each (group, chunk), and a chunk that starts without a value
    takes the last value of the chunks before it, from a summary table of one
    row per chunk.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(position) / chunk)).withColumn("_v", value)
    inside = Window.partitionBy(group, "_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    filled = chunked.withColumn("_local", F.last("_v", ignorenulls=True).over(inside))
    summary = chunked.groupBy(group, "_chunk").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(position))).alias("_chunk_last")
    )
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        group, "_chunk", F.last("_chunk_last", ignorenulls=True).over(before).alias("_carry")
    )
    out = filled.join(carry, [group, "_chunk"], "left")
    return out.withColumn(name, F.coalesce("_local", "_carry")).drop("_chunk", "_v", "_local", "_carry")
