"""Histogram sort: split a table into shards of near-equal bytes with one exchange.

Rows are ordered by a 64-bit key. Exact byte counts below candidate boundaries
are taken over all rows; candidates are refined inside the intervals that hold
a wanted boundary until each boundary is within tolerance. Only then do the
rows move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.common import row_hash, stored, unpack_row, with_row

# The key's upper bits come from the group, the lower ones from the single row,
# so a group lies together and can still be cut when it outgrows a shard.
ROW_BITS = 24
# Each refinement splits an interval into 2**PROBE_BITS parts.
PROBE_BITS = 10
KEY_BITS = 64
# Groups up to this share of a shard are never cut; a boundary moves by half of that at most.
KEPT_WHOLE = 0.2


@dataclass
class _Boundary:
    target: float  # bytes wanted below it
    prefix: int = 0  # its interval: keys whose upper bits equal this
    below: int = 0  # exact bytes below the interval
    key: int | None = None  # set once settled


def find_boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys that cut ``keys`` (key, size) into near-equal bytes.

    A round returns at most ``shards * 2**PROBE_BITS`` counts to the driver,
    whatever the number of rows. At most seven rounds exhaust the key.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    wanted = [_Boundary(total * i / shards) for i in range(1, shards)]
    slack = tolerance * total / shards
    bits = KEY_BITS
    while bits > 0 and (open_ := [b for b in wanted if b.key is None]):
        finer = max(0, bits - PROBE_BITS)
        rows = keys
        if bits < KEY_BITS:
            rows = keys.where(F.shiftright("key", bits).isin(sorted({b.prefix for b in open_})))
        counts = rows.groupBy(F.shiftright("key", finer).alias("part")).agg(F.sum("size").alias("bytes")).collect()
        parts = sorted((r["part"], r["bytes"]) for r in counts)
        for b in open_:
            inside = [p for p in parts if bits == KEY_BITS or p[0] >> (bits - finer) == b.prefix]
            below = b.below
            for part, size in inside:
                if below + size < b.target and part != inside[-1][0]:
                    below += size
                    continue
                # The boundary lies in this part: take its nearer edge if that is close enough.
                before, after = b.target - below, below + size - b.target
                whole = finer == ROW_BITS and size <= KEPT_WHOLE * total / shards
                if min(before, after) <= slack or whole or finer == 0:
                    b.key = (part if before <= after else part + 1) << finer
                else:
                    b.prefix, b.below = part, below
                break
            else:
                b.key = -(1 << (KEY_BITS - 1))  # no rows at all
        bits = finer
    top = (1 << (KEY_BITS - 1)) - 1
    return sorted(min(b.key, top) for b in wanted)


def shard_by_bytes(rows: DataFrame, shards: int, size: Column, group: Column, tolerance: float = 0.01) -> DataFrame:
    """``rows`` plus ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    ``size`` is a row's weight in bytes (null counts as 0). Boundaries are off
    their ideal place by at most ``tolerance`` of a shard, or by half a row
    where single rows are larger than that. Rows equal in ``group`` stay
    together in one shard if they take up to ``KEPT_WHOLE`` of it, for which a
    boundary moves by up to half their bytes; a group that holds a third of all
    rows is spread over as many shards as its bytes need.

    Repeated rows are placed one by one. An empty table gives an empty result.
    Input columns named ``shard`` or ``slot`` are replaced.
    """
    low = (1 << ROW_BITS) - 1
    key = F.xxhash64(group).bitwiseAND(F.lit(~low)).bitwiseOR(row_hash(rows).bitwiseAND(F.lit(low)))
    weight = F.coalesce(size, F.lit(0)).cast("long")
    keys = stored(rows.select(key.alias("key"), weight.alias("size")), "shard_keys")
    boundaries = find_boundaries(keys, shards, tolerance)
    keyed = with_row(rows, key=key, tie=row_hash(rows, 1))
    bounds = F.lit(boundaries).cast("array<bigint>") if boundaries else F.array().cast("array<bigint>")
    shard = F.size(F.filter(bounds, lambda b: b <= F.col("key")))
    order = ["shard", "key", "tie"]
    moved = (
        keyed.withColumn("shard", shard)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("row", "shard", F.monotonically_increasing_id().alias("place"))
    )
    placed = stored(moved, "sharded")
    # One row per task and shard met in it: where the task's share of the shard begins.
    task = F.shiftright("place", 33)
    runs = placed.groupBy("shard", task.alias("task")).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        F.col("shard").alias("_shard"),
        F.col("task").alias("_task"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    found = placed.join(F.broadcast(starts), (placed["shard"] == starts["_shard"]) & (task == starts["_task"]))
    return unpack_row(found, shard=F.col("shard"), slot=F.col("place") + F.col("shift"))
