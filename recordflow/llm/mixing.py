"""Mix sources to target weights with Sainte-Laguë apportionment.

Each source's documents, in a seeded order, form one long run of words that is
read in blocks of equal length. Blocks are allotted to sources by the highest
quotients ``target / (2 * taken + 1)``, shard after shard, which gives every
shard of the mix an integer quota per source. A source then supplies its first
blocks in the seeded order, starting over when its quota exceeds its length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.common import row_hash, stored, unpack_row, with_row

MAX_BLOCK_WORDS = 1024
BLOCKS_IN_SMALLEST = 1000
# Rows whose running word count one task works out.
ROWS_PER_RUN = 4000


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Words wanted per source: ``share`` of all words by weight, each at most ``most`` times its size.

    What a full source cannot take goes to the others by weight, until none
    is above its limit.
    """
    limit = most * np.asarray(sizes, float)
    w = np.asarray(weights, float)
    out = np.zeros(len(limit))
    free = np.ones(len(limit), bool)
    left = share * float(sum(sizes))
    while free.any():
        part = left * w / w[free].sum()
        full = free & (part >= limit)
        if not full.any():
            out[free] = part[free]
            break
        out[full] = limit[full]
        left -= limit[full].sum()
        free &= ~full
    return out


def apportion(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Sainte-Laguë seats per party, none above its limit.

    The common divisor is found by halving; ties for the last seats go to the
    highest quotient, the first party on equal ones. A larger ``seats`` never
    takes a seat away from a party.
    """
    votes = np.asarray(votes, float)
    seats = int(min(seats, limits[votes > 0].sum()))
    given = lambda divisor: np.minimum(np.floor(votes / divisor + 0.5), limits).astype(np.int64)
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = 0.0, 4.0 * votes.max()
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    won = given(high)
    for _ in range(seats - int(won.sum())):
        won[np.argmax(np.where(won < limits, votes / (2 * won + 1), -1.0))] += 1
    return won


def mix_sources(
    rows: DataFrame,
    source: Column,
    size: Column,
    weights: Sequence[float],
    share: float = 1.0,
    most: float = 2.0,
    shards: int = 24,
    seed: int = 17,
) -> DataFrame:
    """``rows`` plus what a mix of all sources takes from each of them.

    ``weights`` go to the sources in code-point order, null last, and repeat.
    Added columns: ``source_size`` (words of the row's source), ``target``
    (words the mix wants from it), ``taken`` (words taken from this row,
    repeats counted) and ``draws``: one (pass, shard, words) per time the row
    is used. Only one row per source is ever used in part: the one at which
    its quota ends.

    One row per source reaches the driver. A null size counts as 0 and such
    rows are never drawn. Equal inputs and seeds give equal mixes. Input
    columns with the name of an added one are replaced.
    """
    spark = rows.sparkSession
    weight = F.coalesce(size, F.lit(0)).cast("long")
    order = row_hash(rows, seed)
    narrow = stored(rows.select(source.alias("source"), weight.alias("size"), order.alias("order")), "mix_sizes")
    known = narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    known.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    if not known:
        known = [(None, 0, 0)]
    sizes = np.array([r[1] for r in known], np.int64)
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(known))], share, most)
    block = int(min(MAX_BLOCK_WORDS, max(1, min(sizes[sizes > 0], default=1) // BLOCKS_IN_SMALLEST)))
    limits = np.floor(most * sizes / block).astype(np.int64)
    seats = int(round(wanted.sum() / block))
    quotas = np.array([apportion(wanted, seats * (s + 1) // shards, limits) for s in range(shards)])
    plan = spark.createDataFrame(
        [
            (r[0], int(sizes[i]), float(wanted[i]), int(quotas[-1, i]) * block, quotas[:, i].tolist(), -(-int(r[2]) // ROWS_PER_RUN))
            for i, r in enumerate(known)
        ],
        "p_source string, source_size long, target double, quota long, ends array<long>, runs long",
    )
    if len(known) <= 10_000:
        plan = F.broadcast(plan)
    run = F.pmod(F.col("order"), F.greatest("runs", F.lit(1)))
    same = lambda df, other: df["source"].eqNullSafe(other["p_source"])

    # Where each run of the seeded order begins: one row per ROWS_PER_RUN rows.
    sums = narrow.join(plan, same(narrow, plan)).groupBy("source", run.alias("run")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("s_source"), F.col("run").alias("s_run"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")
    )

    if sum(-(-r[2] // ROWS_PER_RUN) for r in known) <= 500_000:
        starts = F.broadcast(starts)

    full = with_row(rows, source=source, size=weight, order=order)
    full = full.join(plan, same(full, plan)).withColumn("run", run)
    earlier = Window.partitionBy("source", "run").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    full = full.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    full = full.join(starts, full["source"].eqNullSafe(starts["s_source"]) & (full["run"] == starts["s_run"]))
    begin = F.col("base") + F.col("inside")

    passes = F.when(F.col("source_size") > 0, F.expr("quota div source_size")).otherwise(F.lit(0))
    rest = F.when(F.col("source_size") > 0, F.col("quota") % F.col("source_size")).otherwise(F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - begin))
    taken = passes * F.col("size") + part

    def draw(i: Column) -> Column:
        at = F.floor((i * F.col("source_size") + begin) / F.lit(block))
        return F.struct(
            i.cast("int").alias("pass"),
            F.least(F.size(F.filter("ends", lambda e: e <= at)), F.lit(shards - 1)).alias("shard"),
            F.when(i < passes, F.col("size")).otherwise(part).alias("words"),
        )

    draws = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), passes), draw), lambda d: d["words"] > 0)
    return unpack_row(
        full, source_size=F.col("source_size"), target=F.col("target"), taken=taken.cast("long"), draws=draws
    )
