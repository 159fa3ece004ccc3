"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(pairs: DataFrame) -> DataFrame:
    """Each undirected edge once, smaller id first, loops removed."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _follow(left: DataFrame, key: str, up: DataFrame) -> DataFrame:
    """``left`` with ``key`` replaced by what it points to in ``up`` (id, root).

    Both sides are read from checkpoints, with no aggregate between the read
    and the join, so adaptive execution can split the partition of an id that
    very many rows point to.
    """
    step = up.select(F.col("id").alias("_from"), F.col("root").alias("_to"))
    others = [c for c in left.columns if c != key]
    return left.join(step, left[key] == step["_from"]).select(*others, F.col("_to").alias(key))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of ``edges`` (a, b): the smallest id reachable.

    Each round points every id at its smallest neighbour, follows the
    pointers to their ends by doubling, and replaces each edge's ids by those
    ends. Edges inside one tree vanish, so the edge table shrinks until none
    is left. Rounds are reliable checkpoints; no neighbourhood or component
    is ever gathered in one row or task. Ids in no edge, or only in an edge
    to themselves, are not returned. Rows with a null end are ignored.
    """
    pairs = _canonical(edges.select("a", "b")).checkpoint(eager=True)
    levels: list[DataFrame] = []
    while not pairs.isEmpty():
        ends = F.array(
            F.struct(F.col("a").alias("id"), F.col("a").alias("root")),
            F.struct(F.col("b").alias("id"), F.col("a").alias("root")),
        )
        up = (
            pairs.select(F.explode(ends).alias("e"))
            .groupBy(F.col("e.id").alias("id"))
            .agg(F.min("e.root").alias("root"))
            .checkpoint(eager=True)
        )
        moved = True
        while moved:
            jumped = _follow(up.select("id", "root", F.col("root").alias("_was")), "root", up).checkpoint(eager=True)
            moved = not jumped.where(F.col("root") != F.col("_was")).isEmpty()
            up = jumped.select("id", "root")
        levels.append(up)
        pairs = _canonical(_follow(_follow(pairs, "a", up), "b", up)).checkpoint(eager=True)
    if not levels:
        kind = dict(edges.dtypes)["a"]
        return edges.sparkSession.createDataFrame([], f"id {kind}, component {kind}")
    last = levels[-1]
    for up in reversed(levels[:-1]):
        deeper = last.select(F.col("id").alias("_from"), F.col("root").alias("_to"))
        last = up.join(deeper, up["root"] == deeper["_from"], "left").select(
            "id", F.coalesce("_to", "root").alias("root")
        )
    return last.select("id", F.col("root").alias("component"))
