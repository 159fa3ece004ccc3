"""Nightly listings of a file store: moved files and the history of every file.

A listing names every file stored at its time, as (path, listed, length, md5)
rows. Repeated rows are one entry, hex case has no meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.ordering import with_group_position


def _numbered(listings: DataFrame) -> tuple[DataFrame, int]:
    """(path, listed, night, next_listed, length, md5) with nights counted from 0, and the number of nights.

    There is one listing time per night, so their table is small.
    """
    times = [r[0] for r in listings.select("listed").distinct().orderBy("listed").collect()]
    schema = "listed timestamp, night int, next_listed timestamp"
    nights = listings.sparkSession.createDataFrame([(t, i, (times[i + 1 :] or [None])[0]) for i, t in enumerate(times)], schema)
    entries = listings.groupBy("path", "listed").agg(F.max("length").alias("length"), F.max(F.lower("md5")).alias("md5"))
    return entries.join(F.broadcast(nights), "listed"), len(times)


def file_moves(listings: DataFrame) -> DataFrame:
    """(listed, from_path, to_path, md5): files that left one path and came to another with the same content.

    Each listing is compared with the one before. Of equal contents the first
    gone path, in code-point order, moved to the first new one, and so on.
    Very common contents, such as empty files, are numbered by several tasks.
    """
    entries, nights = _numbered(listings)
    by_path = Window.partitionBy("path").orderBy("night")
    around = entries.select("path", "md5", "night", F.lag("night").over(by_path).alias("last"), F.lead("night").over(by_path).alias("next"))
    came = F.when((F.col("night") > 0) & ~F.coalesce(F.col("last") == F.col("night") - 1, F.lit(False)), F.struct(F.col("night"), F.lit("new").alias("kind")))
    left = F.when((F.col("night") < nights - 1) & ~F.coalesce(F.col("next") == F.col("night") + 1, F.lit(False)), F.struct((F.col("night") + 1).alias("night"), F.lit("gone").alias("kind")))
    events = around.select("path", "md5", F.explode(F.array_compact(F.array(came, left))).alias("e")).select("path", "md5", "e.*")
    placed = with_group_position(events, ["night", "md5", "kind"], [F.asc("path")]).checkpoint(eager=True)
    side = lambda kind, name: placed.where(F.col("kind") == kind).select("night", "md5", "position", F.col("path").alias(name))
    times = entries.select("night", "listed").distinct()
    moves = side("gone", "from_path").join(side("new", "to_path"), ["night", "md5", "position"])
    return moves.join(F.broadcast(times), "night").select("listed", "from_path", "to_path", "md5")


def version_history(listings: DataFrame) -> DataFrame:
    """(path, version, md5, length, valid_from, valid_to): one row per unbroken run of equal content at a path.

    ``valid_to`` is the first listing without that version, null for current ones.
    """
    entries, _ = _numbered(listings)
    by_path = Window.partitionBy("path").orderBy("night")
    same = (F.lag("night").over(by_path) == F.col("night") - 1) & (F.lag("md5").over(by_path) == F.col("md5"))
    started = entries.withColumn("new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    versions = started.withColumn("version", F.sum("new").over(by_path).cast("int")).groupBy("path", "version")
    return versions.agg(
        F.max("md5").alias("md5"), F.max("length").alias("length"), F.min("listed").alias("valid_from"), F.max_by("next_listed", "night").alias("valid_to")
    )


def add_listing(history: DataFrame, listing: DataFrame, listed) -> DataFrame:
    """``history`` after one more night: ``listing`` is complete and later than all before it."""
    at = F.lit(listed).cast("timestamp")
    now = listing.groupBy("path").agg(F.max("length").alias("n_length"), F.max(F.lower("md5")).alias("n_md5"))
    last = history.groupBy("path").agg(F.max("version").alias("last"))
    current = history.where(F.col("valid_to").isNull()).select("path", F.col("md5").alias("c_md5"))
    state = now.join(current, "path", "full_outer").select("path", "n_length", "n_md5", (F.col("c_md5") == F.col("n_md5")).alias("same"))
    goes_on = F.coalesce("same", F.lit(False))
    is_open = F.col("valid_to").isNull()
    old = history.join(state, "path", "left").select(
        "path", "version", "md5",
        F.when(is_open & goes_on, F.greatest("length", "n_length")).otherwise(F.col("length")).alias("length"),
        "valid_from", F.when(is_open & ~goes_on, at).otherwise(F.col("valid_to")).alias("valid_to"),
    )
    fresh = state.where(F.col("n_md5").isNotNull() & ~goes_on).join(last, "path", "left")
    fresh = fresh.select("path", (F.coalesce("last", F.lit(0)) + 1).alias("version"), F.col("n_md5").alias("md5"), F.col("n_length").alias("length"), at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return old.unionByName(fresh)
