"""A mirror of a file store that is brought up to date by moving only what differs.

The mirror is a folder of packs, each holding the files that one run moved, and
a versioned listing that names the pack of every file. A run never changes
earlier packs: a file that is gone or replaced only leaves the listing, so
readers of an older version are not disturbed and a run that dies leaves the
mirror as it was.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.joins import fits_broadcast
from recordflow.operators.snapshots import SnapshotTable

LISTING = "path string, length long, sha string, pack string"


def _contents(files: DataFrame) -> DataFrame:
    """(path, length, sha) of (path, content) rows, hashed where they are read; null content is empty."""
    content = F.coalesce("content", F.lit(b""))
    return files.select("path", F.octet_length(content).cast("long").alias("length"), F.sha2(content, 256).alias("sha"))


def _of_paths(files: DataFrame, paths: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``files`` named in ``paths``; contents are only shuffled if the paths do not fit into memory."""
    return files.join(F.broadcast(paths) if fits_broadcast(paths, on) else paths, on, "left_semi")


def read_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of every file that the mirror holds now; none before the first run."""
    listing = SnapshotTable(spark, posixpath.join(folder, "listing")).read()
    if listing is None or listing.isEmpty():
        return spark.createDataFrame([], "path string, content binary")
    used = [r[0] for r in listing.select("pack").distinct().collect()]
    packs = spark.read.schema("path string, content binary, pack string").option("basePath", posixpath.join(folder, "packs"))
    files = packs.parquet(*[posixpath.join(folder, "packs", f"pack={p}") for p in used])
    return _of_paths(files, listing.select("path", "pack"), ["path", "pack"]).select("path", "content")


def sync_mirror(files: DataFrame, folder: str) -> DataFrame:
    """Make the mirror at ``folder`` equal to the store of (path, content) rows.

    Returns (path, action, bytes) for every path that either side held:
    ``added``, ``replaced``, ``deleted`` or ``kept``, and the bytes moved for it.
    That plan is written first and also stays under ``<folder>/plans``. Only
    listings are compared; then the contents of added and replaced files move.
    At the end every file is read back from the mirror and compared with the store.
    Paths are compared exactly and must be unique.
    """
    spark = files.sparkSession
    pack = uuid.uuid4().hex
    listing = SnapshotTable(spark, posixpath.join(folder, "listing"))
    held = listing.read()
    held = spark.createDataFrame([], LISTING) if held is None else held

    now = _contents(files).withColumn("here", F.lit(True))
    old = held.select("path", F.struct("length", "sha", "pack").alias("old"))
    same = (F.col("sha") == F.col("old.sha")) & (F.col("length") == F.col("old.length"))
    action = F.when(F.col("old").isNull(), "added").when(F.col("here").isNull(), "deleted").when(same, "kept").otherwise("replaced")
    moved = F.col("action").isin("added", "replaced")
    plan_path = posixpath.join(folder, "plans", pack)
    plan = now.join(old, "path", "full_outer").withColumn("action", action)
    plan = plan.select("path", "action", "length", "sha", F.when(moved, F.lit(pack)).otherwise(F.col("old.pack")).alias("pack"))
    plan.write.parquet(plan_path)
    plan = spark.read.schema(plan.schema).parquet(plan_path)
    stored = plan.where("action != 'deleted'")
    if stored.groupBy("path").count().where("count > 1").limit(1).count():
        raise ValueError("the store holds a path more than once")

    moving = _of_paths(files.select("path", F.coalesce("content", F.lit(b"")).alias("content")), plan.where(moved).select("path"), ["path"])
    moving.write.parquet(posixpath.join(folder, "packs", f"pack={pack}"))
    listing.merge(None, stored.select("path", "length", "sha", "pack"), lambda _, rows: rows)

    want, got = stored.select("path", "length", "sha"), _contents(read_mirror(spark, folder))
    wrong = want.withColumn("side", F.lit(1)).union(got.withColumn("side", F.lit(-1))).groupBy("path", "length", "sha").agg(F.sum("side").alias("n")).where("n != 0").count()
    if wrong:
        raise RuntimeError(f"the mirror differs from the store in {wrong} files")
    return plan.select("path", "action", F.when(moved, F.col("length")).otherwise(F.lit(0)).cast("long").alias("bytes"))
