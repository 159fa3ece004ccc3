"""File-store upkeep: inventories, directory usage, checksums, diffs, duplicates.

Files are rows (path, content) or (path, length, modified). Content is hashed
inside the scan task and never shuffled: every shuffle in this module
carries paths, lengths and digests only.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.joins import fits_broadcast
from recordflow.sinks.text import refuse_overlap

# A compacted output file holds at least this many bytes, but the last.
COMPACT_MIN_FILE_BYTES = 128 << 20


def digests(files: DataFrame) -> DataFrame:
    """(path, length, md5) of (path, content) rows; md5 is lower-case hex of the bytes."""
    return files.select(
        "path",
        F.octet_length("content").cast("long").alias("length"),
        F.md5("content").alias("md5"),
    )


def inventory(files: DataFrame) -> DataFrame:
    """(path, length, modified) of whole-file rows (path, modified, content)."""
    return files.select("path", F.octet_length("content").cast("long").alias("length"), "modified")


def parent_dirs(path: Column | str) -> Column:
    """Array of the directories a path lies in: '/' and each prefix before a later '/'.

    '/a/b/y' gives ['/', '/a', '/a/b'].
    """
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/", -1)
    inner = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(parts) - 1, F.lit(2))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )
    inner = F.when(F.size(parts) > 2, inner).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(F.lit("/")), inner)


def directory_usage(sizes: DataFrame) -> DataFrame:
    """(dir, files, bytes) over (path, length) rows, counting files at any depth.

    Each file adds one row per ancestor directory; partial aggregation folds
    the rows of the root and other large directories inside each task.
    """
    per_dir = sizes.select(F.explode(parent_dirs("path")).alias("dir"), "length")
    return per_dir.groupBy("dir").agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes")
    )



# Store layout below its root: <zone>/<YYYYMMDD>/<folder>/<name>. A zone may
# itself hold '/', so the day is found from the right: the 8-digit folder
# two levels above the file.
ZONE_DAY_LAYOUT = r"^(.*)/([0-9]{8})/[^/]+/[^/]+$"


def zone_day_usage(files: DataFrame, store_root: str) -> DataFrame:
    """(zone, day, files, bytes, newest) over (path, length, modified) rows.

    One row per zone and day folder, to watch how many small files land where.
    The zone is the directory between ``store_root`` and the day folder (the
    whole directory if the path lies outside the root). Paths that do not fit
    the layout are kept in one row with a null zone and day, so the totals
    always cover every file. Partial aggregation folds a zone holding most of
    the files inside each task before the shuffle.
    """
    root = store_root.rstrip("/") + "/"
    placed = F.col("path").rlike(ZONE_DAY_LAYOUT)
    prefix = F.regexp_extract("path", ZONE_DAY_LAYOUT, 1)
    zone = F.when(prefix.startswith(root), prefix.substr(F.lit(len(root) + 1), F.length(prefix))).otherwise(prefix)
    keyed = files.select(
        F.when(placed, zone).alias("zone"),
        F.when(placed, F.regexp_extract("path", ZONE_DAY_LAYOUT, 2)).alias("day"),
        "length",
        "modified",
    )
    return keyed.groupBy("zone", "day").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
        F.max("modified").alias("newest"),
    )

def _entry_matches(manifest_md5: Column, manifest_length: Column, md5: Column, length: Column) -> Column:
    """A manifest entry describes the current content: md5 equal ignoring case, length null or equal."""
    return (F.lower(manifest_md5) == md5) & (manifest_length.isNull() | (manifest_length == length))


def verify(manifest: DataFrame, current: DataFrame) -> DataFrame:
    """(path, checksum, status) per distinct manifest path: ok, corrupt or missing.

    ``current`` is (path, length, md5) of the stored files.
    """
    entries = manifest.select("path", F.col("md5").alias("m_md5"), F.col("length").alias("m_length")).distinct()
    joined = entries.join(current, "path", "left")
    flags = joined.groupBy("path").agg(
        F.max("md5").alias("checksum"),
        F.max(F.col("md5").isNotNull()).alias("stored"),
        F.max(F.coalesce(_entry_matches(F.col("m_md5"), F.col("m_length"), F.col("md5"), F.col("length")), F.lit(False))).alias("ok"),
    )
    status = F.when(~F.col("stored"), "missing").when(F.col("ok"), "ok").otherwise("corrupt")
    return flags.select("path", "checksum", status.alias("status"))


def snapshot_diff(before: DataFrame, current: DataFrame) -> DataFrame:
    """(path, change): '+' added, '-' removed, 'M' modified between a listing and the files."""
    entries = before.select("path", F.col("md5").alias("m_md5"), F.col("length").alias("m_length")).distinct()
    listed = entries.groupBy("path").agg(
        F.collect_list(F.struct("m_md5", "m_length")).alias("entries")
    )
    joined = listed.join(current, "path", "full_outer")
    unchanged = F.exists(
        "entries", lambda e: F.coalesce(_entry_matches(e["m_md5"], e["m_length"], F.col("md5"), F.col("length")), F.lit(False))
    )
    change = (
        F.when(F.col("entries").isNull(), "+")
        .when(F.col("md5").isNull(), "-")
        .when(~unchanged, "M")
    )
    return joined.select("path", change.alias("change")).where(F.col("change").isNotNull())


def duplicates(files: DataFrame) -> DataFrame:
    """(md5, length, files, paths) for each content held by two or more files.

    Files are grouped by (MD5, SHA-256, length) of their bytes, so two files
    fall together only when both digests and the length agree.
    """
    keyed = files.select(
        "path",
        F.md5("content").alias("md5"),
        F.sha2("content", 256).alias("_sha"),
        F.octet_length("content").cast("long").alias("length"),
    )
    groups = keyed.groupBy("md5", "_sha", "length").agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.sort_array(F.collect_list("path")).alias("paths")
    )
    return groups.where(F.col("files") >= 2).select("md5", "length", "files", "paths")


def glob_filter(pattern: str, col: str = "path") -> Column:
    """Predicate for paths matching a glob: '**' any depth, '*' and '?' within one level.

    A pattern that is a plain folder followed by '/**' becomes a prefix test,
    which Parquet readers push down to skip row groups.
    """
    if pattern.endswith("/**") and not re.search(r"[*?\[]", pattern[:-3]):
        return F.col(col).startswith(pattern[:-2])
    out = []
    i = 0
    while i < len(pattern):
        if pattern.startswith("**", i):
            out.append(".*")
            i += 2
        elif pattern[i] == "*":
            out.append("[^/]*")
            i += 1
        elif pattern[i] == "?":
            out.append("[^/]")
            i += 1
        else:
            out.append(re.escape(pattern[i]))
            i += 1
    return F.col(col).rlike("^" + "".join(out) + "$")


def reconcile(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row (expected, copied, mismatched) comparing row multisets of ``a`` and ``b``.

    expected and copied are the row counts; mismatched sums, over distinct
    rows, |count in a - count in b|. Rows are compared by a 256-bit digest made
    where they are read, so the shuffle moves 32 bytes of each instead of the row.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in a.columns]), {"ignoreNullFields": "false"}), 256)).alias("_row")
    tagged = a.select(digest, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(b.select(digest, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    per_row = tagged.groupBy("_row").agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    return per_row.agg(
        F.coalesce(F.sum("_na"), F.lit(0)).cast("long").alias("expected"),
        F.coalesce(F.sum("_nb"), F.lit(0)).cast("long").alias("copied"),
        F.coalesce(F.sum(F.abs(F.col("_na") - F.col("_nb"))), F.lit(0)).cast("long").alias("mismatched"),
    )


def copy_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the Parquet table at ``source`` to ``target`` and reconcile it row by row.

    Refuses a target equal to, inside or around the source, and one that
    already exists. The copy is a map-only rewrite. Returns one row
    (expected, copied, mismatched).
    """
    refuse_overlap(target, source)
    spark.read.parquet(source).write.mode("errorifexists").parquet(target)
    return reconcile(spark.read.parquet(source), spark.read.parquet(target))


def _folder_bytes(spark: SparkSession, path: str) -> int:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]


def compact(spark: SparkSession, source: str, target: str, min_file_bytes: int = COMPACT_MIN_FILE_BYTES) -> dict:
    """Rewrite the Parquet files under ``source`` as few large files at ``target``.

    No shuffle: read tasks are packed to 4 x ``min_file_bytes`` of input
    each, and each task writes one file. Spark fills read tasks largest file
    first and closes a task only when the next piece does not fit, so every
    task but the last reads at least half the limit; output files then
    reach ``min_file_bytes`` unless rewriting shrinks data over 2x. Input
    and output row counts are reconciled; the source is left in place for
    the caller to retire once reconciled. Returns the counts.
    """
    refuse_overlap(target, source)
    limit = 4 * min_file_bytes
    keys = {
        "spark.sql.files.maxPartitionBytes": str(limit),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        src = spark.read.parquet(source)
        src.write.mode("errorifexists").option("maxRecordsPerFile", 0).parquet(target)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    in_rows = spark.read.parquet(source).count()
    out_rows = spark.read.parquet(target).count()
    if in_rows != out_rows:
        raise RuntimeError(f"compaction lost rows: {in_rows} in, {out_rows} out")
    return {
        "input_rows": in_rows,
        "output_rows": out_rows,
        "input_bytes": _folder_bytes(spark, source),
        "output_bytes": _folder_bytes(spark, target),
        "planned_files": max(1, math.ceil(_folder_bytes(spark, source) / limit)),
    }


def recompress(spark: SparkSession, source: str, target: str, codec: str = "bzip2") -> None:
    """Rewrite every line of the text files under ``source`` compressed with ``codec``.

    Input files are decoded by their extension (.gz, .bz2, ...). Lines keep
    their bytes; file boundaries are not kept. The output replaces ``target``.
    """
    refuse_overlap(target, source)
    lines = spark.read.option("recursiveFileLookup", "true").text(source)
    lines.write.mode("overwrite").option("compression", codec).text(target)


def folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length, modified) of every file under ``folder``, recursively.

    File contents are not read: the binary-file scan drops the content
    column when it is not selected.
    """
    from recordflow.sources.files import read_whole_files

    return read_whole_files(spark, folder).select("path", "length", "modified")


def merge_listing(table: DataFrame | None, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a (path, length, md5) listing into a manifest table.

    Returns the new table (exactly the listing, md5 lower-cased) and one row
    of counts: entries inserted (new paths), replaced (md5 ignoring case or
    length differ, or length null) and deleted (paths no longer listed).
    """
    cur = listing.select("path", "length", F.lower("md5").alias("md5"))
    if table is None:
        counts = cur.agg(F.count(F.lit(1)).cast("long").alias("inserted")).select(
            "inserted", F.lit(0).cast("long").alias("replaced"), F.lit(0).cast("long").alias("deleted")
        )
        return cur, counts
    old = table.select("path", F.col("length").alias("o_length"), F.col("md5").alias("o_md5")).distinct()
    old_per_path = old.groupBy("path").agg(F.collect_list(F.struct("o_md5", "o_length")).alias("_entries"))
    joined = old_per_path.join(cur, "path", "full_outer")
    same = F.exists(
        "_entries",
        lambda e: F.coalesce(
            (F.lower(e["o_md5"]) == F.col("md5")) & e["o_length"].isNotNull() & (e["o_length"] == F.col("length")),
            F.lit(False),
        ),
    )
    counts = joined.agg(
        F.count_if(F.col("_entries").isNull()).cast("long").alias("inserted"),
        F.count_if(F.col("_entries").isNotNull() & F.col("md5").isNotNull() & ~same).cast("long").alias("replaced"),
        F.count_if(F.col("md5").isNull()).cast("long").alias("deleted"),
    )
    return cur, counts


def _parent(path: Column) -> Column:
    """The path before the last '/', or '/' where that is empty."""
    cut = F.substring_index(path, "/", -1)
    head = path.substr(F.lit(1), F.char_length(path) - F.char_length(cut) - 1)
    return F.when(F.coalesce(head, F.lit("")) == "", "/").otherwise(head)


def directory_digests(files: DataFrame) -> DataFrame:
    """(dir, digest) of every directory above (path, md5) rows, '/' included.

    The digest is the MD5 of one line per file and directory right below:
    ``f`` or ``d``, its digest and its name, in code-point order. Equal digests
    thus mean equal names and contents at any depth. Directories are digested
    level by level from the deepest one up, so each is shuffled once.
    """
    name = F.substring_index("path", "/", -1)
    line = lambda kind: F.concat(F.lit(kind + " "), F.col("digest"), F.lit(" "), name, F.lit("\n"))
    depth = lambda dir: F.when(dir == "/", 0).otherwise(F.char_length(dir) - F.char_length(F.replace(dir, F.lit("/"))) + (~dir.startswith("/")).cast("int"))
    entries = files.select("path", F.lower("md5").alias("digest")).select(_parent(F.col("path")).alias("dir"), line("f").alias("line"))
    entries = entries.withColumn("depth", depth(F.col("dir"))).checkpoint(eager=True)
    deepest = entries.agg(F.max("depth")).first()[0]
    if deepest is None:
        return files.sparkSession.createDataFrame([], "dir string, digest string")
    levels, below = [], None
    for level in range(deepest, -1, -1):
        lines = entries.where(F.col("depth") == level).select("dir", "line")
        if below is not None:
            lines = lines.union(below.where(F.col("path") != "/").select(_parent(F.col("path")).alias("dir"), line("d").alias("line")))
        digest = F.md5(F.array_join(F.sort_array(F.collect_list("line")), "").cast("binary"))
        below = lines.groupBy(F.col("dir").alias("path")).agg(digest.alias("digest")).checkpoint(eager=True)
        levels.append(below)
    return reduce(DataFrame.union, levels).select(F.col("path").alias("dir"), "digest")


def compare_trees(before: DataFrame, after: DataFrame, digests: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """(path, change) between two listings of (path, md5): '+' added, '-' removed, 'M' modified.

    Only files right below a directory whose digest differs are compared; all
    others are equal. Stored ``digests`` of both sides save making them anew.
    """
    old, new = digests or (directory_digests(before), directory_digests(after))
    changed = old.join(new.withColumnRenamed("digest", "now"), "dir", "full_outer").where(~F.col("digest").eqNullSafe(F.col("now"))).select("dir")
    changed = F.broadcast(changed) if fits_broadcast(changed, ["dir"]) else changed
    side = lambda files, md5: files.withColumn("dir", _parent(F.col("path"))).join(changed, "dir", "left_semi").select("path", F.lower("md5").alias(md5))
    both = side(before, "old").join(side(after, "new"), "path", "full_outer")
    change = F.when(F.col("old").isNull(), "+").when(F.col("new").isNull(), "-").when(F.col("old") != F.col("new"), "M")
    return both.select("path", change.alias("change")).where(F.col("change").isNotNull())
