"""File-store jobs over ``text_files``, ``file_manifest`` and the raw log tables.

``text_files`` is the store: one row per file with its full path,
modification time and bytes. ``file_manifest`` is an earlier listing of it.
The SQL constants state each job's result in DuckDB SQL over the same tables
and are used by the tests as an independent statement of the rules.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import filestore as S
from recordflow.operators import listings as L
from recordflow.operators.mirror import sync_mirror
from recordflow.operators.snapshots import SnapshotTable
from recordflow.plans.words import pack_small_files
from recordflow.session import dataset_key, fresh_path, table_path, work_path
from recordflow.sinks.text import refuse_overlap
from recordflow.sources.files import read_packed
from recordflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Members ``extract_packed`` selects: everything below the legal folder.
LEGAL_FOLDER_PATTERN = "/data/textdrop/legal/**"

# Root folder of the text store; zones are the folders below it.
STORE_ROOT = "/data/textdrop"

FILE_INVENTORY_SQL = """
SELECT path, CAST(octet_length(content) AS BIGINT) AS length, modified FROM text_files
"""

DIRECTORY_USAGE_SQL = """
WITH f AS (SELECT path, octet_length(content) AS n, string_split(path, '/') AS parts FROM text_files),
d AS (
  SELECT '/' AS dir, n FROM f
  UNION ALL
  SELECT array_to_string(parts[1:i], '/') AS dir, n FROM f, range(2, len(parts)) r(i))
SELECT dir, CAST(count(*) AS BIGINT) AS files, CAST(sum(n) AS BIGINT) AS bytes FROM d GROUP BY dir
"""

DIRECTORY_USAGE_BY_ZONE_SQL = """
WITH f AS (
  SELECT octet_length(content) AS n, modified,
         regexp_matches(path, '^(.*)/([0-9]{8})/[^/]+/[^/]+$') AS placed,
         regexp_extract(path, '^(.*)/([0-9]{8})/[^/]+/[^/]+$', 1) AS prefix,
         regexp_extract(path, '^(.*)/([0-9]{8})/[^/]+/[^/]+$', 2) AS d
  FROM text_files)
SELECT CASE WHEN placed THEN
         CASE WHEN starts_with(prefix, '/data/textdrop/') THEN substr(prefix, 16) ELSE prefix END END AS zone,
       CASE WHEN placed THEN d END AS day,
       CAST(count(*) AS BIGINT) AS files, CAST(sum(n) AS BIGINT) AS bytes, max(modified) AS newest
FROM f GROUP BY 1, 2
"""

_CURRENT_SQL = """
cur AS (SELECT path, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS md5 FROM text_files),
man AS (SELECT DISTINCT path, length, md5 FROM file_manifest),
checked AS (
  SELECT man.path, bool_or(lower(man.md5) = cur.md5 AND (man.length IS NULL OR man.length = cur.length)) AS ok,
         max(cur.md5) AS checksum
  FROM man LEFT JOIN cur USING (path) GROUP BY man.path)
"""

VERIFY_CHECKSUMS_SQL = "WITH " + _CURRENT_SQL + """
SELECT path, checksum,
       CASE WHEN checksum IS NULL THEN 'missing' WHEN ok THEN 'ok' ELSE 'corrupt' END AS status
FROM checked
"""

SNAPSHOT_DIFF_SQL = "WITH " + _CURRENT_SQL + """
SELECT path, '+' AS change FROM cur WHERE path NOT IN (SELECT path FROM man)
UNION ALL
SELECT path, '-' FROM checked WHERE checksum IS NULL
UNION ALL
SELECT path, 'M' FROM checked WHERE checksum IS NOT NULL AND NOT ok
"""

CHECKSUM_MANIFEST_BUILD_SQL = """
SELECT path, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS md5 FROM text_files
"""

MANIFEST_REFRESH_UPSERT_SQL = CHECKSUM_MANIFEST_BUILD_SQL

DUPLICATE_FILE_DETECTION_SQL = """
SELECT md5(content) AS md5, CAST(octet_length(content) AS BIGINT) AS length,
       CAST(count(*) AS BIGINT) AS files, list_sort(list(path)) AS paths
FROM text_files GROUP BY content HAVING count(*) >= 2
"""

EXTRACT_PACKED_SQL = """
SELECT path, content FROM text_files WHERE starts_with(path, '/data/textdrop/legal/')
"""

COPY_DATASET_SQL = """
SELECT CAST(count(*) AS BIGINT) AS expected, CAST(count(*) AS BIGINT) AS copied, CAST(0 AS BIGINT) AS mismatched
FROM access_log
"""

COMPACT_ACCESS_LOGS_SQL = """
SELECT file, "offset", value FROM access_log
"""

FILE_MOVES_SQL = """
WITH e AS (SELECT DISTINCT path, listed, lower(md5) AS md5 FROM file_listings),
t AS (SELECT listed, lag(listed) OVER (ORDER BY listed) AS before FROM (SELECT DISTINCT listed FROM e)),
gone AS (
  SELECT t.listed, e.path, e.md5, row_number() OVER (PARTITION BY t.listed, e.md5 ORDER BY encode(e.path)) AS k
  FROM t JOIN e ON e.listed = t.before WHERE NOT EXISTS (FROM e x WHERE x.listed = t.listed AND x.path = e.path)),
new AS (
  SELECT t.listed, e.path, e.md5, row_number() OVER (PARTITION BY t.listed, e.md5 ORDER BY encode(e.path)) AS k
  FROM t JOIN e ON e.listed = t.listed
  WHERE t.before IS NOT NULL AND NOT EXISTS (FROM e x WHERE x.listed = t.before AND x.path = e.path))
SELECT listed, gone.path AS from_path, new.path AS to_path, md5 FROM gone JOIN new USING (listed, md5, k)
"""

FILE_VERSION_HISTORY_SQL = """
WITH t AS (
  SELECT listed, row_number() OVER (ORDER BY listed) AS k, lead(listed) OVER (ORDER BY listed) AS after
  FROM (SELECT DISTINCT listed FROM file_listings)),
e AS (SELECT path, k, listed, after, lower(any_value(md5)) AS md5, max(length) AS length FROM file_listings JOIN t USING (listed) GROUP BY ALL),
r AS (SELECT *, k - row_number() OVER (PARTITION BY path, md5 ORDER BY k) AS run FROM e),
v AS (SELECT path, md5, max(length) AS length, min(listed) AS valid_from, arg_max(coalesce(after, TIMESTAMPTZ 'infinity'), k) AS ends FROM r GROUP BY path, md5, run)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY valid_from) AS INTEGER) AS version, md5, length, valid_from,
       nullif(ends, TIMESTAMPTZ 'infinity') AS valid_to
FROM v
"""

LAST_NIGHT_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT listed FROM file_listings ORDER BY listed DESC LIMIT 2),
a AS (SELECT DISTINCT path, lower(md5) AS md5 FROM file_listings WHERE listed = (SELECT min(listed) FROM t)),
b AS (SELECT DISTINCT path, lower(md5) AS md5 FROM file_listings WHERE listed = (SELECT max(listed) FROM t))
SELECT path, CASE WHEN a.md5 IS NULL THEN '+' WHEN b.md5 IS NULL THEN '-' ELSE 'M' END AS change
FROM a FULL JOIN b USING (path) WHERE a.md5 IS DISTINCT FROM b.md5
"""


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_files")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_manifest")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every stored file with its byte length and modification time."""
    return S.inventory(_files(spark, root))


def directory_usage(spark: SparkSession, root: str) -> DataFrame:
    """File count and bytes under every directory, at any depth."""
    sizes = _files(spark, root).select("path", F.octet_length("content").cast("long").alias("length"))
    return S.directory_usage(sizes)


def directory_usage_by_zone(spark: SparkSession, root: str, store_root: str = STORE_ROOT) -> DataFrame:
    """Files, bytes and newest modification per store zone and day folder."""
    files = _files(spark, root).select("path", F.octet_length("content").cast("long").alias("length"), "modified")
    return S.zone_day_usage(files, store_root)


def verify_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest path checked against the stored file: ok, corrupt or missing."""
    return S.verify(_manifest(spark, root), S.digests(_files(spark, root)))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Paths added, removed or modified since the manifest was taken."""
    return S.snapshot_diff(_manifest(spark, root), S.digests(_files(spark, root)))


def checksum_manifest_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A fresh (path, length, md5) manifest, written as a Parquet table and read back."""
    out = out or work_path(spark, "checksum_manifest_build", dataset_key(root))
    S.digests(_files(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def duplicate_file_detection(spark: SparkSession, root: str) -> DataFrame:
    """Groups of files with byte-identical content."""
    return S.duplicates(_files(spark, root))


def extract_packed(spark: SparkSession, root: str, pattern: str = LEGAL_FOLDER_PATTERN, out: str | None = None) -> DataFrame:
    """Pack the store into a container, then select members by a path glob.

    Selection reads only the container; a folder pattern becomes a prefix
    filter pushed into the Parquet scan.
    """
    container = out or work_path(spark, "extract_packed", "container", dataset_key(root))
    pack_small_files(spark, root, container)
    return read_packed(spark, container).where(S.glob_filter(pattern))


def copy_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy the access-log table to a new location and reconcile it row by row."""
    target = target or fresh_path(spark, "copy_dataset")
    return S.copy_table(spark, table_path(root, "access_log"), target)


def compact_access_logs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rewrite the access-log table as few large files; returns the new dataset.

    Row counts are reconciled before returning and written with the byte
    sizes to ``<target>_counts``; the source is never removed here.
    """
    target = target or fresh_path(spark, "compact_access_logs")
    counts = S.compact(spark, table_path(root, "access_log"), target)
    spark.createDataFrame([(json.dumps(counts),)], "value string").coalesce(1).write.mode("overwrite").text(
        target + "_counts"
    )
    log.info("compaction: %s", counts)
    return spark.read.parquet(target)


def recompress_folder(spark: SparkSession, source: str, target: str, codec: str = "bzip2") -> DataFrame:
    """Rewrite the text files under ``source`` with ``codec``; returns the lines read back."""
    S.recompress(spark, source, target, codec)
    return spark.read.text(target)


def manifest_refresh_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bring a stored manifest up to date with the current files.

    The table starts as ``file_manifest``; the current listing is merged
    into it in place. Merging the same listing again changes no row, and an
    earlier state of the files can come back. Counts of
    inserted, replaced and deleted entries go to ``<table>_counts/``.
    """
    path = table or work_path(spark, "manifest_refresh_upsert", dataset_key(root))
    t = SnapshotTable(spark, path)
    manifest = _manifest(spark, root).select("path", "length", "md5").distinct()
    t.merge("initial manifest", manifest, lambda current, rows: rows)
    listing = S.digests(_files(spark, root))
    def combine(current, rows):
        merged, counts = S.merge_listing(current, rows)
        c = counts.first().asDict()
        spark.createDataFrame([c], "inserted long, replaced long, deleted long").coalesce(1).write.mode(
            "overwrite"
        ).json(path + "_counts")
        log.info("manifest refresh: %s", c)
        return merged

    t.merge(None, listing, combine)
    return t.read().select("path", "length", "md5")


def store_mirror_sync(spark: SparkSession, root: str, mirror: str) -> DataFrame:
    """Bring the mirror of the store at ``mirror`` up to date; returns what was done for each path."""
    refuse_overlap(mirror, table_path(root, "text_files"))
    return sync_mirror(_files(spark, root).select("path", "content"), mirror)


def directory_digests(spark: SparkSession, root: str) -> DataFrame:
    """One digest per directory of all names and contents below it."""
    return S.directory_digests(S.digests(_files(spark, root)))


def last_night_changes(spark: SparkSession, root: str) -> DataFrame:
    """Files added, removed or modified between the last two listings, folders of equal digest left out."""
    listings = read_table(spark, root, "file_listings")
    nights = [r[0] for r in listings.select("listed").distinct().orderBy(F.desc("listed")).limit(2).collect()]
    after, before = (listings.where(F.col("listed") == F.lit(t)).select("path", F.lower("md5").alias("md5")).distinct() for t in (nights[0], nights[-1]))
    return S.compare_trees(before, after)


def file_moves(spark: SparkSession, root: str) -> DataFrame:
    """Files moved or renamed between nightly listings, so that mirrors can move them too."""
    return L.file_moves(read_table(spark, root, "file_listings"))


def file_version_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every version of every file with the time it was stored, kept as a table that grows by a listing a night.

    A new table starts from all listings but the last. Listings that are later
    than any in the table are then added one by one; known ones change nothing.
    """
    history = SnapshotTable(spark, table or fresh_path(spark, "file_version_history"))
    listings = read_table(spark, root, "file_listings").select("path", "listed", "length", "md5")
    nights = [r[0] for r in listings.select("listed").distinct().orderBy("listed").collect()]
    known = history.applied_batches()
    if not known and len(nights) > 1:
        history.merge(nights[-2].isoformat(), listings.where(F.col("listed") < F.lit(nights[-1])), lambda _, rows: L.version_history(rows))
        known = {nights[-2].isoformat()}
    for night in nights:
        if night.isoformat() > max(known, default=""):
            rows = listings.where(F.col("listed") == F.lit(night))
            history.merge(night.isoformat(), rows, lambda old, new, night=night: L.version_history(new) if old is None else L.add_listing(old, new, night))
    return history.read()
