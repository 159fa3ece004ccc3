"""Traffic-record jobs over the ``traffic_records`` table.

The SQL constants state each job's result in DuckDB SQL over the same tables
and are used by the tests as an independent statement of the rules.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.records import split_traffic, traffic_fields
from recordflow.functions.text import evaluated_once
from recordflow.operators import traffic as T
from recordflow.session import dataset_key, fresh_path, work_path
from recordflow.sinks.text import delimited_line, write_bucketed, write_delimited, write_lines
from recordflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Distinct records, their tab-split fields (trailing empty fields dropped),
# and the valid ones with up and down parsed.
VALID_TRAFFIC_SQL = """
WITH rec AS (SELECT DISTINCT file, "offset", value FROM traffic_records),
sp AS (
  SELECT file, "offset", value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
  FROM rec),
parsed AS (
  SELECT file, "offset", value, f, len(f) AS n, f[2] AS phone, f[5] AS host,
         CASE WHEN len(f) >= 5 AND regexp_full_match(trim(f[-3]), '[0-9]+')
              THEN TRY_CAST(trim(f[-3]) AS BIGINT) END AS up,
         CASE WHEN len(f) >= 5 AND regexp_full_match(trim(f[-2]), '[0-9]+')
              THEN TRY_CAST(trim(f[-2]) AS BIGINT) END AS down
  FROM sp),
valid AS (SELECT * FROM parsed WHERE n >= 5 AND up IS NOT NULL AND down IS NOT NULL)
"""

_BUCKET_SQL = """CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
              WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3 ELSE 4 END"""

TRAFFIC_TOTALS_SQL = VALID_TRAFFIC_SQL + """
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM valid GROUP BY phone
"""

TRAFFIC_TOTALS_BY_PREFIX_SQL = VALID_TRAFFIC_SQL + f"""
SELECT CAST({_BUCKET_SQL} AS INTEGER) AS bucket, phone,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM valid GROUP BY phone
"""

TRAFFIC_GLOBAL_SORT_SQL = VALID_TRAFFIC_SQL + """
SELECT CAST(row_number() OVER (ORDER BY up DESC, phone ASC, down ASC) AS BIGINT) AS position,
       phone, up, down, up + down AS total
FROM valid
"""

TRAFFIC_PARTITIONED_SORT_SQL = VALID_TRAFFIC_SQL + f"""
SELECT bucket,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY up DESC, phone ASC, down ASC) AS BIGINT) AS position,
       phone, up, down, up + down AS total
FROM (SELECT CAST({_BUCKET_SQL} AS INTEGER) AS bucket, * FROM valid)
"""

TRAFFIC_TOTALS_RANKED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, phone ASC) AS BIGINT) AS rank, phone, up, down, total
FROM ({TRAFFIC_TOTALS_SQL})
"""

TRAFFIC_TOP_PHONES_PER_BUCKET_SQL = f"""
SELECT bucket, rank, phone, total FROM (
  SELECT CAST({_BUCKET_SQL} AS INTEGER) AS bucket,
         CAST(row_number() OVER (PARTITION BY {_BUCKET_SQL} ORDER BY total DESC, phone ASC) AS INTEGER) AS rank,
         phone, total
  FROM ({TRAFFIC_TOTALS_SQL}))
WHERE rank <= 10
"""

TRAFFIC_TOTALS_BY_DAY_SQL = VALID_TRAFFIC_SQL + """
SELECT phone, day, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM (
  SELECT phone, up, down,
         CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(trim(f[1]) AS BIGINT) / 86400000) AS INTEGER) AS DATE) AS day
  FROM valid WHERE regexp_full_match(trim(f[1]), '-?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL)
GROUP BY phone, day
"""

TRAFFIC_RECORD_QUALITY_COUNTS_SQL = VALID_TRAFFIC_SQL + """
SELECT CAST(count(*) FILTER (WHERE n >= 5 AND up IS NOT NULL AND down IS NOT NULL) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT (n >= 5 AND up IS NOT NULL AND down IS NOT NULL)) AS BIGINT) AS invalid
FROM parsed
"""

TRAFFIC_TOTALS_BY_HOST_SQL = VALID_TRAFFIC_SQL + """
SELECT host, CAST(count(*) AS BIGINT) AS records, CAST(sum(up) AS BIGINT) AS up,
       CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM valid GROUP BY host
"""

TRAFFIC_RECORD_QUARANTINE_SQL = VALID_TRAFFIC_SQL + """
SELECT file, "offset", value,
       CASE WHEN n < 5 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM parsed WHERE NOT (n >= 5 AND up IS NOT NULL AND down IS NOT NULL)
"""


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "traffic_records")


def _read_totals_text(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split("value", "\t", -1)
    lines = spark.read.text(path)
    extra = [c for c in lines.columns if c != "value"]
    return lines.select(
        *extra,
        parts[0].alias("phone"),
        parts[1].cast("long").alias("up"),
        parts[2].cast("long").alias("down"),
        parts[3].cast("long").alias("total"),
    )


def _parsed_once(raw: DataFrame) -> DataFrame:
    """Distinct records with parse results; raw text kept only for bad records."""
    p = traffic_fields("value", F.col("_f"))
    recs = raw.select("file", "offset", "value", evaluated_once(split_traffic("value")).alias("_f")).select(
        "file",
        "offset",
        F.when(p["reason"].isNotNull(), F.col("value")).alias("value"),
        p["phone"].alias("phone"),
        p["up"].alias("up"),
        p["down"].alias("down"),
        p["reason"].alias("reason"),
    ).distinct()
    return recs.persist(StorageLevel.DISK_ONLY)


def _write_quarantine_and_counts(spark, recs: DataFrame, obs: Observation, base: str) -> dict:
    bad = recs.where(F.col("reason").isNotNull()).select("file", "offset", "value", "reason")
    bad.write.mode("overwrite").parquet(base + "/quarantine")
    counts = {k: int(v or 0) for k, v in obs.get.items()}
    spark.createDataFrame([counts], "valid long, invalid long").coalesce(1).write.mode("overwrite").json(base + "/counters")
    log.info("traffic records: %s", counts)
    return counts


def traffic_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-phone upload, download and total bytes of valid records.

    Writes '<phone>\\t<up>\\t<down>\\t<total>' lines to ``<out>/totals``
    (replacing earlier output), bad records to ``<out>/quarantine`` and the
    valid/invalid counts to ``<out>/counters``; returns the totals read back.
    """
    base = out or work_path(spark, "traffic_totals", dataset_key(root))
    recs = _parsed_once(_raw(spark, root))
    obs = Observation("traffic_quality")
    observed = recs.observe(
        obs,
        F.count_if(F.col("reason").isNull()).cast("long").alias("valid"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("invalid"),
    )
    per_phone = T.totals(observed.where(F.col("reason").isNull()))
    write_delimited(per_phone, base + "/totals", ["phone", "up", "down", "total"])
    _write_quarantine_and_counts(spark, recs, obs, base)
    recs.unpersist()
    return _read_totals_text(spark, base + "/totals")


def traffic_totals_by_prefix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-phone totals in five outputs ``bucket=0`` .. ``bucket=4`` by phone prefix."""
    base = out or work_path(spark, "traffic_totals_by_prefix", dataset_key(root))
    recs = _parsed_once(_raw(spark, root))
    obs = Observation("traffic_quality_by_prefix")
    observed = recs.observe(
        obs,
        F.count_if(F.col("reason").isNull()).cast("long").alias("valid"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("invalid"),
    )
    per_phone = T.with_bucket(T.totals(observed.where(F.col("reason").isNull())))
    write_lines(per_phone, base + "/totals", delimited_line(["phone", "up", "down", "total"]), partition_by=["bucket"])
    _write_quarantine_and_counts(spark, recs, obs, base)
    recs.unpersist()
    back = _read_totals_text(spark, base + "/totals")
    return back.select(F.col("bucket").cast("int").alias("bucket"), "phone", "up", "down", "total")


def traffic_global_sort(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every valid record by upload descending, numbered; files hold rows in order."""
    base = out or work_path(spark, "traffic_global_sort", dataset_key(root))
    ranked = T.global_sort(T.valid_records(_raw(spark, root)))
    ranked.sortWithinPartitions("position").write.mode("overwrite").parquet(base)
    return spark.read.parquet(base)


def traffic_partitioned_sort(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The upload-descending order of records inside each of the five buckets.

    Writes one ordered text output per bucket (``bucket=<n>/``) and returns
    the numbered rows.
    """
    base = out or work_path(spark, "traffic_partitioned_sort", dataset_key(root))
    ranked = T.partitioned_sort(T.valid_records(_raw(spark, root)))
    ranked.write.mode("overwrite").parquet(base + "/rows")
    rows = spark.read.parquet(base + "/rows")
    write_bucketed(
        rows, base + "/text", "bucket", delimited_line(["phone", "up", "down", "total"]), [F.asc("position")]
    )
    return rows


def _per_phone(spark: SparkSession, root: str) -> DataFrame:
    return T.totals(T.valid_records(_raw(spark, root)))


def traffic_totals_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Phones numbered by total traffic, heaviest first."""
    return T.ranked_phones(_per_phone(spark, root))


def traffic_top_phones_per_bucket(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest phones of each prefix bucket."""
    return T.top_phones_per_bucket(_per_phone(spark, root), 10)


def traffic_totals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per phone and UTC day of the record's own time."""
    return T.totals_by_day(_raw(spark, root))


def traffic_record_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row of valid and invalid record counts."""
    return T.quality_counts(_raw(spark, root))


def traffic_totals_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Records and bytes per visited host."""
    return T.totals_by_host(_raw(spark, root))


def traffic_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every record that does not parse, with the reason."""
    return T.quarantine(_raw(spark, root))


def approx_traffic_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of bytes per record by prefix bucket."""
    return T.bytes_quantiles(T.valid_records(_raw(spark, root)))


def _add_phone_totals(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    if current is None:
        return updates
    return current.unionByName(updates).groupBy("phone").agg(
        F.sum("up").cast("long").alias("up"), F.sum("down").cast("long").alias("down")
    )


def merge_traffic_batch(spark: SparkSession, table: str, batch_id: str, raw: DataFrame) -> bool:
    """Add one batch of raw traffic records to the per-phone totals table at ``table``.

    Existing phones have their sums increased and new phones are inserted;
    bad records go to ``<table>_quarantine/<batch>``. A batch id already
    merged is skipped, so rerunning a batch changes nothing. Copies of a
    record must lie in the same batch (batches are whole files).
    """
    from recordflow.operators.snapshots import SnapshotTable

    t = SnapshotTable(spark, table)
    if batch_id in t.applied_batches():
        return False
    recs = _parsed_once(raw)
    bad = recs.where(F.col("reason").isNotNull()).select("file", "offset", "value", "reason")
    bad.write.mode("overwrite").parquet(f"{table}_quarantine/{dataset_key(batch_id)}")
    sums = recs.where(F.col("reason").isNull()).groupBy("phone").agg(
        F.sum("up").cast("long").alias("up"), F.sum("down").cast("long").alias("down")
    )
    merged = t.merge(batch_id, sums, _add_phone_totals)
    recs.unpersist()
    return merged


def read_phone_totals(spark: SparkSession, table: str) -> DataFrame:
    """(phone, up, down, total) of a per-phone totals table."""
    from recordflow.operators.snapshots import SnapshotTable

    rows = SnapshotTable(spark, table).read()
    if rows is None:
        return spark.createDataFrame([], "phone string, up bigint, down bigint, total bigint")
    return rows.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def traffic_totals_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Per-phone totals kept current by merging two batches of traffic files.

    Batch 1 is the files whose name carries a date from 20260301 to
    20260304, batch 2 all other files; batch 1 loads the empty table and
    batch 2 is merged into it. Returns the table afterwards. Without
    ``table`` every run builds a new one from the files as they are now.
    """
    path = table or fresh_path(spark, "traffic_totals_upsert")
    raw = _raw(spark, root)
    day = F.regexp_extract("file", r"(20[0-9]{6})", 1)
    first = (day >= F.lit("20260301")) & (day <= F.lit("20260304"))
    merge_traffic_batch(spark, path, "files dated 20260301-20260304", raw.where(first))
    merge_traffic_batch(spark, path, "other files", raw.where(~first))
    return read_phone_totals(spark, path)
