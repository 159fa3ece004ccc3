"""Loading raw files into tables that other jobs share.

``land_folder`` turns a folder of log, traffic or friend-list files into the
line table that the jobs of the other modules start from. The two typed loads
write parsed tables, with the lines that do not parse kept beside them.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.records import access_log_instant
from recordflow.functions.text import base_name, evaluated_once, unsigned_long
from recordflow.operators.logs import traced_entries
from recordflow.plans.logs import ACCESS_TOKENS_SQL
from recordflow.plans.traffic import VALID_TRAFFIC_SQL
from recordflow.session import dataset_key, table_path, work_path
from recordflow.sources.files import delimited
from recordflow.sources.parts import PART_BYTES, file_lines_at, read_lines_at
from recordflow.sources.tables import read_table

log = logging.getLogger(__name__)

TRAFFIC_FIELDS = (
    ("time", 0, "string"), ("phone", 1, "string"), ("device", 2, "string"), ("ip", 3, "string"), ("host", 4, "string"),
    ("up", -3, "string"), ("down", -2, "string"),
)

# addr ident user [time zone] "request" status size "referer" "agent"
REQUEST_LINE = (
    r"^[^ ]+ [^ ]+ [^ ]+ \[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}\] "
    r'"[^"]*" [0-9]{3} (?:-|[0-9]{1,18}) "[^"]*" "[^"]*"\z'
)

TRAFFIC_RECORDS_LOAD_SQL = VALID_TRAFFIC_SQL + """
SELECT file, "offset",
       CASE WHEN regexp_full_match(trim(f[1]), '[0-9]{1,13}') THEN make_timestamp(CAST(trim(f[1]) AS BIGINT) * 1000) END AS time,
       phone, f[3] AS device, f[4] AS ip, host, up, down
FROM valid
"""

ACCESS_LOG_WAREHOUSE_LOAD_SQL = ACCESS_TOKENS_SQL + """,
g AS (
  SELECT file, "offset", instant, t[1] AS addr, t[3] AS u,
         regexp_extract(value, '"([^"]*)" ([0-9]{3}) (-|[0-9]{1,18}) "([^"]*)" "([^"]*)"$', ['r', 's', 'b', 'f', 'a']) AS q
  FROM parsed
  WHERE instant IS NOT NULL AND regexp_full_match(value, '[^ ]+ [^ ]+ [^ ]+ \\[[^ ]+ [^ ]+\\] "[^"]*" [0-9]{3} (-|[0-9]{1,18}) "[^"]*" "[^"]*"'))
SELECT file, "offset", CAST(instant AS DATE) AS day, instant AS time, addr, nullif(u, '-') AS user,
       nullif(regexp_extract(q.r, '^([^ ]*) (.*) ([^ ]*)$', 1), '') AS method,
       CASE WHEN q.r LIKE '% % %' OR q.r LIKE '%  %' THEN regexp_extract(q.r, '^([^ ]*) (.*) ([^ ]*)$', 2) END AS path,
       nullif(regexp_extract(q.r, '^([^ ]*) (.*) ([^ ]*)$', 3), '') AS protocol,
       CAST(q.s AS INTEGER) AS status, TRY_CAST(q.b AS BIGINT) AS bytes, nullif(q.f, '-') AS referer, nullif(q.a, '-') AS agent
FROM g
"""

APP_LOG_ENTRIES_LOAD_SQL = r"""
WITH lines AS (SELECT DISTINCT file, "offset", value FROM app_log),
timed AS (
  SELECT *, CASE WHEN regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{3} [^ ]+ \[[^\]]+\] - ')
                 THEN TRY_CAST(replace(value[1:23], ',', '.') AS TIMESTAMP) END AS time
  FROM lines),
owned AS (
  SELECT *, max(CASE WHEN time IS NOT NULL THEN "offset" END) OVER (PARTITION BY file ORDER BY "offset") AS owner FROM timed),
traces AS (
  SELECT file, owner, count(*) AS trace_lines, string_agg(value, chr(10) ORDER BY "offset") AS trace
  FROM owned WHERE time IS NULL AND owner IS NOT NULL GROUP BY file, owner)
SELECT o.file, o."offset", CAST(o.time AS DATE) AS day, o.time, split_part(o.value, ' ', 3) AS level,
       regexp_extract(o.value, '^[^\[]* [^ ]+ [^ ]+ \[([^\]]+)\] - ', 1) AS logger,
       o.value[strpos(o.value, '] - ') + 4:] AS message, coalesce(t.trace_lines, 0) AS trace_lines, t.trace
FROM owned o LEFT JOIN traces t ON o.file = t.file AND o."offset" = t.owner
WHERE o.time IS NOT NULL
"""


def land_folder(spark: SparkSession, folder: str, root: str, table: str) -> DataFrame:
    """Write the lines of all files under ``folder`` as line table ``table`` of tables folder ``root``.

    Jobs that read that table, such as ``access_log_clean`` for
    ``access_log``, then run on ``root``. An earlier table is replaced.
    """
    path = table_path(root, table)
    read_lines_at(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_large_files(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """(file, offset, value): every line of the files under ``folder``, each named by its base name.

    Several tasks share a file of more than ``part_bytes``.
    """
    lines = read_lines_at(spark, folder, part_bytes)
    return lines.select(base_name("file").alias("file"), "offset", "value")


def load_raw_folder(spark: SparkSession, root: str) -> DataFrame:
    """(file, offset, value): every line of the stored text files with its place in bytes."""
    return file_lines_at(read_table(spark, root, "text_files"))


def _write_load(parsed: DataFrame, columns: Sequence[str], base: str, partition: str | None = None) -> DataFrame:
    """Write the rows of ``parsed`` that are ``ok`` and quarantine the others; counts come from the written files.

    ``parsed`` holds no copies.
    """
    spark = parsed.sparkSession
    parsed = parsed.persist(StorageLevel.DISK_ONLY)
    rows = parsed.where("ok").select(*columns)
    # Rebalancing gives each day few files and still splits a very full one.
    writer = rows.hint("rebalance", partition).write.partitionBy(partition) if partition else rows.write
    writer.mode("overwrite").parquet(base + "/rows")
    bad = parsed.where(~F.col("ok")).select("file", "offset", "value")
    bad.write.mode("overwrite").parquet(base + "/quarantine")
    parsed.unpersist()
    loaded = spark.read.schema(rows.schema).parquet(base + "/rows").select(*columns)
    counts = {"valid": loaded.count(), "invalid": spark.read.schema(bad.schema).parquet(base + "/quarantine").count()}
    spark.createDataFrame([counts], "valid long, invalid long").coalesce(1).write.mode("overwrite").json(base + "/counters")
    log.info("%s: %s", base, counts)
    return loaded


def traffic_records_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid traffic records as one typed table, written to ``<out>/rows``.

    A record is valid if it has five fields and unsigned byte counts; others
    go to ``<out>/quarantine`` and the numbers of both to ``<out>/counters``.
    The time is null unless it is up to 13 digits of milliseconds.
    """
    fields = delimited(read_table(spark, root, "traffic_records"), TRAFFIC_FIELDS)
    up, down, ms = unsigned_long("up"), unsigned_long("down"), F.trim("time")
    time = F.when(ms.rlike(r"^[0-9]{1,13}\z"), F.timestamp_add("MILLISECOND", ms.try_cast("bigint"), F.lit(datetime.datetime(1970, 1, 1)).cast("timestamp_ntz")))
    ok = F.coalesce(F.col("host").isNotNull() & up.isNotNull() & down.isNotNull(), F.lit(False))
    parsed = fields.select(
        "file", "offset", F.when(~ok, F.col("value")).alias("value"), ok.alias("ok"),
        time.alias("time"), "phone", "device", "ip", "host", up.alias("up"), down.alias("down"),
    )
    columns = ["file", "offset", "time", "phone", "device", "ip", "host", "up", "down"]
    return _write_load(parsed.distinct(), columns, out or work_path(spark, "traffic_records_load", dataset_key(root)))


def _request_fields(t: Column, quoted: Column) -> dict[str, Column]:
    """Typed fields from a line's space-separated tokens and the pieces between the quotes of its end."""
    dash = lambda c: F.nullif(c, F.lit("-"))
    request = F.get(quoted, 1)
    method, protocol = F.substring_index(request, " ", 1), F.substring_index(request, " ", -1)
    inner = F.char_length(request) - F.char_length(method) - F.char_length(protocol) - 2
    split = F.char_length(request) - F.char_length(F.replace(request, F.lit(" "))) >= 2
    numbers = F.split(F.get(quoted, 2), " ")
    time = access_log_instant(F.get(t, 3), F.get(t, 4))
    return {
        "day": F.to_date(time), "time": time, "addr": F.get(t, 0), "user": dash(F.get(t, 2)),
        "method": F.when(split, method), "path": F.when(split, F.substring(request, F.char_length(method) + 2, inner)),
        "protocol": F.when(split, protocol), "status": F.get(numbers, 1).try_cast("int"), "bytes": F.get(numbers, 2).try_cast("bigint"),
        "referer": dash(F.get(quoted, 3)), "agent": dash(F.get(quoted, 5)),
    }


def access_log_warehouse_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every well-formed request, errors included, as a typed table by day in ``<out>/rows``.

    Other lines go to ``<out>/quarantine``. A rerun replaces both.
    """
    shaped = F.col("value").rlike(REQUEST_LINE)
    lines = read_table(spark, root, "access_log").select(
        "file", "offset", "value", evaluated_once(F.when(shaped, F.split("value", " ", -1))).alias("t")
    )
    head = F.aggregate(F.slice("t", 1, 5), F.lit(0), lambda n, word: n + F.char_length(word) + 1)
    lines = lines.select("file", "offset", "value", "t", evaluated_once(F.split(F.substring("value", head + 1, F.char_length("value")), '"', -1)).alias("q"))
    fields = F.struct(*[c.alias(n) for n, c in _request_fields(F.col("t"), F.col("q")).items()])
    parsed = lines.select("file", "offset", "value", evaluated_once(fields).alias("f"))
    ok = F.col("f.time").isNotNull()
    names = parsed.schema["f"].dataType.names
    parsed = parsed.select("file", "offset", F.when(~ok, F.col("value")).alias("value"), ok.alias("ok"), "f.*")
    base = out or work_path(spark, "access_log_warehouse_load", dataset_key(root))
    return _write_load(parsed.distinct(), ["file", "offset", *names], base, partition="day")


def app_log_entries_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every entry of the application logs with its stack trace, as a typed table by day in ``<out>/rows``.

    Lines before a file's first entry go to ``<out>/quarantine``. A rerun
    replaces both.
    """
    base = out or work_path(spark, "app_log_entries_load", dataset_key(root))
    columns = ["file", "offset", "day", "time", "level", "logger", "message", "trace_lines", "trace"]
    return _write_load(traced_entries(read_table(spark, root, "app_log")), columns, base, partition="day")
