"""Access-log and application-log jobs over ``access_log`` and ``app_log``.

The SQL constants state each job's result in DuckDB SQL over the same tables
and are used by the tests as an independent statement of the rules.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import logs as L
from recordflow.session import dataset_key, work_path
from recordflow.sinks.text import delimited_line, write_lines
from recordflow.sources.tables import read_table

log = logging.getLogger(__name__)

# The expression a request is matched against in ``regex_match_count``: the
# literal www followed by lower-case ASCII letters or dots.
WWW_HOST_PATTERN = "www[a-z.]+"

# Separator of the cleaned access-log text output.
CLEAN_SEP = "\u0001"

# Distinct lines split on single spaces, trailing empty tokens dropped.
ACCESS_TOKENS_SQL = """
WITH lines AS (SELECT DISTINCT file, "offset", value FROM access_log),
tok AS (
  SELECT file, "offset", value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM lines),
parsed AS (
  SELECT file, "offset", value, t, len(t) >= 12 AS complete,
         coalesce(regexp_full_match(t[9], '[0-9]+'), false) AS status_is_int,
         coalesce(regexp_full_match(t[9], '[0-9]+') AND TRY_CAST(t[9] AS DOUBLE) < 400, false) AS below_400,
         CASE WHEN regexp_full_match(t[5], '[+-][0-9]{4}\\]')
               AND regexp_full_match(t[4], '\\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(substr(t[4], 2), '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP)
                   - (CASE WHEN substr(t[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(t[5], 2, 2) AS INTEGER) * 60 + CAST(substr(t[5], 4, 2) AS INTEGER))
                     * INTERVAL 1 MINUTE END AS instant
  FROM tok)
"""

ACCESS_LOG_FIELD_FILTER_SQL = ACCESS_TOKENS_SQL + """
SELECT file, "offset", value FROM parsed WHERE complete
"""

ACCESS_LOG_QUALITY_COUNTS_SQL = ACCESS_TOKENS_SQL + """
SELECT CAST(count(*) FILTER (WHERE complete) AS BIGINT) AS effective,
       CAST(count(*) FILTER (WHERE NOT complete) AS BIGINT) AS ineffective
FROM parsed
"""

ACCESS_LOG_CLEAN_SQL = ACCESS_TOKENS_SQL + """
SELECT file, "offset", t[1] AS remote_addr, t[2] AS remote_user, substr(t[4], 2) AS time_local,
       t[7] AS request, t[9] AS status, t[10] AS body, t[11] AS http_referer,
       CASE WHEN len(t) > 12 THEN t[12] || ' ' || t[13] ELSE t[12] END AS user_agent
FROM parsed WHERE complete AND below_400
"""

ACCESS_LOG_STATUS_COUNTS_SQL = ACCESS_TOKENS_SQL + """
SELECT TRY_CAST(t[9] AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS requests
FROM parsed WHERE complete AND status_is_int GROUP BY 1
"""

ACCESS_LOG_TOP_PATHS_SQL = ACCESS_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, path ASC) AS INTEGER) AS rank, path, hits
FROM (SELECT t[7] AS path, CAST(count(*) AS BIGINT) AS hits FROM parsed WHERE complete AND below_400 GROUP BY 1)
QUALIFY rank <= 20
"""

ACCESS_LOG_CLIENT_TOTALS_SQL = ACCESS_TOKENS_SQL + """
SELECT t[1] AS remote_addr, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE NOT below_400) AS BIGINT) AS errors,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM parsed WHERE complete AND status_is_int GROUP BY 1
"""

ACCESS_LOG_REFERRER_HOSTS_SQL = ACCESS_TOKENS_SQL + """
SELECT nullif(lower(regexp_extract(t[11], '^"?[A-Za-z][A-Za-z0-9+.-]*://([^/"?#:]+)', 1)), '') AS referrer_host,
       CAST(count(*) AS BIGINT) AS hits,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM parsed WHERE complete AND below_400 GROUP BY 1
"""

ACCESS_LOG_HOURLY_HITS_SQL = ACCESS_TOKENS_SQL + """
SELECT date_trunc('hour', instant) AS hour, CAST(count(*) AS BIGINT) AS hits
FROM parsed WHERE complete AND instant IS NOT NULL GROUP BY 1
"""

ACCESS_LOG_SESSIONS_SQL = ACCESS_TOKENS_SQL + """,
timed AS (
  SELECT t[1] AS remote_addr, instant,
         CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS b
  FROM parsed WHERE complete AND instant IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(instant) OVER w IS NULL OR instant >= lag(instant) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new
  FROM timed WINDOW w AS (PARTITION BY remote_addr ORDER BY instant)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY remote_addr ORDER BY instant, new DESC ROWS UNBOUNDED PRECEDING) AS s
  FROM flagged)
SELECT remote_addr, min(instant) AS session_start, max(instant) AS session_end,
       CAST(count(*) AS BIGINT) AS hits, CAST(coalesce(sum(b), 0) AS BIGINT) AS bytes
FROM numbered GROUP BY remote_addr, s
"""

ACCESS_LOG_PAGE_FLOW_SQL = ACCESS_TOKENS_SQL + """,
views AS (
  SELECT t[7] AS path, instant, lag(t[7]) OVER w AS p, lag(instant) OVER w AS before, lead(instant) OVER w AS after
  FROM parsed WHERE complete AND below_400 AND instant IS NOT NULL
  WINDOW w AS (PARTITION BY t[1] ORDER BY instant, file, "offset")),
steps AS (
  SELECT CASE WHEN instant < before + INTERVAL 30 MINUTE THEN p END AS from_path, path AS to_path FROM views
  UNION ALL
  SELECT path, NULL FROM views WHERE after IS NULL OR after >= instant + INTERVAL 30 MINUTE)
SELECT from_path, to_path, CAST(count(*) AS BIGINT) AS steps FROM steps GROUP BY from_path, to_path
"""

# Exact distinct clients per day; the Spark job's estimate must lie within 2%.
EXACT_DISTINCT_CLIENTS_PER_DAY_SQL = ACCESS_TOKENS_SQL + """
SELECT CAST(instant AS DATE) AS day, CAST(count(DISTINCT t[1]) AS DOUBLE) AS clients
FROM parsed WHERE complete AND instant IS NOT NULL GROUP BY 1
"""

REGEX_MATCH_COUNT_SQL = """
WITH lines AS (SELECT DISTINCT file, "offset", value FROM access_log),
m AS (SELECT unnest(regexp_extract_all(value, 'www[a-z.]+')) AS match FROM lines)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, match ASC) AS BIGINT) AS rank,
       match, CAST(count(*) AS BIGINT) AS count
FROM m GROUP BY match
"""

APP_ENTRIES_SQL = """
WITH lines AS (SELECT DISTINCT file, "offset", value FROM app_log),
e AS (
  SELECT file, "offset", value,
         regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} [^ ]+ \\[[^\\]]*\\]') AS is_entry,
         regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} [^ ]+ \\[[^\\]]*\\] - ') AS is_msg,
         regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ([^ ]+) \\[([^\\]]*)\\]', 1) AS level,
         regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ([^ ]+) \\[([^\\]]*)\\]', 2) AS logger
  FROM lines)
"""

APP_LOG_LEVEL_COUNTS_SQL = APP_ENTRIES_SQL + """
SELECT level, logger, CAST(count(*) AS BIGINT) AS count FROM e WHERE is_entry GROUP BY level, logger
"""

APP_LOG_MESSAGE_SHAPES_SQL = APP_ENTRIES_SQL + """,
shaped AS (
  SELECT level, logger, value[1:23] AS time,
         array_to_string(list_transform(
           string_split(regexp_replace(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} [^ ]+ \\[[^\\]]*\\] - ', ''), ' '),
           lambda w: CASE WHEN contains(w, '=') THEN w[1:strpos(w, '=')] || '*'
                          WHEN regexp_matches(w, '[0-9'']') THEN '*' ELSE w END), ' ') AS shape
  FROM e WHERE is_msg)
SELECT level, logger, shape, CAST(count(*) AS BIGINT) AS entries, min(time) AS first_seen, max(time) AS last_seen
FROM shaped GROUP BY level, logger, shape
"""

APP_LOG_ERROR_RATE_HOURLY_SQL = APP_ENTRIES_SQL + """,
h AS (
  SELECT level, logger,
         date_trunc('hour', try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S')) AS hour
  FROM e WHERE is_entry)
SELECT CAST(hour AS TIMESTAMP) AS hour, logger, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS errors,
       count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_rate
FROM h WHERE hour IS NOT NULL GROUP BY hour, logger
"""

APP_LOG_ROUTE_BY_LEVEL_SQL = """
SELECT DISTINCT 'info' AS route, value FROM app_log WHERE contains(value, 'INFO')
UNION ALL
SELECT DISTINCT 'warn' AS route, value FROM app_log WHERE contains(value, 'WARN')
"""

APP_LOG_ERROR_TRACES_SQL = APP_ENTRIES_SQL + """,
owned AS (
  SELECT *, max(CASE WHEN is_msg THEN "offset" END)
              OVER (PARTITION BY file ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS owner
  FROM e),
tr AS (
  SELECT file, owner, CAST(count(*) AS INTEGER) AS trace_lines, arg_min(value, "offset") AS exception
  FROM owned WHERE NOT is_msg AND owner IS NOT NULL GROUP BY file, owner)
SELECT e.file, e."offset", e.logger, substr(e.value, strpos(e.value, ' - ') + 3) AS message,
       coalesce(tr.trace_lines, 0) AS trace_lines, tr.exception
FROM e LEFT JOIN tr ON e.file = tr.file AND e."offset" = tr.owner
WHERE e.is_msg AND e.level = 'ERROR'
"""


def _access(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


def _app(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_log")


def _write_counters(spark: SparkSession, counts: dict, path: str, what: str) -> dict:
    schema = ", ".join(f"{k} long" for k in counts)
    spark.createDataFrame([counts], schema).coalesce(1).write.mode("overwrite").json(path)
    log.info("%s: %s", what, counts)
    return counts


def access_log_field_filter(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct lines with at least twelve tokens, written as text.

    Writes the kept lines to ``<out>/lines`` (replacing earlier output) and
    the kept/dropped counts to ``<out>/counters`` from the same pass.
    Returns the kept (file, offset, value) rows.
    """
    base = out or work_path(spark, "access_log_field_filter", dataset_key(root))
    lines = L.access_lines(_access(spark, root), ["complete"], keep=["value"])
    obs = Observation("access_log_field_filter")
    observed = lines.observe(
        obs,
        F.count_if(F.col("complete")).cast("long").alias("effective"),
        F.count_if(~F.col("complete")).cast("long").alias("ineffective"),
    )
    write_lines(observed.where("complete"), base + "/lines")
    _write_counters(spark, {k: int(v or 0) for k, v in obs.get.items()}, base + "/counters", "access log fields")
    return L.field_filter(_access(spark, root))


def access_log_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The eight fields of lines answered below 400, written as \\u0001-separated text.

    One parse of the distinct lines feeds three outputs: the cleaned rows
    (``<out>/rows`` as Parquet and ``<out>/text``), the complete lines whose
    status is not an integer (``<out>/quarantine``) and the valid/invalid
    counts (``<out>/counters``). Returns the cleaned rows.
    """
    base = out or work_path(spark, "access_log_clean", dataset_key(root))
    parsed = L.parsed_for_cleaning(_access(spark, root)).persist(StorageLevel.DISK_ONLY)
    obs = Observation("access_log_clean")
    observed = parsed.observe(
        obs,
        F.count_if(F.col("complete")).cast("long").alias("valid"),
        F.count_if(~F.col("complete")).cast("long").alias("invalid"),
    )
    L.clean(observed).write.mode("overwrite").parquet(base + "/rows")
    L.status_quarantine(parsed).write.mode("overwrite").parquet(base + "/quarantine")
    _write_counters(spark, {k: int(v or 0) for k, v in obs.get.items()}, base + "/counters", "access log clean")
    parsed.unpersist()
    rows = spark.read.parquet(base + "/rows")
    write_lines(rows, base + "/text", delimited_line(L.CLEAN_FIELDS, sep=CLEAN_SEP))
    return rows


def access_log_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: lines with twelve or more tokens and the rest."""
    return L.quality_counts(_access(spark, root))


def regex_match_count(spark: SparkSession, root: str, pattern: str = WWW_HOST_PATTERN) -> DataFrame:
    """Every distinct match of ``pattern`` over all lines, ranked by frequency."""
    return L.regex_match_counts(_access(spark, root), pattern)


def access_log_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per integer status among lines with twelve or more tokens."""
    return L.status_counts(_access(spark, root))


def access_log_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most requested paths among cleaned lines."""
    return L.top_paths(_access(spark, root), 20)


def access_log_client_totals(spark: SparkSession, root: str) -> DataFrame:
    """Requests, error responses and bytes per client address."""
    return L.client_totals(_access(spark, root))


def access_log_referrer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hits and bytes per referring host among cleaned lines; direct requests under a null host."""
    return L.referrer_hosts(_access(spark, root))


def access_log_hourly_hits(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC hour of their own request time."""
    return L.hourly_hits(_access(spark, root))


def access_log_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per-client sessions split at 30 minutes without requests, with hits and bytes."""
    return L.sessions(_access(spark, root), 30)


def access_log_page_flow(spark: SparkSession, root: str) -> DataFrame:
    """How often each path follows another within a visit, with entry and exit paths."""
    return L.page_flow(_access(spark, root), 30)


def approx_distinct_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per UTC day."""
    return L.distinct_clients_per_day(_access(spark, root))


def app_log_route_by_level(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct line texts routed to ``route=info`` and ``route=warn`` text outputs.

    A rerun replaces earlier output. Returns the (route, value) rows.
    """
    base = out or work_path(spark, "app_log_route_by_level", dataset_key(root))
    routed = L.route_lines(_app(spark, root))
    routed.write.mode("overwrite").parquet(base + "/rows")
    rows = spark.read.parquet(base + "/rows")
    write_lines(rows, base + "/text", partition_by=["route"])
    return rows


def app_log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entry lines per (level, logger)."""
    return L.level_counts(_app(spark, root))


def app_log_error_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """ERROR entries against all entries per logger and hour of the entry's time.

    A report for alerting on loggers whose share of errors jumps.
    """
    return L.error_rate_hourly(_app(spark, root))


def app_log_message_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Entries per message shape, to show which problems recur and since when."""
    return L.message_shapes(_app(spark, root))


def app_log_error_traces(spark: SparkSession, root: str) -> DataFrame:
    """Each ERROR entry with the stack-trace lines that follow it."""
    return L.error_traces(_app(spark, root))
