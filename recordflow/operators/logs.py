"""Web access logs and application logs: cleaning, counting, routing, traces.

Line tables are (file, offset, value); rows equal in (file, offset) are
copies of one line. Each operator projects the parsed fields it needs and
then removes copies with a hash ``distinct`` (copies agree in every derived
column), so the de-duplicating shuffle stays narrow and needs no sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.records import ENTRY_WITH_MESSAGE, access_log_fields, access_log_instant, app_log_fields, epoch_seconds, hour_start
from recordflow.functions.text import evaluated_once, select_parsed, tokens
from recordflow.operators.ordering import fill_forward_in_chunks, with_global_position

LINE_KEY = ["file", "offset"]

CLEAN_FIELDS = [
    "remote_addr", "remote_user", "time_local", "request", "status", "body", "http_referer", "user_agent",
]

# Routes for application-log lines: output name and the case-sensitive word a line must contain.
ROUTES = (("info", "INFO"), ("warn", "WARN"))

# Start of an entry that has a logger and a time of day: time, level, logger.
TIMED_ENTRY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{3}) ([^ ]+) \[([^\]]+)\] - "

# Host of an absolute URL in the referrer field, which is written in quotes.
REFERRER_HOST_PATTERN = r'^"?[A-Za-z][A-Za-z0-9+.-]*://([^/"?#:]+)'


def access_lines(raw: DataFrame, fields: Sequence[str], keep: Sequence[str] = (), dedupe: bool = True) -> DataFrame:
    """Distinct (file, offset) access-log lines with parsed ``fields``.

    ``fields`` are keys of ``access_log_fields`` plus ``instant`` (the UTC
    request time). Pass ``dedupe=False`` when copies were removed already
    (a stream de-duplicates on the key alone, to keep its state small).
    """
    tokenized = raw.select(
        *LINE_KEY, *keep, *(["value"] if "value" not in keep else []), evaluated_once(tokens("value")).alias("_t")
    )
    p = access_log_fields("value", F.col("_t"))
    cols = [F.col(c) for c in LINE_KEY] + [F.col(c) for c in keep]
    for f in fields:
        if f == "instant":
            cols.append(access_log_instant(p["time_token"], p["zone_token"]).alias("instant"))
        else:
            cols.append(p[f].alias(f))
    parsed = tokenized.select(*cols)
    return parsed.distinct() if dedupe else parsed


def field_filter(raw: DataFrame) -> DataFrame:
    """(file, offset, value) of distinct lines with at least twelve tokens."""
    return access_lines(raw, ["complete"], keep=["value"]).where("complete").select("file", "offset", "value")


def quality_counts(raw: DataFrame) -> DataFrame:
    """One row: ``effective`` lines with twelve or more tokens, ``ineffective`` the rest."""
    lines = access_lines(raw, ["complete"])
    return lines.agg(
        F.count_if(F.col("complete")).cast("long").alias("effective"),
        F.count_if(~F.col("complete")).cast("long").alias("ineffective"),
    )


def parsed_for_cleaning(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct lines with the eight fields and the flags cleaning decides on."""
    return access_lines(raw, ["complete", "status_is_int", "status_below_400"] + CLEAN_FIELDS, dedupe=dedupe)


def clean(parsed: DataFrame) -> DataFrame:
    """The eight fields of complete lines answered with a status below 400."""
    return parsed.where(F.col("complete") & F.col("status_below_400")).select(*LINE_KEY, *CLEAN_FIELDS)


def status_quarantine(parsed: DataFrame) -> DataFrame:
    """Complete lines whose status is not a decimal integer."""
    return parsed.where(F.col("complete") & ~F.col("status_is_int")).select(*LINE_KEY, "status")


def status_counts(raw: DataFrame) -> DataFrame:
    """(status, requests) over complete lines with an integer status."""
    lines = access_lines(raw, ["complete", "status_is_int", "status_code"])
    counted = lines.where(F.col("complete") & F.col("status_is_int"))
    return counted.groupBy(F.col("status_code").alias("status")).agg(F.count(F.lit(1)).alias("requests"))


def top_paths(raw: DataFrame, k: int = 20) -> DataFrame:
    """(rank, path, hits): the ``k`` most requested paths among cleaned lines."""
    lines = access_lines(raw, ["complete", "status_below_400", "request"])
    hits = lines.where(F.col("complete") & F.col("status_below_400")).groupBy(
        F.col("request").alias("path")
    ).agg(F.count(F.lit(1)).alias("hits"))
    top = hits.orderBy(F.desc("hits"), F.asc("path")).limit(k)
    # The window runs over the k rows left after the limit.
    w = Window.orderBy(F.desc("hits"), F.asc("path"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "path", "hits")


def client_totals(raw: DataFrame) -> DataFrame:
    """(remote_addr, requests, errors, bytes) per client over counted lines.

    A hot client is reduced to one row per task by partial aggregation.
    """
    lines = access_lines(raw, ["complete", "status_is_int", "status_below_400", "remote_addr", "bytes_sent"])
    counted = lines.where(F.col("complete") & F.col("status_is_int"))
    return counted.groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("status_below_400")).cast("long").alias("errors"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("long").alias("bytes"),
    )


def referrer_hosts(raw: DataFrame) -> DataFrame:
    """(referrer_host, hits, bytes) over cleaned lines (complete, status below 400).

    The host is lower-cased; a referrer that is not an absolute URL (``"-"``
    for direct requests) counts under a null host, so the rows cover every
    cleaned line. Partial aggregation folds a dominant host inside each task.
    """
    lines = access_lines(raw, ["complete", "status_below_400", "http_referer", "bytes_sent"])
    host = F.nullif(F.lower(F.regexp_extract("http_referer", REFERRER_HOST_PATTERN, 1)), F.lit(""))
    cleaned = lines.where(F.col("complete") & F.col("status_below_400")).select(
        host.alias("referrer_host"), "bytes_sent"
    )
    return cleaned.groupBy("referrer_host").agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("long").alias("bytes"),
    )


def timed_lines(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct complete lines with a well-formed request time, with ``instant``."""
    lines = access_lines(raw, ["complete", "instant"] + list(extra))
    return lines.where(F.col("complete") & F.col("instant").isNotNull())


def hourly_hits(raw: DataFrame) -> DataFrame:
    """(hour, hits) by the UTC hour of each line's own request time."""
    lines = timed_lines(raw)
    return lines.groupBy(hour_start(F.col("instant")).alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


def distinct_clients_per_day(raw: DataFrame, rsd: float = 0.004) -> DataFrame:
    """(day, clients): HyperLogLog++ estimate of distinct addresses per UTC day."""
    # Copies of a line cannot change a distinct count.
    lines = access_lines(raw, ["complete", "instant", "remote_addr"], dedupe=False)
    lines = lines.where(F.col("complete") & F.col("instant").isNotNull())
    return lines.groupBy(F.to_date("instant").alias("day")).agg(
        F.approx_count_distinct("remote_addr", rsd).cast("double").alias("clients")
    )


def sessions(raw: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(remote_addr, session_start, session_end, hits, bytes) per client session.

    Lines as in ``hourly_hits``. A client's session ends when its next
    request comes ``gap_minutes`` or more after the previous one.

    Two requests in the same ``gap_minutes`` bucket of time are closer than
    the gap, so sessions can only break between buckets. Lines are first
    reduced to one row per (client, bucket) with partial aggregation; the
    per-client ordering then runs on at most one row per bucket of the
    time span, however many lines a hot client has.
    """
    gap_s = gap_minutes * 60
    lines = timed_lines(raw, ["remote_addr", "bytes_sent"])
    secs = epoch_seconds(F.col("instant"))
    buckets = lines.groupBy("remote_addr", F.floor(secs / gap_s).alias("_b")).agg(
        F.min("instant").alias("_first"), F.max("instant").alias("_last"),
        F.count(F.lit(1)).alias("hits"), F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes"),
    )
    w = Window.partitionBy("remote_addr").orderBy("_b")
    prev_last = F.lag("_last").over(w)
    starts = F.when(prev_last.isNull(), 1).when(
        F.col("_first") >= F.timestamp_add("SECOND", F.lit(gap_s), prev_last), 1
    ).otherwise(0)
    flagged = buckets.withColumn("_new", starts)
    numbered = flagged.withColumn(
        "_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("remote_addr", "_s").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("hits").cast("long").alias("hits"), F.sum("bytes").cast("long").alias("bytes"),
    ).drop("_s")


def page_flow(raw: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(from_path, to_path, steps): how often one path follows another within a client's visit.

    Lines are those of ``clean`` with a well-formed time. A visit's first path
    comes from null and its last one leads to null. As in ``sessions``, visits
    can only break between buckets of ``gap_minutes``, so each bucket is
    ordered by itself and only the ends of buckets meet per client.
    """
    gap_s = gap_minutes * 60
    lines = timed_lines(raw, ["status_below_400", "remote_addr", "request"]).where("status_below_400")
    views = lines.select(
        "remote_addr", F.floor(epoch_seconds(F.col("instant")) / gap_s).alias("_b"),
        F.struct("instant", "file", "offset", F.col("request").alias("path")).alias("v"),
    )
    inside = views.select("v", F.lag("v.path").over(Window.partitionBy("remote_addr", "_b").orderBy("v")).alias("from_path"))
    inside = inside.where(F.col("from_path").isNotNull()).select("from_path", F.col("v.path").alias("to_path"))
    ends = views.groupBy("remote_addr", "_b").agg(F.min("v").alias("first"), F.max("v").alias("last"))
    w = Window.partitionBy("remote_addr").orderBy("_b")
    ends = ends.select("first", "last", F.lag("last").over(w).alias("before"), F.lead("first").over(w).alias("after"))
    joined = lambda a, b: F.coalesce(F.col(b)["instant"] < F.timestamp_add("SECOND", F.lit(gap_s), F.col(a)["instant"]), F.lit(False))
    step = lambda a, b: F.struct(a.alias("from_path"), b.alias("to_path"))
    nowhere = F.lit(None).cast("string")
    between = F.array(
        step(F.when(joined("before", "first"), F.col("before.path")), F.col("first.path")),
        F.when(~joined("last", "after"), step(F.col("last.path"), nowhere)),
    )
    steps = inside.unionByName(ends.select(F.explode(F.array_compact(between)).alias("s")).select("s.*"))
    return steps.groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("steps"))


def regex_match_counts(raw: DataFrame, pattern: str) -> DataFrame:
    """(rank, match, count): every non-overlapping leftmost-longest match of ``pattern``.

    Matches are counted over distinct (file, offset) lines, most frequent
    first, ties by match text; ranks cover every distinct match.
    """
    found = evaluated_once(F.regexp_extract_all("value", F.lit(pattern), 0))
    lines = raw.select("file", "offset", found.alias("found")).where(F.size("found") > 0).distinct()
    matches = lines.select(F.explode("found").alias("match"))
    counts = matches.groupBy("match").agg(F.count(F.lit(1)).alias("count"))
    ranked = with_global_position(counts, [F.desc("count"), F.asc("match")], "rank")
    return ranked.select("rank", "match", "count")


# ---------------------------------------------------------------- app log


def app_entries(raw: DataFrame) -> DataFrame:
    """Distinct entry lines with (file, offset, level, logger)."""
    p = app_log_fields("value")
    lines = select_parsed(raw, LINE_KEY, {k: p[k] for k in ("is_entry", "level", "logger")})
    return lines.distinct().where("is_entry")


def error_rate_hourly(raw: DataFrame, level: str = "ERROR") -> DataFrame:
    """(hour, logger, entries, errors, error_rate) per hour of the entry's own time.

    Entries are distinct (file, offset) entry lines whose time is a real
    date and time; ``errors`` counts those whose level is exactly
    ``level``. The hot logger folds into one row per task and hour before
    the shuffle.
    """
    p = app_log_fields("value")
    lines = select_parsed(raw, LINE_KEY, {k: p[k] for k in ("is_entry", "level", "logger", "hour")}).distinct()
    entries = lines.where(F.col("is_entry") & F.col("hour").isNotNull())
    counts = entries.groupBy("hour", "logger").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("level") == level).cast("long").alias("errors")
    )
    return counts.withColumn("error_rate", F.col("errors") / F.col("entries"))


def level_counts(raw: DataFrame) -> DataFrame:
    """(level, logger, count) of entry lines; continuation lines are not counted."""
    return app_entries(raw).groupBy("level", "logger").agg(F.count(F.lit(1)).alias("count"))


def message_shapes(raw: DataFrame) -> DataFrame:
    """(level, logger, shape, entries, first_seen, last_seen) over entries with a message.

    A shape is the message with its variable words masked: ``name=value``
    becomes ``name=*``, and a word with a digit or single quote ``*``.
    """
    p = app_log_fields("value")
    words = F.split(F.regexp_replace("value", ENTRY_WITH_MESSAGE, ""), " ", -1)
    masked = F.transform(
        words,
        lambda w: F.when(w.contains("="), F.concat(F.substring_index(w, "=", 1), F.lit("=*"))).when(w.rlike("[0-9']"), "*").otherwise(w),
    )
    shape = F.when(p["is_message_entry"], F.array_join(masked, " "))
    fields = {"level": p["level"], "logger": p["logger"], "shape": shape, "time": F.substring("value", 1, 23)}
    entries = select_parsed(raw, LINE_KEY, fields).where(F.col("shape").isNotNull()).distinct()
    return entries.groupBy("level", "logger", "shape").agg(
        F.count(F.lit(1)).alias("entries"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    )


def route_lines(raw: DataFrame, routes=ROUTES) -> DataFrame:
    """(route, value): each distinct line text once per route whose word it contains."""
    wanted = reduce(Column.__or__, [F.col("value").contains(word) for _, word in routes])
    texts = raw.select("value").where(wanted).distinct()
    tags = F.array_compact(F.array(*[F.when(F.col("value").contains(word), F.lit(name)) for name, word in routes]))
    return texts.select(F.explode(tags).alias("route"), "value")


def error_traces(raw: DataFrame, level: str = "ERROR") -> DataFrame:
    """(file, offset, logger, message, trace_lines, exception) for each ``level`` entry.

    Within a file, lines ordered by offset; a line that is not an entry
    continues the nearest entry before it. The owner of each continuation is
    found with a chunked forward fill, so a huge file is not read by one task.
    """
    p = app_log_fields("value")
    lines = select_parsed(
        raw, [*LINE_KEY, "value"],
        {"entry": p["is_message_entry"], "level": p["level"], "logger": p["logger"], "message": p["message"]},
    ).distinct()
    owned = fill_forward_in_chunks(
        lines.select(*LINE_KEY, "value", "entry", "level"),
        "file", "offset",
        F.when(F.col("entry"), F.struct(F.col("offset").alias("o"), (F.col("level") == level).alias("hit"))),
        "owner",
    )
    traces = (
        owned.where(~F.col("entry") & F.col("owner.hit"))
        .groupBy("file", F.col("owner.o").alias("offset"))
        .agg(F.count(F.lit(1)).cast("int").alias("trace_lines"), F.min_by("value", "offset").alias("exception"))
    )
    entries = lines.where(F.col("entry") & (F.col("level") == level)).select(*LINE_KEY, "logger", "message")
    return entries.join(traces, LINE_KEY, "left").select(
        *LINE_KEY, "logger", "message",
        F.coalesce("trace_lines", F.lit(0)).cast("int").alias("trace_lines"), "exception",
    )


def traced_entries(raw: DataFrame) -> DataFrame:
    """Each entry of an application log with the lines that continue it, and the lines before any entry.

    Rows with ``ok`` have the entry's day, time, level, logger and message, the
    number of its continuation lines and these lines joined by line feeds (null
    if there are none). The others, each a line before its file's first entry,
    have only ``value``. Every line is in exactly one row.
    """
    lines = raw.select(*LINE_KEY, "value").distinct()
    time = F.when(F.col("value").rlike(TIMED_ENTRY), F.translate(F.substring("value", 1, 23), ",", ".").try_cast("timestamp_ntz"))
    lines = lines.select(*LINE_KEY, "value", evaluated_once(time).alias("time"))
    owned = fill_forward_in_chunks(lines, "file", "offset", F.when(F.col("time").isNotNull(), F.col("offset")), "owner")
    more = F.when(F.col("time").isNull() & F.col("owner").isNotNull(), F.struct("offset", "value"))
    # A line without an entry has no owner and stays a group of its own.
    groups = owned.groupBy("file", F.coalesce("owner", "offset").alias("offset")).agg(
        F.max("time").alias("time"), F.min_by("value", "offset").alias("value"), F.sort_array(F.collect_list(more)).alias("more")
    )
    ok = F.col("time").isNotNull()
    part = lambda i: F.regexp_extract("value", TIMED_ENTRY, i)
    return groups.select(
        *LINE_KEY, ok.alias("ok"), F.when(~ok, F.col("value")).alias("value"), F.to_date("time").alias("day"), "time",
        part(2).alias("level"), part(3).alias("logger"), F.substring("value", F.char_length(part(0)) + 1, F.char_length("value")).alias("message"),
        F.size("more").cast("long").alias("trace_lines"), F.when(F.size("more") > 0, F.array_join("more.value", "\n")).alias("trace"),
    )
