import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_matches_sql, duck_rows
from recordflow.operators import logs as L
from recordflow.plans import logs as P

ORACLE_CASES = [
    (P.access_log_page_flow, P.ACCESS_LOG_PAGE_FLOW_SQL),
    (P.app_log_message_shapes, P.APP_LOG_MESSAGE_SHAPES_SQL),
    (P.access_log_field_filter, P.ACCESS_LOG_FIELD_FILTER_SQL),
    (P.access_log_clean, P.ACCESS_LOG_CLEAN_SQL),
    (P.access_log_quality_counts, P.ACCESS_LOG_QUALITY_COUNTS_SQL),
    (P.regex_match_count, P.REGEX_MATCH_COUNT_SQL),
    (P.access_log_status_counts, P.ACCESS_LOG_STATUS_COUNTS_SQL),
    (P.access_log_top_paths, P.ACCESS_LOG_TOP_PATHS_SQL),
    (P.access_log_client_totals, P.ACCESS_LOG_CLIENT_TOTALS_SQL),
    (P.access_log_referrer_hosts, P.ACCESS_LOG_REFERRER_HOSTS_SQL),
    (P.access_log_hourly_hits, P.ACCESS_LOG_HOURLY_HITS_SQL),
    (P.app_log_route_by_level, P.APP_LOG_ROUTE_BY_LEVEL_SQL),
    (P.app_log_level_counts, P.APP_LOG_LEVEL_COUNTS_SQL),
    (P.app_log_error_traces, P.APP_LOG_ERROR_TRACES_SQL),
    (P.app_log_error_rate_hourly, P.APP_LOG_ERROR_RATE_HOURLY_SQL),
    (P.access_log_sessions, P.ACCESS_LOG_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_log_job_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_clients_within_two_percent(spark, sf):
    root = data_dir(sf)
    _, exact = duck_rows(P.EXACT_DISTINCT_CLIENTS_PER_DAY_SQL, root)
    got = {r["day"]: r["clients"] for r in P.approx_distinct_clients_per_day(spark, root).collect()}
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


def test_field_filter_writes_text_and_counters(spark, scratch):
    root = data_dir("sf0.01")
    kept = P.access_log_field_filter(spark, root, scratch + "/ff")
    text = spark.read.text(scratch + "/ff/lines")
    assert text.count() == kept.count()
    counters = spark.read.json(scratch + "/ff/counters").first()
    q = P.access_log_quality_counts(spark, root).first()
    assert (counters["effective"], counters["ineffective"]) == (q["effective"], q["ineffective"])


def test_clean_writes_quarantine_and_separated_text(spark, scratch):
    root = data_dir("odd")
    rows = P.access_log_clean(spark, root, scratch + "/clean")
    text = spark.read.text(scratch + "/clean/text")
    assert text.count() == rows.count()
    assert all(len(r["value"].split("\u0001")) == 8 for r in text.collect())
    quarantine = spark.read.parquet(scratch + "/clean/quarantine")
    assert quarantine.where(F.col("status").rlike("^[0-9]+$")).count() == 0


def _app_rows(spark, rows):
    return spark.createDataFrame(rows, "file string, offset long, value string")


def test_error_traces_on_invented_lines(spark):
    # Made-up log lines: an error with two trace lines, a copy of one line,
    # an entry lacking ' - ' (a continuation here), a trace before any entry,
    # and an error at the end of a file with no trace.
    rows = [
        ("a", 0, "at orphan.Line"),
        ("a", 10, "2024-01-01 00:00:00,000 ERROR [svc.A] - boom - twice"),
        ("a", 60, "java.lang.IllegalStateException: x"),
        ("a", 60, "java.lang.IllegalStateException: x"),
        ("a", 99, "2024-01-01 00:00:00,000 INFO [svc.B]"),
        ("a", 140, "2024-01-01 00:00:01,000 INFO [svc.B] - fine"),
        ("a", 190, "\tat x.y"),
        ("b", 0, "2024-01-01 00:00:02,000 ERROR [svc.C] - last"),
    ]
    got = sorted(tuple(r) for r in L.error_traces(_app_rows(spark, rows)).collect())
    assert got == [
        ("a", 10, "svc.A", "boom - twice", 2, "java.lang.IllegalStateException: x"),
        ("b", 0, "svc.C", "last", 0, None),
    ]


def test_error_traces_across_chunks(spark):
    # Made-up lines spread over many small offset chunks: the owner of a
    # continuation must be found across chunk boundaries.
    rows = [("f", 0, "2024-01-01 00:00:00,000 ERROR [x] - first")]
    rows += [("f", 100 * i, f"at line {i}") for i in range(1, 30)]
    rows += [("f", 5000, "2024-01-01 00:00:00,000 WARN [y] - second"), ("f", 5100, "at z")]
    df = _app_rows(spark, rows)
    p = L.app_log_fields("value")
    lines = df.select("file", "offset", "value", p["is_message_entry"].alias("entry"), p["level"].alias("level"))
    from recordflow.operators.ordering import fill_forward_in_chunks

    owned = fill_forward_in_chunks(lines, "file", "offset", F.when(F.col("entry"), F.col("offset")), "owner", chunk=250)
    owners = {r["offset"]: r["owner"] for r in owned.collect()}
    assert all(owners[100 * i] == 0 for i in range(1, 30))
    assert owners[5100] == 5000


def test_route_lines_case_sensitive(spark):
    # Made-up lines: lower-case words do not route; a line with both words
    # goes to both routes; repeated texts at other offsets route once.
    rows = [
        ("f", 0, "x INFO y"),
        ("g", 5, "x INFO y"),
        ("f", 1, "info: nothing"),
        ("f", 2, "INFO and WARN"),
        ("f", 3, "plain"),
    ]
    got = sorted(tuple(r) for r in L.route_lines(_app_rows(spark, rows)).collect())
    assert got == [("info", "INFO and WARN"), ("info", "x INFO y"), ("warn", "INFO and WARN")]


def test_sessions_split_at_the_gap(spark):
    # Made-up lines of one client: requests 29 minutes apart stay in one
    # session across a bucket edge; a 30-minute pause starts a new one.
    line = '10.0.0.1 - - [01/Mar/2026:{t} +0000] "GET /a HTTP/1.1" 200 {b} "-" "ua x"'
    times = [("10:10:00", 5), ("10:39:00", 1), ("11:09:00", 2), ("11:39:00", 4), ("11:39:00", 1)]
    rows = [("f", i, line.format(t=t, b=b)) for i, (t, b) in enumerate(times)]
    got = sorted((r["session_start"].strftime("%H:%M"), r["session_end"].strftime("%H:%M"), r["hits"], r["bytes"])
                 for r in L.sessions(_app_rows(spark, rows)).collect())
    assert got == [("10:10", "10:39", 2, 6), ("11:09", "11:09", 1, 2), ("11:39", "11:39", 2, 5)]


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.access_log_hourly_hits, P.ACCESS_LOG_HOURLY_HITS_SQL),
        (P.access_log_sessions, P.ACCESS_LOG_SESSIONS_SQL),
        (P.app_log_error_rate_hourly, P.APP_LOG_ERROR_RATE_HOURLY_SQL),
    ],
    ids=["hourly_hits", "sessions", "error_rate"],
)
def test_times_do_not_depend_on_session_zone(spark, job, sql):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_matches_sql(job(spark, root), sql, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_referrer_hosts_example(spark):
    # Made-up access-log lines: a referrer URL in upper case with a port, a
    # direct request, a line answered 404 and a line too short to clean.
    rows = [
        ("a", 0, '1.1.1.1 - - [05/Jan/2024:10:00:00 +0000] "GET /x HTTP/1.1" 200 10 "HTTPS://Shop.Example.net:8443/c" "Mozilla/5.0 (X11;"'),
        ("a", 1, '1.1.1.2 - - [05/Jan/2024:10:00:01 +0000] "GET /y HTTP/1.1" 200 5 "https://shop.example.net/" "Mozilla/5.0"'),
        ("a", 2, '1.1.1.3 - - [05/Jan/2024:10:00:02 +0000] "GET /z HTTP/1.1" 304 - "-" "curl/8.0"'),
        ("a", 3, '1.1.1.4 - - [05/Jan/2024:10:00:03 +0000] "GET /w HTTP/1.1" 404 7 "https://www.example.com/" "curl/8.0"'),
        ("a", 4, "short line"),
    ]
    raw = spark.createDataFrame(rows, "file string, offset long, value string")
    got = sorted((r["referrer_host"] or "", r["hits"], r["bytes"]) for r in L.referrer_hosts(raw).collect())
    assert got == [("", 1, 0), ("shop.example.net", 2, 15)]
