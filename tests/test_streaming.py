from recordflow.streaming import jobs as J


def _land(spark, folder, rows, schema=J.LINE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_traffic_stream_counts_each_record_once_across_restart(spark, scratch):
    # Made-up traffic records: the second landing repeats one record of the
    # first and adds a new one and an unparsable one.
    landing, table, ck = scratch + "/in", scratch + "/totals", scratch + "/ck"
    rec = "t\t1360000000001\ta\tb\th\tc\t1\t2\t{up}\t{down}\t200"
    _land(spark, landing, [("f", 0, rec.format(up=5, down=1)), ("f", 9, rec.format(up=2, down=2))])
    J.traffic_totals_stream(spark, landing, table, ck)
    _land(spark, landing, [("f", 0, rec.format(up=5, down=1)), ("g", 0, rec.format(up=1, down=0)), ("g", 5, "short")])
    J.traffic_totals_stream(spark, landing, table, ck)
    got = [tuple(r) for r in J.read_traffic_totals(spark, table).collect()]
    assert got == [("1360000000001", 8, 3, 11)]
    bad = J.read_batches(spark, table + "_quarantine").collect()
    assert [(r["file"], r["offset"]) for r in bad] == [("g", 5)]


def test_route_stream_emits_each_text_once_across_restart(spark, scratch):
    # Made-up log lines: a text repeated at another offset after a restart is
    # not routed again.
    landing, out, ck = scratch + "/in", scratch + "/out", scratch + "/ck"
    _land(spark, landing, [("a", 0, "x INFO y"), ("a", 9, "WARN only")])
    J.app_log_route_stream(spark, landing, out, ck)
    _land(spark, landing, [("b", 0, "x INFO y"), ("b", 9, "INFO and WARN"), ("b", 30, "none")])
    J.app_log_route_stream(spark, landing, out, ck)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("route", "value").collect())
    assert got == [("info", "INFO and WARN"), ("info", "x INFO y"), ("warn", "INFO and WARN"), ("warn", "WARN only")]


def test_hourly_stream_keeps_late_lines_within_three_days(spark, scratch):
    # Made-up access lines: a line two days older than the newest one arrives
    # after it and still counts in its own hour; one four days older is dropped.
    landing, table, ck = scratch + "/in", scratch + "/hourly", scratch + "/ck"
    line = '10.0.0.1 - - [{d}/Mar/2026:{h}:10:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "ua x"'
    _land(spark, landing, [("f", 0, line.format(d="05", h="10")), ("f", 1, line.format(d="05", h="10"))])
    J.access_log_hourly_hits_stream(spark, landing, table, ck, files_per_batch=1)
    _land(spark, landing, [("f", 2, line.format(d="09", h="12"))])
    J.access_log_hourly_hits_stream(spark, landing, table, ck, files_per_batch=1)
    _land(spark, landing, [("f", 3, line.format(d="07", h="13")), ("f", 4, line.format(d="05", h="11"))])
    J.access_log_hourly_hits_stream(spark, landing, table, ck, files_per_batch=1)
    rows = J.read_table_rows(spark, table, ["hour", "hits"], "hour timestamp_ntz, hits bigint").collect()
    got = sorted((r["hour"].day, r["hour"].hour, r["hits"]) for r in rows)
    assert got == [(5, 10, 2), (7, 13, 1), (9, 12, 1)]


def test_request_times_split_each_line_once(spark, scratch):
    _land(spark, scratch + "/in", [("f", 0, "short")])
    times = J.request_times(spark.read.schema(J.LINE_SCHEMA).parquet(scratch + "/in"))
    plan = times.groupBy("ts").count()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
