"""Continuous versions of the log, traffic and word-count jobs.

Every job reads a landing folder of Parquet files with a fixed schema as a
file stream, keeps its progress and state in a checkpoint folder and writes
in a way a replayed micro-batch cannot duplicate:

* append outputs go to the file sink (exactly once through its own log) or
  to one folder per batch id, overwritten when a batch is replayed;
* totals tables are ``SnapshotTable`` versions, each merge keyed by the
  batch id, so a replayed batch is skipped.

Exact de-duplication over a whole stream keeps one state entry per key;
use the RocksDB state store (``rocksdb_state``) so state lives on disk.
``run`` starts a job and waits for it; with ``available_now`` it processes
everything that has landed and stops, which is how a restart catches up.
"""

from __future__ import annotations

import datetime
import posixpath

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.records import access_log_fields, access_log_instant, epoch_seconds, traffic_fields
from recordflow.functions.text import evaluated_once, tokens
from recordflow.operators import logs as L
from recordflow.operators import words as W
from recordflow.operators.snapshots import SnapshotTable

LINE_SCHEMA = "file string, offset bigint, value string"
FILE_SCHEMA = "path string, modified timestamp, content binary"

# Access-log lines may arrive this long after later-timed lines and still count.
ACCESS_LOG_LATENESS = "3 days"

_EPOCH_NTZ = datetime.datetime(1970, 1, 1)


def rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk, checkpointed with the query."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def read_landing(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files landing in ``folder``."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def run(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``writer`` (a DataStreamWriter) with its checkpoint; wait when catching up."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.trigger(processingTime=processing_time or "1 minute").start()


def _batch_folder(base: str, batch_id: int) -> str:
    return posixpath.join(base, f"batch={batch_id}")


def read_batches(spark: SparkSession, base: str) -> DataFrame:
    """Rows written per batch under ``base``, without the batch column."""
    df = spark.read.parquet(base)
    return df.drop("batch")


def ntz_to_instant(c: Column) -> Column:
    """A UTC wall time (timestamp_ntz) as the absolute instant, whatever the session zone."""
    return F.timestamp_seconds(epoch_seconds(c))


def instant_to_ntz(c: Column) -> Column:
    """An absolute instant as its UTC wall time (timestamp_ntz)."""
    return F.timestamp_add("SECOND", F.unix_seconds(c), F.lit(_EPOCH_NTZ))


# ------------------------------------------------------------------ jobs


def access_log_clean_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None, **trigger
) -> StreamingQuery:
    """Clean arriving access-log lines; append rows and quarantine per batch.

    Writes ``<out>/rows/batch=<id>`` and ``<out>/quarantine/batch=<id>``. A
    line repeated anywhere in the stream is kept once (exact state on
    (file, offset)).
    """
    raw = read_landing(spark, landing, LINE_SCHEMA, files_per_batch).dropDuplicates(["file", "offset"])
    parsed = L.parsed_for_cleaning(raw, dedupe=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        L.clean(batch).write.mode("overwrite").parquet(_batch_folder(out + "/rows", batch_id))
        L.status_quarantine(batch).write.mode("overwrite").parquet(_batch_folder(out + "/quarantine", batch_id))
        batch.unpersist()

    return run(parsed.writeStream.foreachBatch(write), checkpoint, **trigger)


def request_times(raw: DataFrame) -> DataFrame:
    """(file, offset, ts) of complete access-log lines with a well-formed request time; each line is parsed once."""
    lines = raw.select("file", "offset", evaluated_once(tokens("value")).alias("t"))
    p = access_log_fields("value", F.col("t"))
    lines = lines.where(p["complete"])
    instant = ntz_to_instant(access_log_instant(p["time_token"], p["zone_token"]))
    return lines.select("file", "offset", evaluated_once(instant).alias("ts")).where(F.col("ts").isNotNull())


def access_log_hourly_hits_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, **trigger
) -> StreamingQuery:
    """Hourly hits by event time, lines accepted up to three days late.

    Hours are windows on the request instant with a three-day watermark:
    an hour's count keeps changing while lines can still arrive for it and
    its state is dropped once the watermark passes. Each batch's changed
    hours replace their rows in the (hour, hits) table at ``table``.
    """
    timed = request_times(read_landing(spark, landing, LINE_SCHEMA, files_per_batch))
    deduped = timed.withWatermark("ts", ACCESS_LOG_LATENESS).dropDuplicates(["file", "offset", "ts"])
    hourly = deduped.groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("hits"))
    changed = hourly.select(instant_to_ntz(F.col("window.start")).alias("hour"), "hits")
    t = SnapshotTable(spark, table)

    def replace(current, updates):
        if current is None:
            return updates
        return current.join(updates.select("hour"), "hour", "left_anti").unionByName(updates)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        t.merge(f"batch {batch_id}", batch, replace)
        batch.unpersist()

    return run(changed.writeStream.outputMode("update").foreachBatch(write), checkpoint, **trigger)


def app_log_route_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None, **trigger
) -> StreamingQuery:
    """Route each distinct line text once to ``<out>/route=info`` or ``route=warn``.

    Exact state on the text; the file sink appends each batch exactly once.
    """
    raw = read_landing(spark, landing, LINE_SCHEMA, files_per_batch)
    routed = L.route_lines(raw)
    writer = routed.writeStream.format("parquet").option("path", out).partitionBy("route").outputMode("append")
    return run(writer, checkpoint, **trigger)


def _add_totals(keys: list[str], measures: list[str]):
    def combine(current, updates):
        if current is None:
            return updates
        both = current.unionByName(updates)
        return both.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])

    return combine


def traffic_totals_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, **trigger
) -> StreamingQuery:
    """Per-phone totals upserted per micro-batch; bad records quarantined per batch.

    Records are de-duplicated on (file, offset) over the whole stream. Each
    batch's per-phone sums are added to the totals table at ``table`` once
    (merges keyed by batch id); bad records go to
    ``<table>_quarantine/batch=<id>``.
    """
    raw = read_landing(spark, landing, LINE_SCHEMA, files_per_batch)
    p = traffic_fields("value")
    recs = raw.dropDuplicates(["file", "offset"]).select(
        "file", "offset", "value", p["phone"].alias("phone"), p["up"].alias("up"), p["down"].alias("down"),
        p["reason"].alias("reason"),
    )
    t = SnapshotTable(spark, table)
    combine = _add_totals(["phone"], ["up", "down"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        bad = batch.where(F.col("reason").isNotNull()).select("file", "offset", "value", "reason")
        bad.write.mode("overwrite").parquet(_batch_folder(table + "_quarantine", batch_id))
        sums = batch.where(F.col("reason").isNull()).groupBy("phone").agg(
            F.sum("up").cast("long").alias("up"), F.sum("down").cast("long").alias("down")
        )
        t.merge(f"batch {batch_id}", sums, combine)
        batch.unpersist()

    return run(recs.writeStream.foreachBatch(write), checkpoint, **trigger)


def read_traffic_totals(spark: SparkSession, table: str) -> DataFrame:
    """(phone, up, down, total) of a totals table."""
    rows = SnapshotTable(spark, table).read()
    if rows is None:
        return spark.createDataFrame([], "phone string, up bigint, down bigint, total bigint")
    return rows.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def word_count_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None, **trigger
) -> StreamingQuery:
    """Word counts kept current as files land; each file path counts once.

    Per batch, the words of the newly landed files are counted and added to
    the (word, count) table at ``table`` (merges keyed by batch id).
    """
    files = read_landing(spark, landing, FILE_SCHEMA, files_per_batch).dropDuplicates(["path"])
    t = SnapshotTable(spark, table)
    combine = _add_totals(["word"], ["count"])

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = W.word_count(W.file_lines(batch.select("path", "content")))
        t.merge(f"batch {batch_id}", counts.select("word", F.col("count").cast("long").alias("count")), combine)

    return run(files.writeStream.foreachBatch(write), checkpoint, **trigger)


def read_table_rows(spark: SparkSession, table: str, columns: list[str], schema: str) -> DataFrame:
    """Current rows of a snapshot table, or an empty frame before the first merge."""
    rows = SnapshotTable(spark, table).read()
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*columns)
