"""Web archives of pages with a merged capture index.

Pages are written as gzipped WARC records, repeated payloads as revisits of one
response. Reading the archives back yields one run of captures per archive,
sorted by URL key, time and page. The runs are merged with a loser tree: each
task takes one range of keys and streams through the part of every run that
falls into it, so the index is in order over all files and no task holds more
than a few rows of each run.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import stored
from recordflow.session import fresh_path

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
FAN_IN = 256
ROWS_TOGETHER = 1024
SAMPLES = 16

CAPTURE = (
    "url_key string, date string, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long, length long"
)
_NAMES = [c.split()[0] for c in CAPTURE.split(", ")]
_ARROW = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in CAPTURE.split(", ")])


def url_key(url: str) -> str:
    """Host labels in reverse, then path and query, in lower case: pages of a site sort together."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not a URL that can be taken apart
        return url.lower()
    host = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _record(page: int | None, url: str, date: str, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": name(page), "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = name(refers_to)
    headers["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode("utf-8", "replace") + http + payload + b"\r\n\r\n"


def _write_archives(frames: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    """Write the rows as archives of bounded size; their names are returned when they are complete."""
    store, base = FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    out, name = None, ""
    for f in frames:
        for page, url, date, html, size, digest, refers_to in f.itertuples(index=False, name=None):
            if out is None:
                name = f"{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(posixpath.join(base, name), compression=None)
            page, refers_to = (None if pd.isna(x) else int(x) for x in (page, refers_to))
            payload = b"" if refers_to is not None else (html or "").encode()
            packer = zlib.compressobj(4, wbits=31)
            out.write(packer.compress(_record(page, url or "", date, payload, size, digest, refers_to)) + packer.flush())
            if out.tell() >= ARCHIVE_BYTES:
                out.close()
                out = None
                yield pd.DataFrame({"archive": [name]})
    if out is not None:
        out.close()
        yield pd.DataFrame({"archive": [name]})


def write_archives(pages: DataFrame, folder: str, date: Column, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` under ``folder``; returns the names of the archives.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES``, the one
    with the largest id holds the payload and the others refer to it. Null
    html is an empty payload, a null URL an empty one. Files left behind by a
    task that was lost are never listed.
    """
    text = F.coalesce(F.col(html), F.lit(""))
    known = stored(
        pages.select(F.col(page_id).alias("p"), F.sha1(text.cast("binary")).alias("digest"), F.octet_length(text).cast("long").alias("size")), "payloads"
    )
    large = known.where(F.col("size") >= MIN_REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.max("p").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = large.join(stored(repeated, "repeated_payloads"), "digest").where(~F.col("p").eqNullSafe(F.col("first")))
    revisits = revisits.select(F.col("p").alias("r_id"), F.col("first").alias("refers_to"), F.col("digest").alias("r_digest")).distinct()
    digest, size = F.sha1(text.cast("binary")), F.octet_length(text).cast("long")
    rows = pages.select(F.col(page_id).alias("p"), F.col(url).alias("url"), date.alias("date"), text.alias("html"), size.alias("size"), digest.alias("digest"))
    rows = rows.join(revisits, rows["p"].eqNullSafe(revisits["r_id"]) & (rows["digest"] == revisits["r_digest"]), "left")
    payload = F.when(F.col("refers_to").isNull(), F.col("html"))
    rows = rows.select("p", "url", "date", payload.alias("html"), "size", "digest", "refers_to")
    return stored(rows.mapInPandas(lambda frames: _write_archives(frames, folder), "archive string"), "archives")


def read_records(source) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """(headers, content, offset, length) of every record of an open archive, one at a time."""
    offset, rest = 0, b""
    while rest or (rest := source.read(1 << 20)):
        member, parts, used = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not rest and not (rest := source.read(1 << 20)):
                raise ValueError(f"the archive ends inside the record at {offset}")
            parts.append(member.decompress(rest))
            used += len(rest) - len(member.unused_data)
            rest = member.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        yield headers, body[: int(headers["Content-Length"])], offset, used
        offset += used


def _captures(source, archive: str) -> Iterator[tuple]:
    number = lambda name: int(x) if (x := name.removeprefix("<urn:page:").removesuffix(">")) else None
    for h, content, offset, length in read_records(source):
        http, _, payload = content.partition(b"\r\n\r\n")
        declared = base64.b32decode(h["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        size = int(re.search(rb"\nContent-Length: ([0-9]+)", http)[1])
        if h["WARC-Type"] == "response" and (hashlib.sha1(payload).hexdigest() != declared or len(payload) != size):
            raise ValueError(f"{archive}: the payload at {offset} is damaged")
        refers_to = number(h["WARC-Refers-To"]) if "WARC-Refers-To" in h else None
        url = h["WARC-Target-URI"]
        yield url_key(url), h["WARC-Date"], number(h["WARC-Record-ID"]), url, h["WARC-Type"], size, declared, refers_to, archive, offset, length


def order(capture: Sequence) -> tuple:
    """Sort key of a capture; a null page id comes first."""
    return capture[0], capture[1], -1 if capture[2] is None else capture[2], capture[8], capture[9]


def merge(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple]:
    """All captures of the sorted ``runs`` in order, by a tree of losers.

    Each inner node remembers the loser of the match played there, so the
    next capture costs one match per level.
    """
    heads = [next(r, None) for r in runs]
    keys = [h and order(h) for h in heads]
    losers = [-1] * max(1, len(runs))

    def climb(player: int) -> None:
        node = (player + len(runs)) // 2
        while node:
            other = losers[node]
            if other < 0:  # the first to arrive waits for an opponent
                losers[node] = player
                return
            if keys[other] is not None and (keys[player] is None or keys[other] < keys[player]):
                losers[node], player = player, other
            node //= 2
        losers[0] = player

    for i in range(len(runs)):
        climb(i)
    while runs and heads[losers[0]] is not None:
        winner = losers[0]
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = heads[winner] and order(heads[winner])
        climb(winner)


def _write_run(captures: Iterator[tuple], folder: str) -> pd.DataFrame:
    """Write sorted captures as a run; returns its name, length and some of its keys."""
    store, base = FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    name, n, keys = uuid.uuid4().hex, 0, []
    with store.open_output_stream(posixpath.join(base, name)) as out, pq.ParquetWriter(out, _ARROW) as writer:
        for rows in _chunks(captures):
            keys.append(order(rows[0]))
            writer.write_table(pa.table(dict(zip(_NAMES, map(list, zip(*rows)))), _ARROW))
            n += len(rows)
    return pd.DataFrame({"run": [name], "n": [n], "keys": [json.dumps(keys[:: max(1, len(keys) // SAMPLES)])]})


def _chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    part: list[tuple] = []
    for r in rows:
        part.append(r)
        if len(part) == ROWS_TOGETHER:
            yield part
            part = []
    if part:
        yield part


def _read_run(folder: str, name: str, low: tuple | None = None, high: tuple | None = None) -> Iterator[tuple]:
    """The captures of a run from ``low`` up to but not ``high``; other row groups are not read."""
    store, base = FileSystem.from_uri(folder)
    with store.open_input_file(posixpath.join(base, name)) as file:
        run = pq.ParquetFile(file)
        for g in range(run.num_row_groups):
            keys = run.metadata.row_group(g).column(0).statistics
            if keys is not None and keys.has_min_max and (low and keys.max < low[0] or high and keys.min > high[0]):
                continue
            for row in zip(*(c.to_pylist() for c in run.read_row_group(g).columns)):
                if (low is None or order(row) >= low) and (high is None or order(row) < high):
                    yield row


def capture_index(spark: SparkSession, archives: DataFrame, folder: str, fan_in: int = FAN_IN) -> DataFrame:
    """Every capture in the listed archives of ``folder``; partitions and rows are in global order.

    More than ``fan_in`` runs are first merged in groups. Names of runs and a
    few keys of each reach the driver, no captures.
    """
    runs_at = posixpath.join(folder, "runs")
    schema = "run string, n long, keys string"

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = FileSystem.from_uri(folder)
        for f in frames:
            for name in f["archive"]:
                with store.open_input_stream(posixpath.join(base, name), compression=None) as source:
                    yield _write_run(iter(sorted(_captures(source, name), key=order)), runs_at)

    runs = stored(archives.mapInPandas(index, schema), "runs").collect()
    while len(runs) > fan_in:
        names = sorted(r["run"] for r in runs)
        groups = [names[i : i + fan_in] for i in range(0, len(names), fan_in)]

        def combine(frames: Iterator[pd.DataFrame], groups=groups) -> Iterator[pd.DataFrame]:
            for f in frames:
                for i in f["id"]:
                    yield _write_run(merge([_read_run(runs_at, name) for name in groups[i]]), runs_at)

        runs = stored(spark.range(0, len(groups), 1, len(groups)).mapInPandas(combine, schema), "runs").collect()

    names = sorted(r["run"] for r in runs)
    samples = sorted(tuple(k) for r in runs for k in json.loads(r["keys"]))
    ranges = max(1, min(len(samples), sum(r["n"] for r in runs) // (4 * ROWS_TOGETHER)))
    cuts = sorted({samples[i * len(samples) // ranges] for i in range(1, ranges)})
    bounds = list(zip([None, *cuts], [*cuts, None]))

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for i in f["id"]:
                for rows in _chunks(merge([_read_run(runs_at, name, *bounds[i]) for name in names])):
                    out = pd.DataFrame(rows, columns=_NAMES)
                    yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.range(0, len(bounds), 1, len(bounds)).mapInPandas(merged, CAPTURE)


def archive_pages(pages: DataFrame, date: Column, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, read them back and return their merged capture index."""
    spark = pages.sparkSession
    folder = folder or fresh_path(spark, "llm", "warc")
    return capture_index(spark, write_archives(pages, folder, date), folder)
