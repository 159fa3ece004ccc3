"""Reversible line de-duplication: cuckoo filters in front of exact reference tables.

A reference says that a document holds a line. References are kept exactly, so
documents can be added and taken out again at any time. Keys of lines held by
enough documents are also entered in cuckoo filters, one per shard of keys;
unlike Bloom filters these support removal. The filters let almost every
reference of a rare line be passed over before the exact tables are joined.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.common import BLANKS, stored, unpack_row, with_row

FILTER_SHARDS = 64
FILTER_LIMIT_BYTES = 64 << 20
REFERENCE = "key long, check long, doc_id long, at array<int>"
COUNT = "key long, check long, n long, keeper long"


class CuckooFilter:
    """Approximate set of 64-bit keys with removal: buckets of four 16-bit marks."""

    def __init__(self, marks: np.ndarray | None = None):
        self.marks = np.zeros((16, 4), np.uint16) if marks is None else marks

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys, np.int64).view(np.uint64)
        mark = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        mask = len(self.marks) - 1
        one = (keys >> np.uint64(8)).astype(np.int64) & mask
        return mark, one, one ^ self._step(mark)

    def _step(self, mark) -> np.ndarray:
        return (np.asarray(mark, np.int64) * 0x5BD1E995 >> 7) & (len(self.marks) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(keys)
        return ((self.marks[one] == mark[:, None]) | (self.marks[two] == mark[:, None])).any(1)

    def add(self, key: int) -> bool:
        """False if the filter is too full; its other keys may then be lost."""
        mark, one, two = (x[0] for x in self._places(np.array([key])))
        for bucket in (one, two):
            free = np.flatnonzero(self.marks[bucket] == 0)
            if len(free):
                self.marks[bucket, free[0]] = mark
                return True
        bucket = two
        for turn in range(200):
            slot = turn % 4
            mark, self.marks[bucket, slot] = self.marks[bucket, slot], mark
            bucket = bucket ^ int(self._step(mark))
            free = np.flatnonzero(self.marks[bucket] == 0)
            if len(free):
                self.marks[bucket, free[0]] = mark
                return True
        return False

    def remove(self, key: int) -> None:
        """Take out a key that was added."""
        mark, one, two = (x[0] for x in self._places(np.array([key])))
        for bucket in (one, two):
            held = np.flatnonzero(self.marks[bucket] == mark)
            if len(held):
                self.marks[bucket, held[0]] = 0
                return

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of all ``keys``, as large as it has to be."""
        buckets = 16
        while buckets * 3 < len(keys):
            buckets *= 2
        while True:
            new = cls(np.zeros((buckets, 4), np.uint16))
            if all(new.add(k) for k in keys):
                return new
            buckets *= 2


def line_keys(text: str | None, min_chars: int) -> dict[tuple[int, int], list[int]]:
    """Places (from 0) of each line of at least ``min_chars`` code points, by its 96-bit key.

    Lines are compared without surrounding ASCII white space and with A-Z lower-cased.
    """
    found: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, line in enumerate((text or "").split("\n")):
        bare = line.strip(BLANKS)
        if len(bare) >= min_chars:
            key = bare.encode().lower()
            found[xxhash.xxh64_intdigest(key), zlib.crc32(key)].append(i)
    return found


def _update_filter(shard: tuple, old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    """The shard's filter after ``keys`` with change 1 came in and those with -1 went out."""
    if len(old):
        filter_ = CuckooFilter(np.frombuffer(old["marks"].iloc[0], np.uint16).reshape(-1, 4).copy())
        for k in keys["key"][keys["change"] < 0]:
            filter_.remove(k)
        fits = all(filter_.add(k) for k in keys["key"][keys["change"] > 0])
    if not len(old) or not fits:
        filter_ = CuckooFilter.of(keys["key"][keys["change"] >= 0].to_numpy(np.int64))
    return pd.DataFrame({"shard": [shard[0]], "marks": [filter_.marks.tobytes()]})


@dataclass(frozen=True)
class LineIndex:
    """References of lines to documents, counts per line, and filters of the frequent lines.

    ``insert`` and ``delete`` return a new index and leave this one as it is.
    Inserting documents and deleting them again gives an index that answers
    as before. Document ids are unique; copies of a row count as documents.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
        make = lambda schema: spark.createDataFrame([], schema)
        return cls(make(REFERENCE), make(COUNT), make("shard int, marks binary"), min_docs, min_chars)

    def _shard(self):
        return F.pmod("key", F.lit(FILTER_SHARDS)).cast("int")

    def _after(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        """The index with these tables and its filters brought up to date."""
        frequent = lambda df, name: df.where(F.col("n") >= self.min_docs).select("key", "check", F.lit(1).alias(name))
        both = frequent(counts, "now").join(frequent(self.counts, "was"), ["key", "check"], "full")
        changes = both.select(self._shard().alias("shard"), "key", (F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))).alias("change"))
        filters = self.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update_filter, "shard int, marks binary")
        return LineIndex(references, counts, stored(filters, "line_filters"), self.min_docs, self.min_chars)

    def insert(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
        min_chars = self.min_chars

        def refer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                rows = [(*k, d, at) for d, t in zip(f["id"], f["text"]) for k, at in line_keys(t, min_chars).items()]
                out = pd.DataFrame(rows, columns=["key", "check", "doc_id", "at"])
                out["key"] = np.array([r[0] for r in rows], np.uint64).view(np.int64)
                yield out

        new = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
        new = stored(new.mapInPandas(refer, REFERENCE), "line_references")
        added = new.groupBy("key", "check").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
        counts = self.counts.unionByName(added).groupBy("key", "check").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))
        return self._after(self.references.unionByName(new), stored(counts, "line_counts"))

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents in the column ``doc_id`` of ``ids``."""
        left = stored(self.references.join(ids.select("doc_id"), "doc_id", "left_anti").select("key", "check", "doc_id", "at"), "line_references")
        counts = left.groupBy("key", "check").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
        return self._after(left, stored(counts, "line_counts"))

    def _suspects(self) -> DataFrame:
        """References that may be of frequent lines; all of those are among them."""
        size = self.filters.agg(F.coalesce(F.sum(F.octet_length("marks")), F.lit(0))).first()[0]
        if size > FILTER_LIMIT_BYTES:  # too large to send to every task; the join that follows is exact without them
            return self.references
        sent = self.references.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["marks"]) for r in self.filters.collect()})

        def sift(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            filters = {s: CuckooFilter(np.frombuffer(m, np.uint16).reshape(-1, 4)) for s, m in sent.value.items()}
            for f in frames:
                keys = f["key"].to_numpy(np.int64)
                shard, hit = keys % FILTER_SHARDS, np.zeros(len(f), bool)
                for s, filter_ in filters.items():
                    own = np.flatnonzero(shard == s)
                    hit[own] = filter_.contains(keys[own])
                yield f[hit]

        return self.references.mapInPandas(sift, REFERENCE)

    def superfluous(self) -> DataFrame:
        """(doc_id, drop): places of lines that enough documents hold, except in the largest id that holds them."""
        frequent = self.counts.where(F.col("n") >= self.min_docs).select("key", "check", "keeper")
        found = self._suspects().join(frequent, ["key", "check"]).where(F.col("doc_id") < F.col("keeper"))
        return found.groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("drop"))


@F.pandas_udf(T.StringType())
def _without_lines(texts: pd.Series, drops: pd.Series) -> pd.Series:
    def cut(text: str, drop) -> str:
        gone = set(drop)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([t if d is None else cut(t, d) for t, d in zip(texts, drops)], dtype=object)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, all of them in ``index``, plus ``n_lines``, ``n_dropped`` and ``kept_text``.

    Null text is one empty line. Rows without an id lose no lines. Input
    columns with the name of an added one are replaced.
    """
    drops = index.superfluous().select(F.col("doc_id").alias("d_id"), "drop")
    rows = with_row(docs, id=F.col(doc_id), t=F.coalesce(F.col(text), F.lit("")))
    joined = rows.join(drops, rows["id"] == drops["d_id"], "left")
    lines = F.char_length("t") - F.char_length(F.replace("t", F.lit("\n"))) + 1
    changed = F.when(F.col("drop").isNotNull(), F.col("t"))
    kept = F.when(F.col("drop").isNull(), F.col("t")).otherwise(_without_lines(F.coalesce(changed, F.lit("")), F.col("drop")))
    return unpack_row(
        joined, n_lines=lines.cast("long"), n_dropped=F.coalesce(F.size("drop"), F.lit(0)).cast("long"), kept_text=kept
    )
