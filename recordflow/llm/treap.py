"""Ranked search over documents with a K2-treap.

The grid of terms by documents is cut into four quarters, each quarter again, and
so on; empty ones are left out and every cell keeps the highest impact inside
it. A search follows the row of each of its terms through this tree. All rows
descend together, over the same range of documents: the sum of their cells'
impacts is the most that any document of the range can score. The most promising
ranges are opened first, and what cannot reach the best documents found so far
is never opened.

Documents are indexed in segments, each with its own tree.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.common import large_row_session, stored

# Every byte that is part of no term becomes a blank; capitals become small.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SEGMENT_ROWS, SEGMENT_TERMS = 4096, 1 << 19
OPENED_TOGETHER = 256
TERMS_TOGETHER = 1 << 20  # terms of the searches answered in one pass over the index


def terms_of(text: str | None) -> list[bytes]:
    """Letters and digits in a row, A-Z lower-cased; every non-ASCII character counts as a letter."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of ``x`` with a zero before each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


@dataclass(frozen=True)
class Tree:
    """Cells in order of their level; cell 1 is the whole grid and cell 0 stands for every empty one.

    ``quarters`` holds the cells of each cell's quarters, ``highest`` the
    greatest value in each cell.
    """

    height: int
    quarters: np.ndarray
    highest: np.ndarray

    @classmethod
    def unpack(cls, widths: np.ndarray, filled: bytes, drops: np.ndarray) -> Tree:
        """From cells per level, one bit per quarter, and by how much each cell stays below the one around it."""
        inner = int(widths[:-1].sum())
        bits = np.unpackbits(np.frombuffer(filled, np.uint8), count=4 * inner).astype(bool)
        quarters = np.zeros(4 * (inner + 1), np.int32)
        quarters[4:][bits] = np.arange(2, 2 + bits.sum())
        around = np.concatenate([[0, 0], np.flatnonzero(bits) // 4 + 1]).astype(np.int32)
        highest = np.concatenate([np.zeros(1, np.int32), drops])
        start = 2
        for width in widths[1:]:
            level = slice(start, start + width)
            highest[level] = highest[around[level]] - highest[level]
            start += width
        return cls(len(widths) - 1, quarters.reshape(-1, 4), highest)

    def best(self, rows: np.ndarray, weights: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(columns, scores): all columns among the ``most`` highest sums of weighted values in ``rows``, ties included.

        Columns below ``least`` or without any value are left out.
        """
        cells, start, depth, bound = np.ones((1, len(rows)), np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, np.iinfo(np.int64).max)
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            first = np.arange(len(bound)) if len(bound) <= OPENED_TOGETHER else np.argpartition(-bound, OPENED_TOGETHER)[:OPENED_TOGETHER]
            rest = np.ones(len(bound), bool)
            rest[first] = False
            shift = self.height - 1 - depth[first]
            lower = (rows[None, :] >> shift[:, None]) & 1
            inside = self.quarters[cells[first]]
            half = np.concatenate([np.take_along_axis(inside, (2 * lower + side)[..., None], 2)[..., 0] for side in (0, 1)])
            most_there = self.highest[half] @ weights
            at = np.concatenate([start[first], start[first] + (1 << shift)])
            level = np.tile(depth[first] + 1, 2)
            done = (level == self.height) & (most_there > 0)
            if done.any():
                columns, scores = np.concatenate([columns, at[done]]), np.concatenate([scores, most_there[done]])
                if len(scores) >= most:
                    least = max(least, int(np.partition(scores, len(scores) - most)[len(scores) - most]))
            open_ = (level < self.height) & (most_there > 0)
            cells, start, depth, bound = (np.concatenate([a[rest], b[open_]]) for a, b in ((cells, half), (start, at), (depth, level), (bound, most_there)))
            able = bound >= least
            cells, start, depth, bound = cells[able], start[able], depth[able], bound[able]
        return columns[scores >= least], scores[scores >= least]


def pack(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray]:
    """What ``Tree.unpack`` takes, for a grid that has these positive ``values`` and is empty elsewhere."""
    height = max(1, int(max(rows.max(), columns.max())).bit_length())
    place = (_spread(rows) << 1) | _spread(columns)
    order = np.argsort(place)
    place, top = place[order], values[order]
    widths, filled, drops = [len(place)], [], []
    for _ in range(height):
        around = place >> 2
        new = np.diff(around, prepend=-1) > 0
        owner = np.cumsum(new) - 1
        highest = np.maximum.reduceat(top, np.flatnonzero(new))
        bits = np.zeros(4 * len(highest), bool)
        bits[4 * owner + (place & 3)] = True
        filled.append(bits)
        drops.append(highest[owner] - top)
        place, top = around[new], highest
        widths.append(len(place))
    return np.array(widths[::-1]), np.packbits(np.concatenate(filled[::-1])).tobytes(), np.concatenate([top, *drops[::-1]]).astype(np.int32)


def impacts(tf: np.ndarray, size: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """What ``tf`` occurrences in a document of ``size`` terms add to its score per unit of a term's weight."""
    length = 75 + 25 * size * docs // terms
    return 1_000_000_000 * tf // (1000 * tf + 12 * length)


def term_weight(docs: int, df: int) -> int:
    """The weight of a term that ``df`` of ``docs`` documents hold: rare terms count more."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))


def index(docs: DataFrame, n_docs: int, n_terms: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its ids, its terms with how many documents hold them, and its tree.

    ``n_docs`` and ``n_terms`` count the documents with a term and all terms.
    Rows without a term are left out.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def segment(ids: list, texts: list[np.ndarray], known: dict[bytes, int]) -> dict:
        size = np.array([len(t) for t in texts])
        held, tf = np.unique((np.repeat(np.arange(len(texts)), size) << 32) | np.concatenate(texts), return_counts=True)
        column, term = held >> 32, held & 0xFFFFFFFF
        df = np.bincount(term, minlength=len(known))
        order = np.argsort(-df, kind="stable")  # frequent terms side by side fill the same cells
        row = np.empty_like(order)
        row[order] = np.arange(len(order))
        widths, filled, drops = pack(row[term], column, impacts(tf, size[column], n_docs, n_terms))
        names = np.array(list(known), object)[order]
        return {"ids": ids, "terms": names, "df": df[order], "widths": widths, "filled": filled, "drops": drops.tobytes()}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, known = [], [], 0, defaultdict(count().__next__)
        whole = lambda: pa.RecordBatch.from_pylist([segment(ids, texts, known)], schema)
        for batch in batches:
            for i, t in zip(batch.column("id").to_pylist(), batch.column("text")):
                terms = terms_of(t.as_py())
                if texts and (len(texts) == SEGMENT_ROWS or size + len(terms) > SEGMENT_TERMS):
                    yield whole()
                    ids, texts, size, known = [], [], 0, defaultdict(count().__next__)
                if terms:
                    ids.append(i)
                    texts.append(np.fromiter(map(known.__getitem__, terms), np.int64, len(terms)))
                    size += len(terms)
        if texts:
            yield whole()

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = pa.from_numpy_dtype({"int": "int32", "bigint": "int64"}[kind]) if kind in ("int", "bigint") else pa.string()
    schema = pa.schema([("ids", pa.list_(id_type)), ("terms", pa.list_(pa.binary())), ("df", pa.list_(pa.int64())), ("widths", pa.list_(pa.int64())), ("filled", pa.binary()), ("drops", pa.binary())])
    return rows.mapInArrow(build, f"ids array<{kind}>, terms array<binary>, df array<long>, widths array<long>, filled binary, drops binary")


def _answer(segments: DataFrame, searches: dict[int, Counter], weights: dict[bytes, int], most: int, kind: str) -> DataFrame:
    """(search, id, score): what each task of segments finds best for each search."""
    sent = segments.sparkSession.sparkContext.broadcast((searches, weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, weights = sent.value
        asked = pa.array(list(weights), pa.binary())
        place = {t: i for i, t in enumerate(weights)}
        wanted = {s: (np.array([place[t] for t in terms]), np.array([n * weights[t] for t, n in terms.items()])) for s, terms in searches.items() if terms}
        best: dict[int, list[tuple]] = {s: [] for s in wanted}
        for batch in batches:
            for k in range(len(batch)):
                get = lambda name: batch.column(name)[k]
                row = pc.index_in(asked, get("terms").values).fill_null(-1).to_numpy(zero_copy_only=False)
                tree = Tree.unpack(np.array(get("widths").as_py()), get("filled").as_py(), np.frombuffer(get("drops").as_py(), np.int32))
                ids = get("ids").as_py()
                for s, (terms, weight) in wanted.items():
                    here = row[terms] >= 0
                    if not here.any():
                        continue
                    known = best[s]
                    columns, scores = tree.best(row[terms][here], weight[here], most, -known[-1][0] if len(known) == most else 0)
                    found = [(-n, ids[c] is None, ids[c]) for c, n in zip(columns.tolist(), scores.tolist())]
                    best[s] = sorted(known + found, key=lambda x: x if x[2] is not None else x[:2])[:most]
        rows = [(s, i, -n) for s, found in best.items() for n, _, i in found]
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("search", "id", "score"), map(list, zip(*rows)))))

    return segments.mapInArrow(find, f"search long, id {kind}, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents for the text of each item.

    A document's score sums, over the item's terms with repeats, the term's
    weight times its impact there. Only scores above 0 count; equal ones go by
    id, null last. Items without a known term have no rows. Repeated documents
    are ranked each; items equal in id and text count once.

    The whole table is indexed. Items are answered in blocks of a bounded
    number of terms, so any number of them can be asked. A segment takes
    megabytes, so a task holds only a few of its segments at once.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def size(texts: pd.Series) -> pd.Series:
        return pd.Series([len(terms_of(t)) for t in texts], dtype="int64")

    sizes = docs.select(size(F.col(text)).alias("n"))
    n_docs, n_terms = sizes.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    segments = stored(index(docs, n_docs, n_terms, doc_id, text), "search_segments", large_row_session(spark))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    asked = stored(asked.withColumn("search", F.monotonically_increasing_id()), "searches")
    blocks = 1 + asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // (2 * TERMS_TOGETHER)
    held = segments.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.df").alias("df"))
    kind, answers = docs.schema[doc_id].dataType.simpleString(), []
    for block in range(blocks):
        searches = {r["search"]: Counter(terms_of(r["text"])) for r in asked.where(F.pmod(F.xxhash64("search"), F.lit(blocks)) == block).collect()}
        terms = spark.createDataFrame([(bytearray(t),) for t in set().union(*searches.values())], "term binary")
        df = held.join(F.broadcast(terms), "term", "left_semi").groupBy("term").agg(F.sum("df")).collect()
        weights = {bytes(t): term_weight(n_docs, n) for t, n in df}
        known = {s: Counter({t: n for t, n in c.items() if t in weights}) for s, c in searches.items()}
        answers.append(stored(_answer(segments, known, weights, most, kind), "search_answers", spark))
    found = reduce(DataFrame.unionByName, answers)
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.join(asked.select("search", "item_id"), "search").select("item_id", "rank", F.col("id").alias("doc_id"), "score")
