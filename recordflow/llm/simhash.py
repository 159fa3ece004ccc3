"""Near-duplicate groups from SimHash fingerprints, searched with pivot distance tables.

Every fingerprint's Hamming distances to a set of fixed reference fingerprints,
the pivots, are worked out first. Two fingerprints at most ``max_bits`` apart
differ by at most ``max_bits`` in every one of these distances. A first few
pivots deal the fingerprints into overlapping cells; inside a cell the distance
table discards pairs, and only survivors are compared bit by bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import stored
from recordflow.operators.components import connected_components

HASH_SEED = 42
PIVOTS = np.random.default_rng(20).integers(0, 2**64, 48, dtype=np.uint64)
# Fingerprints wanted in one cell, before overlaps.
CELL = 100
PAIRS_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without words.

    A text of fewer words than ``shingle`` counts as one shingle.
    """
    words = (text or "").encode().lower().split()  # bytes: ASCII case and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):  # bounded memory for very long texts
        part = words[start : min(n, start + (1 << 16)) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), HASH_SEED) for r in runs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def _fingerprint_column(shingle: int):
    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return column


def distance_table(prints: np.ndarray, pivots: np.ndarray = PIVOTS) -> np.ndarray:
    """One row of pivot distances per fingerprint."""
    return np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)


def cells(prints: np.ndarray, cuts: list[int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(cell, place in ``prints``): two fingerprints within ``max_bits`` share at least one cell.

    Each pivot parts near from far at its cut; fingerprints just beyond a cut go to both parts.
    """
    at = np.arange(len(prints))
    cell = np.zeros(len(prints), np.int64)
    for pivot, cut in zip(PIVOTS, cuts):
        d = np.bitwise_count(prints[at] ^ pivot).astype(np.int64)
        both = (d >= cut) & (d < cut + max_bits)
        cell = np.concatenate([2 * cell + (d >= cut), 2 * cell[both]])
        at = np.concatenate([at, at[both]])
    return cell, at


def _unite(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups of each pair; labels are the smallest place of a group."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, nxt := label[label]):
            label = nxt
    return label


def link_cell(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link per fingerprint that has a near one in the cell, enough to connect each group."""
    table = distance_table(prints)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    first, n = table[:, 0], len(prints)
    label = np.arange(n)
    rows = max(1, PAIRS_AT_ONCE // n)
    for s in range(0, n, rows):
        e = min(n, s + rows)
        stop = int(np.searchsorted(first, first[e - 1] + max_bits, "right"))
        i, j = np.nonzero(first[None, s:stop] - first[s:e, None] <= max_bits)
        i, j = i + s, j + s
        later = j > i
        i, j = i[later], j[later]
        for p in range(1, table.shape[1]):
            if not len(i):
                break
            near = np.abs(table[i, p] - table[j, p]) <= max_bits
            i, j = i[near], j[near]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        label = _unite(label, i[near], j[near])
    linked = label != np.arange(n)
    return prints[linked], prints[label[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all within ``max_bits`` of each other.

    The number of cells follows the number of fingerprints. A cell returns at
    most one link per member, so large groups of near copies never become all
    their pairs.
    """
    n = prints.count()
    depth = min(len(PIVOTS), max(0, math.ceil(math.log2(max(n, 1) / CELL))))
    signed = PIVOTS.view(np.int64)
    cuts: list[int] = []
    if depth:
        middle = [F.percentile_approx(F.bit_count(F.col("fp").bitwiseXOR(F.lit(int(p)))), 0.5) for p in signed[:depth]]
        cuts = [int(c) for c in prints.agg(*middle).first()]

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            own = f["fp"].to_numpy(np.int64)
            cell, at = cells(own.view(np.uint64), cuts, max_bits)
            yield pd.DataFrame({"cell": cell, "fp": own[at]})

    def link(f: pd.DataFrame) -> pd.DataFrame:
        a, b = link_cell(f["fp"].to_numpy(np.int64).view(np.uint64), max_bits) if len(f) > 1 else (np.zeros(0, np.uint64),) * 2
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.mapInPandas(deal, "cell long, fp long").groupBy("cell").applyInPandas(link, "a long, b long")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component, text_key, first): the near-duplicate group of every row of ``docs``.

    Two rows are linked if their fingerprints differ in at most ``max_bits``
    bits, and ``component`` is the smallest id reachable over links, the
    row's own included. Texts without words (null, empty, blank) have
    fingerprint 0 and are linked like any other. A group in which every id is
    null has a null component. ``fingerprint`` is 16 lower-case hex digits.
    ``text_key`` tells texts under one id apart, and ``first`` marks the one
    text of each group that stays if the others go.
    """
    marked = stored(docs.select(F.col(doc_id).alias("id"), _fingerprint_column(shingle)(F.col(text)).alias("fp"), F.xxhash64(F.col(text)).alias("text_key")), "fingerprints")
    # Copies share a fingerprint, so everything from here on sees each text once.
    least = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("least")
    prints = stored(marked.groupBy("fp").agg(least), "distinct_fingerprints")
    links = stored(fingerprint_links(prints.select("fp"), max_bits), "fingerprint_links").distinct()
    roots = connected_components(links).select(F.col("id").alias("r_fp"), F.col("component").alias("r_root"))
    rooted = stored(
        prints.join(roots, prints["fp"] == roots["r_fp"], "left").select("fp", "least", F.coalesce("r_root", "fp").alias("root")), "rooted"
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("first"))
    named = stored(rooted.join(smallest, "root").select(F.col("fp").alias("n_fp"), F.col("first.id").alias("component"), F.col("first.text_key").alias("first_key")), "named_fingerprints")
    return marked.join(named, marked["fp"] == named["n_fp"]).select(
        "id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component", "text_key",
        (F.col("id").eqNullSafe(F.col("component")) & (F.col("text_key") == F.col("first_key"))).alias("first"),
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group in ``groups``, told apart by id and text, as ids can be null or repeated."""
    others = groups.where(~F.col("first")).select(F.col("id").alias("k_id"), F.col("text_key").alias("k_text"))
    others = stored(others, "group_members")
    # Most documents stay, so the ids that go are the smaller table.
    gone = F.broadcast(others) if others.count() * 40 <= 64 << 20 else others
    kept = docs.join(gone, docs[doc_id].eqNullSafe(gone["k_id"]) & (F.xxhash64(docs[text]) == gone["k_text"]), "left_anti")
    repeated = groups.where("first").groupBy("id", "text_key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates([doc_id, text])
