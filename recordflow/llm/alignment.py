"""Align two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut a text into pieces of bytes. Where both cut at the same
byte, the text falls into groups that can be compared on their own. Shared cuts
are found by divide and conquer: the one nearest after the middle is located by
bisection, then both halves are searched in the same way; an interval without a
shared cut is one group. All intervals of many texts are worked on at once.

Tokens of one group are linked. A pair of token ids that many documents link is
a likely translation of one vocabulary into the other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import stored

# How byte-level vocabularies part a text before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOGETHER = 1 << 17  # characters of text aligned at once, unless one text is longer
LISTED = 1 << 20  # at most so many id pairs' counts travel to every task


def _byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabularies:
    """The files of both tokenizers, small enough to travel to every task."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> Vocabularies:
        """Read from ``folder``, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, byte_level), "rb") as a, open(os.path.join(folder, pieces), "rb") as b:
            return cls(a.read(), b.read())


class Tokenizers:
    """Both tokenizers, with the bytes of every token. Special tokens are plain text to both."""

    def __init__(self, files: Vocabularies):
        import sentencepiece
        import tiktoken

        alphabet = _byte_level_alphabet()
        parsed = json.loads(files.byte_level)
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        size = self.b.get_piece_size()
        name = self.b.id_to_piece(list(range(size)))
        self.b_bytes = [bytes([int(name[i][3:5], 16)]) if self.b.is_byte(i) else name[i].replace("▁", " ").encode() for i in range(size)]
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_length[i] = len(token)
        self.b_length = np.array([len(x) for x in self.b_bytes], np.int64)
        # Every id in writing, first inside and then at the end of its side of a group.
        self.names = [f"{i}{end}" for n, last in ((len(self.a_length), "|"), (size, ";")) for i in range(n) for end in (",", last)]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of a blank and each text by both; none where either does not give back exactly these bytes."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, whole = self.a.encode_ordinary(" " + text) if text else [], b" " + text.encode()
            same = bool(text) and self.a.decode_bytes(a) == whole == b"".join(map(self.b_bytes.__getitem__, b))
            out.append((a, b) if same else ([], []))
        return out


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each value of ``a`` is also in ``b``, both ascending and with one last value.

    Each round halves every open interval at the first shared value from its
    middle on. That value is found by bisecting both sides in turn; if there
    is none, only the left half stays open.
    """
    shared = np.zeros(len(a), bool)
    low, high = np.zeros(min(1, len(a)), np.int64), np.full(min(1, len(a)), len(a))
    while len(low):
        middle = (low + high) // 2
        at, found = middle.copy(), np.zeros(len(low), bool)
        search = np.arange(len(low))
        while len(search):
            mine = a[at[search]]
            other = b[np.searchsorted(b, mine)]
            found[search] = mine == other
            search = search[mine != other]
            at[search] = np.searchsorted(a, other[mine != other])
            search = search[at[search] < high[search]]
        shared[at[found]] = True
        low, high = np.concatenate([low, at[found] + 1]), np.concatenate([middle, high[found]])
        low, high = low[low < high], high[low < high]
    return shared


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _summed(key: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and how often each occurs or the sum of its ``n``."""
    if n is None:
        return np.unique(key, return_counts=True)
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


@dataclass(frozen=True)
class Aligned:
    """Groups of several texts in a row; cuts count the tokens up to each group's end."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    texts: np.ndarray  # per text: a tokens, b tokens, groups

    def links(self, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, a id * ``b_size`` + b id, occurrences) of the distinct linked id pairs of each text."""
        groups = len(self.a_cuts)
        owner = np.repeat(np.arange(len(self.texts)), self.texts[:, 2])
        sides = []
        for ids, cuts in ((self.a_ids, self.a_cuts), (self.b_ids, self.b_cuts)):
            group = np.repeat(np.arange(groups), np.diff(cuts, prepend=0))
            key, n = _summed((group << 32) | ids)
            sides.append((key >> 32, key & 0xFFFFFFFF, n))
        (a_group, a, a_n), (b_group, b, b_n) = sides
        held = np.bincount(b_group, minlength=groups)
        times = held[a_group]
        left = np.repeat(np.arange(len(a)), times)
        right = np.arange(len(left)) - np.repeat(_starts(times)[:-1] - _starts(held)[a_group], times)
        pair = a[left] * b_size + b[right]
        key, n = _summed(owner[a_group[left]] * (1 << 40) + pair, a_n[left] * b_n[right])
        return key >> 40, key & ((1 << 40) - 1), n

    def written(self, tokenizers: Tokenizers) -> list[str]:
        """Each text's groups: ids by comma, sides by ``|``, groups by ``;``."""
        last = lambda ids, cuts: np.bincount(cuts - 1, minlength=len(ids))
        parts = np.empty(len(self.a_ids) + len(self.b_ids), np.int64)
        # A token follows all tokens of its own side before it and those of the other side's finished groups.
        a_last, b_last = last(self.a_ids, self.a_cuts), last(self.b_ids, self.b_cuts)
        b_before = _starts(np.diff(self.b_cuts, prepend=0))
        parts[np.arange(len(self.a_ids)) + b_before[_starts(a_last)[:-1]]] = 2 * self.a_ids + a_last
        parts[np.arange(len(self.b_ids)) + np.append(self.a_cuts, 0)[_starts(b_last)[:-1]]] = 2 * (self.b_ids + len(tokenizers.a_length)) + b_last
        names = list(map(tokenizers.names.__getitem__, parts.tolist()))
        ends = _starts(self.texts[:, :2].sum(1)).tolist()
        return ["".join(names[s:e])[:-1] for s, e in zip(ends, ends[1:])]


def align(tokenizers: Tokenizers, texts: list[str]) -> Aligned:
    """The groups of each text; texts that a tokenizer cannot give back have none."""
    coded = tokenizers.encode(texts)
    a_ids = np.array([i for a, _ in coded for i in a], np.int64)
    b_ids = np.array([i for _, b in coded for i in b], np.int64)
    a_ends, b_ends = np.cumsum(tokenizers.a_length[a_ids]), np.cumsum(tokenizers.b_length[b_ids])
    a_cuts = np.flatnonzero(shared_cuts(a_ends, b_ends)) + 1
    b_cuts = np.searchsorted(b_ends, a_ends[a_cuts - 1]) + 1
    sizes = np.array([(len(a), len(b)) for a, b in coded], np.int64).reshape(-1, 2)
    groups = np.diff(np.searchsorted(a_cuts, np.cumsum(sizes[:, 0]), "right"), prepend=0)
    return Aligned(a_ids, b_ids, a_cuts, b_cuts, np.column_stack([sizes, groups]))


def _parts(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > TOGETHER:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def _lists(owner: np.ndarray, rows: int, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per row of the ``values`` whose ``owner``, ascending, it is."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), pa.array(values, kind))


def align_tokens(docs: DataFrame, files: Vocabularies, doc_id: str = "doc_id", text: str = "text", hashed: bool = False) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per row of ``docs``.

    ``groups`` lists the ids of each group: ``a1,a2|b1;a3|b2,b3``, or with
    ``hashed`` the SHA-256 of that in hex. A link is an occurrence of a token
    of each side in one group; the count of its id pair is the number of rows
    that link the pair anywhere. ``count_sum`` adds the counts of all links;
    ``n_best`` is how many have the highest count of their first id. Null and
    empty texts and those that a tokenizer does not give back byte for byte
    have no tokens, zeros and an empty ``groups``.

    Texts are tokenized once. Counts of the most frequent pairs travel to the
    tasks, at most ``LISTED``; those of all others are joined by a shuffle.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(files)
    b_size = len(Tokenizers(files).b_bytes)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(sent.value)
        for batch in batches:
            at = 0
            for texts in _parts([t or "" for t in batch.column("text").to_pylist()]):
                found = align(tokenizers, texts)
                owner, pairs, uses = found.links(b_size)
                written = found.written(tokenizers)
                if hashed:
                    written = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
                linked = np.diff(_starts(uses)[np.searchsorted(owner, np.arange(len(texts) + 1))])
                columns = [batch.column("id").slice(at, len(texts)), *map(pa.array, found.texts.T), pa.array(linked), pa.array(written)]
                lists = [_lists(owner, len(texts), pairs, pa.int64()), _lists(owner, len(texts), uses, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *lists], ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "uses"])
                at += len(texts)

    kind = docs.schema[doc_id].dataType.simpleString()
    own = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string"
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(tokenize, own + ", pairs array<long>, uses array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "token_links")

    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "token_pairs")
    first = F.expr(f"pair div {b_size}")
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("n")).toArrow()  # one row per id of the first vocabulary
    best = np.zeros(1 + max(highest["a"].to_pylist(), default=0), np.int64)
    best[highest["a"].to_numpy()] = highest["n"].to_numpy()

    # The least count a listed pair must have, from how many pairs have how large a count.
    step = F.floor(8 * F.log2("n"))
    sizes = sorted(counts.groupBy(step).count().collect(), reverse=True)
    fitting = [r[0] for r, pairs in zip(sizes, np.cumsum([r[1] for r in sizes])) if pairs <= LISTED]
    listed = counts.where(step >= (fitting[-1] if fitting else 1 << 30)).toArrow()
    order = np.argsort(listed["pair"].to_numpy())
    table = spark.sparkContext.broadcast((listed["pair"].to_numpy()[order], listed["n"].to_numpy()[order], best))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for batch in batches:
            lists = batch.column("pairs")
            ends = lists.offsets.to_numpy()
            inside = slice(ends[0], ends[-1])
            ends = ends - ends[0]
            pairs, uses = lists.values.to_numpy()[inside], batch.column("uses").flatten().to_numpy()
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            count = np.where(hit, n[place], 0) if len(known) else np.zeros(len(pairs), np.int64)
            total = lambda x: pa.array(np.diff(_starts(x)[ends]))
            owner = np.repeat(np.arange(len(batch)), np.diff(ends))[~hit]
            rest = [_lists(owner, len(batch), pairs[~hit], pa.int64()), _lists(owner, len(batch), uses[~hit], pa.int64())]
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, total(uses * (count == best[pairs // b_size])), total(uses * count), *rest], [*names, "n_best", "count_sum", "pairs", "uses"])

    names = [c for c in rows.columns if c not in ("pairs", "uses")]
    looked = stored(rows.mapInArrow(look_up, own + ", row long, n_best long, count_sum long, pairs array<long>, uses array<long>"), "token_counts")
    rare = looked.select("row", F.explode(F.arrays_zip("pairs", "uses")).alias("p")).select("row", "p.*").withColumnRenamed("pairs", "pair")
    tops = F.broadcast(spark.createDataFrame(pa.table({"a": np.flatnonzero(best), "best": best[best > 0]})))
    rare = rare.join(counts, "pair").join(tops, first == F.col("a"))
    more = rare.groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("uses"))).alias("more_best"), F.sum(F.col("uses") * F.col("n")).alias("more"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return looked.join(more, "row", "left").select("id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more"), "groups")
