"""Personal data by fixed shapes and by bootstrapped context patterns.

Shapes find emails, IP addresses, card and phone numbers. These seed a search
for identifiers written in other ways: the two words before a value form a
pattern, patterns and the values they introduce form a graph, and scores pass
between both until they settle. A pattern earns trust only if most of its
occurrences in the whole corpus introduce known values. What trusted patterns
introduce is known from then on and leads to further patterns, until there are
no new ones; it is reported with the kind of its patterns. Words of letters
alone and numbers under six digits are never taken for identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import ascii_lower, blank_words, stored
from recordflow.operators.joins import fits_broadcast

KINDS = ("email", "ip", "card", "phone")
# After an "@": at least two labels joined by dots.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start at the first digit of a run, so runs are tried once.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Numbers of six digits or more, in any grouping, that no fixed shape has taken.
_NUMBER = re.compile(r"[0-9](?<![0-9]{2})(?:[ ().-]{0,2}[0-9]){5,}+")
# Other tokens that hold more than letters, after opening punctuation and a label such as "tel:".
_TOKEN = re.compile(r"(?<!\S)[^\w\s]*+(?:[^\W\d_]++[:=][^\w\s]*+(?=\w))?+([^\W\d_]*+(?:['’-][^\W\d_]++)*+(?:[\d_]|[^\w\s]++\w)(?:\S*\w)?)")
# Around and between words of a pattern.
_EDGES = "!\"#$%&'()*+,-./;<>?@[\\]^`{|}~"
_GAPS = bytes.maketrans(b":=", b"  ")
CONTEXT_CHARS = 80
MIN_SEEDS = 5
MIN_TRUST = 0.8
TOLERANCE = 1e-3
SENT_PATTERN_BYTES = 32 * 1024 * 1024  # patterns up to this size go to every task that counts their uses
MOST_ROUNDS = 200

SPANS = "array<struct<kind:int,start:int,end:int,value:string,pattern:string>>"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def shaped_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all values with a fixed shape, in order."""
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _pattern(text: str, start: int) -> str | None:
    """The two words before ``start`` and any punctuation there, or null if they are not there in full."""
    before = text[max(0, start - CONTEXT_CHARS) : start].encode("utf-8", "replace").lower().translate(_GAPS)
    edges = _EDGES.encode()
    if not before.rstrip(edges)[-1:].isspace():
        return None
    words = [w for w in (w.strip(edges) for w in before.split()) if w]
    whole = start <= CONTEXT_CHARS or len(words) > 2
    return b" ".join(words[-2:]).decode("utf-8", "replace") if len(words) > 1 and whole else None


def _pattern_uses(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, uses): how often the two words of each ``pattern`` follow each other in all ``texts``."""
    wanted = F.broadcast(patterns) if fits_broadcast(patterns, ["pattern"], SENT_PATTERN_BYTES) else patterns
    found = _followers(texts).join(wanted, "pattern", "left_semi").groupBy("pattern").agg(F.count(F.lit(1)).alias("uses"))
    return patterns.join(found, "pattern", "left").select("pattern", F.coalesce("uses", F.lit(0)).cast("long").alias("uses"))


def _followers(texts: DataFrame) -> DataFrame:
    """One row ``pattern`` for every two words in a row."""
    text = F.replace(F.replace(ascii_lower(F.col("text")), F.lit(":"), F.lit(" ")), F.lit("="), F.lit(" "))
    words = texts.select(F.array_remove(F.transform(blank_words(text), lambda w: F.btrim(w, F.lit(_EDGES))), "").alias("w"))
    pairs = F.zip_with("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return words.select(F.explode(pairs).alias("pattern"))


def spans_and_candidates(text: str | None) -> list[tuple]:
    """(kind, start, end, value, pattern): fixed shapes, then what may be an identifier with kind -1."""
    text = text or ""
    found = shaped_spans(text)
    out = [(k, s, e, text[s:e].lower() if k == 0 else _digits(text[s:e]), _pattern(text, s)) for s, k, e in found]
    covered = iter([*found, (len(text) + 1, 0, len(text) + 1)])
    start, _, end = next(covered)
    at = 0
    while m := _TOKEN.search(text, at):
        first, at = m.span(1)
        number = _NUMBER.match(text, first)
        if number and number.end() >= at:
            at, value = number.end(), _digits(number[0])
        else:
            value = m[1].lower()
            if not any(map(str.isalpha, value)):
                continue
        while end <= first:
            start, _, end = next(covered)
        if at <= start and (p := _pattern(text, first)):
            out.append((-1, first, at, value, p))
    return out


def _scan(df: DataFrame) -> DataFrame:
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"id": f["id"], "found": [[dict(zip(("kind", "start", "end", "value", "pattern"), x)) for x in spans_and_candidates(t)] for t in f["text"]]})

    kind = df.schema["id"].dataType.simpleString()
    return df.mapInPandas(scan, f"id {kind}, found {SPANS}")


def _settled(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(pattern, kind, trust) once scores no longer change, from (pattern, value, n, uses) and seeds (value, kind).

    A value that only one pattern introduces has that pattern's trust as its
    score, so it is solved for; only values of several patterns need rounds.
    """
    fresh = edges.join(seeds, "value", "left_anti")
    ways = fresh.groupBy("value").agg(F.count(F.lit(1)).alias("ways"))
    fresh = stored(fresh.join(ways, "value"), "fresh_values")
    alone = fresh.where("ways = 1").groupBy("pattern").agg(F.sum("n").alias("alone"))
    room = edges.select("pattern", "uses").distinct().join(alone, "pattern", "left")
    room = stored(room.select("pattern", (F.col("uses") + 1 - F.coalesce("alone", F.lit(0))).alias("room")), "pattern_room")
    seeded = stored(edges.join(seeds, "value").groupBy("pattern", "kind").agg(F.sum("n").cast("double").alias("given")), "pattern_seeds")
    shared = fresh.where("ways > 1").select("pattern", "value", "n")

    def trust_from(given: DataFrame) -> DataFrame:
        total = given.groupBy("pattern", "kind").agg(F.sum("given").alias("given")).join(room, "pattern")
        return stored(total.select("pattern", "kind", F.least(F.col("given") / F.col("room"), F.lit(0.999)).alias("trust")), "pattern_trust")

    trust = trust_from(seeded)
    if shared.isEmpty():
        return trust
    for _ in range(MOST_ROUNDS):
        told = shared.join(trust, "pattern").groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("score"))
        given = shared.join(told, "value").select("pattern", "kind", (F.col("score") * F.col("n")).alias("given"))
        old, trust = trust.withColumnRenamed("trust", "old"), trust_from(seeded.unionByName(given))
        moved = trust.join(old, ["pattern", "kind"], "left").where(F.col("trust") - F.coalesce("old", F.lit(0.0)) > TOLERANCE)
        if moved.isEmpty():
            return trust
    raise RuntimeError(f"pattern scores still change after {MOST_ROUNDS} rounds")


def trusted_patterns(texts: DataFrame, seen: DataFrame) -> DataFrame:
    """(pattern, kind, trust) of the patterns that mostly introduce values of one kind.

    ``seen`` holds (kind, value, pattern) per occurrence, kind -1 for values
    not yet known. A pattern's trust is the score of the values it introduces
    over all its occurrences in ``texts``; a value's score is 1 if a fixed
    shape found it, else what the patterns before it leave of doubt. Values
    of trusted patterns count as known when further patterns are chosen.
    """
    values = stored(seen.groupBy("pattern", "value").agg(F.count(F.lit(1)).alias("n"), F.min("kind").alias("least")), "pattern_values")
    seeds = stored(seen.where("kind >= 0").select("value", "kind").distinct(), "seeds")
    known = seeds.select("value").distinct()
    trust = texts.sparkSession.createDataFrame([], "pattern string, kind int, trust double")
    uses = texts.sparkSession.createDataFrame([], "pattern string, uses long")
    while True:
        # Only patterns with enough known values and something new to tell matter.
        able = values.join(known.withColumn("known", F.lit(1)), "value", "left").groupBy("pattern").agg(F.count("known").alias("known"), F.min("least").alias("least"))
        able = able.where((F.col("known") >= MIN_SEEDS) & (F.col("least") < 0)).select("pattern")
        able = stored(able.join(uses, "pattern", "left_anti"), "patterns")
        if able.isEmpty():
            return trust
        uses = stored(uses.unionByName(_pattern_uses(texts, able)), "pattern_uses")
        edges = stored(values.drop("least").join(uses, "pattern"), "pattern_edges")
        trust = _settled(edges, seeds).where(F.col("trust") >= MIN_TRUST)
        known = stored(seeds.select("value").union(edges.join(trust, "pattern", "left_semi").select("value")).distinct(), "known_values")


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans) per row of ``docs``; each span is (start, kind, end, shaped), in order.

    Offsets are code points, ends exclusive.
    ``kind`` is a place in ``KINDS``. ``shaped`` tells values with a fixed
    shape from those that trusted patterns introduced; the latter never
    overlap the former. Null and empty texts have no spans. Rows of one id
    share what the patterns found.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    scanned = stored(_scan(texts), "personal_data")
    each = scanned.select("id", F.explode("found").alias("f")).select("id", "f.*")
    trust = trusted_patterns(texts, each.where(F.col("pattern").isNotNull()).select("kind", "value", "pattern"))
    shape = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit(True).alias("shaped"))
    base = F.transform(F.filter("found", lambda s: s["kind"] >= 0), shape)
    best = trust.groupBy("pattern").agg(F.max_by("kind", "trust").alias("told"))
    more = each.where("kind < 0").join(best, "pattern")
    more = more.select("id", F.struct("start", F.col("told").alias("kind"), "end", F.lit(False).alias("shaped")).alias("s"))
    more = more.groupBy("id").agg(F.collect_set("s").alias("more"))
    spans = scanned.join(more.withColumnRenamed("id", "m_id"), F.col("id").eqNullSafe(F.col("m_id")), "left")
    spans = spans.select(F.col("id").alias("s_id"), F.array_sort(F.when(F.col("more").isNull(), base).otherwise(F.concat(base, "more"))).alias("spans"))
    return spans.withColumnRenamed("s_id", "id")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
