"""Find benchmark passages inside documents with a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A window can only
occur where its rarest words do, so documents are searched for these few words
only. A word's place in the window fixes where the window would have to begin;
where all of them agree, the words of the document are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import evaluated_once
from recordflow.llm.common import ascii_lower, no_strings, stored, unpack_row, with_row
from recordflow.operators.joins import fits_broadcast

WINDOW = 13
# Rarest words of a window that a text must have in place before it is read again.
PREFIX = 3
# ASCII characters that are neither digits nor lower-case letters.
SEPARATORS = "".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).islower()))
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def plain_words(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of letters, digits and non-ASCII characters; none for null."""
    bare = F.btrim(ascii_lower(text), F.lit(SEPARATORS))
    return F.when(bare.isNull() | (bare == ""), no_strings()).otherwise(F.split(bare, SEPARATOR + "+"))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(words, items): each distinct window with the sorted ids of the items that hold it.

    An item of fewer words than ``window`` is one window; one without words has none.
    """
    words = items.select(F.col(item_id).cast("string").alias("item"), evaluated_once(plain_words(F.col(text))).alias("w"))
    last = F.greatest(F.size("w") - window, F.lit(0))
    cut = words.where(F.size("w") > 0).select(
        "item", F.explode(F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.slice("w", i, window))).alias("words")
    )
    return cut.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))


def _found_words(texts: DataFrame, wanted: DataFrame, small: bool) -> DataFrame:
    """(id, n, at, word) for every place in ``texts`` (id, n, w) that holds a word of ``wanted``."""
    placed = texts.select("id", "n", F.posexplode("w").alias("at", "word"))
    return placed.join(F.broadcast(wanted) if small else wanted, "word", "left_semi")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``spans`` lists (start, length) in words of every occurrence of a window
    of any item, ``n_hit`` counts the words inside at least one of them, and
    ``items`` the sorted ids of the items found. Whole texts are searched and
    every occurrence is found. The items travel to each task only after their
    size has been measured; larger sets are joined by a shuffle.

    Null text has no words. Rows with equal ``doc_id`` are treated as copies.
    Items with null ids are searched for but cannot be listed. Input columns
    with the name of an added one are replaced.
    """
    windows = stored(item_windows(items, item_id, item_text, window), "item_windows")
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    small = fits_broadcast(vocabulary, ["word"], 32 << 20)

    texts = docs.select(F.col(doc_id).alias("id"), evaluated_once(plain_words(F.col(text))).alias("w"))
    texts = texts.select("id", F.size("w").alias("n"), "w")
    counts = _found_words(texts, vocabulary, small).groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    counts = stored(counts, "word_counts")

    # The prefix of a window: its rarest words, which must be in any text that holds the window.
    sized = windows.select("words", F.xxhash64("words").alias("window"), F.posexplode("words").alias("offset", "word"))
    ranked = sized.join(counts, "word", "left").groupBy("window").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "offset", "word"))).alias("ranked")
    )
    # A window with a word that no text has cannot occur.
    ranked = ranked.where(F.col("ranked")[0]["seen"] > 0)
    prefix = F.slice("ranked", 1, PREFIX)
    places = stored(
        ranked.select("window", F.size("ranked").alias("length"), F.size(prefix).alias("need"), F.posexplode(prefix).alias("rank", "p")).select(
            "window", "length", "need", "rank", "p.word", "p.offset"
        ),
        "prefixes",
    )
    light = fits_broadcast(places, ["word"], 32 << 20)

    hits = _found_words(texts, places.select("word").distinct(), small)
    candidates = hits.join(F.broadcast(places) if light else places, "word").withColumn("start", F.col("at") - F.col("offset"))
    # Bounds on place and length: the whole window must fit between the text's ends.
    candidates = candidates.where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n")))
    # All words of the prefix must stand at the places that one start gives them.
    candidates = candidates.groupBy("id", "start", "window", "need").agg(F.expr("bit_or(shiftleft(1, rank))").alias("met"))
    candidates = candidates.where(F.bit_count("met") == F.col("need")).drop("met", "need")
    bodies = windows.select(F.xxhash64("words").alias("window"), "words", "items")
    candidates = candidates.join(F.broadcast(bodies) if light else bodies, "window")
    grouped = candidates.select("id", F.struct("start", "words", "items").alias("c")).groupBy("id").agg(F.collect_list("c").alias("cs"))
    grouped = stored(grouped.select(F.col("id").alias("c_id"), "cs"), "candidates")
    whole = with_row(docs, id=F.col(doc_id))
    same_id = lambda other, name: whole["id"].eqNullSafe(other[name])
    named = grouped.select(F.col("c_id").alias("n_id"))
    if fits_broadcast(named.select(F.col("n_id").cast("string").alias("n_id")), ["n_id"], 64 << 20):
        # Only texts with a candidate move to meet it; all others stay where they are read.
        named = F.broadcast(named)
        searched = whole.join(named, same_id(named, "n_id"), "left_semi").join(grouped, same_id(grouped, "c_id"))
        others = whole.join(named, same_id(named, "n_id"), "left_anti")
        joined = searched.select("row", "cs").union(others.select("row", F.lit(None).cast(grouped.schema["cs"].dataType)))
    else:
        joined = whole.join(grouped, same_id(grouped, "c_id"), "left")
    joined = joined.select("row", "cs", plain_words(F.col("row")[text]).alias("w"))
    same = F.filter("cs", lambda c: F.slice("w", c["start"] + 1, F.size(c["words"])) == c["words"])
    found = joined.select("row", F.size("w").alias("n"), evaluated_once(F.when(F.col("cs").isNotNull(), same)).alias("found"))
    spans = F.array_sort(
        F.array_distinct(F.transform("found", lambda c: F.struct(c["start"].alias("start"), F.size(c["words"]).alias("length"))))
    )
    found = found.select("row", "n", "found", evaluated_once(spans).alias("spans"))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))

    def cover(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(state["end"], span["start"]))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["hit"] + fresh).alias("hit"))

    hit = F.when(F.col("spans").isNotNull(), F.aggregate("spans", nothing, cover, lambda s: s["hit"])).otherwise(F.lit(0))
    names = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda c: c["items"]))))
    return unpack_row(
        found,
        n_words=F.col("n").cast("long"),
        n_hit=hit.cast("long"),
        items=F.coalesce(names, no_strings()),
        spans=F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark window."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
