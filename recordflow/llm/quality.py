"""Quality rules for documents, with a verdict on each host from all its pages.

A document fails by its own text. The failures of a host are then counted, its
failure rate is drawn towards the rate usual among hosts by a beta prior fitted
to all of them, and documents of hosts whose rate stays high are rejected too.
A host with few pages is thus judged by little more than the usual rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import evaluated_once
from recordflow.llm.common import BLANK, NOT_BLANK, blank_words, stored, unpack_row, with_row
from recordflow.operators.joins import fits_broadcast

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Hosts above this failure rate, after shrinking, are rejected.
MAX_HOST_RATE = 0.7

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def _pair_hashes(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places later."""
    return F.zip_with(hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in ``windows``.

    Sorting (hash, place) brings equal windows together; the places that have
    an equal neighbour are then put in order, and each adds the words that the
    place before it did not cover.
    """
    n = F.size(windows)
    ranked = F.array_sort(F.zip_with(windows, F.sequence(F.lit(1), n), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = F.transform(
        F.filter(F.zip_with(ranked, F.slice(ranked, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda p: p["a"]["h"] == p["b"]["h"]),
        lambda p: F.array(p["a"]["i"], p["b"]["i"]),
    )
    ordered = F.array_sort(F.array_distinct(F.flatten(places)))
    gaps = F.zip_with(ordered, F.slice(ordered, 2, n), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda s, g: s + g)


def rule_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the figures its rules look at and ``base_failed``.

    ``n_words`` and ``word_chars`` count words and their code points,
    ``n_symbols`` markup-like characters, ``n_dup_lines`` lines equal to an
    earlier line that has a word, and ``n_repeat_words`` the words inside
    8-word windows found more than once in the text. Everything is worked out
    inside the row. Null text has no words and fails. Input columns with the
    name of an added one are replaced.
    """
    t = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(NOT_BLANK))
    counts = {
        "word_chars": F.char_length(t) - F.regexp_count(t, F.lit(BLANK)),
        "n_symbols": F.regexp_count(t, F.lit(SYMBOLS)),
        "n_dup_lines": _later_copies(lines),
    }
    df = with_row(docs).select("row", blank_words(t).alias("words"), F.struct(*[c.cast("long").alias(n) for n, c in counts.items()]).alias("m"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    df = df.select("row", "m", F.size("words").alias("n"), evaluated_once(hashes).alias("h"))
    for step in (1, 2, 4):  # hashes of 2, 4 and then 8 words from each place
        df = df.select("row", "m", "n", evaluated_once(_pair_hashes(F.col("h"), step)).alias("h"))
    full = F.when(F.col("n") >= WINDOW, F.slice("h", 1, F.greatest(F.col("n") - WINDOW + 1, F.lit(1)))).otherwise(
        F.array().cast("array<bigint>")
    )
    df = df.select("row", "m", "n", evaluated_once(full).alias("h"))
    repeated = F.when(F.size(F.array_distinct("h")) < F.size("h"), _repeated_words(F.col("h"))).otherwise(F.lit(0))
    df = df.select("row", "m", F.col("n").cast("long").alias("n"), evaluated_once(repeated.cast("long")).alias("repeated"))
    failed = (F.col("n") < MIN_WORDS) | (100 * F.col("repeated") > MAX_REPEATED_PERCENT * F.col("n"))
    return unpack_row(
        df, n_words=F.col("n"), **{n: F.col(f"m.{n}") for n in counts}, n_repeat_words=F.col("repeated"), base_failed=failed
    )


def _later_copies(lines: Column) -> Column:
    """How many elements equal an earlier one."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """(host, n, failures, rate): failure rate per host, shrunk by a beta prior.

    The prior has the mean and, by the method of moments, the spread of the
    hosts' own rates. Without at least two hosts, or with hosts that all fail
    alike, the prior counts as much as the average host.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failures")
    )
    hosts = hosts.where(F.col("host").isNotNull())
    own = F.col("failures") / F.col("n")
    p = hosts.agg(
        (F.sum("failures") / F.sum("n")).alias("mean"), F.var_samp(own).alias("spread"), F.avg(1 / F.col("n")).alias("noise"), F.avg("n").alias("size")
    ).first()
    mean = p["mean"] or 0.0
    even = mean * (1 - mean)
    # Spread between hosts beyond what chance gives hosts of their sizes.
    spread = (p["spread"] or 0.0) - even * (p["noise"] or 0.0)
    strength = max(1.0, even / spread - 1) if spread > 0 else p["size"] or 1.0
    rate = (F.col("failures") + F.lit(mean * strength)) / (F.col("n") + F.lit(float(strength)))
    return hosts.select("host", "n", "failures", rate.alias("rate"))


def apply_rules(judged: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``judged``, as made by ``rule_metrics``, plus ``host_rate`` and ``kept``.

    A document is kept if it did not fail itself and its host's shrunk rate
    is at most ``max_rate``. Documents without a host are judged by their own
    text alone and get a null rate. The input is stored once, so its figures
    are worked out once.
    """
    judged = stored(judged, "rule_metrics")
    rates = stored(host_rates(judged, host), "host_rates")
    bad = rates.select(F.col("host").alias("h_host"), F.col("rate").alias("h_rate"))
    if fits_broadcast(rates, ["host"], 32 << 20):
        bad = F.broadcast(bad)
    rows = with_row(judged, host=judged[f"`{host}`"], failed=judged["base_failed"])
    found = rows.join(bad, rows["host"] == bad["h_host"], "left")
    kept = ~F.col("failed") & (F.coalesce("h_rate", F.lit(0.0)) <= max_rate)
    return unpack_row(found, host_rate=F.col("h_rate"), kept=kept)
