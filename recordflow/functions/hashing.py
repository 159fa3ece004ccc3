"""Hash and bucket expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296


def java_string_hash(c: Column | str) -> Column:
    """32-bit string hash h = 31*h + unit over UTF-16 code units, as an unsigned long.

    The value lies in [0, 2^32): arithmetic modulo 2^32 on non-negative longs
    equals the wrap-around of a 32-bit int. Characters above U+FFFF count as
    their two surrogate units. Mask with 0x7fffffff to get the non-negative
    31-bit value used for hash partitioning of string keys.
    """
    col = F.col(c) if isinstance(c, str) else c

    def step(h: Column, ch: Column) -> Column:
        cp = F.ascii(ch)
        high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
        low = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(0x3FF)
        return F.when(cp < 0x10000, F.pmod(h * 31 + cp, F.lit(_TWO_32))).otherwise(
            F.pmod(h * 961 + high * 31 + low, F.lit(_TWO_32))
        )

    return F.aggregate(F.split(col, ""), F.lit(0).cast("long"), step)


def hash_bucket(c: Column | str, buckets: int) -> Column:
    """(hash & 0x7fffffff) mod buckets: the bucket a string key is partitioned to."""
    return (java_string_hash(c).bitwiseAND(0x7FFFFFFF) % buckets).cast("int")


def first_char_parity(c: Column | str) -> Column:
    """Code point of the first character modulo 2; an empty string gives 0."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.ascii(col) % 2).cast("int")
