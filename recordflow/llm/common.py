"""Text rules and storage helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import fresh_path

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def no_strings() -> Column:
    """An empty array<string>."""
    return F.array().cast("array<string>")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def blank_words(text: Column) -> Column:
    """Words between ASCII white space, in order; none for null or blank text."""
    for other in BLANKS[1:]:  # splitting on one character needs no regular expression
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.coalesce(F.array_remove(F.split(text, " "), ""), no_strings())


def stored(df: DataFrame, name: str, reader: SparkSession | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back.

    Later steps start from these files, so a lost executor costs a re-read and
    not a recomputation. ``reader`` is the session that reads them, by default
    that of ``df``.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def large_row_session(spark: SparkSession, rows: int = 4) -> SparkSession:
    """A session beside ``spark`` that reads and passes on ``rows`` rows at a time.

    By default thousands of rows are held together, which only suits small ones.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    return session


def with_row(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole input row as one struct ``row`` beside the named work columns.

    Work columns then cannot clash with any column of the input.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """The input's columns followed by result columns, which replace namesakes.

    Results are worked out before the input is unpacked, so that no input
    column is taken for a work column of the same name.
    """
    taken = {n.lower() for n in columns}
    worked = df.select("row", F.struct(*[c.alias(n) for n, c in columns.items()]).alias("result"))
    kept = [F.col(f"row.`{c}`") for c in df.schema["row"].dataType.names if c.lower() not in taken]
    return worked.select(*kept, *[F.col(f"result.`{n}`") for n in columns])


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of all columns of a row that can be hashed."""
    return F.xxhash64(F.lit(seed), *[df[f"`{f.name}`"] for f in df.schema.fields if "map<" not in f.dataType.simpleString()])
