"""Reading the record tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def distinct_records(df: DataFrame, key=("file", "offset")) -> DataFrame:
    """One row per ``key`` where rows equal in their key are whole copies.

    Columns computed from a copy are equal too, so removing copies is a
    plain ``distinct`` over the projected columns, which must include
    ``key``. That runs as a hash aggregate; ``dropDuplicates(key)`` would
    carry the other columns as ``first()`` buffers and fall back to a
    sort-based aggregate for string and array columns. Project to the
    columns a job needs first, so the shuffle carries only those.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the key columns {missing}")
    return df.distinct()
