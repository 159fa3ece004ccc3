"""Readers for raw files: lines, delimited records, whole files, packed containers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import evaluated_once, split_keep_inner
from recordflow.sources.folders import list_files
from recordflow.sources.parts import read_lines_at


def _file_name() -> Column:
    # _metadata.file_name is percent-encoded; '+' must survive url_decode.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _file_path() -> Column:
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Every line of every file under ``path`` with the file's base name.

    Files are read recursively; compressed files are decoded by their
    extension. Lines end at LF, CR LF or CR, a leading byte-order mark is
    skipped and invalid UTF-8 bytes become U+FFFD. Columns: ``file``,
    ``value`` (and ``path`` with ``with_path``).
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    cols = [_file_name().alias("file")]
    if with_path:
        cols.append(_file_path().alias("path"))
    return df.select(*cols, F.make_valid_utf8("value").alias("value"))


def read_small_files(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """``read_lines`` for folders of many small files.

    Spark packs several files into one read task up to
    ``spark.sql.files.maxPartitionBytes``, charging each file
    ``spark.sql.files.openCostInBytes``; lines never join across files. Use
    ``small_file_packing`` around the action to pack more files per task.
    """
    return read_lines(spark, path, with_path)


class small_file_packing:
    """Context manager that packs many small files into few read tasks.

    Lowers the per-file open cost so a task is filled by bytes rather than by
    file count, and restores the previous settings on exit. The settings are
    read when a query is planned, so run the action inside the block.
    """

    def __init__(self, spark: SparkSession, open_cost_bytes: int = 8192, max_partition_bytes: int = 128 << 20):
        self.spark = spark
        self.settings = {
            "spark.sql.files.openCostInBytes": str(open_cost_bytes),
            "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        }
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for k, v in self.settings.items():
            self.saved[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)
        return self

    def __exit__(self, *exc):
        for k, v in self.saved.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


def delimited(lines: DataFrame, fields: Sequence[tuple[str, int, str]], sep: str = "\t") -> DataFrame:
    """``lines`` plus named fields of their ``value``, which has no header.

    ``fields`` lists (name, index, type); a negative index counts from the end
    of the row (-1 is the last field). Rows split with trailing empty fields
    dropped. Fields that are missing or do not convert are null; ``value``
    stays for a quarantine.
    """
    parts = lines.select(*lines.columns, evaluated_once(split_keep_inner(F.col("value"), sep)).alias("_parts"))
    cols = []
    for name, index, dtype in fields:
        piece = F.try_element_at("_parts", F.lit(index + 1 if index >= 0 else index))
        if dtype != "string":
            piece = F.trim(piece).try_cast(dtype)
        cols.append(piece.alias(name))
    return parts.select(*lines.columns, *cols)


def read_delimited(spark: SparkSession, path: str, fields: Sequence[tuple[str, int, str]], sep: str = "\t") -> DataFrame:
    """Headerless delimited files under ``path`` with a schema fixed in code: file, offset, value and ``fields``."""
    return delimited(read_lines_at(spark, path), fields, sep)


def read_whole_files(spark: SparkSession, path: str, include_empty: bool = True) -> DataFrame:
    """One row per file under ``path``: (path, modified, length, content).

    Files are never split. Spark's binary-file source skips zero-byte files;
    with ``include_empty`` they are listed separately and added with empty
    content. Whole files must each fit in a task's memory (and under 2 GiB).
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("modified"),
            F.col("length"),
            F.col("content"),
        )
    )
    if not include_empty:
        return df
    empty = list_files(spark, path).where(F.col("length") == 0)
    return df.union(empty.select("path", "modified", "length", F.lit(b"").alias("content")))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """A container written by ``pack_files``: one (path, content) row per member."""
    return spark.read.parquet(path).select("path", "content")
