"""Writers: text lines, bucketed outputs, compressed text and packed containers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import full_path

NULL_TEXT = "null"


def refuse_overlap(out: str, *inputs: str) -> None:
    """Raise when ``out`` equals, contains or lies inside any input path."""
    o = full_path(out)
    for i in inputs:
        n = full_path(i)
        if o == n or o.startswith(n + "/") or n.startswith(o + "/"):
            raise ValueError(f"output {out!r} overlaps input {i!r}")


def delimited_line(columns: Sequence[Column | str], sep: str = "\t", null: str = NULL_TEXT) -> Column:
    """One text line from columns joined by ``sep``; a null prints as ``null``.

    ``concat_ws`` alone skips nulls and would shift later fields.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null)) for c in columns]
    return F.concat_ws(sep, *parts)


def template_line(template: str, null: str = NULL_TEXT) -> Column:
    """One text line from a template with ``{column}`` placeholders.

    ``'{phone}\tup:{up}\tdown:{down}'`` gives a line per row; ``{{`` and
    ``}}`` stand for literal braces and a null prints as ``null``. The line
    is a plain ``concat`` of literals and columns, so it stays in generated
    code.
    """
    parts: list[Column] = []
    text: list[str] = []
    i = 0
    while i < len(template):
        ch = template[i]
        if template.startswith("{{", i) or template.startswith("}}", i):
            text.append(ch)
            i += 2
        elif ch == "{":
            end = template.index("}", i)
            if text:
                parts.append(F.lit("".join(text)))
                text = []
            parts.append(F.coalesce(F.col(template[i + 1:end]).cast("string"), F.lit(null)))
            i = end + 1
        else:
            text.append(ch)
            i += 1
    if text:
        parts.append(F.lit("".join(text)))
    return F.concat(*parts) if parts else F.lit("")


def write_lines(
    df: DataFrame,
    out: str,
    line: Column | None = None,
    codec: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write one text line per row, replacing whatever ``out`` held before.

    ``line`` defaults to the ``value`` column. ``codec`` is any text
    codec name (bzip2, gzip, lz4, deflate, ...). With ``partition_by`` each
    value gets its own ``name=value`` sub-folder.
    """
    value = F.col("value") if line is None else line
    cols = [value.alias("value")] + [F.col(c) for c in partition_by]
    w = df.select(*cols).write.mode("overwrite")
    if codec:
        w = w.option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(out)


def write_delimited(
    df: DataFrame,
    out: str,
    columns: Sequence[Column | str] | None = None,
    sep: str = "\t",
    codec: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write rows as ``sep``-separated text lines (nulls as ``null``), replacing ``out``."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in partition_by]
    write_lines(df, out, delimited_line(cols, sep), codec=codec, partition_by=partition_by)


def write_template(df: DataFrame, out: str, template: str, **kw) -> None:
    """Write one ``template_line`` per row, replacing ``out``."""
    write_lines(df, out, template_line(template), **kw)


def write_compressed(df: DataFrame, out: str, codec: str = "bzip2", **kw) -> None:
    """``write_delimited`` with the output compressed by ``codec``."""
    write_delimited(df, out, codec=codec, **kw)


def write_bucketed(
    df: DataFrame,
    out: str,
    bucket: str,
    line: Column,
    order: Sequence[Column] = (),
    codec: str | None = None,
) -> None:
    """One output folder per value of ``bucket`` (``bucket=<n>/``), rows ordered inside.

    Rows are range-partitioned on (bucket, order) so that a large bucket is
    written by many tasks in parallel; each bucket's files, read in name
    order, hold its rows in order.
    """
    sorted_df = df.select(line.alias("value"), F.col(bucket), *order)
    if order:
        sorted_df = sorted_df.repartitionByRange(F.col(bucket), *order).sortWithinPartitions(F.col(bucket), *order)
    w = sorted_df.select("value", bucket).write.mode("overwrite").partitionBy(bucket)
    if codec:
        w = w.option("compression", codec)
    w.text(out)


def pack_files(files: DataFrame, out: str) -> None:
    """Pack (path, content) rows into one Parquet container keyed by full path.

    Zero-byte files are kept. The container replaces whatever ``out`` held before.
    """
    files.select(F.col("path").cast("string"), F.col("content").cast("binary")).write.mode("overwrite").parquet(out)
