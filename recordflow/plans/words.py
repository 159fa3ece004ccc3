"""Word-count and index jobs over the ``text_files`` table of whole files.

Each job takes the Spark session and the folder holding the tables, runs,
writes its output where the job calls for one (under the session's
checkpoint folder unless ``out`` is given) and returns its result as a
DataFrame, read back from the written output when there is one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import tokens
from recordflow.operators import related as R
from recordflow.operators import words as W
from recordflow.session import dataset_key, work_path
from recordflow.sinks.text import pack_files, write_delimited
from recordflow.sources.files import read_lines, read_packed, small_file_packing
from recordflow.sources.tables import read_table

# Searches that ``document_search`` answers unless told otherwise.
SEARCHES = ("data", "DATA Data", "straße 数据 файл", "Über end.")


def _counted(counts: DataFrame, out: str, **text_options) -> DataFrame:
    """Store ``counts`` exactly beside ``out``, write them to ``out`` as text, and return the stored rows.

    Text read back can lose a byte-order mark at the start of a file.
    """
    spark = counts.sparkSession
    counts.write.mode("overwrite").parquet(out + "_rows")
    rows = spark.read.schema(counts.schema).parquet(out + "_rows")
    write_delimited(rows, out, ["word", "count"], **text_options)
    return rows


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_files").select("path", "content")


def word_counts_of_files(files: DataFrame) -> DataFrame:
    """(word, count) over whole-file rows (path, content)."""
    return W.word_count(W.file_lines(files))


def word_count_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count every token of all text files; write '<word>\\t<count>' lines, replacing ``out``."""
    out = out or work_path(spark, "word_count_job", dataset_key(root))
    return _counted(word_counts_of_files(_files(spark, root)), out)


def word_count_folder(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Entry point: count the tokens of every file under ``input_folder`` by line.

    Writes '<word>\\t<count>' lines to ``output_folder``, replacing earlier
    output, and returns the rows.
    """
    from recordflow.sinks.text import refuse_overlap

    refuse_overlap(output_folder, input_folder)
    return _counted(W.word_count(read_lines(spark, input_folder)), output_folder)


def small_files_word_count_folder(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """``word_count_folder`` with many small files packed into few read tasks."""
    from recordflow.sinks.text import refuse_overlap

    refuse_overlap(output_folder, input_folder)
    with small_file_packing(spark):
        return _counted(W.word_count(read_lines(spark, input_folder)), output_folder)


def small_files_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word count of the text files with many files per read task.

    The table holds many files per Parquet row group, so files are already
    read many to a task; lines never join across files.
    """
    out = out or work_path(spark, "small_files_word_count", dataset_key(root))
    with small_file_packing(spark):
        return _counted(word_counts_of_files(_files(spark, root)), out)


def word_count_by_parity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word count in two outputs, ``bucket=0`` and ``bucket=1``, by first-character parity."""
    out = out or work_path(spark, "word_count_by_parity", dataset_key(root))
    counts = W.with_parity_bucket(word_counts_of_files(_files(spark, root)))
    rows = _counted(counts, out, partition_by=["bucket"])
    return rows.select(F.col("bucket").cast("int").alias("bucket"), "word", "count")


def compressed_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word count written as bzip2-compressed '<count>\\t<word>' lines, returned decompressed.

    The count comes first so that no line begins with a character that
    readers drop at the start of a file.
    """
    out = out or work_path(spark, "compressed_word_count", dataset_key(root))
    write_delimited(word_counts_of_files(_files(spark, root)), out, ["count", "word"], codec="bzip2")
    split = lambda part: F.regexp_extract("value", r"(?s)^([0-9]+)\t(.*)$", part)
    return spark.read.text(out).select(split(2).alias("word"), split(1).cast("long").alias("count"))


def pack_small_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pack every file, unsplit and zero-byte files included, into one (path, content) container."""
    out = out or work_path(spark, "pack_small_files", dataset_key(root))
    pack_files(_files(spark, root), out)
    return read_packed(spark, out)


def packed_word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pack the files, then count words reading only the container.

    The count starts only after the packing write has succeeded.
    """
    container = pack_small_files(spark, root, out or work_path(spark, "packed_word_count", "container", dataset_key(root)))
    return word_counts_of_files(container)


def term_frequencies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(word, doc, count) per base-name document, written for the next stage."""
    out = out or work_path(spark, "term_frequencies", dataset_key(root))
    W.term_frequencies(_files(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def inverted_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(word, postings), chained after ``term_frequencies``; also written as text.

    Text lines are '<word>' followed by '  <doc>--><count>' for each posting.
    """
    base = out or work_path(spark, "inverted_index", dataset_key(root))
    tf = term_frequencies(spark, root, base + "/term_frequencies")
    index = W.inverted_index(tf)
    line = F.concat(
        F.col("word"),
        F.array_join(F.transform("postings", lambda p: F.concat(F.lit("  "), p["doc"], F.lit("-->"), p["count"].cast("string"))), ""),
    )
    index.write.mode("overwrite").parquet(base + "/index")
    from recordflow.sinks.text import write_lines

    result = spark.read.parquet(base + "/index")
    write_lines(result, base + "/text", line)
    return result


def inverted_index_ranked(spark: SparkSession, root: str) -> DataFrame:
    """One numbered row per (word, doc) posting."""
    return W.ranked_postings(W.term_frequencies(_files(spark, root)))


def top_words_per_document(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent non-empty words of each document."""
    tf = W.term_frequencies(_files(spark, root))
    return W.top_words_per_document(tf, 3).select(
        "doc", F.col("rank").cast("int").alias("rank"), "word", "count"
    )


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """(word, docs, count) over base-name documents."""
    return W.document_frequency(W.term_frequencies(_files(spark, root)))


def _all_words(spark: SparkSession, root: str) -> DataFrame:
    lines = W.file_lines(_files(spark, root))
    return lines.select(F.explode(tokens("value")).alias("word"))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tokens (the empty token included)."""
    return W.approx_distinct(_all_words(spark, root), "word")


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most frequent non-empty words with their counts."""
    words = _all_words(spark, root).where(F.col("word") != "")
    return W.top_words(words, 100)


def document_search(spark: SparkSession, root: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """The ten most relevant text files for each search."""
    return W.search(read_table(spark, root, "text_files"), searches, 10)


def related_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most similar in wording to each text file, for 'more like this'."""
    return R.related_documents(W.term_frequencies(_files(spark, root)))
