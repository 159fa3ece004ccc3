"""Ready-made jobs: each applies one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import alignment, decontamination, factors, language, lines, mixing, personal, quality, scoring, sharding, simhash, treap, warc
from recordflow.llm.common import NOT_BLANK
from recordflow.sources.tables import read_table

SHARDS = 24
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
PASSING_SCORE = 0.3
# The pages table has no capture times, so all its records carry this one.
CAPTURED = "2026-03-01T00:00:00Z"


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal UTF-8 bytes (8 more per document)."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("copies")
    )
    placed = sharding.shard_by_bytes(rows, SHARDS, F.col("size"), F.col("copies"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document, sources weighted 5, 2, 1 in turn."""
    docs = read_table(spark, root, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(NOT_BLANK + "+")), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", words.alias("size"))
    mixed = mixing.mix_sources(rows, F.col("source"), F.col("size"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat 13-word passages of benchmark items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule figures of every document and whether it and its host pass."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    judged = quality.apply_rules(quality.rule_metrics(docs).drop("text"))
    return judged.select("doc_id", *quality.METRICS, "host_rate", "kept")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_copies(read_table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the long lines that at least five documents share."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cleaned = lines.drop_repeated_lines(docs, lines.LineIndex.empty(spark).insert(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Emails, addresses, card and phone numbers in every document."""
    found = personal.personal_data(read_table(spark, root, "documents"))
    shaped = F.filter("spans", lambda s: s["shaped"])
    of_kind = lambda k: F.size(F.filter(shaped, lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(personal.KINDS)]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(personal.span_list(shaped), 256).alias("base_sha256"), personal.span_list(F.col("spans")).alias("spans")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    guess = language.predict(model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("g")).select("doc_id", "held_out", "g.lang_pred", "g.score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document by a recurrent language model; a tenth is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = lambda i: F.crc32(i.cast("string")) % 10 == 0
    scored = scoring.score_documents(docs, ~held_out(F.col("doc_id")))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), *scored.columns[1:])


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and list the records found there."""
    captures = warc.archive_pages(read_table(spark, root, "pages"), F.lit(CAPTURED))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token groups and links between two tokenizers in every document; ``tokenizers`` is the folder of their files."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = alignment.align_tokens(docs, alignment.Vocabularies.read(tokenizers), hashed=True)
    return found.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})


def document_worth(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "n_chars")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = factors.train(docs.where(~held_out), read_table(spark, root, "labels"), metadata=["n_chars"])
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), factors.score(machine, F.col("text"), [F.col("n_chars")]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASSING_SCORE).cast("int"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return treap.search(docs, read_table(spark, root, "benchmark"))
