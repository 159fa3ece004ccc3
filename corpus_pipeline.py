"""Prepare the documents table for training: five stages, each stored as Parquet.

Documents that fail the quality rules go, one document of each near-duplicate
group stays, contaminated documents go, sources are mixed to their weights, and
the mix is dealt into shards of near-equal size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import decontamination, mixing, quality, sharding, simhash
from recordflow.llm.common import NOT_BLANK, stored
from recordflow.llm.queries import MIX_SHARE, MIX_WEIGHTS, SHARDS
from recordflow.sources.tables import read_table


def _beside(docs: DataFrame, names: Sequence[str], job: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` in what ``job`` keeps, even if it adds columns with the same ``names``."""
    aside = {c: f"_input_{i}" for i, c in enumerate(docs.columns) if c.lower() in names}
    kept = job(docs.withColumnsRenamed(aside))
    return kept.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules, of hosts that mostly do."""
    added = [*quality.METRICS, "host_rate", "kept"]
    return _beside(docs, added, lambda d: quality.apply_rules(quality.rule_metrics(d)).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id."""
    return simhash.keep_one_per_group(docs, simhash.near_copies(docs))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    items = read_table(spark, sf_dir, "benchmark")
    clean = ~decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))
    return _beside(docs, ["n_words", "n_hit", "items", "spans"], lambda d: decontamination.contamination(d, items).where(clean))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix draws it.

    A source's quota ends inside one document; that one is kept whole if at
    least half of it was drawn.
    """

    def draw(d: DataFrame) -> DataFrame:
        words = F.coalesce(F.regexp_count("text", F.lit(NOT_BLANK + "+")), F.lit(0))
        mixed = mixing.mix_sources(d, F.col("source"), words, MIX_WEIGHTS, MIX_SHARE, shards=SHARDS)
        return mixed.withColumn("draws", F.explode(F.filter("draws", lambda x: 2 * x["words"] >= words)))

    return _beside(docs, ["source_size", "target", "taken", "draws"], draw)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    return sharding.shard_by_bytes(docs, SHARDS, size, F.col("text"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each is written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
