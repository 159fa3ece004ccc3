import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from corpus_rows import odd_rows, table


# What the stages call their own columns and results.
WORK_NAMES = (
    "size", "order", "run", "inside", "base", "quota", "ends", "runs", "target", "taken", "source_size", "p_source", "s_source", "result",
    "weight", "copies", "shard_of", "bytes", "host", "host_rate", "failed", "n_words", "n_hit", "items", "words", "item_id", "fingerprint", "component", "place", "key",
)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_bear_odd_and_empty_tables(spark, name, stage):
    docs = table(spark, odd_rows()).withColumns({c: F.lit(c) for c in ("kept", "spans", "draws", "row", "id", "fp", "n", *WORK_NAMES)})
    out = stage(spark, docs, data_dir())
    rows = out.collect()
    assert out.columns == docs.columns + ["shard", "slot"] * (name == "shards")
    assert rows and all((r["kept"], r["spans"], r["draws"], r["row"]) == ("kept", "spans", "draws", "row") for r in rows)
    assert stage(spark, table(spark, []), data_dir()).count() == 0


def test_clean_documents_reach_the_shards(spark):
    docs = spark.read.parquet(data_dir() + "/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir()).toPandas()
    assert out.shard.nunique() == 24 and 0.3 * docs.count() < out.doc_id.nunique() < docs.count()
    assert out.groupby("doc_id").size().max() == 2
