import re
from collections import Counter

from pyspark.sql import functions as F

from recordflow.llm import quality, queries
from conftest import data_dir
from corpus_rows import odd_rows, table


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_figures_equal_counting_word_by_word(spark):
    block = "one two three four five six seven eight nine ten "
    extra = [(300, block * 3, "en", "s1", 1), (301, "x " * 40 + block + "| # <b>\n" * 4 + block, "en", "s1", 1), (302, "a\na\n\n\na b", "en", "s1", 1)]
    got = quality.rule_metrics(table(spark, odd_rows(extra))).collect()
    assert len(got) == len(odd_rows(extra))
    for r in got:
        assert tuple(r[c] for c in quality.METRICS) == figures(r["text"]), r["doc_id"]


def test_hosts_that_mostly_fail_are_rejected_and_small_ones_are_not(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 10 else "short", "en", f"s{i % 7}", 1) for i in range(700)]
    rows += [(1000 + i, "short" if i % 20 else good, "en", "bad", 1) for i in range(200)]
    rows += [(2000, "short", "en", "tiny", 1), (2001, good, "en", "tiny", 1), (2002, good, "en", None, 1)]
    got = quality.apply_rules(quality.rule_metrics(table(spark, rows))).toPandas()
    assert not got[got.source == "bad"].kept.any()
    rest = got[got.source != "bad"]
    assert (rest.kept == ~rest.base_failed).all() and len(got) == len(rows)


def test_empty_table_and_clashing_columns(spark):
    assert quality.apply_rules(quality.rule_metrics(table(spark, []))).count() == 0
    df = table(spark, odd_rows()).withColumns({"kept": F.lit(1), "h": F.lit(2), "words": F.lit(3), "host": F.lit(4)})
    got = quality.apply_rules(quality.rule_metrics(df))
    assert got.where("h = 2 and words = 3 and host = 4").count() == len(odd_rows()) and dict(got.dtypes)["kept"] == "boolean"


def test_documents_follow_the_rules(spark):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(data_dir() + "/documents.parquet").collect()}
    got = queries.document_quality(spark, data_dir()).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r[c] for c in quality.METRICS) == figures(texts[r["doc_id"]])
        assert r["kept"] != r["base_failed"]
