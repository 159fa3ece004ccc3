"""All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from conftest import data_dir
from corpus_rows import odd_rows, table
from recordflow.llm import personal, queries

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def slow_spans(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == 2 and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == 3 and not 9 <= len(digits) <= 15:
                continue
            out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_shapes_equal_the_plain_patterns_on_random_text():
    rng = random.Random(8)
    pieces = ["a.b", "@", "@@", "x@y.z", ".", "-", " ", "1", "25", "255", "256", "0001", "+", "4111 1111-1111 1111", "+1 (555) 010-0123", "é", "\n", "1.2.3.4.5", "%"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))
        assert personal.shaped_spans(text) == slow_spans(text), text


def test_long_runs_are_read_in_linear_time():
    for text in ("1 " * 150_000, "a'" * 150_000, "a:" * 150_000, "a" * 300_000 + "@", "1" * 300_000, "@" * 300_000, "1." * 150_000, "+1" + "(" * 300_000):
        personal.spans_and_candidates(text)


def test_patterns_around_known_numbers_find_unshaped_ones(spark):
    rng = random.Random(4)
    number = lambda: "".join(rng.choice("23456789") for _ in range(7))
    rows = [(i, f"Please call me: +1555{number()} today", "en", "s", 1) for i in range(40)]
    rows += [(100, "please CALL me: 555-01-99 tonight", "en", "s", 1), (101, "we made 1200345 lamps", "en", "s", 1)]
    rows += [(200 + i, f"we made +1555{number()} or we made nothing, we made do", "en", "s", 1) for i in range(9)]
    got = {r["id"]: [tuple(s) for s in r["spans"]] for r in personal.personal_data(table(spark, rows)).collect()}
    assert got[100] == [(16, 3, 25, False)] and got[101] == []
    assert all(got[i] == [(s, k, e, True) for s, k, e in slow_spans(t)] for i, t, *_ in rows if i not in (100, 101))


def found(spark, texts):
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts)]
    got = {r["id"]: r["spans"] for r in personal.personal_data(table(spark, rows)).collect()}
    return [[t[s["start"] : s["end"]] for s in got[i] if not s["shaped"]] for i, t in enumerate(texts)]


def test_found_values_lead_to_further_patterns(spark):
    texts = [f"please call me: +1555{2000000 + i} today" for i in range(40)]
    texts += [f"please call me: 5557{i:03} today" for i in range(8)] + [f"his desk line 5557{i:03} rings" for i in range(8)]
    assert found(spark, [*texts, "his desk line 5558123 rings"])[-1] == ["5558123"]


def test_values_of_any_form_after_punctuation(spark):
    texts = [f"please call me: +1555{2000000 + i} today" for i in range(40)] + [f"you can mail: ann{i}@example.org today" for i in range(40)]
    more = ["so call me: (555) 010-0123 now", "so call me:5550100124.", "or can mail bob[at]example[dot]org, please", "so call me <QX-77a>"]
    assert found(spark, texts + more)[-4:] == [["555) 010-0123"], ["5550100124"], ["bob[at]example[dot]org"], ["QX-77a"]]


def test_scores_pass_until_they_settle(spark):
    texts = [f"please call me: +1555{2000000 + i} today" for i in range(40)] + [f"please call me: {7000000 + i} today" for i in range(60)]
    assert all(found(spark, texts)[40:])


def test_odd_rows_and_empty_table(spark):
    assert personal.personal_data(table(spark, odd_rows())).count() == len(odd_rows())
    assert personal.personal_data(table(spark, [])).count() == 0


def test_documents_keep_all_shaped_spans(spark):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(data_dir() + "/documents.parquet").collect()}
    got = queries.document_personal_data(spark, data_dir()).collect()
    assert len(got) == len(texts)
    for r in got:
        want = slow_spans(texts[r["doc_id"]])
        named = ",".join(f"{personal.KINDS[k]}:{s}:{e}" for s, k, e in want)
        assert r["base_sha256"] == hashlib.sha256(named.encode()).hexdigest()
        assert [r[1 + k] for k in range(4)] == [sum(x[1] == k for x in want) for k in range(4)]
        assert set(filter(None, named.split(","))) <= set(r["spans"].split(","))


def test_uses_are_counted_in_all_texts(spark):
    texts = spark.createDataFrame([(i, f"Call me {i}: call me, you call.") for i in range(300)], "id long, text string")
    patterns = spark.createDataFrame([("call me", 1), ("you call", 1), ("not there", 1)], "pattern string, most long")
    uses = personal._pattern_uses(texts, patterns)
    assert sorted(map(tuple, uses.collect())) == [("call me", 600), ("not there", 0), ("you call", 300)]
