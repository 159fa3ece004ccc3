import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from corpus_rows import odd_rows, table
from recordflow.llm import alignment

BYTES = {c: b for c, b in alignment._byte_level_alphabet().items()}


@pytest.fixture(scope="module")
def plain():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return a, b


def plain_groups(plain, text):
    """Groups of (a ids, b ids) by walking both lists of tokens."""
    if not text:
        return []
    a, b = plain
    coded = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(BYTES[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if not b"".join(t for _, t in left) == b"".join(t for _, t in right) == b" " + text.encode():
        return []
    groups, at_a, at_b = [([], [])], 0, 0
    while left or right:
        if at_a == at_b and groups[-1][0]:
            groups.append(([], []))
        side = 0 if at_a <= at_b and left else 1
        i, t = (left, right)[side].pop(0)
        at_a, at_b = (at_a + len(t), at_b) if side == 0 else (at_a, at_b + len(t))
        groups[-1][side].append(i)
    return groups


def odd_texts():
    rng = random.Random(3)
    letters = "aZé ßñ  \n\t▁<>|0x41'’数🙂‍ ́ÅK\r\x00-_=" + "·ǅ²½"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    return texts + ["<|endoftext|> <s> </s> <unk> <0x0A>", "=" * 500, " " * 77, "a" * 300 + "é" * 99, "▁", "I'll we've\n\n\n x"]


def test_cuts_are_the_shared_values():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 200):
        a, b = (np.unique(np.append(rng.integers(0, 3 * size, size), 3 * size)) for _ in range(2))
        assert (alignment.shared_cuts(a, b) == np.isin(a, b)).all()
    assert not len(alignment.shared_cuts(np.array([], int), np.array([], int)))


def test_rows_equal_a_plain_walk_over_both_tokenizations(spark, plain, monkeypatch):
    rows = odd_rows([(1000 + i, t, "en", "s", 1) for i, t in enumerate(odd_texts())])
    docs = table(spark, rows).withColumnRenamed("lang", "row").withColumnRenamed("source", "pairs")
    groups = [plain_groups(plain, r[1]) for r in rows]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(p for l in links for p in l)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    want = Counter()
    for (doc_id, *_), g, l in zip(rows, groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want[
            doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(l.values()),
            sum(n for p, n in l.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in l.items()), text,
        ] += 1
    files = alignment.Vocabularies.read()
    for listed in (1 << 20, 40, 0):  # all, some or no counts travel to the tasks
        monkeypatch.setattr(alignment, "LISTED", listed)
        assert Counter(map(tuple, alignment.align_tokens(docs, files).collect())) == want
    hashed = {r["groups"] for r in alignment.align_tokens(docs, files, hashed=True).collect()}
    assert hashed == {w[-1] and hashlib.sha256(w[-1].encode()).hexdigest() for w in want}


def test_empty_tables_have_no_rows(spark):
    assert alignment.align_tokens(table(spark, []), alignment.Vocabularies.read()).count() == 0
