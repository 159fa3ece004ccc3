"""Small document tables with the odd rows every corpus job has to bear. All text is made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of stone river lamp, Morning Évident ñandú 4711 quiet garden. window; paper machine under".split()


def prose(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))


def odd_rows(extra=()):
    """Null, empty and blank texts, a long text, repeated texts and rows, null ids and sources."""
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randrange(1, 90)), "en", f"s{i % 4}", 5) for i in range(60)]
    rows += [(100 + i, rows[3][1], "en", "s0", 5) for i in range(25)]
    rows += [(200, None, "en", "s1", None), (201, "", None, None, 0), (202, " \n\t ", "de", "s9", 4), (203, prose(rng, 6000), "en", "s2", 1)]
    rows += [(None, "a row without an id", None, None, None), (5, rows[5][1], "en", "s1", 5), (204, "🙂 𝔘 x", "en", "s3", 3)]
    return rows + list(extra)


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)
