"""Column expressions for splitting text the way line-oriented record jobs do.

All helpers return Spark ``Column`` objects built from built-in functions, so
they run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


# Line terminators recognised inside file content: CR LF, lone CR, lone LF.
LINE_BREAK = r"\r\n|\r|\n"

# The byte-order mark some editors put at the start of UTF-8 files.
BOM = "﻿"


def empty_strings() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluated_once(c: Column) -> Column:
    """``c`` as the output of a one-row generator, for use in ``select``.

    Catalyst pushes filters down through projections by substituting each
    projected expression into the filter, so an expensive parse used by
    several filtered fields is re-evaluated once per use. A generator's
    output cannot be substituted: filters on it stay above the ``Generate``
    and the expression runs once per row.
    """
    return F.explode(F.array(c))


def select_parsed(df, keep, fields: dict):
    """``df`` projected to ``keep`` plus ``fields`` (name to expression), each parsed once.

    The parsed fields come out of one ``evaluated_once`` struct, so filters
    on them later in the plan do not re-run the parsing expressions.
    """
    parsed = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select(*keep, evaluated_once(parsed).alias("_parsed")).select(*keep, "_parsed.*")


def split_keep_inner(c: Column | str, sep: str = " ") -> Column:
    """Split on a literal one-character-or-longer separator.

    Leading and inner empty pieces are kept and trailing empty pieces are
    dropped; an empty input gives a single empty piece and an input made only
    of separators gives none. This is the splitting rule of line-oriented
    record files, where ``"a  b  "`` has the pieces ``a``, ``''`` and ``b``.
    """
    c = _col(c)
    quoted = re.escape(sep)
    if len(sep) == 1:
        # Trimming one character needs no regex, and splitting on one
        # escaped character takes the JVM's fast path.
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", empty_strings())
        .otherwise(F.split(stripped, quoted, -1))
    )


def tokens(c: Column | str) -> Column:
    """Words of one line: ``split_keep_inner`` on the single space character."""
    return split_keep_inner(c, " ")


def decode_text(content: Column | str) -> Column:
    """Decode file bytes as UTF-8, bad bytes as U+FFFD, a leading BOM dropped."""
    text = F.make_valid_utf8(_col(content).cast("string"))
    return F.regexp_replace(text, f"\\A{BOM}", "")


def content_lines(content: Column | str) -> Column:
    """Lines of a whole file as an array.

    Lines end at CR LF, CR or LF; a final line end adds no line and an empty
    file has no lines. Bytes are decoded by ``decode_text``.
    """
    text = decode_text(content)
    body = F.regexp_replace(text, f"(?:{LINE_BREAK})\\z", "")
    return F.when(text == "", empty_strings()).otherwise(F.split(body, LINE_BREAK, -1))


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_unsigned_long(c: Column | str) -> Column:
    """True when the text, spaces around it removed, is a decimal integer in [0, 2^63)."""
    t = F.trim(_col(c))
    return t.rlike(r"^[0-9]+$") & t.try_cast("bigint").isNotNull()


def unsigned_long(c: Column | str) -> Column:
    """The value of ``is_unsigned_long`` text as bigint, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
