"""Plain-Python statements of the text rules, used as brute-force expectations."""

import re
from collections import Counter


def java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def file_lines(content: bytes) -> list[str]:
    text = content.decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if re.search(r"(\r\n|\r|\n)\Z", text):
        parts.pop()
    return parts


def word_counts(contents) -> Counter:
    c = Counter()
    for content in contents:
        for line in file_lines(content):
            c.update(java_split(line, " "))
    return c
