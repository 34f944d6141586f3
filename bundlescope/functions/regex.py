"""What a Java-syntax regular expression tells without running it: how many
groups it captures, and a text that every match holds.

Spark runs catalog regexes on the JVM.  The catalog is small and bounded, so
these functions run as vectorised UDFs over it.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_groups(pattern: str | None) -> int | None:
    """Number of capturing groups, or None for a null pattern.

    Follows Java syntax: ``\\`` escapes the next character, ``\\Q...\\E``
    quotes, ``[...]`` classes (which may nest) hold no groups, ``(?<name>``
    captures, while ``(?:``, ``(?=``, ``(?!``, ``(?<=``, ``(?<!``, ``(?>``
    and inline flags do not.
    """
    if pattern is None:
        return None
    groups = 0
    i, n = 0, len(pattern)
    depth = 0
    while i < n:
        c = pattern[i]
        if c == "\\":
            if pattern.startswith("\\Q", i):
                end = pattern.find("\\E", i + 2)
                i = n if end < 0 else end + 2
                continue
            i += 2
            continue
        if depth:
            if c == "[":
                depth += 1
            elif c == "]":
                depth -= 1
            i += 1
            continue
        if c == "[":
            depth = 1
            i += 1
            if i < n and pattern[i] == "^":
                i += 1
            if i < n and pattern[i] == "]":
                i += 1
            continue
        if c == "(":
            if i + 1 < n and pattern[i + 1] == "?":
                if (pattern.startswith("(?<", i) and i + 3 < n
                        and pattern[i + 3] not in "=!"):
                    groups += 1
            else:
                groups += 1
        i += 1
    return groups


@F.pandas_udf(T.IntegerType())
def group_count(patterns: pd.Series) -> pd.Series:
    return patterns.map(count_groups).astype("Int32")


def required_text(pattern: str | None) -> str:
    """The longest text found that is part of every match, or an empty one.

    A line without it needs no regex search.  Only plain characters outside
    groups, classes and optional parts count; patterns with alternatives, flags or
    numbered characters have no such text.
    """
    if pattern is None or re.search(r"\\[xucpPkNQ0-9]|\(\?[a-zA-Z-]|\[[^\]]*\[", pattern):
        return ""
    rest = re.sub(r"\\.", "\0", pattern, flags=re.S)
    rest = re.sub(r"\[\^?\]?[^\]]*\]", "\0", rest)
    while rest != (rest := re.sub(r"\([^()]*\)", "\0", rest)):
        pass
    if re.search(r"[()|\[\]]", rest):
        return ""
    rest = re.sub(r".(?:[*?]|\{[^}]*\})[+?]?", "\0", rest, flags=re.S)
    return max(re.split(r"[\0.^$+]", rest), key=len)


@F.pandas_udf(T.StringType())
def needed_text(patterns: pd.Series) -> pd.Series:
    return patterns.map(required_text)
