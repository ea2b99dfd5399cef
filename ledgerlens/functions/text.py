"""Payment-purpose text matching."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.accounts import sql_text

NULL_PATTERN = "null"


def contains_pattern(pattern: str | None) -> str:
    """A rule pattern as a case-sensitive LIKE 'contains' pattern; a null rule reads as 'null'."""
    return f"%{NULL_PATTERN if pattern is None else pattern}%"


def matches_any(text: str | Column, patterns: Sequence[str | None]) -> Column:
    """The text contains any of the patterns ('_' and '%' are wildcards).

    Literal patterns let Catalyst rewrite wildcard-free ones into `Contains`,
    which is far cheaper than a per-row regular expression. No patterns means no
    match; a null text never matches.
    """
    if not patterns:
        return F.lit(False)
    if isinstance(text, str):
        return F.expr(" OR ".join(f"({text} LIKE {sql_text(contains_pattern(p))})" for p in patterns))
    return reduce(lambda a, b: a | b, [text.like(contains_pattern(p)) for p in patterns])


def fold_text(text: str | Column) -> Column:
    """Lower-case and collapse every run of white space (as Unicode defines it) to one space."""
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(F.lower(col), r"(?U)\s+", " "))


def like_to_regex(pattern: str) -> str:
    """A LIKE pattern ('_' any one character, '%' any run, backslash escapes) as an unanchored Java regex."""
    out, literal, i = [], [], 0

    def flush() -> None:
        if literal:
            out.append("\\Q" + "".join(literal).replace("\\E", "\\E\\\\E\\Q") + "\\E")
            literal.clear()

    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            literal.append(pattern[i + 1])
            i += 2
            continue
        if ch in "_%":
            flush()
            out.append("." if ch == "_" else ".*?")
        else:
            literal.append(ch)
        i += 1
    flush()
    return "".join(out)


def contains_any_regex(patterns: Sequence[str | None]) -> str:
    """One regex that finds any of the 'contains' patterns; null patterns read as 'null'."""
    alternatives = [like_to_regex(NULL_PATTERN if p is None else p) for p in patterns]
    return "(?s)(?:" + "|".join(alternatives) + ")"
