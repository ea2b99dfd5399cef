"""Find credentials in texts by fixed rules and by how random a string looks.

Three rules find assignments of secrets, access key ids and long hexadecimal strings.
Beside them, two character Markov models, one of random strings and one of ordinary
words and identifiers, score every long token: where the random model is far likelier, the token is a
finding too. Both models are trained on labelled samples. All of it runs as SQL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: The rules: kind, pattern, the group whose length counts, and the least length.
RULES = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
#: Characters of a token that the models know.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Ordinary strings: words, numbers and words with a number, alone or joined by separators, as in dates, paths and rules of dashes.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{8})[A-Za-z]*+[0-9]*+(?:[+/_=-]++[A-Za-z]*+[0-9]*+)*+(?![A-Za-z0-9+/_=-])"
#: Pairs of each first character that count as seen beforehand.
PRIOR_PAIRS = 20
#: Natural logarithm of how many times likelier a token must be as a random string.
LEAST_LOG_RATIO = 15.0


def scan_secrets(documents: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """(doc_id, found) for every row of `documents` (doc_id, text; other columns are ignored).

    `found` lists (start, rank, stop, kind, value) by start, then by kind: those of RULES, then `random`.
    Positions count code points from 0, stop exclusive. A rule's matches are leftmost and don't overlap;
    matches that are too short are dropped. `random` tokens are those the models find, unless a rule's match
    overlaps them. A null or empty text has no findings; rows with repeated ids are scanned each.
    `samples` has (value string, random boolean) to train on; without it, what the rules found counts as
    random, and the strings of all documents that match ORDINARY as ordinary.
    """
    # Control characters mark the matches, so those of the text give way; no pattern holds any.
    text = F.translate(F.coalesce("text", F.lit("")), "\x01\x02\x03", "\x04\x04\x04")
    plain = documents.select("doc_id", text.alias("text"))
    rules = [_matches(kind, rank, pattern, group, least) for rank, (kind, pattern, group, least) in enumerate(RULES)]
    scanned = stored(plain.select("doc_id", F.array_sort(F.concat(*rules)).alias("base"), _matches("random", len(RULES), TOKEN, 0, 20).alias("tokens")), "secret-findings")
    if samples is None:
        secrets = scanned.select(F.explode("base.value").alias("value")).distinct()
        words = plain.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("value"))
        samples = secrets.withColumn("random", F.lit(True)).union(words.withColumn("random", F.lit(False)))
    ratios = log_ratios(samples)
    extra = F.filter("tokens", lambda t: (log_ratio(t["value"], ratios) >= LEAST_LOG_RATIO) & ~F.exists("base", lambda b: (b["start"] < t["stop"]) & (t["start"] < b["stop"])))
    return scanned.select("doc_id", F.array_sort(F.concat("base", extra)).alias("found"))


def _matches(kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """The matches of a pattern in `text` whose group is long enough, as an array of structs.

    Each match is marked and followed by a copy of its group; cutting the text at the marks gives the lengths.
    """
    pieces = F.split(F.regexp_replace("text", pattern, f"\x01$0\x02${group}\x03"), "\x01")
    parts = F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda p: F.struct(
            F.length(F.substring_index(p, "\x02", 1)).alias("long"),
            F.substring_index(F.substring_index(p, "\x03", 1), "\x02", -1).alias("value"),
            F.length(F.substring_index(p, "\x03", -1)).alias("gap"),
        ),
    )
    none = F.expr("CAST(array() AS array<struct<start:int,rank:int,stop:int,kind:string,value:string>>)")
    found = lambda at, p: F.struct(at.alias("start"), F.lit(rank).alias("rank"), (at + p["long"]).alias("stop"), F.lit(kind).alias("kind"), p["value"].alias("value"))
    walked = F.aggregate(
        parts,
        F.struct(F.length(pieces[0]).alias("at"), none.alias("all")),
        lambda s, p: F.struct(
            (s["at"] + p["long"] + p["gap"]).alias("at"),
            F.when(F.length(p["value"]) >= least, F.concat(s["all"], F.array(found(s["at"], p)))).otherwise(s["all"]).alias("all"),
        ),
        lambda s: s["all"],
    )
    return F.when(F.col("text").rlike(pattern), walked).otherwise(none)


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, the log of how much likelier the second follows the first in a random string.

    `samples` has (value, random). An untrained model holds all strings for equally random. The list has one entry for each pair of ALPHABET, row by row.
    """
    size = len(ALPHABET)
    pair = F.explode(F.expr("transform(sequence(1, greatest(length(value) - 1, 1)), i -> substr(value, i, 2))"))
    counted = (
        samples.select("random", pair.alias("pair"))
        .groupBy("random", "pair")
        .count()
        .select("random", F.expr(f"instr('{ALPHABET}', substr(pair, 1, 1))").alias("a"), F.expr(f"instr('{ALPHABET}', substr(pair, 2, 1))").alias("b"), "count")
        .where((F.length("pair") == 2) & (F.col("a") > 0) & (F.col("b") > 0) & F.col("random").isNotNull())
        .collect()
    )
    counts = {label: [[0.0] * size for _ in range(size)] for label in (True, False)}
    for row in counted:
        counts[row.random][row.a - 1][row.b - 1] += row["count"]
    of_random, ordinary = _chances(counts[True]), _chances(counts[False])
    return [math.log(r / o) for r, o in zip(of_random, ordinary, strict=True)]


def _chances(counts: list[list[float]]) -> list[float]:
    """The chance of each character after each other one, row by row.

    A character seen rarely is given the chances of all characters together, and those start as equal.
    """
    size, total = len(counts), sum(map(sum, counts))
    overall = [(sum(row[b] for row in counts) + 1) / (total + size) for b in range(size)]
    return [(n + PRIOR_PAIRS * p) / (sum(row) + PRIOR_PAIRS) for row in counts for n, p in zip(row, overall, strict=True)]


def log_ratio(value: Column, ratios: Sequence[float]) -> Column:
    """How much likelier the random model is for the characters of a string, as a logarithm."""
    table = F.expr(f"array({','.join(f'{x:.4f}D' for x in ratios)})")
    size = len(ALPHABET)
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.aggregate(
        codes,
        F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
        lambda s, c: F.struct(
            c.alias("last"),
            F.when((s["last"] > 0) & (c > 0), s["sum"] + F.element_at(table, (s["last"] - 1) * size + c)).otherwise(s["sum"]).alias("sum"),
        ),
        lambda s: s["sum"],
    )
