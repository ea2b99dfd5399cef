"""Find which of very many 'contains' patterns each text matches, without testing every pair.

A text can only contain a pattern if it contains every piece of letters in a row that the
pattern has between wildcards. Each pattern is filed under the rarest of its pieces, texts are
looked up by theirs, and only the pairs found that way are tested. A long text has thousands of
pieces, so its hash stands for it until the test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import matches_any

#: Patterns without three letters in a row that are compiled into one predicate, at most.
MAX_SHORT_PATTERNS = 256
#: Lengths of pieces. A pattern is filed by the greatest that fits in it: longer pieces are rarer, so fewer pairs are tested.
LENGTHS = (3, 8)


def _pieces(text: str, length: int) -> str:
    return f"regexp_extract_all({text}, '(?s)(?=(.{{{length}}}))', 1)"


def _pattern_pieces(length: int) -> str:
    return f"array_distinct(flatten(transform(split(pattern, '[_%]'), p -> {_pieces('p', length)})))"


def matching_pairs(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(text, pattern) for each distinct text and each distinct pattern that it contains.

    The first column of `texts` is the text; others come along between text and pattern, and rows are then distinct
    in all of them. `patterns` has one string column. Nulls are left out. Matching is case-sensitive, '_' stands for
    any one character, '%' for any text, and a backslash escapes the next character. Patterns that have a backslash
    or no three letters between wildcards can't be filed: up to MAX_SHORT_PATTERNS of them are compiled into one
    predicate, more are tested against every text.
    """
    texts = texts.withColumnRenamed(texts.columns[0], "text").where("text IS NOT NULL").distinct()
    patterns = patterns.toDF("pattern").dropna().distinct()
    filed = reduce(lambda shorter, n: f"IF(size({_pattern_pieces(n)}) > 0, {_pattern_pieces(n)}, {shorter})", LENGTHS[1:], _pattern_pieces(LENGTHS[0]))
    patterns = patterns.withColumn("pieces", F.expr(f"IF(contains(pattern, '\\\\'), array(), {filed})"))

    # Few texts make many pieces, so they are spread over all tasks. Texts that happen to share a hash are one row, to be found once each.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = texts.select(F.xxhash64("text").alias("hash"), F.struct(*texts.columns).alias("row")).repartition(tasks, "hash")
    hashed = spread.groupBy("hash").agg(F.collect_list("row").alias("same"))
    pieces = ", ".join(_pieces("t.text", n) for n in LENGTHS)
    in_texts = hashed.select("hash", F.explode(F.expr(f"array_distinct(flatten(transform(same, t -> concat({pieces}))))")).alias("piece"))
    wanted = patterns.select("pattern", F.explode("pieces").alias("piece"))
    # Pieces take far more room than the texts and patterns they come from, by which Spark would choose to broadcast them.
    how_often = in_texts.groupBy("piece").agg(F.count("*").alias("texts")).hint("merge")
    rarest = wanted.join(how_often, "piece", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("texts", F.lit(0)), "piece"))["piece"].alias("piece"))
    to_test = in_texts.join(rarest.hint("merge"), "piece").select("hash", "pattern")
    # A plain pattern needs no regular expression.
    test = "IF(pattern RLIKE '[_%]', text LIKE concat('%', pattern, '%'), contains(text, pattern))"
    found = to_test.join(hashed.hint("merge"), "hash").select(F.inline("same"), "pattern").where(test)

    others = patterns.where("size(pieces) = 0").select("pattern")
    few = [row[0] for row in others.limit(MAX_SHORT_PATTERNS + 1).collect()]
    if len(few) > MAX_SHORT_PATTERNS:
        return found.union(texts.join(others, F.expr("text LIKE concat('%', pattern, '%')")))
    if few:
        matched = F.array_compact(F.array(*[F.when(matches_any("text", [p]), F.lit(p)) for p in few]))
        return found.union(texts.select("*", F.explode(matched).alias("pattern")))
    return found
