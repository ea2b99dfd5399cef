"""Party names that look like misspellings of a more usual one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names up to this length are compared by what is left without one of their characters, longer ones by their halves.
SHORT_NAME = 64
_DELETED = "transform(sequence(1, length(name)), i -> xxhash64(concat(left(name, i - 1), substring(name, i + 1))))"
_HALVES = "flatten(transform(array(length(name), length(name) - 1), n -> array(xxhash64(n, left(name, n div 2)), xxhash64(-n, right(name, n div 2)))))"


def plain_name(name: str) -> str:
    """SQL for a name in lower case, without white space around it and with one space for each run inside."""
    return f"trim(regexp_replace(lower({name}), '[ \\\\t\\\\n\\\\r\\\\x{{00A0}}]+', ' '))"


def name_corrections(postings: DataFrame) -> DataFrame:
    """(name, mentions, suggested_name) for every party name, in the form that `plain_name` gives.

    Two names are alike if one inserted, deleted or replaced character turns one into the other. The suggestion is
    whichever of a name and those alike has the most mentions; on a tie the name itself, then the first in code
    point order. Names that are alike share a key: the name itself or one of the strings that it leaves without
    one character; for long names, one of the halves. Only names with a common key are compared.
    """
    mentions = postings.select(F.explode(F.expr(f"array({plain_name('dt_subject_name')}, {plain_name('kt_subject_name')})")).alias("name"))
    names = mentions.where("name != ''").groupBy("name").agg(F.count("*").alias("mentions"))
    short = f"IF(length(name) <= {SHORT_NAME + 1}, concat(array(xxhash64(name)), {_DELETED}), array())"
    long = f"IF(length(name) > {SHORT_NAME}, {_HALVES}, array())"
    keyed = names.select("name", "mentions", F.explode(F.expr(f"array_distinct(concat({short}, {long}))")).alias("key"))
    other = keyed.select("key", F.col("name").alias("other"), F.col("mentions").alias("other_mentions"))
    alike = keyed.join(other, "key").where("other_mentions > mentions AND levenshtein(name, other, 1) = 1")
    best = alike.groupBy("name").agg(F.min(F.struct(-F.col("other_mentions"), "other"))["other"].alias("suggested"))
    return names.join(best, "name", "left").select("name", "mentions", F.coalesce("suggested", "name").alias("suggested_name"))
