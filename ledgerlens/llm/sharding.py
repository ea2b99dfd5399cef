"""A reproducible shuffle of a table into shards, with computable places.

A Feistel permutation maps each row number to a position among all rows. Position p is
slot p div shards of shard p mod shards, so shards differ by one row at most, and where
any row goes can be computed from its number, the row count and the seed alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.numbering import with_row_numbers

ROUNDS = 6


def shuffled_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (from 0, gapless in each shard) to every row of `df`.

    `keys` tell rows apart and fix their numbers; null keys are fine, and rows equal in all keys may swap
    places. The same rows, seed and shard count always give the same places. An empty table stays empty.
    """
    numbered = with_row_numbers(df, keys, "__number")
    rows = df.count()
    position = permuted("__number", rows, seed, walks=_longest_walk(df.sparkSession, rows, seed))
    return (
        numbered.withColumn("__position", F.expr(position))
        .withColumn("shard", (F.col("__position") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__position") / shards).cast("long"))
        .drop("__number", "__position")
    )


def permuted(number: str, rows: int, seed: int, walks: int) -> str:
    """SQL for the position of a row number in a permutation of 0 to rows - 1.

    The network permutes a slightly larger grid; a result outside the table goes through it again (cycle
    walking), `walks` times at most.
    """
    return f"aggregate(sequence(1, {walks}), {_network(number, rows, seed)}, (p, w) -> IF(p < {rows}, p, {_network('p', rows, seed)}))"


def _network(number: str, rows: int, seed: int) -> str:
    """SQL for one pass of the Feistel network over a grid of about as many cells as rows.

    Rounds take turns to shift the row and the column of a cell by a hash of the other.
    """
    height = max(1, math.isqrt(max(0, rows - 1)) + 1)
    width = max(1, -(-rows // height))
    shift = lambda of, size: f"pmod(xxhash64({of}, i, {seed}L), {size}L)"
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('y', CAST({number} AS BIGINT) div {width}L, 'x', CAST({number} AS BIGINT) % {width}L), (s, i) -> IF(i % 2 = 1,"
        f" named_struct('y', (s.y + {shift('s.x', height)}) % {height}L, 'x', s.x),"
        f" named_struct('y', s.y, 'x', (s.x + {shift('s.y', width)}) % {width}L)), s -> s.y * {width}L + s.x)"
    )


def _longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """How often a number must pass the network again at most, found from the few cells outside the table.

    Every walk leads through such cells only, and there are no more of them than the root of the row count.
    Each pass brings some of them into the table, until only those are left that no row ever reaches.
    """
    height = max(1, math.isqrt(max(0, rows - 1)) + 1)
    cells = height * max(1, -(-rows // height))
    outside, walks = spark.range(rows, cells).toDF("p"), 1
    left = cells - rows
    while rows and left:
        outside = outside.select(F.expr(_network("p", rows, seed)).alias("p")).where(F.col("p") >= rows)
        before, left, walks = left, outside.count(), walks + 1
        if left == before:
            break
    return walks
