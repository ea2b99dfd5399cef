"""Gapless row numbers over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers, about.
ROWS_PER_BUCKET = 200_000


def with_row_numbers(df: DataFrame, keys: list[str], name: str = "row_number") -> DataFrame:
    """Add a number from 0 to every row, the same for the same rows however they are partitioned.

    Rows are dealt to buckets by a hash of `keys`, numbered in a bucket by the keys, and shifted by the
    sizes of the buckets before. Rows equal in all keys may swap numbers, so name enough columns to tell rows
    apart. Only the bucket sizes are gathered, one for every ROWS_PER_BUCKET rows.
    """
    buckets = 1 + df.count() // ROWS_PER_BUCKET
    dealt = df.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("__bucket").agg(F.count("*").alias("__rows")).select("__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("__bucket").orderBy(*keys)
    return (
        dealt.withColumn("__place", F.row_number().over(inside))
        .join(F.broadcast(starts), "__bucket")
        .withColumn(name, F.col("__start") + F.col("__place") - 1)
        .drop("__bucket", "__place", "__start")
    )
