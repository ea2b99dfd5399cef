"""Linking postings within collections.

Every operator here is an aggregation or an equi-join on a composite key, never
a window over a whole collection: one collection can hold a large share of all
rows, and aggregations combine map-side before the shuffle while adaptive
execution can split a skewed join partition. A window cannot be split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sides import AGREEMENT_FIELDS, side_view

COLLECTION = "document_collection"
LOAD_TS = "partition_dt"

# Checked rows broadcast to the pairing join at most; beyond it the pairing is
# spread over hash blocks of the checked rows.
MAX_BROADCAST_CHECKS = 200_000
# Parts the main rows are dealt into when the checked rows are too many to broadcast.
MAIN_PARTS = 64


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that is smallest under `order`, then under all its values.

    Null keys form one group. Written as `min(struct(...))` so that a hot key
    (such as all null document ids) is reduced map-side before the shuffle, and
    the choice is the same whatever the input order or partitioning.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(F.struct(*order).alias("__order"), *payload)
    first = df.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return first.selectExpr(*keys, "__first.*").selectExpr(*df.columns)


def one_per_document(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One posting per docum_id (nulls one group): the lowest id_pk."""
    return keep_first(df, [*by, "docum_id"], [F.col("id_pk")])


def group_maxima(seeds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Largest debit and largest credit agreement id per collection, each on its own; nulls ignored."""
    return seeds.groupBy(*by, COLLECTION).agg(
        F.max("dt_agreement_id_ek").alias("max_dt_agreement_id"),
        F.max("kt_agreement_id_ek").alias("max_kt_agreement_id"),
    )


def agreement_donors(scope: DataFrame, maxima: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(posting, side) pairs whose agreement id equals the collection's maximum on that side.

    An equi-join on (collection, side, agreement id): the key spreads a large
    collection over its agreements, and null ids or collections never match.
    """
    sides = side_view(scope, keep=[*by, "id_pk", COLLECTION, LOAD_TS]).filter(F.col("agreement_id").isNotNull())
    maxima_long = maxima.select(
        *by,
        COLLECTION,
        F.inline(
            F.array(
                F.struct(F.lit("dt").alias("side"), F.col("max_dt_agreement_id").alias("agreement_id")),
                F.struct(F.lit("kt").alias("side"), F.col("max_kt_agreement_id").alias("agreement_id")),
            )
        ),
    ).filter(F.col("agreement_id").isNotNull())
    return sides.join(maxima_long, [*by, COLLECTION, "side", "agreement_id"], "inner")


def donor_columns(donors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Donors renamed for attaching: donor_id_pk, donor_side, donor_<field>."""
    return donors.select(
        *by,
        COLLECTION,
        LOAD_TS,
        F.col("id_pk").alias("donor_id_pk"),
        F.col("side").alias("donor_side"),
        *[F.col(name).alias(f"donor_{name}") for name, _ in AGREEMENT_FIELDS],
    )


def best_donors(donors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The one donor per (collection, load day) that one-per-document de-duplication would keep.

    Order: larger agreement id, debit before credit, lower donor id_pk. Choosing
    it before attaching keeps the join one-to-one instead of many-to-many.
    """
    named = donor_columns(donors, by)
    order = [
        -F.col("donor_agreement_id"),
        F.when(F.col("donor_side") == "dt", F.lit(0)).otherwise(F.lit(1)),
        F.col("donor_id_pk"),
    ]
    return keep_first(named, [*by, COLLECTION, LOAD_TS], order)


def attach_donors(linked: DataFrame, donors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inner join of linked postings to donors of the same collection and exact load timestamp."""
    return linked.join(donors, [*by, COLLECTION, LOAD_TS], "inner")


def having_companion(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with at least one row of `others` on equal keys (null keys never match)."""
    return df.join(others.select(*keys), list(keys), "left_semi").select(*df.columns)


def _key_conditions(keys: Sequence[str], by: Sequence[str], prefix: str) -> Column:
    differ = [F.col(k) != F.col(f"{prefix}{k}") for k in keys]
    same = [F.col(b) == F.col(f"{prefix}{b}") for b in by]
    return reduce(lambda a, b: a & b, [*same, *differ])


def unrelated_fanout(
    main: DataFrame,
    checked: DataFrame,
    keys: Sequence[str] = (COLLECTION, LOAD_TS),
    by: Sequence[str] = (),
    total: int | None = None,
) -> DataFrame:
    """Pairs each main row would form with checked rows differing in every key, without forming them.

    By inclusion-exclusion over two keys (g, d): C - Cg - Cd + Cgd, from four
    aggregates joined back on equal keys. Adds `__pairs`.
    """
    g, d = keys
    per = {
        "__cg": checked.groupBy(*by, g).agg(F.count(F.lit(1)).alias("__cg")),
        "__cd": checked.groupBy(*by, d).agg(F.count(F.lit(1)).alias("__cd")),
        "__cgd": checked.groupBy(*by, g, d).agg(F.count(F.lit(1)).alias("__cgd")),
    }
    out = main
    if by:
        out = out.join(checked.groupBy(*by).agg(F.count(F.lit(1)).alias("__c")), list(by), "left")
    else:
        n = checked.count() if total is None else total
        out = out.withColumn("__c", F.lit(n).cast("long"))
    out = out.join(per["__cg"], [*by, g], "left").join(per["__cd"], [*by, d], "left").join(per["__cgd"], [*by, g, d], "left")
    pairs = (
        F.coalesce(F.col("__c"), F.lit(0))
        - F.coalesce(F.col("__cg"), F.lit(0))
        - F.coalesce(F.col("__cd"), F.lit(0))
        + F.coalesce(F.col("__cgd"), F.lit(0))
    )
    return out.withColumn("__pairs", pairs).drop("__c", "__cg", "__cd", "__cgd")


def pair_with_unrelated(
    main: DataFrame,
    checked: DataFrame,
    keys: Sequence[str] = (COLLECTION, LOAD_TS),
    by: Sequence[str] = (),
    prefix: str = "check_",
    broadcast_limit: int = MAX_BROADCAST_CHECKS,
) -> DataFrame:
    """Left theta-join: each main row once per checked row that differs in every key, or once with nulls.

    `checked` holds the columns to attach (keys, `by` and any payload); they come
    out with `prefix`. The output size is quadratic in the worst case, as the
    pairing demands. Up to `broadcast_limit` checked rows are broadcast to a
    nested-loop join. Beyond that the checked rows are hashed into blocks of
    about that size and the main rows into MAIN_PARTS parts; every part meets every
    block in a task of its own, with the same residual. Main rows without any
    partner are added back from the fan-out counts.
    """
    renamed = checked.select(*[F.col(c).alias(f"{prefix}{c}") for c in checked.columns])
    n = checked.count()
    cond = _key_conditions(keys, by, prefix)
    if n <= broadcast_limit:
        return main.join(F.broadcast(renamed), cond, "left")
    blocks = math.ceil(n / broadcast_limit)
    blocked = renamed.withColumn("__check_block", F.pmod(F.xxhash64(*renamed.columns), F.lit(blocks))).withColumn(
        "__check_part", F.explode(F.sequence(F.lit(0), F.lit(MAIN_PARTS - 1)))
    )
    spread = main.withColumn("__part", F.pmod(F.xxhash64("id_pk"), F.lit(MAIN_PARTS))).withColumn(
        "__block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    same_cell = (F.col("__block") == F.col("__check_block")) & (F.col("__part") == F.col("__check_part"))
    paired = spread.join(blocked, same_cell & cond, "inner").drop("__block", "__part", "__check_block", "__check_part")
    lonely = (
        unrelated_fanout(main, checked, keys, by, total=n)
        .filter(F.col("__pairs") == 0)
        .drop("__pairs")
    )
    for field in renamed.schema.fields:
        lonely = lonely.withColumn(field.name, F.lit(None).cast(field.dataType))
    return paired.unionByName(lonely)
