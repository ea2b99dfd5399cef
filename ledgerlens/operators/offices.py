"""Effective-dated office lookup.

The office dimension is keyed by (usl_div_sk, usl_div_dp_code) and valid from
start_date 00:00 to end_date 00:00 UTC inclusive; a null bound never matches.
It is a small, fixed table: it is broadcast after a bounded row count, and
joined by sort-merge on its keys if it ever outgrows the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.periods import utc_midnight
from ledgerlens.schemas import ID

MAX_BROADCAST_OFFICES = 100_000


def _is_small(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def office_versions(offices: DataFrame, code: str = "filial_code", limit: int = MAX_BROADCAST_OFFICES) -> DataFrame:
    """Office rows as lookup entries: key, validity as UTC timestamps, and the reporting code."""
    versions = offices.select(
        F.col("usl_div_sk").cast(ID).alias("__office_sk"),
        F.col("usl_div_dp_code").alias("__office_dp"),
        utc_midnight("start_date").alias("__office_from"),
        utc_midnight("end_date").alias("__office_to"),
        F.col("start_date").alias("__office_start"),
        F.col("filial_code_fk").alias(code),
    )
    return F.broadcast(versions) if _is_small(offices, limit) else versions


def _matches(at: str):
    return (
        (F.col("docum_filial_ek") == F.col("__office_sk"))
        & (F.col("docum_filial_dp_code") == F.col("__office_dp"))
        & F.col(at).between(F.col("__office_from"), F.col("__office_to"))
    )


def lookup_effective(df: DataFrame, offices: DataFrame, at: str = "partition_dt", code: str = "filial_code") -> DataFrame:
    """Left join to every office version valid at `at`; unmatched rows stay once, overlaps repeat rows."""
    versions = office_versions(offices, code)
    joined = df.join(versions, _matches(at), "left")
    return joined.drop("__office_sk", "__office_dp", "__office_from", "__office_to", "__office_start")


def lookup_one_office(df: DataFrame, offices: DataFrame, at: str = "partition_dt", code: str = "filial_code") -> DataFrame:
    """Left join to at most one valid office version: latest start_date, then lowest code.

    The winner depends only on (key, timestamp), so it is resolved once per
    distinct (key, timestamp) of the input and joined back by equality; input
    rows are never collapsed, so repeated rows stay repeated.
    """
    keys = ["docum_filial_ek", "docum_filial_dp_code", at]
    points = df.select(*keys).dropna().distinct()
    versions = office_versions(offices, code)
    candidates = points.join(versions, _matches(at), "inner")
    winners = candidates.groupBy(*keys).agg(
        F.min(F.struct((-F.unix_date("__office_start")).alias("o"), F.col(code).alias("c"))).getField("c").alias(code)
    )
    return df.join(winners, keys, "left")


def unmatched_offices(df: DataFrame, offices: DataFrame, at: str = "partition_dt") -> DataFrame:
    """Rows with no valid office version, with reason 'no_key' (key pair unknown) or 'not_valid'."""
    versions = office_versions(offices, "__code")
    known = versions.select(F.col("__office_sk").alias("__known_sk"), F.col("__office_dp").alias("__known_dp")).distinct()
    same_key = (F.col("docum_filial_ek") == F.col("__known_sk")) & (F.col("docum_filial_dp_code") == F.col("__known_dp"))
    unmatched = df.join(versions, _matches(at), "left_anti").join(known, same_key, "left")
    reason = F.when(F.col("__known_sk").isNull(), F.lit("no_key")).otherwise(F.lit("not_valid"))
    return unmatched.withColumn("reason", reason).drop("__known_sk", "__known_dp")


def overlapping_versions(offices: DataFrame) -> DataFrame:
    """Unordered pairs of versions of one key whose [start, end] ranges share a day; null end overlaps nothing."""
    cols = ["usl_div_sk", "usl_div_dp_code", "filial_code_fk", "start_date", "end_date", "usl_div_code", "usl_div_name"]
    a = offices.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = offices.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    a_row = F.struct(*[F.col(f"a_{c}") for c in ["filial_code_fk", "start_date", "end_date", "usl_div_code", "usl_div_name"]])
    b_row = F.struct(*[F.col(f"b_{c}") for c in ["filial_code_fk", "start_date", "end_date", "usl_div_code", "usl_div_name"]])
    pairs = a.join(
        b,
        (F.col("a_usl_div_sk") == F.col("b_usl_div_sk"))
        & (F.col("a_usl_div_dp_code") == F.col("b_usl_div_dp_code"))
        & (a_row < b_row),
        "inner",
    )
    start = F.greatest("a_start_date", "b_start_date")
    end = F.least("a_end_date", "b_end_date")
    overlapping = pairs.filter(F.col("a_end_date").isNotNull() & F.col("b_end_date").isNotNull() & (start <= end))
    return overlapping.select(
        F.col("a_usl_div_sk").alias("usl_div_sk"),
        F.col("a_usl_div_dp_code").alias("usl_div_dp_code"),
        F.least("a_filial_code_fk", "b_filial_code_fk").alias("filial_code_a"),
        F.greatest("a_filial_code_fk", "b_filial_code_fk").alias("filial_code_b"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
    )
