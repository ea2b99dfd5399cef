"""Scoping postings by source system and report period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.periods import Period, utc_date, utc_midnight

COLLECTION = "document_collection"
LOAD_TS = "partition_dt"


def for_system(df: DataFrame, system: str) -> DataFrame:
    """Rows whose stored system code equals `system` exactly (no trimming or case folding)."""
    return df.filter(F.col("asnu_code_fk") == F.lit(system))


def in_period(df: DataFrame, period: Period) -> DataFrame:
    """Rows loaded from the period's first day 00:00 to its last day 00:00 UTC, inclusive.

    The bounds are typed timestamp literals, so the filter reaches the Parquet scan.
    """
    return df.filter(period.contains(LOAD_TS))


def scoped(df: DataFrame, system: str, period: Period) -> DataFrame:
    """Postings of one system within one period."""
    return in_period(for_system(df, system), period)


def with_collection(df: DataFrame) -> DataFrame:
    return df.filter(F.col(COLLECTION).isNotNull())


def without_collection(df: DataFrame) -> DataFrame:
    return df.filter(F.col(COLLECTION).isNull())


def split_on_collection(df: DataFrame) -> DataFrame:
    """Label each posting as grouped (has a collection) or ungrouped."""
    return df.withColumn("has_collection", F.col(COLLECTION).isNotNull())


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def scoped_by_month(
    df: DataFrame,
    system: str,
    first: dt.date,
    last: dt.date,
    column: str = "report_month",
    months: list[dt.date] | None = None,
) -> DataFrame:
    """Postings of one system tagged with the calendar month whose period holds them.

    Each month is its own period: first day 00:00 to last day 00:00 UTC, so
    rows loaded after midnight on a month's last day belong to no month. The
    month becomes an ordinary column that every later grouping and join keys on,
    which lets one plan build all monthly reports at once. `months`, if given,
    keeps only those months (first days).
    """
    overall = Period(month_start(first), month_end(last))
    month = F.trunc(utc_date(LOAD_TS), "month")
    out = (
        in_period(for_system(df, system), overall)
        .withColumn(column, month)
        .filter(F.col(LOAD_TS) <= utc_midnight(F.last_day(F.col(column))))
    )
    return out if months is None else out.filter(F.col(column).isin(list(months)))
