"""Summaries of the ledger: totals with all their subtotals, and activity in any period from stored sketches."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import utc_date
from ledgerlens.operators.offices import lookup_one_office

#: Registers of a sketch, as a power of two; estimates are off by about 1.6 per cent.
SKETCH_SIZE = 12
SKETCHES = ("documents", "accounts")


def subtotals(postings: DataFrame, offices: DataFrame) -> DataFrame:
    """Postings, documents and debit total by system, office and month, with every subtotal, always apart by currency.

    A posting's office is the reporting code valid at its load time; of several, that with the latest start, then the
    lowest code. all_systems, all_offices and all_months say what a row spans; that column is then null, as is
    the office of postings that have none. Every document is marked where it first comes in each office, in each month
    and at all, so that all totals are sums of one small table of offices and months.
    """
    by = {"all_systems": "asnu_code_fk", "all_offices": "office", "all_months": "month"}
    placed = lookup_one_office(postings, offices, code="office")
    rows = placed.select("asnu_code_fk", "office", F.trunc(utc_date("partition_dt"), "month").alias("month"), F.col("dt_account_currency").alias("currency"), "docum_id", "dt_amount")
    documents = rows.groupBy(*by.values(), "currency", "docum_id").agg(F.count("*").alias("postings"), F.sum("dt_amount").alias("amount"))
    document = ["asnu_code_fk", "docum_id", "currency"]
    first = lambda within, order: F.expr("int(docum_id IS NOT NULL)") * (F.row_number().over(Window.partitionBy(*document, *within).orderBy(*order)) == 1).cast("int")
    # The widest window comes first: its shuffle serves the other two.
    marked = documents.withColumn("in_all", first([], ["office", "month"])).withColumn("in_office", first(["office"], ["month"])).withColumn("in_month", first(["month"], ["office"]))
    sums = [F.sum(c).alias(c) for c in ("postings", "amount", "in_all", "in_office", "in_month")]
    finest = marked.groupBy(*by.values(), "currency").agg(*sums, F.count("docum_id").alias("in_both"))
    selections = [[*chosen, "currency"] for n in range(4) for chosen in combinations(by.values(), n)]
    counted = F.when(F.grouping("office") + F.grouping("month") == 0, F.sum("in_both")).when(F.grouping("office") == 0, F.sum("in_office")).when(F.grouping("month") == 0, F.sum("in_month"))
    return finest.groupingSets(selections, *by.values(), "currency").agg(
        *((F.grouping(column) == 1).alias(flag) for flag, column in by.items()),
        F.sum("postings").alias("postings"), counted.otherwise(F.sum("in_all")).alias("documents"), F.sum("amount").cast("decimal(38,18)").alias("dt_amount_total"),
    ).select(*by, *by.values(), "currency", "postings", "documents", "dt_amount_total")


def daily_sketches(postings: DataFrame) -> DataFrame:
    """One row for each system and load day, with sketches of its documents and of its accounts on either side."""
    sketch = lambda column: F.hll_sketch_agg(F.col(column).cast("string"), SKETCH_SIZE)
    return postings.groupBy("asnu_code_fk", utc_date("partition_dt").alias("load_day")).agg(
        sketch("docum_id").alias("documents"), F.hll_union(sketch("dt_account"), sketch("kt_account")).alias("accounts")
    )


def active_in_periods(sketches: DataFrame, systems: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Estimated documents and accounts of each system in every run of whole months from `first` to `last`.

    Only the daily sketches are read. They are united for each month, then for each period; a period without
    postings has 0 of both.
    """
    union = [F.hll_union_agg(c).alias(c) for c in SKETCHES]
    monthly = sketches.groupBy("asnu_code_fk", F.trunc("load_day", "month").alias("month")).agg(*union)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    spark = sketches.sparkSession
    starts = spark.createDataFrame([(s,) for s in systems], "asnu_code_fk string").withColumn("first_month", F.explode(months))
    periods = starts.withColumn("last_month", F.explode(F.sequence("first_month", F.lit(last), F.expr("INTERVAL 1 MONTH"))))
    found = periods.join(monthly, "asnu_code_fk").where("month BETWEEN first_month AND last_month").groupBy(*periods.columns).agg(*union)
    counts = [F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).alias(c) for c in SKETCHES]
    return periods.join(found, periods.columns, "left").select(*periods.columns, *counts)
