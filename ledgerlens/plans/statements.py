"""Statements over the whole ledger: turnovers, completeness of delivery, and phrases that no rule knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import utc_date

# Three successive words between single plain spaces, found at each word's start.
PHRASE = r"(?<![^ ])(?=([^ ]+ [^ ]+ [^ ]+))"


def turnover_statement(postings: DataFrame) -> DataFrame:
    """Monthly opening balance, turnovers and closing balance per system, account and currency.

    A posting debits its debit account and credits its credit account; copies (equal system and id_pk)
    count once, a side without an account is left out and a missing amount is 0. Balances run over the
    monthly sums, so no window holds more than the months of one account.
    """
    columns = ["asnu_code_fk", "id_pk", "partition_dt"]
    sides = [f"{side}_{name}" for side in ("dt", "kt") for name in ("account", "account_currency", "amount")]
    entries = postings.select(*columns, *sides).dropDuplicates(["asnu_code_fk", "id_pk"]).select(
        "asnu_code_fk",
        F.trunc(utc_date("partition_dt"), "month").alias("month"),
        F.expr(
            "inline(array("
            "struct(dt_account AS account, dt_account_currency AS currency, coalesce(dt_amount, 0BD) AS debit, 0BD AS credit),"
            "struct(kt_account AS account, kt_account_currency AS currency, 0BD AS debit, coalesce(kt_amount, 0BD) AS credit)))"
        ),
    )
    account = ["asnu_code_fk", "account", "currency"]
    exact = "decimal(38,18)"
    debit, credit = F.col("debit").cast(exact), F.col("credit").cast(exact)
    monthly = entries.where("account IS NOT NULL").groupBy(*account, "month").agg(
        F.sum(debit).alias("debit_turnover"), F.sum(credit).alias("credit_turnover"), F.sum(F.when(debit != 0, debit).otherwise(-credit)).alias("net")
    )
    months = Window.partitionBy(*account).orderBy("month")
    earlier = F.sum("net").over(months.rowsBetween(Window.unboundedPreceding, -1))
    return monthly.select(
        *account,
        "month",
        F.coalesce(earlier, F.lit(0).cast(exact)).alias("opening_balance"),
        "debit_turnover",
        "credit_turnover",
        F.sum("net").over(months.rowsBetween(Window.unboundedPreceding, 0)).alias("closing_balance"),
    )


def arrival_completeness(postings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How many of each load month's postings had arrived by each delivery day, and their share of the month.

    Both inputs carry asnu_code_fk and id_pk. A posting counts once and arrives with its earliest arrival;
    those that never arrived form a last row without a day.
    """
    key = ["asnu_code_fk", "id_pk"]
    loaded = postings.groupBy(*key).agg(F.trunc(utc_date(F.min("partition_dt")), "month").alias("load_month"))
    first = arrivals.groupBy(*key).agg(utc_date(F.min("arrived_at")).alias("arrival_day"))
    month = ["asnu_code_fk", "load_month"]
    daily = loaded.join(first, key, "left").groupBy(*month, "arrival_day").agg(F.count("*").alias("arrived"))
    whole = Window.partitionBy(*month)
    days = whole.orderBy(F.col("arrival_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("arrived_so_far", F.sum("arrived").over(days)).withColumn(
        "share", F.col("arrived_so_far") / F.sum("arrived").over(whole)
    )


def purpose_phrases(postings: DataFrame) -> DataFrame:
    """Postings, documents and debit total of each three-word phrase in the purposes, per system.

    Words are separated by one plain space; two spaces in a row interrupt a phrase. Copies count once,
    and so does a phrase that a purpose repeats.
    """
    phrases = F.array_distinct(F.regexp_extract_all("payment_purpose", F.lit(PHRASE), F.lit(1)))
    return (
        postings.select("asnu_code_fk", "id_pk", "docum_id", "dt_amount", "payment_purpose")
        .dropDuplicates(["asnu_code_fk", "id_pk"])
        .select("asnu_code_fk", "docum_id", "dt_amount", F.explode(phrases).alias("phrase"))
        .groupBy("asnu_code_fk", "phrase")
        .agg(F.count("*").alias("postings"), F.countDistinct("docum_id").alias("documents"), F.sum("dt_amount").alias("dt_amount_total"))
    )
