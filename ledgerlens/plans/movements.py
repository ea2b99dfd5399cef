"""How money moves between accounts: circles of payments, and bursts of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.running import same_keys

BOOK = ["asnu_code_fk", "currency"]


def payment_circles(postings: DataFrame) -> DataFrame:
    """Circles of three accounts: (system, currency, account_1 to account_3, postings, amount).

    A leg is all postings of one system and currency from one account to another, if their debit amounts come to
    more than 0. account_1 is the first of a circle's accounts in code point order, amount its smallest leg. Each
    circle is built from its account with the fewest legs, so an account that pays everybody is never the middle
    of a join.
    """
    legs = (
        postings.where("dt_account IS NOT NULL AND kt_account IS NOT NULL AND dt_account != kt_account")
        .groupBy("asnu_code_fk", F.col("dt_account_currency").alias("currency"), F.col("dt_account").alias("payer"), F.col("kt_account").alias("payee"))
        .agg(F.count("*").alias("postings"), F.sum(F.expr("coalesce(dt_amount, 0BD)").cast("decimal(38,18)")).alias("amount"))
        .where("amount > 0")
    )
    ends = legs.select(*BOOK, F.explode(F.array("payer", "payee")).alias("account"))
    busy = ends.groupBy(*BOOK, "account").agg(F.count("*").alias("legs"))
    ranked = legs
    for end in ("payer", "payee"):
        at = same_keys("l", "r", BOOK) & F.expr(f"l.{end} = r.account")
        ranked = ranked.alias("l").join(busy.alias("r"), at).select("l.*", F.struct(F.col("r.legs").alias("legs"), F.col("r.account").alias("account")).alias(f"{end}_rank"))
    # The middle pays one account and is paid by another; both have more legs, or as many and a later number.
    out, back = ranked.where("payer_rank < payee_rank").alias("l"), ranked.where("payee_rank < payer_rank").alias("r")
    bent = out.join(back, same_keys("l", "r", BOOK) & F.expr("l.payer = r.payee AND l.payee != r.payer")).select(
        *(F.col(f"l.{c}") for c in BOOK), F.col("l.payer").alias("middle"), F.col("l.payee").alias("next"), F.col("r.payer").alias("last"),
        F.expr("l.postings + r.postings").alias("postings"), F.expr("least(l.amount, r.amount)").alias("amount"),
    )
    closed = bent.alias("l").join(legs.alias("r"), same_keys("l", "r", BOOK) & F.expr("l.next = r.payer AND l.last = r.payee"))
    turned = "CASE least(middle, next, last) WHEN middle THEN array(middle, next, last) WHEN next THEN array(next, last, middle) ELSE array(last, middle, next) END"
    return closed.select(
        *(F.col(f"l.{c}") for c in BOOK), F.expr(turned).alias("circle"), F.expr("l.postings + r.postings").alias("postings"), F.expr("least(l.amount, r.amount)").alias("amount")
    ).select(*BOOK, *(F.col("circle")[i].alias(f"account_{i + 1}") for i in range(3)), "postings", "amount")


def activity_bursts(postings: DataFrame, hours: int = 24, least: int = 3) -> DataFrame:
    """Longest runs of an account's postings that each come less than `hours` after the one before.

    Returns (system, account, burst_start, burst_end, postings, counterparties) for runs of `least` or more. A posting
    is an activity of both its accounts at its value date, and one activity if both are the same; counterparties
    counts the different accounts on the other side. Late postings belong to the burst of their value date.
    """
    slot = f"unix_micros(value_date) - pmod(unix_micros(value_date), {hours * 3_600_000_000})"
    activities = postings.where("value_date IS NOT NULL").select(
        "asnu_code_fk", "value_date", F.expr(slot).alias("slot"),
        F.expr(
            "inline(IF(dt_account = kt_account, array(struct(dt_account AS account, kt_account AS other)),"
            " array(struct(dt_account AS account, kt_account AS other), struct(kt_account AS account, dt_account AS other))))"
        ),
    ).where("account IS NOT NULL")
    account = ["asnu_code_fk", "account"]
    # Activities of one slot are always less than `hours` apart, so a burst is made of whole slots, which are few.
    slots = activities.groupBy(*account, "slot").agg(F.min("value_date").alias("first"), F.max("value_date").alias("last"), F.count("*").alias("postings"))
    in_order = Window.partitionBy(*account).orderBy("slot")
    begins = F.expr(f"IF(before IS NULL OR first >= before + INTERVAL {hours} HOURS, first, NULL)")
    chained = slots.withColumn("before", F.lag("last").over(in_order)).withColumn("burst_start", F.max(begins).over(in_order))
    whole = Window.partitionBy(*account, "burst_start")
    bursts = chained.select(*account, "slot", "burst_start", F.max("last").over(whole).alias("burst_end"), F.sum("postings").over(whole).alias("postings"))
    found = activities.alias("l").join(bursts.where(F.col("postings") >= least).alias("r"), same_keys("l", "r", [*account, "slot"]))
    return found.groupBy(*(F.col(f"r.{c}") for c in account), "burst_start", "burst_end", "postings").agg(F.countDistinct("other").alias("counterparties"))
