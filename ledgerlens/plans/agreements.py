"""The history of each agreement's terms, learned from the postings that state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import utc_date

TERMS = ["agreement_date", "agreement_date_close", "agreement_type"]
AGREEMENT = ["asnu_code_fk", "agreement_id"]


def terms_history(postings: DataFrame) -> DataFrame:
    """One row for each system, agreement and longest run of days with equal terms: valid_from, valid_to and the terms.

    Each side of a posting that names an agreement states its terms on the posting's UTC load day; null is a term
    like any other. If a day has several statements, the highest id_pk holds, and its debit side. valid_to is the
    day before the next run begins, and 9999-12-31 for the last one. Statements are reduced to one a day before
    they are ordered, so an agreement on very many postings is no burden.
    """
    sides = ", ".join(
        f"struct({rank} AS rank, {s}_agreement_id_ek AS agreement_id, {s}_agreement_date AS agreement_date,"
        f" {s}_agreement_date_close AS agreement_date_close, {s}_agreement_type AS agreement_type)"
        for rank, s in ((1, "dt"), (0, "kt"))
    )
    stated = postings.select("asnu_code_fk", "id_pk", utc_date("partition_dt").alias("valid_from"), F.expr(f"inline(array({sides}))"))
    latest = F.max(F.struct("id_pk", "rank", F.struct(*TERMS).alias("terms")))["terms"].alias("terms")
    daily = stated.where("agreement_id IS NOT NULL").groupBy(*AGREEMENT, "valid_from").agg(latest)
    days = Window.partitionBy(*AGREEMENT).orderBy("valid_from")
    begins = daily.withColumn("before", F.lag("terms").over(days)).where("before IS NULL OR NOT before <=> terms")
    until = F.coalesce(F.date_sub(F.lead("valid_from").over(days), 1), F.lit("9999-12-31").cast("date"))
    return begins.select(*AGREEMENT, "valid_from", until.alias("valid_to"), "terms.*")


def with_terms(df: DataFrame, history: DataFrame, agreement: str, day: str) -> DataFrame:
    """Add the terms that `history` has for the column `agreement` on the date `day`; rows without any stay, with nulls.

    `df` has the system in asnu_code_fk. The new columns are named as in the history, with `known_` before them.
    """
    known = history.select(*(F.col(c).alias(f"known_{c}") for c in history.columns))
    holds = F.expr(f"asnu_code_fk = known_asnu_code_fk AND {agreement} = known_agreement_id AND {day} BETWEEN known_valid_from AND known_valid_to")
    return df.join(known, holds, "left").drop("known_asnu_code_fk", "known_agreement_id")
