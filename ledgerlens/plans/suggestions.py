"""Suggestions for postings that lack an agreement, learned from postings whose agreement is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What two sides have in common when one suggests the other's agreement.
EVIDENCE = {"collection": ["document_collection"], "account_and_party": ["account", "subject_name"], "party": ["subject_name"]}


def _sides(postings: DataFrame, known: bool) -> DataFrame:
    """Distinct sides with (or without) an agreement, once for each kind of evidence that they offer.

    `key` holds the kind of evidence and its columns; the columns of other kinds are null in it.
    """
    sides = [
        F.struct(
            F.col(f"{side}_account").alias("account"),
            F.col(f"{side}_subject_name").alias("subject_name"),
            F.col(f"{side}_agreement_id_ek").alias("agreement_id"),
        )
        for side in ("dt", "kt")
    ]
    rows = postings.select("id_pk", "document_collection", F.inline(F.array(*sides)))
    rows = rows.filter(F.col("agreement_id").isNotNull() if known else F.col("agreement_id").isNull()).distinct()
    used = ["document_collection", "account", "subject_name"]
    keys = [
        F.when(
            F.expr(" AND ".join(f"{c} IS NOT NULL" for c in columns)),
            F.struct(F.lit(kind).alias("evidence"), *[(F.col(c) if c in columns else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in used]),
        )
        for kind, columns in EVIDENCE.items()
    ]
    return rows.select("id_pk", "agreement_id", F.explode(F.array_compact(F.array(*keys))).alias("key"))


def suggest_agreements(postings: DataFrame, lacking: DataFrame) -> DataFrame:
    """The likeliest agreement for each of the `lacking` postings that has anything in common with known ones.

    For each kind of evidence, a side is compared with the sides of `postings` that share its key and have an
    agreement. `share` is the part of those that has the suggested one, after one more has been added to the
    others, so that a single match does not look certain; `matches` counts the sides that have it. The largest
    share wins, then more matches, then the smaller agreement id. Copies of a posting count once.
    """
    counts = _sides(postings, known=True).groupBy("key", "agreement_id").agg(F.count(F.lit(1)).alias("matches"))
    best = counts.groupBy("key").agg(
        F.max(F.struct("matches", (-F.col("agreement_id")).alias("last"), "agreement_id")).alias("best"), F.sum("matches").alias("all")
    )
    share = F.col("best.matches") / (F.col("all") + 1)
    found = _sides(lacking, known=False).join(best, "key").select(
        "id_pk", F.struct(share.alias("share"), "best.matches", "best.last", "best.agreement_id", "key.evidence").alias("best")
    )
    top = found.groupBy("id_pk").agg(F.max("best").alias("best"))
    return top.select("id_pk", "best.agreement_id", "best.evidence", "best.matches", F.round("best.share", 4).alias("share"))
