"""Streamed ledger jobs over a folder of tables, each run until all available postings are processed.

Every job keeps its checkpoint and output in `folder`, by default a fresh work folder under the
session's checkpoint folder. Called again with the same folder, a job resumes where its last run
ended: it takes only postings that no earlier run took, and neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens import schemas
from ledgerlens.functions.accounts import either_side_in, either_side_not_in
from ledgerlens.functions.periods import Period, parse_period
from ledgerlens.operators.assembly import combine, flagged_side_has_agreement
from ledgerlens.operators.linking import best_donors
from ledgerlens.operators.rules import PurposeFilter, rules_for
from ledgerlens.operators.scope import COLLECTION, LOAD_TS, with_collection
from ledgerlens.plans.audits import bag_changes
from ledgerlens.plans.branches import (
    checked_rows,
    collection_donors,
    directly_listed_postings,
    linked_candidates,
    linked_postings,
    purpose_postings,
)
from ledgerlens.plans.reports import finish_report
from ledgerlens.profiles import EKP, EKS, MaskProfile
from ledgerlens.sources.readers import LedgerSources, read_offices, read_rules
from ledgerlens.sources.writers import ensure_checkpoint_dir, work_folder
from ledgerlens.streaming import streams as st

START, END = "2023-04-01", "2024-09-30"
PERIOD = parse_period(START, END)


def _stream(spark: SparkSession, data_dir: str, profile: MaskProfile = EKS) -> DataFrame:
    return st.postings_stream(spark, LedgerSources.in_folder(data_dir).postings[profile.system])


def _append(spark: SparkSession, stream: DataFrame, name: str, folder: str | None) -> DataFrame:
    folder = folder or work_folder(spark, name)
    return st.append_stream(stream, os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))


def scope_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Scoped 9000 postings, emitted as they arrive."""
    return _append(spark, st.scope_rows(_stream(spark, data_dir), EKS, PERIOD), "scope-stream", folder)


def main_postings_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Scoped 9000 postings touching a main account, main sides flagged, as they arrive."""
    return _append(spark, st.main_rows(_stream(spark, data_dir), EKS, PERIOD), "main-stream", folder)


def rule_match_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Scoped 9000 postings matching an included rule, as they arrive."""
    rules = read_rules(spark, LedgerSources.in_folder(data_dir).rules)
    purpose = PurposeFilter.from_rules(rules_for(rules, EKS.system))
    return _append(spark, st.rule_rows(_stream(spark, data_dir), EKS, PERIOD, purpose), "rule-stream", folder)


def office_lookup_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Scoped 9000 postings with their valid office versions, as they arrive."""
    offices = read_offices(spark, LedgerSources.in_folder(data_dir).offices)
    return _append(spark, st.office_rows(_stream(spark, data_dir), offices, EKS, PERIOD), "office-stream", folder)


def daily_scope_counts_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Scoped 9000 postings per load day, kept current as rows (late ones included) arrive."""
    counts = st.daily_counts(_stream(spark, data_dir), EKS, PERIOD)
    return st.kept_current(counts, ["load_day"], folder or work_folder(spark, "daily-counts"))


def collection_maxima_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-collection largest agreement ids, kept current as postings arrive."""
    maxima = st.collection_maxima(_stream(spark, data_dir), EKS, PERIOD)
    return st.kept_current(maxima, ["document_collection"], folder or work_folder(spark, "collection-maxima"))


def document_dedup_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One posting per document, the lowest id_pk seen, kept current whatever the arrival order."""
    first = st.first_per_document(_stream(spark, data_dir), EKS, PERIOD)
    return st.kept_current(first, ["docum_id"], folder or work_folder(spark, "document-dedup"))


LANDED = StructType([*schemas.POSTINGS.fields, StructField(st.BATCH, LongType())])



def report_branches(scope: DataFrame, candidates: DataFrame, profile: MaskProfile, purpose: PurposeFilter) -> DataFrame:
    """The branches of the 6000 or the scalable 9000 report for `candidates`, with donors and checks from `scope`."""
    if profile.system == EKP.system:
        return combine(
            linked_postings(scope, profile, seed_main=True, candidates=candidates),
            purpose_postings(scope, profile, purpose, candidates=candidates),
        )
    return flagged_side_has_agreement(
        combine(
            directly_listed_postings(candidates, profile, purpose, checks=checked_rows(scope, profile)).drop("branch"),
            linked_postings(scope, profile, seed_main=False, candidates=candidates),
        )
    )


def documents_to_revise(earlier: DataFrame, fresh: DataFrame, profile: MaskProfile) -> DataFrame:
    """The documents whose report rows can differ once `fresh` postings join the `earlier` ones.

    These are the fresh postings' own documents, those of linked postings whose donor changed, and those of
    main postings that share a collection and load timestamp with a fresh posting that decides on them (a
    check in the 9000 report; a companion where a profile's main and linked lists overlap).
    """
    keys = [COLLECTION, LOAD_TS]
    before = earlier.join(fresh.select(COLLECTION).dropna().distinct(), COLLECTION, "left_semi")
    old, new = (
        best_donors(collection_donors(rows, profile, seed_main=profile.system == EKP.system))
        for rows in (before, before.unionByName(fresh))
    )
    revised = [fresh, linked_candidates(before, profile).join(bag_changes(old, new), keys, "left_semi")]
    if profile.system == EKS.system:
        deciding = checked_rows(fresh, profile)
    else:
        deciding = fresh.filter(either_side_not_in(profile.linked)) if profile.lists_overlap() else None
    if deciding is not None:
        revised.append(before.filter(either_side_in(profile.main)).join(deciding, keys, "left_semi"))
    return combine(*[rows.select("docum_id") for rows in revised]).distinct()


def linked_report_stream(
    stream: DataFrame,
    offices: DataFrame,
    rules: DataFrame,
    profile: MaskProfile,
    period: Period,
    folder: str,
    buckets: int = st.BUCKETS,
) -> DataFrame:
    """Keep the 6000 or the scalable 9000 report current, revising only the documents a batch changes.

    Each micro-batch lands its scoped rows, finds the documents to revise and rebuilds their report rows,
    with donors and checks from all landed rows of their collections. These take the place of the documents'
    stored rows. A replayed batch overwrites what it landed. The result reads the stored report whenever it is
    used; to keep the rows of this run, write them elsewhere before the next one.
    """
    spark = stream.sparkSession
    landing, store = os.path.join(folder, "landing"), os.path.join(folder, "report")
    purpose = PurposeFilter.from_rules(rules_for(rules, profile.system))
    ensure_checkpoint_dir(spark)

    def revise(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(landing, f"{st.BATCH}={batch_id}"))
        landed = spark.read.schema(LANDED).parquet(landing)
        documents = documents_to_revise(
            landed.filter(F.col(st.BATCH) < batch_id), landed.filter(F.col(st.BATCH) == batch_id), profile
        ).checkpoint()
        named = documents.withColumnRenamed("docum_id", "__document")
        candidates = landed.join(named, F.expr("docum_id <=> __document"), "left_semi")
        around = landed.join(with_collection(candidates).select(COLLECTION).distinct(), COLLECTION, "left_semi")
        rows = finish_report(report_branches(around, candidates, profile, purpose), offices, profile.system)
        st.replace_rows(store, rows, documents, batch_id, buckets)

    query = (
        st.scope_rows(stream, profile, period)
        .writeStream.foreachBatch(revise)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    st.run_to_completion(query)
    return st.current_rows(spark, store, schemas.REPORT)


def _report_stream(spark: SparkSession, data_dir: str, profile: MaskProfile, folder: str) -> DataFrame:
    sources = LedgerSources.in_folder(data_dir)
    offices, rules = read_offices(spark, sources.offices), read_rules(spark, sources.rules)
    return linked_report_stream(_stream(spark, data_dir, profile), offices, rules, profile, PERIOD, folder)


def eks_report_scalable_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The scalable 9000 report kept current while its postings stream in, revising only the documents a batch changes."""
    return _report_stream(spark, data_dir, EKS, folder or work_folder(spark, "eks-report-scalable-stream"))


def ekp_report_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The 6000 report kept current while its postings stream in, revising only the documents a batch changes."""
    return _report_stream(spark, data_dir, EKP, folder or work_folder(spark, "ekp-report-stream"))
