"""The sheet 30.2 reports and the jobs that produce them.

A report is a bag union of branches, looked up against the office dimension,
stamped with its codes and conformed to the 30-column schema. Building a report
runs no Spark job except two tiny bounded reads of the rule and office tables
(to plan literal predicates and a broadcast) and, where 9000 postings are paired
with checks, a count of the checks; the caller's action runs the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.periods import Period, parse_period, utc_date
from ledgerlens.operators.assembly import combine, conform, flagged_side_has_agreement, stamp
from ledgerlens.operators.offices import lookup_effective, lookup_one_office
from ledgerlens.operators.rules import DatedPurposeFilter, PurposeFilter, rules_for
from ledgerlens.operators.scope import scoped, scoped_by_month
from ledgerlens.plans.branches import (
    check_paired_postings,
    checked_rows,
    directly_listed_postings,
    linked_postings,
    purpose_postings,
)
from ledgerlens.profiles import EKP, EKS, REPORT_CODE, MaskProfile, profile_for
from ledgerlens.sources.readers import LedgerSources, read_offices, read_rules, read_system_postings
from ledgerlens.sources.writers import read_report, shared, write_period_store, write_report

OFFICE_MODES = ("all", "one")


def purpose_filter(rules: DataFrame, system: str, rule_dates: bool = False) -> PurposeFilter | DatedPurposeFilter:
    """The system's included purpose rules; with `rule_dates`, each rule only on load days it is valid."""
    in_scope = rules.filter(
        (F.col("asnu_code_fk") == F.lit(system))
        & (F.col("tax_doc_type_code") == F.lit(REPORT_CODE))
        & (F.col("use_type") == F.lit("INCLUDE"))
    )
    if rule_dates:
        return DatedPurposeFilter.from_rules(in_scope)
    return PurposeFilter.from_rules(rules_for(rules, system))


def ekp_branches(scope: DataFrame, purpose: PurposeFilter, profile: MaskProfile = EKP, by: Sequence[str] = ()) -> DataFrame:
    """The two branches of the system 6000 report, tagged 'linked' and 'purpose'."""
    return combine(
        linked_postings(scope, profile, seed_main=True, by=by).withColumn("branch", F.lit("linked")),
        purpose_postings(scope, profile, purpose, by=by).withColumn("branch", F.lit("purpose")),
    )


def eks_branches(
    scope: DataFrame,
    purpose: PurposeFilter,
    profile: MaskProfile = EKS,
    check: str = "as_written",
    by: Sequence[str] = (),
) -> DataFrame:
    """The four branches of the system 9000 report, kept where a flagged side carries an agreement id.

    One scan serves all branches whose rows only test themselves; the pairing with checks as written needs its own.
    """
    linked = linked_postings(scope, profile, seed_main=False, by=by).withColumn("branch", F.lit("linked"))
    if check == "anti":
        branches = combine(directly_listed_postings(scope, profile, purpose, by, checks=checked_rows(scope, profile)), linked)
    else:
        paired = check_paired_postings(scope, profile, purpose, mode=check, by=by).withColumn("branch", F.lit("check_paired"))
        branches = combine(directly_listed_postings(scope, profile, purpose, by, ["corresponding", "ungrouped"]), linked, paired)
    return flagged_side_has_agreement(branches)


def finish_report(
    branches: DataFrame,
    offices: DataFrame,
    system: str,
    office: str = "all",
    include_office_code: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Office lookup on each row's own load timestamp, codes, and the 30-column schema."""
    if office not in OFFICE_MODES:
        raise ValueError(f"unknown office mode {office!r}; expected one of {OFFICE_MODES}")
    lookup = lookup_effective if office == "all" else lookup_one_office
    looked_up = lookup(branches, offices)
    keep = (*extra, "filial_code") if include_office_code else tuple(extra)
    return conform(stamp(looked_up, system, REPORT_CODE), extra=keep)


def ekp_report(
    postings: DataFrame,
    offices: DataFrame,
    rules: DataFrame,
    period: Period,
    profile: MaskProfile = EKP,
    office: str = "all",
    include_office_code: bool = False,
    rule_dates: bool = False,
) -> DataFrame:
    """The system 6000 report for one period."""
    scope = scoped(postings, profile.system, period)
    branches = ekp_branches(scope, purpose_filter(rules, profile.system, rule_dates), profile)
    return finish_report(branches, offices, profile.system, office, include_office_code)


def eks_report(
    postings: DataFrame,
    offices: DataFrame,
    rules: DataFrame,
    period: Period,
    profile: MaskProfile = EKS,
    check: str = "as_written",
    office: str = "all",
    include_office_code: bool = False,
    rule_dates: bool = False,
) -> DataFrame:
    """The system 9000 report for one period. `check='anti'` gives the linear-size reading of the check pairing."""
    scope = scoped(postings, profile.system, period)
    branches = eks_branches(scope, purpose_filter(rules, profile.system, rule_dates), profile, check)
    return finish_report(branches, offices, profile.system, office, include_office_code)


def build_report(
    postings: DataFrame,
    offices: DataFrame,
    rules: DataFrame,
    start: str,
    end: str,
    system: str,
    **options,
) -> DataFrame:
    """The report under the named system's rules and account lists; unknown systems are rejected."""
    profile = profile_for(system)
    period = parse_period(start, end)
    if profile.system == EKP.system:
        return ekp_report(postings, offices, rules, period, profile, **options)
    return eks_report(postings, offices, rules, period, profile, **options)


def run_report(
    spark: SparkSession,
    sources: LedgerSources,
    target: str,
    start: str,
    end: str,
    system: str,
    single_file: bool = False,
    share_scope: bool = False,
    **options,
) -> DataFrame:
    """End-to-end job: validate arguments, read the three inputs, build the report, write Parquet.

    The system code and period are checked before anything is read or written.
    The target is replaced as a whole; a rerun after a stopped attempt leaves
    exactly one complete copy. `share_scope=True` keeps the scoped postings
    once (memory, then disk) for all branches and releases them after the
    write; by default each branch reads its pruned columns from the source.
    Returns the report as a reader of the target sees it.
    """
    profile_for(system)
    period = parse_period(start, end)
    postings = read_system_postings(spark, sources, system)
    if share_scope:
        postings = shared(scoped(postings, system, period))
    offices = read_offices(spark, sources.offices, sources.fmt)
    rules = read_rules(spark, sources.rules, sources.fmt)
    try:
        report = build_report(postings, offices, rules, start, end, system, **options)
        write_report(report, target, single_file=single_file)
    finally:
        if share_scope:
            postings.unpersist()
    return read_report(spark, target)


def monthly_reports(
    postings: DataFrame,
    offices: DataFrame,
    rules: DataFrame,
    system: str,
    first: dt.date,
    last: dt.date,
    column: str = "report_month",
    months: list[dt.date] | None = None,
    check: str = "as_written",
) -> DataFrame:
    """One report per calendar month from `first` to `last`, as one plan keyed by month.

    Every step (group maxima, donors, pairings, de-duplication) is evaluated
    within each month only, because the month is part of every key.
    """
    profile = profile_for(system)
    scope = scoped_by_month(postings, system, first, last, column, months)
    purpose = purpose_filter(rules, system)
    by = [column]
    if profile.system == EKP.system:
        branches = ekp_branches(scope, purpose, profile, by=by)
    else:
        branches = eks_branches(scope, purpose, profile, check=check, by=by)
    return finish_report(branches, offices, system, extra=(column,))


REPORT_COLUMNS = schemas.REPORT.fieldNames()


MONTH_STORE_KEYS = ["asnu_code_fk", "report_month"]


def months_touched(postings: DataFrame, system: str, column: str = "report_month") -> list[dt.date]:
    """Calendar months (first days) that postings of one system fall in.

    The result is a list of calendar months, bounded by the calendar, not by
    the data, so it is safe to bring to the driver.
    """
    month = F.trunc(utc_date("partition_dt"), "month")
    rows = postings.filter(F.col("asnu_code_fk") == system).select(month.alias(column)).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def store_monthly_reports(
    postings: DataFrame,
    offices: DataFrame,
    rules: DataFrame,
    system: str,
    months: list[dt.date],
    store: str,
) -> None:
    """Build the monthly reports of `months` and replace exactly those months in the store.

    The store is partitioned by (asnu_code_fk, report_month); months not
    rebuilt are left untouched, and a month whose report is now empty is cleared.
    """
    if not months:
        return
    report = monthly_reports(postings, offices, rules, system, min(months), max(months), months=months)
    write_period_store(report, store, MONTH_STORE_KEYS, replaced=[(system, month) for month in months])


def reload_late_postings(
    postings: DataFrame,
    late: DataFrame,
    offices: DataFrame,
    rules: DataFrame,
    system: str,
    store: str,
) -> list[dt.date]:
    """Rebuild, from the full postings, every month that newly arrived rows touch; return those months."""
    months = months_touched(late, system)
    store_monthly_reports(postings, offices, rules, system, months, store)
    return months


MONTH_STORE = schemas.REPORT.fieldNames() + ["report_month"]
