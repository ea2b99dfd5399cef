"""Ready-made ledger jobs over a folder of tables.

Each function takes a SparkSession and a folder holding `ekp_postings`,
`eks_postings`, `filial_map` and `purpose_rules` (Parquet, one file or folder
per table) and returns a DataFrame, lazily, for the default report period
2023-04-01 to 2024-09-30. They cover the report itself, its branches and
operators one by one, and the audits a ledger team runs around it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.window import Window

from ledgerlens import schemas
from ledgerlens.functions.accounts import either_side_in, either_side_not_in, side_in, side_is_template
from ledgerlens.functions.periods import Period, parse_period, utc_date
from ledgerlens.functions.text import contains_any_regex, fold_text
from ledgerlens.operators.linking import (
    attach_donors,
    donor_columns,
    group_maxima,
    having_companion,
    one_per_document,
    pair_with_unrelated,
    unrelated_fanout,
)
from ledgerlens.operators.offices import lookup_effective, overlapping_versions, unmatched_offices
from ledgerlens.operators.rules import (
    MAX_LITERAL_PATTERNS,
    PATTERN,
    PURPOSE,
    PurposeFilter,
    distinct_patterns,
    preview_rules,
    rule_matches,
    rules_for,
)
from ledgerlens.operators.rules import rule_hit_counts as count_rule_hits
from ledgerlens.operators.scope import for_system as keep_system
from ledgerlens.operators.scope import in_period as keep_period
from ledgerlens.operators.scope import scoped, split_on_collection as label_collection, with_collection
from ledgerlens.operators.sides import apply_donor, flag_in, flag_not_in, flag_template, side_view
from ledgerlens.operators.assembly import combine, conform, stamp
from ledgerlens.plans import audits
from ledgerlens.plans import branches as br
from ledgerlens.plans import reports as rp
from ledgerlens.plans import agreements, movements, parties, settlement, statements, summaries
from ledgerlens.plans.suggestions import suggest_agreements
from ledgerlens.profiles import EKP, EKS, INCLUDE, REPORT_CODE, TEMPLATE, TEMPLATE_PREFIX, MaskProfile, profile_for
from ledgerlens.sources import readers
from ledgerlens.sources.readers import LedgerSources, read_postings
from ledgerlens.sources.writers import load_ledger, read_period_store, work_folder, write_period_store

START = "2023-04-01"
END = "2024-09-30"
PERIOD = parse_period(START, END)
BRANCH = schemas.BRANCH_COLUMNS


def _sources(data_dir: str) -> LedgerSources:
    return LedgerSources.in_folder(data_dir)


def _postings(spark: SparkSession, data_dir: str, system: str) -> DataFrame:
    return readers.read_system_postings(spark, _sources(data_dir), system)


def _offices(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_offices(spark, _sources(data_dir).offices)


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_rules(spark, _sources(data_dir).rules)


def _scope(spark: SparkSession, data_dir: str, profile: MaskProfile, period: Period = PERIOD) -> DataFrame:
    return scoped(_postings(spark, data_dir, profile.system), profile.system, period)


def _purpose(spark: SparkSession, data_dir: str, system: str):
    return rp.purpose_filter(_rules(spark, data_dir), system)


# --- sources -----------------------------------------------------------------


def read_system_postings(spark: SparkSession, data_dir: str, system: str = EKS.system) -> DataFrame:
    """Every stored row of one system's postings dataset under the 33-column schema."""
    return _postings(spark, data_dir, system)


def read_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The office dimension under its fixed schema."""
    return _offices(spark, data_dir)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purpose-rule table under its fixed schema."""
    return _rules(spark, data_dir)


# --- scope and predicates ----------------------------------------------------


def for_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """System 9000 postings of the 9000 extract, by exact code."""
    return keep_system(_postings(spark, data_dir, EKS.system), EKS.system)


def in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """9000-extract postings loaded within the period, whatever their system."""
    return keep_period(_postings(spark, data_dir, EKS.system), PERIOD)


def split_on_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings labelled grouped or ungrouped."""
    return label_collection(_scope(spark, data_dir, EKS)).select("id_pk", "docum_id", "document_collection", "has_collection")


def postings_touching_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings with a main account on either side."""
    return _scope(spark, data_dir, EKS).filter(either_side_in(EKS.main))


def postings_outside_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings with a side known to lie outside the linked list."""
    return _scope(spark, data_dir, EKS).filter(either_side_not_in(EKS.linked))


def template_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings with a 15-character template account on either side."""
    return _scope(spark, data_dir, EKS).filter(side_is_template("dt", TEMPLATE) | side_is_template("kt", TEMPLATE))


def corresponding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per (template account, correspondent prefix); a posting matching both ways counts for each."""
    scope = _scope(spark, data_dir, EKS)
    directions = [
        scope.filter(side_is_template(t, TEMPLATE) & side_in(o, EKS.corresp, 3)).select(
            F.col(f"{t}_account").alias("template_account"), F.substring(f"{o}_account", 1, 3).alias("corresp_prefix")
        )
        for t, o in (("dt", "kt"), ("kt", "dt"))
    ]
    return combine(*directions).groupBy("template_account", "corresp_prefix").agg(F.count(F.lit(1)).alias("postings"))


def rules_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of system 9000, report sheet_302, use INCLUDE."""
    return rules_for(_rules(spark, data_dir), EKS.system)


def distinct_rule_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patterns among the in-scope 9000 rules."""
    return distinct_patterns(rules_for(_rules(spark, data_dir), EKS.system))


def purpose_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings whose purpose matches an in-scope rule, each once."""
    return _purpose(spark, data_dir, EKS.system).apply(_scope(spark, data_dir, EKS))


def postings_with_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings naming at least one party."""
    return _scope(spark, data_dir, EKS).filter(br.has_subject())


def flagged_side_with_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings where a main-account side carries an agreement id."""
    pred = (side_in("dt", EKS.main) & F.col("dt_agreement_id_ek").isNotNull()) | (
        side_in("kt", EKS.main) & F.col("kt_agreement_id_ek").isNotNull()
    )
    return _scope(spark, data_dir, EKS).filter(pred)


def checked_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings marked as checked."""
    return _scope(spark, data_dir, EKS).filter(F.col("is_check"))


def _flag_view(df: DataFrame) -> DataFrame:
    return df.select("id_pk", "dt_account", "kt_account", "dt_is_in_sheet", "kt_is_in_sheet")


def flag_main_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side of each scoped 9000 posting is on a main account."""
    return _flag_view(flag_in(_scope(spark, data_dir, EKS), EKS.main))


def flag_non_linked_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side of each scoped 9000 posting is outside the linked list (null account counts as outside)."""
    return _flag_view(flag_not_in(_scope(spark, data_dir, EKS), EKS.linked))


def flag_template_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side of each scoped 9000 posting is a 15-character template account."""
    return _flag_view(flag_template(_scope(spark, data_dir, EKS), TEMPLATE))


def agreement_side_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoped 9000 posting as a debit row and a credit row of side-neutral agreement fields."""
    view = side_view(_scope(spark, data_dir, EKS))
    return view.select(
        "id_pk", "side", "agreement_id", "agreement_number", "agreement_date", "agreement_date_close",
        "subject_name", "document_collection", "partition_dt",
    )


def one_posting_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scoped 9000 posting per document: the lowest id_pk."""
    return one_per_document(_scope(spark, data_dir, EKS))


def conform_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 6000 postings in the 30-column report schema, main sides flagged."""
    return conform(stamp(flag_in(_scope(spark, data_dir, EKP), EKP.main), EKP.system, REPORT_CODE))


# --- linking -----------------------------------------------------------------


def _eks_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_collection(_scope(spark, data_dir, EKS))


def collection_agreement_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest debit and credit agreement id per 9000 collection among postings naming a party."""
    return group_maxima(br.linked_seeds(_eks_grouped(spark, data_dir), EKS, seed_main=False))


def agreement_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """9000 postings holding their collection's largest debit or credit agreement id, one row per side."""
    donors = br.collection_donors(_eks_grouped(spark, data_dir), EKS, seed_main=False)
    return donors.select("id_pk", "document_collection", "partition_dt", "side", "agreement_id")


def _all_donor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    scope = _eks_grouped(spark, data_dir)
    donors = donor_columns(br.collection_donors(scope, EKS, seed_main=False))
    return attach_donors(br.linked_candidates(scope, EKS), donors)


def linked_with_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing of a linked 9000 posting with a donor of its collection and load timestamp."""
    pairs = _all_donor_pairs(spark, data_dir)
    return pairs.select("id_pk", "donor_id_pk", "donor_side", "document_collection", "partition_dt")


def apply_donor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked 9000 postings carrying each donor's agreement details, before de-duplication."""
    applied = flag_not_in(apply_donor(_all_donor_pairs(spark, data_dir)), EKS.linked)
    return applied.select(*BRANCH, "donor_id_pk", "donor_side")


def main_with_companion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main 6000 postings sharing collection and load timestamp with a posting outside the linked list."""
    scope = _scope(spark, data_dir, EKP)
    main = scope.filter(either_side_in(EKP.main))
    companions = scope.filter(either_side_not_in(EKP.linked))
    return having_companion(main, companions, ["document_collection", "partition_dt"])


def _check_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    grouped = _eks_grouped(spark, data_dir)
    main = br.main_purpose_rows(grouped, EKS, _purpose(spark, data_dir, EKS.system))
    return main, br.checked_rows(grouped, EKS)


def pair_with_unrelated_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualifying 9000 main posting with every checked posting in another collection on another day."""
    main, checked = _check_inputs(spark, data_dir)
    paired = pair_with_unrelated(main, checked.select("id_pk", "document_collection", "partition_dt"))
    return paired.select("id_pk", F.col("check_id_pk"))


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the check pairing gives each qualifying 9000 main posting, counted without pairing."""
    main, checked = _check_inputs(spark, data_dir)
    keys = main.select("id_pk", "document_collection", "partition_dt").dropDuplicates(["id_pk"])
    counted = unrelated_fanout(keys, checked.select("document_collection", "partition_dt"))
    return counted.select("id_pk", F.greatest(F.col("__pairs"), F.lit(1)).cast("long").alias("output_rows"))


def linked_without_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked 6000 postings lost for want of a donor in their collection on their load timestamp."""
    scope = _scope(spark, data_dir, EKP)
    donors = br.collection_donors(scope, EKP, seed_main=True).select("document_collection", "partition_dt")
    linked = scope.filter(either_side_in(EKP.linked))
    lost = linked.join(donors, ["document_collection", "partition_dt"], "left_anti")
    return lost.select("id_pk", "docum_id", "document_collection", "partition_dt")


# --- branches ----------------------------------------------------------------


def ekp_linked_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """6000 linked postings inheriting agreements chosen from their collection's main postings."""
    return br.linked_postings(_scope(spark, data_dir, EKP), EKP, seed_main=True).select(*BRANCH)


def ekp_purpose_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """6000 main postings with a matching purpose, one per document."""
    scope = _scope(spark, data_dir, EKP)
    return br.purpose_postings(scope, EKP, _purpose(spark, data_dir, EKP.system)).select(*BRANCH)


def eks_corresponding_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """9000 postings between a 15-character template account and a correspondent account."""
    return br.corresponding_postings(_scope(spark, data_dir, EKS), EKS).select(*BRANCH)


def eks_corresponding_prefix_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the corresponding branch, with the template read as a prefix."""
    profile = MaskProfile(EKS.system, EKS.main, EKS.linked, EKS.corresp, TEMPLATE_PREFIX)
    return br.corresponding_postings(_scope(spark, data_dir, EKS), profile).select(*BRANCH)


def eks_linked_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """9000 linked postings inheriting agreements from their collection's largest ids."""
    return br.linked_postings(_eks_grouped(spark, data_dir), EKS, seed_main=False).select(*BRANCH)


def _eks_check(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    scope = _eks_grouped(spark, data_dir)
    return br.check_paired_postings(scope, EKS, _purpose(spark, data_dir, EKS.system), mode=mode).select(*BRANCH)


def eks_check_paired_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """9000 main postings repeated once per unrelated checked posting, with its keys."""
    return _eks_check(spark, data_dir, "as_written")


def eks_check_paired_own_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check pairing keeping each posting's own collection and load timestamp."""
    return _eks_check(spark, data_dir, "own_keys")


def eks_check_paired_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """9000 main postings with no checked posting on their collection and load timestamp."""
    return _eks_check(spark, data_dir, "anti")


def eks_ungrouped_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """9000 main postings without a collection and with a matching purpose, load timestamp cleared."""
    scope = _scope(spark, data_dir, EKS)
    return br.ungrouped_postings(scope, EKS, _purpose(spark, data_dir, EKS.system)).select(*BRANCH)


def ekp_branch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both 6000 branches together, tagged, duplicates kept."""
    union = rp.ekp_branches(_scope(spark, data_dir, EKP), _purpose(spark, data_dir, EKP.system))
    return union.select(*BRANCH, "branch")


def eks_branch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four 9000 branches together, kept where a flagged side carries an agreement id."""
    union = rp.eks_branches(_scope(spark, data_dir, EKS), _purpose(spark, data_dir, EKS.system))
    return union.select(*BRANCH, "branch")


def documents_in_several_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents the 6000 report lists under both of its branches."""
    union = rp.ekp_branches(_scope(spark, data_dir, EKP), _purpose(spark, data_dir, EKP.system))
    per_doc = union.filter(F.col("docum_id").isNotNull()).groupBy("docum_id").agg(F.countDistinct("branch").alias("n"))
    return per_doc.filter(F.col("n") > 1).select("docum_id")


# --- reports -----------------------------------------------------------------


def _report(spark: SparkSession, data_dir: str, system: str, **options) -> DataFrame:
    return rp.build_report(
        _postings(spark, data_dir, system), _offices(spark, data_dir), _rules(spark, data_dir), START, END, system, **options
    )


def ekp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The system 6000 sheet 30.2 report."""
    return _report(spark, data_dir, EKP.system)


def eks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The system 9000 sheet 30.2 report."""
    return _report(spark, data_dir, EKS.system)


def eks_report_scalable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 9000 report with the check pairing read as an existence test."""
    return _report(spark, data_dir, EKS.system, check="anti")


def report_one_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6000 report with at most one office version per row."""
    return _report(spark, data_dir, EKP.system, office="one")


def report_with_office_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6000 report with the matched reporting office code appended."""
    return _report(spark, data_dir, EKP.system, include_office_code=True)


def report_for_system(spark: SparkSession, data_dir: str, system: str = EKS.system) -> DataFrame:
    """The report under the named system's rules; any other code is rejected before reading."""
    profile_for(system)
    return _report(spark, data_dir, system)


def report_job(spark: SparkSession, data_dir: str, system: str, target: str | None = None, single_file: bool = False) -> DataFrame:
    """Run the report job into `target` (a fresh work folder by default) and read it back."""
    out = target or work_folder(spark, f"report-{system}")
    return rp.run_report(spark, _sources(data_dir), out, START, END, system, single_file=single_file)


def ekp_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end 6000 run: read, build, write Parquet, read back."""
    return report_job(spark, data_dir, EKP.system)


def eks_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end 9000 run: read, build, write Parquet, read back."""
    return report_job(spark, data_dir, EKS.system)


def write_report_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6000 report delivered as exactly one Parquet file."""
    return report_job(spark, data_dir, EKP.system, single_file=True)


def report_backfill_monthly(spark: SparkSession, data_dir: str, check: str = "as_written") -> DataFrame:
    """Reports of both systems for every month of 2023 and 2024, each month its own period."""
    first, last = dt.date(2023, 1, 1), dt.date(2024, 12, 1)
    offices_df, rules_df = _offices(spark, data_dir), _rules(spark, data_dir)
    return combine(
        *[
            rp.monthly_reports(
                _postings(spark, data_dir, p.system), offices_df, rules_df, p.system, first, last, check=check
            )
            for p in (EKP, EKS)
        ]
    )


def report_backfill_monthly_scalable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly backfill with the 9000 check pairing read as an existence test, so it grows linearly."""
    return report_backfill_monthly(spark, data_dir, check="anti")


PERIOD_STORE = StructType([*schemas.REPORT.fields, StructField("period_start", DateType()), StructField("period_end", DateType())])


def report_period_replace(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """A report store keyed by (system, period start, period end); a rerun replaces only its own key."""
    store = store or work_folder(spark, "report-store")
    runs = [
        (EKP.system, "2023-01-01", "2023-06-30"),
        (EKS.system, "2023-01-01", "2023-06-30"),
        (EKP.system, "2023-07-01", "2023-12-31"),
        (EKP.system, "2023-01-01", "2023-06-30"),
    ]
    for system, start, end in runs:
        store_report(spark, data_dir, store, system, start, end)
    return read_period_store(spark, store, PERIOD_STORE).select(*PERIOD_STORE.fieldNames())


def store_report(
    spark: SparkSession, data_dir: str, store: str, system: str, start: str, end: str, postings: DataFrame | None = None
) -> None:
    """Build one system and period's report and replace that key in the store, even if the report is empty.

    `postings`, if given, stand in for the system's stored extract.
    """
    period = parse_period(start, end)
    report = rp.build_report(
        postings if postings is not None else _postings(spark, data_dir, system), _offices(spark, data_dir), _rules(spark, data_dir), start, end, system
    ).withColumns({"period_start": F.lit(period.start), "period_end": F.lit(period.end)})
    write_period_store(report, store, ["asnu_code_fk", "period_start", "period_end"], replaced=[(system, period.start, period.end)])


# --- audits ------------------------------------------------------------------


def _both_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine(*[_scope(spark, data_dir, p) for p in (EKP, EKS)])


def unmatched_office_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped postings of both systems without a valid office version, with the reason."""
    missing = unmatched_offices(_both_scopes(spark, data_dir), _offices(spark, data_dir))
    return missing.select("asnu_code_fk", "id_pk", "docum_filial_ek", "docum_filial_dp_code", "partition_dt", "reason")


def overlapping_office_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of office versions of one key whose validity overlaps."""
    return overlapping_versions(_offices(spark, data_dir))


def office_lookup_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scoped 9000 posting, the office versions valid at its load timestamp."""
    looked = lookup_effective(_scope(spark, data_dir, EKS), _offices(spark, data_dir))
    return looked.select("id_pk", "docum_filial_ek", "docum_filial_dp_code", "partition_dt", "filial_code")


def collection_skew_top(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The largest collections of each system's scope, for skew planning."""
    tops = []
    for p in (EKP, EKS):
        sizes = with_collection(_scope(spark, data_dir, p)).groupBy("document_collection").agg(
            F.count(F.lit(1)).alias("postings")
        )
        ranked = sizes.orderBy(F.col("postings").desc(), F.col("document_collection").asc()).limit(top)
        tops.append(ranked.withColumn("asnu_code_fk", F.lit(p.system)))
    ranked = combine(*tops).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("asnu_code_fk").orderBy(F.col("postings").desc(), F.col("document_collection").asc())
        ),
    )
    return ranked.select("asnu_code_fk", F.col("rank").cast("int"), "document_collection", "postings")


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped postings each included 6000/9000 rule matches, zero included."""
    rules_df = _rules(spark, data_dir).filter(
        F.col("asnu_code_fk").isin(EKP.system, EKS.system)
        & (F.col("tax_doc_type_code") == REPORT_CODE)
        & (F.col("use_type") == INCLUDE)
    )
    return count_rule_hits(_both_scopes(spark, data_dir), rules_df)


def purpose_case_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings the rules miss only through letter case or white space."""
    scope = _scope(spark, data_dir, EKS)
    in_scope = rules_for(_rules(spark, data_dir), EKS.system)
    exact = rp.purpose_filter(_rules(spark, data_dir), EKS.system)
    folded_rules = in_scope.select(fold_text(F.coalesce(F.col(PATTERN), F.lit("null"))).alias(PATTERN)).distinct()
    folded = [r[0] for r in folded_rules.limit(MAX_LITERAL_PATTERNS + 1).collect()]
    if exact.is_literal:
        not_exact = scope.filter(~F.coalesce(exact.predicate(), F.lit(False)))
    else:
        # Copies share their id_pk, so a posting matched exactly is removed with all its copies.
        not_exact = scope.join(exact.apply(scope).select("id_pk").distinct(), "id_pk", "left_anti")
    if len(folded) <= MAX_LITERAL_PATTERNS:
        # Fold each purpose once and test every folded pattern with one regular expression.
        near = fold_text(PURPOSE).rlike(contains_any_regex(folded)) if folded else F.lit(False)
        return not_exact.filter(near).select("id_pk", PURPOSE)
    with_folded = not_exact.withColumn("__folded", fold_text(PURPOSE))
    return PurposeFilter(None, folded_rules).apply(with_folded, "__folded").select("id_pk", PURPOSE)


def template_length_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts shaped like the template that fail it on length, with the postings carrying them."""
    accounts = _scope(spark, data_dir, EKS).select(
        F.explode(F.array_distinct(F.array("dt_account", "kt_account"))).alias("account")
    )
    shaped = accounts.filter(
        F.col("account").startswith("47423") & F.col("account").endswith("55") & (F.length("account") != 15)
    )
    return shaped.groupBy("account").agg(
        F.first(F.length("account")).cast("int").alias("length"), F.count(F.lit(1)).alias("postings")
    )


def period_end_time_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings loaded after midnight on the period's last day, which the period excludes."""
    upper = PERIOD.upper
    next_day = upper + dt.timedelta(days=1)
    parts = [
        keep_system(_postings(spark, data_dir, p.system), p.system).filter(
            (F.col("partition_dt") > F.lit(upper)) & (F.col("partition_dt") < F.lit(next_day))
        )
        for p in (EKP, EKS)
    ]
    return combine(*parts).select("asnu_code_fk", "id_pk", "partition_dt")


def _tables(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    src = _sources(data_dir)
    return [(name, read_postings(spark, src.postings[p.system])) for name, p in (("ekp_postings", EKP), ("eks_postings", EKS))]


def duplicate_posting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting ids stored more than once in either postings table."""
    parts = [
        df.groupBy("id_pk").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1).withColumn("table_name", F.lit(name))
        for name, df in _tables(spark, data_dir)
    ]
    return combine(*parts).select("table_name", "id_pk", "copies")


def scope_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and distinct documents per stored system code in each postings table."""
    parts = [
        df.groupBy("asnu_code_fk", utc_date("partition_dt").alias("load_day"))
        .agg(F.count(F.lit(1)).alias("postings"), F.countDistinct("docum_id").alias("documents"))
        .withColumn("table_name", F.lit(name))
        for name, df in _tables(spark, data_dir)
    ]
    return combine(*parts).select("table_name", "asnu_code_fk", "load_day", "postings", "documents")


def report_rows_by_office_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows and debit total per system, reporting office and day."""
    both = combine(
        _report(spark, data_dir, EKP.system, include_office_code=True),
        _report(spark, data_dir, EKS.system, include_office_code=True),
    )
    return both.groupBy("asnu_code_fk", "filial_code", "partition_dt").agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum("dt_amount").alias("dt_amount_total")
    )


# --- sketches, samples, graphs -----------------------------------------------


def linked_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """9000 documents grouped transitively through shared agreement ids."""
    return audits.document_components(_scope(spark, data_dir, EKS))


def approx_distinct_documents_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and estimated distinct documents per 9000 collection."""
    return audits.distinct_documents_by_collection(_scope(spark, data_dir, EKS))


def approx_amount_quantiles_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate debit-amount quantiles per 9000 office key."""
    return audits.amount_quantiles_by_office(_scope(spark, data_dir, EKS))


def approx_top_purposes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent payment purposes among scoped 9000 postings."""
    return audits.top_purposes(_scope(spark, data_dir, EKS))


AUDIT_SEED = 30_2


def report_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable one-percent sample of the 9000 report for manual audit."""
    return audits.bernoulli_sample(eks_report(spark, data_dir), 0.01, AUDIT_SEED)


def posting_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped 9000 postings with unusual amounts, account pairs or timing, with scores and reasons."""
    return audits.posting_anomalies(_scope(spark, data_dir, EKS))


def eks_report_rule_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scalable 9000 report where a purpose rule counts only on load days within its validity dates."""
    return _report(spark, data_dir, EKS.system, check="anti", rule_dates=True)


def excluded_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped postings of both systems that one of their system's EXCLUDE rules matches, once per rule.

    Exclusion rules are kept in the rule table but not applied by the report;
    this lists what applying them would remove, for rule maintenance.
    """
    excluded = _rules(spark, data_dir).filter(
        F.col("asnu_code_fk").isin(EKP.system, EKS.system) & (F.col("use_type") == "EXCLUDE")
    ).select("id_pk", "asnu_code_fk", "tax_doc_type_code", PATTERN)
    scope = _both_scopes(spark, data_dir).select("asnu_code_fk", "id_pk", PURPOSE)
    matched = rule_matches(scope, excluded)
    return matched.select(
        "asnu_code_fk", "id_pk", PURPOSE, F.col("rule_id_pk").alias("rule_id"), F.col("rule_tax_doc_type_code").alias("tax_doc_type_code")
    )


def posting_report_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every posting of both extracts, whether its report lists it and, if not, which condition kept it out."""
    traces = [
        audits.report_trace(df, p, _purpose(spark, data_dir, p.system), PERIOD).select(F.lit(name).alias("table_name"), "*")
        for (name, df), p in zip(_tables(spark, data_dir), (EKP, EKS), strict=True)
    ]
    return combine(*traces)


def missing_agreement_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely agreements for the 9000 postings that the report drops for lack of one."""
    postings = _postings(spark, data_dir, EKS.system)
    dropped = audits.report_trace(postings, EKS, _purpose(spark, data_dir, EKS.system), PERIOD).filter("outcome = 'no_agreement'")
    scope = _scope(spark, data_dir, EKS)
    return suggest_agreements(scope, scope.join(dropped, "id_pk", "left_semi"))


# --- statements over the whole ledger ----------------------------------------


def _own_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of both extracts that carry their extract's own system code, whatever their load day."""
    return combine(*[keep_system(_postings(spark, data_dir, p.system), p.system) for p in (EKP, EKS)])


LEDGER_STORE = StructType([*schemas.POSTINGS.fields, StructField("load_day", DateType())])


def ledger_store_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load both extracts into one clean ledger store under `folder` and read it; misdirected rows are set aside."""
    folder = folder or work_folder(spark, "ledger")
    extracts = [(name, p.system, df) for (name, df), p in zip(_tables(spark, data_dir), (EKP, EKS), strict=True)]
    load_ledger(extracts, f"{folder}/store", f"{folder}/quarantine")
    return read_period_store(spark, f"{folder}/store", LEDGER_STORE).select(*LEDGER_STORE.fieldNames())


def ledger_turnover_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly opening balance, turnovers and closing balance per account and currency."""
    return statements.turnover_statement(_own_postings(spark, data_dir))


def month_completeness_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each load month was on each delivery day, to choose when its report can run."""
    arrivals = combine(
        *[
            spark.read.parquet(f"{data_dir}/{table}.parquet").select("id_pk", "arrived_at", F.lit(p.system).alias("asnu_code_fk"))
            for table, p in (("ekp_arrivals", EKP), ("eks_arrivals", EKS))
        ]
    )
    return statements.arrival_completeness(_own_postings(spark, data_dir), arrivals)


def purpose_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases in the purposes of main postings that no included rule matches, as candidates for new rules."""
    unmatched = []
    for p in (EKP, EKS):
        main = _scope(spark, data_dir, p).filter(either_side_in(p.main))
        rules = _purpose(spark, data_dir, p.system)
        if rules.is_literal:
            unmatched.append(main.filter(~rules.predicate()))
        else:
            unmatched.append(main.join(rules.apply(main).select("id_pk").distinct(), "id_pk", "left_anti"))
    return statements.purpose_phrases(combine(*unmatched))


def _postings_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Own postings of both systems, each id_pk of a system once."""
    return _own_postings(spark, data_dir).select("asnu_code_fk", "id_pk", *columns).dropDuplicates(["asnu_code_fk", "id_pk"])


def bulk_rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of thousands of new 9000 rules among main postings, and how many of them no current rule has.

    The purposes of the 6000 extract with 10 to 60 characters stand in for the patterns of the import.
    """
    import_ = _postings(spark, data_dir, EKP.system).where(F.length(PURPOSE).between(10, 60) & ~F.contains(F.col(PURPOSE), F.lit("\\")))
    main = _scope(spark, data_dir, EKS).filter(either_side_in(EKS.main)).select("id_pk", PURPOSE).dropDuplicates(["id_pk"])
    return preview_rules(import_.select(F.col(PURPOSE).alias(PATTERN)), main, _purpose(spark, data_dir, EKS.system))


def open_item_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which credits settle which debits of each account, oldest first, and what stays open."""
    sides = [f"{side}_{name}" for side in ("dt", "kt") for name in ("account", "account_currency", "amount")]
    return settlement.open_items(_postings_once(spark, data_dir, "partition_dt", *sides))


def agreement_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms of each agreement over time, as its postings state them."""
    sides = [f"{side}_{name}" for side in ("dt", "kt") for name in ("agreement_id_ek", "agreement_date", "agreement_date_close", "agreement_type")]
    return agreements.terms_history(_postings_once(spark, data_dir, "partition_dt", *sides))


def party_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual spelling for every party name, which is another one where the name looks mistyped."""
    return parties.name_corrections(_postings_once(spark, data_dir, "dt_subject_name", "kt_subject_name"))


def circular_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that returns to its account through two others."""
    return movements.payment_circles(_postings_once(spark, data_dir, "dt_account", "kt_account", "dt_account_currency", "dt_amount"))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting that each 9000 reversal cancels; every fourth posting id stands in for a reversal."""
    entries = keep_system(_postings(spark, data_dir, EKS.system), EKS.system).dropDuplicates(["id_pk"]).where("dt_account IS NOT NULL AND kt_account IS NOT NULL AND dt_amount > 0")
    keyed = entries.select(
        "id_pk", "partition_dt", F.expr("id_pk % 4 = 0").alias("is_reversal"), F.col("dt_account_currency").alias("currency"),
        F.substring("dt_account", 1, 5).alias("debited"), F.substring("kt_account", 1, 5).alias("credited"), F.floor(F.col("dt_amount") / 100).alias("hundreds"),
    )
    return settlement.match_reversals(keyed, ["debited", "credited", "currency", "hundreds"])


def account_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three or more postings of one account, each within a day of the one before."""
    return movements.activity_bursts(_postings_once(spark, data_dir, "value_date", "dt_account", "kt_account"))


def active_in_any_period(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Documents and accounts active in every run of months of 2023 and 2024, estimated from sketches stored for each day."""
    store = store or work_folder(spark, "daily-activity")
    sketches = summaries.daily_sketches(_postings_once(spark, data_dir, "partition_dt", "docum_id", "dt_account", "kt_account"))
    sketches.write.mode("overwrite").partitionBy("asnu_code_fk").parquet(store)
    stored = spark.read.schema(sketches.schema).parquet(store)
    return summaries.active_in_periods(stored, [EKP.system, EKS.system], dt.date(2023, 1, 1), dt.date(2024, 12, 1))


def ledger_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals by system, office and month with every subtotal up to the grand total."""
    columns = ["partition_dt", "docum_id", "docum_filial_ek", "docum_filial_dp_code", "dt_account_currency", "dt_amount"]
    return summaries.subtotals(_postings_once(spark, data_dir, *columns), _offices(spark, data_dir))
