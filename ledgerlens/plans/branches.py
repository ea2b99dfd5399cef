"""The report branches: which postings a sheet 30.2 report lists, and with what values.

Each branch takes already-scoped postings (system and period applied) and
returns full posting rows plus `dt_is_in_sheet` / `kt_is_in_sheet`. `by` names
extra key columns (such as a report month) that every grouping and join also
keys on, so several periods can be built by one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import accounts
from ledgerlens.functions.accounts import corresponds, either_side_in, either_side_not_in
from ledgerlens.operators.linking import (
    agreement_donors,
    attach_donors,
    best_donors,
    group_maxima,
    having_companion,
    one_per_document,
    pair_with_unrelated,
)
from ledgerlens.operators.rules import PurposeFilter, with_match
from ledgerlens.operators.scope import COLLECTION, LOAD_TS, with_collection, without_collection
from ledgerlens.operators.sides import apply_donor, flag_in, flag_not_in, flag_template, with_flags
from ledgerlens.profiles import MaskProfile
from ledgerlens.schemas import CARRIED_COLUMNS

CHECK_MODES = ("as_written", "own_keys", "anti")
FLAGS = ["dt_is_in_sheet", "kt_is_in_sheet"]
DIRECT_BRANCHES = ("corresponding", "ungrouped", "check_paired")


def carried(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A branch's output columns: the carried posting columns, then the two side flags."""
    return df.selectExpr(*by, *CARRIED_COLUMNS, *FLAGS)


def has_subject() -> F.Column:
    return F.coalesce(F.col("dt_subject_name"), F.col("kt_subject_name")).isNotNull()


def linked_seeds(scope: DataFrame, profile: MaskProfile, seed_main: bool) -> DataFrame:
    """Rows that may supply a collection's maximum agreement ids."""
    seeds = with_collection(scope).filter(has_subject())
    return seeds.filter(either_side_in(profile.main)) if seed_main else seeds


def linked_candidates(scope: DataFrame, profile: MaskProfile) -> DataFrame:
    """Rows with a linked-account side, in a collection."""
    return with_collection(scope).filter(either_side_in(profile.linked))


def collection_donors(scope: DataFrame, profile: MaskProfile, seed_main: bool, by: Sequence[str] = ()) -> DataFrame:
    """Every (posting, side) holding its collection's largest seed agreement id on that side."""
    maxima = group_maxima(linked_seeds(scope, profile, seed_main), by)
    return agreement_donors(with_collection(scope), maxima, by)


def linked_postings(
    scope: DataFrame,
    profile: MaskProfile,
    seed_main: bool,
    by: Sequence[str] = (),
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Linked postings inheriting agreement details from their collection's donors.

    A linked posting takes the five agreement attributes of the donor of its
    collection and exact load timestamp on both sides; without a donor it is
    dropped. Sides outside the linked list are flagged, and one posting is kept
    per document (lowest id_pk; the donor is the one with the larger agreement
    id, debit first, lowest donor id_pk). `candidates`, if given, are the
    postings to report on (a subset of `scope`, closed under documents);
    donors always come from the whole scope.
    """
    donors = best_donors(collection_donors(scope, profile, seed_main, by), by)
    paired = attach_donors(linked_candidates(scope if candidates is None else candidates, profile), donors, by)
    applied = flag_not_in(apply_donor(paired), profile.linked)
    return one_per_document(carried(applied, by), by)


def purpose_postings(
    scope: DataFrame,
    profile: MaskProfile,
    purpose: PurposeFilter,
    by: Sequence[str] = (),
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Main postings in a collection whose purpose matches a rule, one per document, main sides flagged.

    A main posting also needs a companion: a row of its collection and load
    timestamp with a side outside the linked list. When the main and linked
    lists are disjoint every main posting is its own companion, so the
    existence join is planned only for profiles whose lists overlap.
    """
    main = purpose.apply(with_collection(scope if candidates is None else candidates).filter(either_side_in(profile.main)))
    if profile.lists_overlap():
        companions = scope.filter(either_side_not_in(profile.linked))
        main = having_companion(main, companions, [*by, COLLECTION, LOAD_TS])
    return one_per_document(carried(flag_in(main, profile.main), by), by)


def corresponding_postings(scope: DataFrame, profile: MaskProfile, by: Sequence[str] = ()) -> DataFrame:
    """Postings between a template account and a correspondent account; template sides flagged; no de-duplication."""
    return carried(flag_template(scope.filter(corresponds(profile.template, profile.corresp)), profile.template), by)


def main_purpose_rows(scope: DataFrame, profile: MaskProfile, purpose: PurposeFilter) -> DataFrame:
    return purpose.apply(scope.filter(either_side_in(profile.main)))


def checked_rows(scope: DataFrame, profile: MaskProfile) -> DataFrame:
    """Checked postings on a main account, in a collection."""
    return with_collection(scope).filter(F.col("is_check") & either_side_in(profile.main))


def check_paired_postings(
    scope: DataFrame,
    profile: MaskProfile,
    purpose: PurposeFilter,
    mode: str = "as_written",
    by: Sequence[str] = (),
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Main postings with a collection and a matching purpose, read against the checked postings.

    - `as_written`: one row per checked posting whose collection and load day
      both differ (or one row if none), carrying the checked posting's
      collection and load timestamp (null when none). Output grows with
      main rows times checked rows.
    - `own_keys`: the same rows, keeping the posting's own collection and load timestamp.
    - `anti`: each posting once unless a checked posting shares its collection
      and load timestamp; linear in the data.

    `candidates`, if given, are the main postings to report on; checked
    postings always come from the whole scope.
    """
    if mode not in CHECK_MODES:
        raise ValueError(f"unknown check mode {mode!r}; expected one of {CHECK_MODES}")
    main = main_purpose_rows(with_collection(scope if candidates is None else candidates), profile, purpose)
    checks = checked_rows(scope, profile).select(*by, COLLECTION, LOAD_TS)
    if mode == "anti":
        out = main.join(checks, [*by, COLLECTION, LOAD_TS], "left_anti")
    else:
        paired = pair_with_unrelated(main, checks, by=by)
        if mode == "as_written":
            paired = paired.withColumns(
                {COLLECTION: F.col(f"check_{COLLECTION}"), LOAD_TS: F.col(f"check_{LOAD_TS}")}
            )
        out = paired.drop(*[f"check_{c}" for c in checks.columns])
    return carried(flag_in(out, profile.main), by)


def ungrouped_postings(scope: DataFrame, profile: MaskProfile, purpose: PurposeFilter, by: Sequence[str] = ()) -> DataFrame:
    """Main postings without a collection whose purpose matches a rule, with the load timestamp cleared."""
    main = main_purpose_rows(without_collection(scope), profile, purpose)
    return carried(flag_in(main.withColumn(LOAD_TS, F.lit(None).cast("timestamp")), profile.main), by)


def directly_listed_postings(
    scope: DataFrame,
    profile: MaskProfile,
    purpose: PurposeFilter,
    by: Sequence[str] = (),
    branches: Sequence[str] = DIRECT_BRANCHES,
    checks: DataFrame | None = None,
) -> DataFrame:
    """The postings of several branches whose rows only test themselves, from one scan of `scope`.

    `branch` names the branch that lists a row; a posting that several list comes once for each. The other columns
    are those of `corresponding_postings`, `ungrouped_postings` and `check_paired_postings`. Postings of the last are
    left out where one of `checks`, if given, shares their collection and load timestamp.
    """
    main = either_side_in(profile.main)
    template = corresponds(profile.template, profile.corresp)
    marked = with_match(scope.filter(template | main), purpose, "__match")
    tests = {
        "corresponding": template,
        "ungrouped": main & F.col("__match") & F.col(COLLECTION).isNull(),
        "check_paired": main & F.col("__match") & F.col(COLLECTION).isNotNull(),
    }
    rows = marked.withColumn("branch", F.explode(F.array_compact(F.array(*[F.when(tests[b], F.lit(b)) for b in branches]))))
    if checks is not None:
        keys = [*by, COLLECTION, LOAD_TS]
        rows = rows.join(checks.select(*keys, F.lit("check_paired").alias("branch")), [*keys, "branch"], "left_anti")
    flags = [
        F.when(F.col("branch") == "corresponding", accounts.flag_template(side, profile.template)).otherwise(accounts.flag_in(side, profile.main))
        for side in ("dt", "kt")
    ]
    load_ts = F.when(F.col("branch") != "ungrouped", F.col(LOAD_TS))
    return with_flags(rows, *flags).withColumn(LOAD_TS, load_ts).selectExpr(*by, *CARRIED_COLUMNS, *FLAGS, "branch")
