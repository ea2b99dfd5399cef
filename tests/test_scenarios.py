"""What each condition of the 6000 report does, one small made-up collection at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.functions.periods import Period
from ledgerlens.plans.reports import ekp_report
from ledgerlens.profiles import EKP
from rows import DAY, account, office, offices, posting, postings, rule, rules

MARCH = Period(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
OTHER = account("40702")
LOAN = {
    "dt_agreement_id_ek": Decimal(900), "dt_agreement_number": "L-900", "dt_agreement_date": dt.date(2022, 5, 1),
    "dt_agreement_date_close": dt.date(2027, 5, 1), "dt_subject_name": "Maple",
    "kt_agreement_id_ek": Decimal(899),
}


def report(spark, *rows, purposes=()):
    """The report of some postings; without `purposes` no text rule applies."""
    texts = [rule(i, text) for i, text in enumerate(purposes)] or [rule(0, "no posting says this")]
    return ekp_report(postings(spark, *rows), offices(spark, office()), rules(spark, *texts), MARCH).collect()


def main_posting(**values):
    return posting(**{"id_pk": 10, "docum_id": Decimal(10), "dt_account": account(EKP.main[0]), "kt_account": OTHER, **LOAN, **values})


@pytest.mark.parametrize("prefix", EKP.linked)
@pytest.mark.parametrize("side,other", [("dt", "kt"), ("kt", "dt")])
def test_a_linked_posting_takes_the_largest_agreement_of_its_collection(spark, prefix, side, other):
    linked = posting(id_pk=20, docum_id=Decimal(20), **{f"{side}_account": account(prefix), f"{other}_account": OTHER})
    (row,) = report(spark, main_posting(), linked)
    assert row.id_pk == 20
    assert (row[f"{side}_is_in_sheet"], row[f"{other}_is_in_sheet"]) == (False, True)
    for s in ("dt", "kt"):
        got = [row[f"{s}_{c}"] for c in ("agreement_id_ek", "agreement_number", "agreement_date", "agreement_date_close", "subject_name")]
        assert got == [Decimal(900), "L-900", dt.date(2022, 5, 1), dt.date(2027, 5, 1), "Maple"]


@pytest.mark.parametrize(
    "change",
    [
        {"partition_dt": DAY + dt.timedelta(days=1)},
        {"document_collection": Decimal(6)},
        {"document_collection": None},
    ],
)
def test_without_a_donor_beside_it_a_linked_posting_is_left_out(spark, change):
    nameless = {"dt_subject_name": None, "kt_subject_name": None}
    linked = posting(id_pk=20, docum_id=Decimal(20), dt_account=account(EKP.linked[0]), kt_account=OTHER, **nameless)
    assert [r.id_pk for r in report(spark, main_posting(), linked)] == [20]
    assert report(spark, main_posting(**change), linked) == []


def test_one_linked_posting_stays_for_each_document(spark):
    linked = [posting(id_pk=i, docum_id=Decimal(d), dt_account=account(EKP.linked[1]), kt_account=OTHER) for i, d in ((23, 1), (21, 1), (22, 2))]
    assert sorted(r.id_pk for r in report(spark, main_posting(), *linked)) == [21, 22]


@pytest.mark.parametrize("prefix", EKP.main)
def test_a_main_posting_needs_a_purpose_rule_and_keeps_its_own_agreement(spark, prefix):
    row = main_posting(dt_account=account(prefix), payment_purpose="March interest on loan L-900")
    assert report(spark, row, purposes=["Interest"]) == []
    (got,) = report(spark, row, purposes=["fee", "interest on"])
    assert (got.dt_is_in_sheet, got.kt_is_in_sheet) == (True, False)
    assert (got.dt_agreement_number, got.kt_agreement_number) == ("L-900", None)


def test_a_posting_loaded_outside_the_period_is_left_out(spark):
    row = main_posting(payment_purpose="interest", partition_dt=dt.datetime(2024, 4, 1, tzinfo=DAY.tzinfo))
    assert report(spark, row, purposes=["interest"]) == []
