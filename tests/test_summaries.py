"""Summaries of made-up postings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.plans.summaries import subtotals
from rows import UTC, office, offices, posting, postings


def test_subtotals_count_a_document_once_in_each_total(spark):
    april = dt.datetime(2024, 4, 2, tzinfo=UTC)
    rows = postings(
        spark,
        posting(id_pk=1), posting(id_pk=2), posting(id_pk=3, partition_dt=april), posting(id_pk=4, docum_filial_ek=Decimal(320)),
        posting(id_pk=5, docum_filial_ek=None, partition_dt=april), posting(id_pk=6, docum_id=None), posting(id_pk=7, asnu_code_fk="9000"),
    )
    totals = subtotals(rows, offices(spark, office(), office(sk=320, code="3200")))
    found = {(r.asnu_code_fk, r.office if not r.all_offices else "all", r.month.month if r.month else None): (r.postings, r.documents) for r in totals.collect()}
    assert found[None, "all", None] == (7, 2)
    assert found["6000", "all", None] == (6, 1)
    assert found[None, "3100", None] == (5, 2)
    assert found[None, None, None] == (1, 1)
    assert found[None, "all", 3] == (5, 2)
    assert found[None, "all", 4] == (2, 1)
    assert found["6000", "3100", 3] == (3, 1)
    assert found["9000", "3100", 3] == (1, 1)


def test_subtotals_repeat_no_documents_for_each_total(spark):
    plan = subtotals(postings(spark, posting()), offices(spark, office()))._jdf.queryExecution().optimizedPlan().toString()
    repeated = next(line for line in plan.splitlines() if "Expand" in line)
    assert "docum" not in repeated.replace("documents", "")
