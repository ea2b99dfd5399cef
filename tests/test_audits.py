"""Graph, sketch, sample and anomaly audits checked against brute force on small data."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from bags import bag
from ledgerlens import catalog
from ledgerlens.plans.suggestions import suggest_agreements
from rows import  posting, postings


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _scope_rows(spark, data_dir, *cols):
    return catalog.in_period(spark, data_dir).filter(F.col("asnu_code_fk") == "9000").select(*cols).collect()


def test_components_equal_union_find(spark, data_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_doc = {}
    for doc, a, b in _scope_rows(spark, data_dir, "docum_id", "dt_agreement_id_ek", "kt_agreement_id_ek"):
        if doc is None:
            continue
        parent.setdefault(doc, doc)
        for agreement in (a, b):
            if agreement is None:
                continue
            other = first_doc.setdefault(agreement, doc)
            ra, rb = find(doc), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want = {d: find(d) for d in parent}
    got = {r.docum_id: r.component_id for r in catalog.linked_document_components(spark, data_dir).collect()}
    assert got == want


def test_distinct_document_estimates_within_bounds(spark, data_dir):
    exact = {}
    for coll, doc in _scope_rows(spark, data_dir, "document_collection", "docum_id"):
        if coll is not None:
            exact.setdefault(coll, set())
            if doc is not None:
                exact[coll].add(doc)
    got = {r.document_collection: r.documents_estimate for r in catalog.approx_distinct_documents_by_collection(spark, data_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[c] - len(d)) / max(len(d), 1) for c, d in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_amount_quantiles_within_rank_tolerance(spark, data_dir):
    groups = {}
    for dp, ek, amount in _scope_rows(spark, data_dir, "docum_filial_dp_code", "docum_filial_ek", "dt_amount"):
        groups.setdefault((dp, ek), [])
        if amount is not None:
            groups[(dp, ek)].append(float(amount))
    for r in catalog.approx_amount_quantiles_by_office(spark, data_dir).collect():
        values = np.sort(np.array(groups[(r.docum_filial_dp_code, r.docum_filial_ek)]))
        assert r.amounts == len(values)
        if not len(values):
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * len(values))
            lo, hi = np.searchsorted(values, got, "left") + 1, np.searchsorted(values, got, "right")
            slack = max(1, 0.01 * len(values))
            assert lo - slack <= exact_rank <= hi + slack


def test_audit_sample_is_a_repeatable_subset_of_the_report(spark, data_dir):
    report = bag(map(tuple, catalog.eks_report(spark, data_dir).collect()))
    n = sum(report.values())
    one = bag(map(tuple, catalog.report_audit_sample(spark, data_dir).collect()))
    two = bag(map(tuple, catalog.report_audit_sample(spark, data_dir).collect()))
    assert one == two
    assert not one - report
    assert abs(sum(one.values()) - n / 100) <= 4 * math.sqrt(n / 100)


def test_top_purposes_are_the_most_frequent(spark, data_dir):
    counts = {}
    for (purpose,) in _scope_rows(spark, data_dir, "payment_purpose"):
        if purpose is not None:
            counts[purpose] = counts.get(purpose, 0) + 1
    got = {r.payment_purpose: r.count_estimate for r in catalog.approx_top_purposes(spark, data_dir).collect()}
    assert len(got) == min(20, len(counts))
    assert all(counts[p] == c for p, c in got.items())
    assert max((c for p, c in counts.items() if p not in got), default=0) <= min(got.values())


def test_trace_reports_exactly_the_postings_of_the_reports(spark, data_dir):
    traced = catalog.posting_report_trace(spark, data_dir).collect()
    assert len({(r.table_name, r.id_pk) for r in traced}) == len(traced)
    for table, report in (("ekp_postings", catalog.ekp_report), ("eks_postings", catalog.eks_report)):
        want = {r.id_pk for r in report(spark, data_dir).select("id_pk").distinct().collect()}
        got = {r.id_pk for r in traced if r.table_name == table and r.outcome == "reported"}
        assert want == got


def test_suggested_agreements_come_from_the_best_evidence(spark):
    def side(i, agreement, collection, party):
        ids = {"dt_agreement_id_ek": agreement, "kt_agreement_id_ek": Decimal(99), "kt_subject_name": None}
        return posting(id_pk=i, document_collection=collection, dt_subject_name=party, **ids)

    known = [side(i, Decimal(5), Decimal(1), "Alder") for i in range(8)] + [side(9, Decimal(6), None, "Rowan")] * 2
    lacking = [side(20, None, None, "Alder"), side(21, None, None, "Rowan"), side(22, None, None, "Hazel")]
    found = suggest_agreements(postings(spark, *known), postings(spark, *lacking)).collect()
    assert {r.id_pk: (int(r.agreement_id), r.matches, r.share) for r in found} == {20: (5, 8, 0.8889), 21: (6, 1, 0.5)}


def test_suggestions_cover_only_postings_dropped_for_lack_of_an_agreement(spark, data_dir):
    dropped = {r.id_pk for r in catalog.posting_report_trace(spark, data_dir).filter("table_name = 'eks_postings' AND outcome = 'no_agreement'").collect()}
    suggested = [r.id_pk for r in catalog.missing_agreement_suggestions(spark, data_dir).collect()]
    assert suggested
    assert len(set(suggested)) == len(suggested)
    assert set(suggested) <= dropped
