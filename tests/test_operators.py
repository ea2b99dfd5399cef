"""Edge cases of the operators, each pinned with small made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.accounts import either_side_in, either_side_not_in
from ledgerlens.functions.periods import parse_period
from ledgerlens.operators.assembly import conform
from ledgerlens.operators.linking import keep_first, pair_with_unrelated, unrelated_fanout
from ledgerlens.operators.offices import lookup_effective, lookup_one_office
from ledgerlens.operators.rules import DatedPurposeFilter, PurposeFilter, rules_for, with_match
from ledgerlens.operators.scope import in_period
from ledgerlens.plans.reports import build_report
from rows import DAY, UTC, account, office, offices, posting, postings, rule, rules


def test_period_ends_at_midnight_of_last_day(spark):
    period = parse_period("2024-01-01", "2024-01-31")
    rows = [
        posting(id_pk=1, partition_dt=dt.datetime(2024, 1, 31, 0, 0, tzinfo=UTC)),
        posting(id_pk=2, partition_dt=dt.datetime(2024, 1, 31, 10, 0, tzinfo=UTC)),
        posting(id_pk=3, partition_dt=dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)),
        posting(id_pk=4, partition_dt=dt.datetime(2023, 12, 31, 23, 59, tzinfo=UTC)),
    ]
    got = sorted(r.id_pk for r in in_period(postings(spark, *rows), period).collect())
    assert got == [1, 3]


def test_period_filter_reaches_the_scan(spark, data_root):
    from ledgerlens import catalog

    plan = catalog.for_system(spark, f"{data_root}/sf0.001").filter(F.col("is_check"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "asnu_code_fk" in plan


@pytest.mark.parametrize("bad", ["2024-02-30", "2024/01/01", "20240101", None, "2024-1-1"])
def test_bad_period_is_rejected(bad):
    with pytest.raises(ValueError):
        parse_period(bad, "2024-01-31")


def test_outside_masks_is_not_the_negation(spark):
    masks = ["45918"]
    rows = [
        posting(id_pk=1, dt_account=None, kt_account=None),
        posting(id_pk=2, dt_account=None, kt_account=account("45918")),
        posting(id_pk=3, dt_account=None, kt_account=account("11111")),
        posting(id_pk=4, dt_account=account("45918"), kt_account=account("45918")),
        posting(id_pk=5, dt_account="459", kt_account=account("45918")),
    ]
    df = postings(spark, *rows)
    outside = sorted(r.id_pk for r in df.filter(either_side_not_in(masks)).collect())
    inside = sorted(r.id_pk for r in df.filter(either_side_in(masks)).collect())
    assert outside == [3, 5]
    assert inside == [2, 4, 5]


def _purpose_rows(spark):
    texts = [
        "loan repayment 1",
        "loan repayment 12",
        "LOAN REPAYMENT 1",
        "fee and refund",
        "interest on facility x8",
        "null and void",
        None,
        "",
    ]
    return postings(spark, *[posting(id_pk=i, payment_purpose=t) for i, t in enumerate(texts)])


def _rule_table(spark):
    return rules(
        spark,
        rule(1, "loan repayment 1"),
        rule(2, "fee%refund"),
        rule(3, "interest on facility _8"),
        rule(4, None),
        rule(5, "loan repayment 1"),
        rule(6, "ignored", use="include"),
        rule(7, "ignored too", system=None),
    )


def test_purpose_patterns_are_case_sensitive_substrings_with_wildcards(spark):
    pf = PurposeFilter.from_rules(rules_for(_rule_table(spark), "6000"))
    got = sorted(r.id_pk for r in pf.apply(_purpose_rows(spark)).collect())
    assert got == [0, 1, 3, 4, 5]


def test_rule_join_matches_literal_predicates(spark):
    in_scope = rules_for(_rule_table(spark), "6000")
    literal = PurposeFilter.from_rules(in_scope)
    joined = PurposeFilter.from_rules(in_scope, limit=1)
    assert not joined.is_literal
    rows = _purpose_rows(spark)
    doubled = rows.unionByName(rows)
    assert Counter(map(tuple, literal.apply(doubled).collect())) == Counter(map(tuple, joined.apply(doubled).collect()))


def test_keep_first_ignores_input_order(spark):
    rows = [posting(id_pk=i, docum_id=Decimal(i % 3) if i % 5 else None, payment_purpose=str(i)) for i in range(1, 40)]
    df = postings(spark, *rows)
    a = keep_first(df, ["docum_id"], [F.col("id_pk")]).collect()
    b = keep_first(df.repartition(7).orderBy(F.rand(3)), ["docum_id"], [F.col("id_pk")]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert sorted(r.id_pk for r in a) == [1, 2, 3, 5]


def _pairing_rows(spark):
    def day(d):
        return dt.datetime(2024, 1, d, tzinfo=UTC)

    main = postings(
        spark,
        *[posting(id_pk=i, document_collection=Decimal(i % 3), partition_dt=day(1 + i % 4)) for i in range(12)],
    ).select("id_pk", "document_collection", "partition_dt")
    checked = postings(
        spark,
        *[posting(id_pk=100 + i, document_collection=Decimal(i % 2), partition_dt=day(1 + i % 3)) for i in range(5)],
        posting(id_pk=100, document_collection=Decimal(0), partition_dt=day(1)),
    ).select("id_pk", "document_collection", "partition_dt")
    return main, checked


def test_blocked_pairing_equals_broadcast_pairing(spark):
    main, checked = _pairing_rows(spark)
    wide = pair_with_unrelated(main, checked)
    blocked = pair_with_unrelated(main, checked, broadcast_limit=2)
    def key(r):
        return tuple(str(v) for v in r)

    assert Counter(map(key, wide.collect())) == Counter(map(key, blocked.select(*wide.columns).collect()))


def test_fanout_counts_equal_pair_counts(spark):
    main, checked = _pairing_rows(spark)
    pairs = Counter(r.id_pk for r in pair_with_unrelated(main, checked).collect())
    counted = {
        r.id_pk: max(1, r["__pairs"])
        for r in unrelated_fanout(main, checked.select("document_collection", "partition_dt")).collect()
    }
    assert dict(pairs) == counted


def test_office_lookup_keeps_unmatched_and_repeats_overlaps(spark):
    day = dt.datetime(2024, 3, 10, 12, 0, tzinfo=UTC)
    rows = postings(
        spark,
        posting(id_pk=1, docum_filial_ek=Decimal(55), docum_filial_dp_code="x", partition_dt=day),
        posting(id_pk=2, docum_filial_ek=Decimal(56), docum_filial_dp_code="x", partition_dt=day),
        posting(id_pk=3, docum_filial_ek=Decimal(55), docum_filial_dp_code="x ", partition_dt=day),
        posting(id_pk=4, docum_filial_ek=Decimal(57), docum_filial_dp_code="x", partition_dt=day),
    )
    dim = offices(
        spark,
        office(55, "x", "A", dt.date(1900, 1, 1), dt.date(9999, 12, 31)),
        office(55, "x", "B", dt.date(2024, 3, 1), dt.date(9999, 12, 31)),
        office(56, "x", "C", dt.date(1900, 1, 1), None),
        office(57, "x", "D", dt.date(1900, 1, 1), dt.date(2024, 3, 10)),
    )
    all_versions = Counter((r.id_pk, r.filial_code) for r in lookup_effective(rows, dim).collect())
    assert all_versions == Counter({(1, "A"): 1, (1, "B"): 1, (2, None): 1, (3, None): 1, (4, None): 1})
    one = Counter((r.id_pk, r.filial_code) for r in lookup_one_office(rows, dim).collect())
    assert one == Counter({(1, "B"): 1, (2, None): 1, (3, None): 1, (4, None): 1})


def test_conform_rounds_half_up_and_nulls_overflow(spark):
    rows = postings(
        spark,
        posting(id_pk=1, dt_amount=Decimal("1.005"), kt_amount=Decimal("-2.125"), partition_dt=dt.datetime(2024, 1, 1, 23, 30, tzinfo=UTC)),
        posting(id_pk=2, dt_amount=Decimal("1000000000000000"), kt_amount=Decimal("999999999999999.994")),
    )
    out = {r.id_pk: r for r in conform(rows.withColumns({"dt_is_in_sheet": F.lit(True), "kt_is_in_sheet": F.lit(False), "tax_doc_type_code": F.lit("t")})).collect()}
    assert out[1].dt_amount == Decimal("1.01") and out[1].kt_amount == Decimal("-2.13")
    assert out[1].partition_dt == dt.date(2024, 1, 1)
    assert out[2].dt_amount is None and out[2].kt_amount == Decimal("999999999999999.99")


def test_unknown_system_is_rejected_before_reading(spark):
    empty = postings(spark)
    for code in ["7000", " 9000", None, "6000 "]:
        with pytest.raises(ValueError):
            build_report(empty, empty, empty, "2024-01-01", "2024-01-31", code)


def test_report_plans_use_no_python_udf(spark, data_root):
    from ledgerlens import catalog

    for query in (catalog.ekp_report, catalog.eks_report):
        plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    ("query", "most"), [("eks_report", 6), ("eks_report_scalable", 5), ("posting_report_trace", 17), ("missing_agreement_suggestions", 10)]
)
def test_plans_scan_the_postings_few_times(spark, data_root, query, most):
    from ledgerlens import catalog

    plan = getattr(catalog, query)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert 0 < len(re.findall(r"FileScan parquet.*_postings", plan)) <= most


@pytest.mark.parametrize("limit", [0, 256])
@pytest.mark.parametrize("kind", [PurposeFilter, DatedPurposeFilter])
def test_marked_matches_are_the_rows_that_the_filter_keeps(spark, kind, limit):
    texts = ["rent of May", "rent of May", "fees", None, ""]
    rows = postings(spark, *[posting(id_pk=i, payment_purpose=t, partition_dt=None if i == 1 else DAY) for i, t in enumerate(texts)])
    purpose = kind.from_rules(rules(spark, rule(1, "rent"), rule(2, "rent of")), limit)
    marked = with_match(rows, purpose, "match").collect()
    assert len(marked) == len(texts)
    assert {r.id_pk for r in marked if r.match} == {r.id_pk for r in purpose.apply(rows).collect()} >= {0}


def test_report_is_empty_with_all_columns_for_empty_scope(spark):
    empty_rules = rules(spark, rule(1, "x"))
    out = build_report(postings(spark), offices(spark, office()), empty_rules, "2024-01-01", "2024-01-31", "9000")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.REPORT]
    assert out.count() == 0


def test_report_plans_shuffle_by_keys_only(spark, data_root):
    """No window over a whole collection and no cartesian product; the scalable report has no nested-loop join."""
    from ledgerlens import catalog

    data_dir = f"{data_root}/sf0.001"
    for query in (catalog.ekp_report, catalog.eks_report, catalog.eks_report_scalable, catalog.report_backfill_monthly):
        plan = query(spark, data_dir)._jdf.queryExecution().sparkPlan().toString()
        assert "Window" not in plan and "CartesianProduct" not in plan
    scalable = catalog.eks_report_scalable(spark, data_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "NestedLoopJoin" not in scalable


def test_dated_rules_apply_only_on_valid_load_days(spark):
    from ledgerlens.operators.rules import DatedPurposeFilter

    def day(m, d, h=0):
        return dt.datetime(2024, m, d, h, tzinfo=UTC)

    rows = postings(
        spark,
        posting(id_pk=1, payment_purpose="loan repayment 1", partition_dt=day(2, 5)),
        posting(id_pk=2, payment_purpose="loan repayment 1", partition_dt=day(2, 5, 23)),
        posting(id_pk=3, payment_purpose="loan repayment 1", partition_dt=day(2, 6)),
        posting(id_pk=4, payment_purpose="loan repayment 1", partition_dt=None),
    )
    table = rules(spark, rule(1, "loan repayment 1"))
    dated = rules_for(table, "6000").join(table.select("id_pk", "start_date", "end_date"), "id_pk")
    limited = dated.withColumn("end_date", F.lit(dt.date(2024, 2, 5)))
    for limit in (256, 0):
        pf = DatedPurposeFilter.from_rules(limited, limit=limit)
        assert sorted(r.id_pk for r in pf.apply(rows).collect()) == [1, 2]


def test_large_rule_tables_are_joined(spark, data_root, monkeypatch):
    import ledgerlens.catalog as catalog_module
    import ledgerlens.operators.rules as rules_module
    from bags import spark_bag

    data_dir = f"{data_root}/sf0.01"
    names = ["rule_hit_counts", "purpose_case_near_misses", "excluded_rule_matches"]
    normal = {n: spark_bag(getattr(catalog_module, n)(spark, data_dir))[1] for n in names}
    monkeypatch.setattr(rules_module, "MAX_LITERAL_PATTERNS", 1)
    monkeypatch.setattr(catalog_module, "MAX_LITERAL_PATTERNS", 1)
    for n in names:
        assert spark_bag(getattr(catalog_module, n)(spark, data_dir))[1] == normal[n], n
