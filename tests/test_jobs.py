"""End-to-end jobs: files in, Parquet out, reruns, single-file delivery, period stores, monthly backfill."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bags import bag
from ledgerlens import catalog
from ledgerlens.plans.reports import build_report, monthly_reports, run_report
from ledgerlens.sources.readers import LedgerSources, read_offices, read_postings, read_rules


def _rows(df):
    return bag(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_second_run_replaces_the_target(spark, data_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="job-"), "report")
    sources = LedgerSources.in_folder(data_dir)
    first = run_report(spark, sources, target, "2023-04-01", "2023-04-30", "6000").count()
    again = run_report(spark, sources, target, "2023-04-01", "2024-09-30", "6000")
    assert first < again.count()
    assert _rows(again) == _rows(catalog.ekp_report(spark, data_dir))


@pytest.mark.parametrize("start,end,system", [("2023-02-30", "2023-03-01", "6000"), ("2023-01-01", "2023/03/01", "9000"), ("2023-01-01", "2023-03-01", "7000")])
def test_bad_arguments_fail_before_reading_or_writing(spark, start, end, system):
    folder = tempfile.mkdtemp(prefix="job-")
    target = os.path.join(folder, "report")
    missing = LedgerSources.in_folder(os.path.join(folder, "no-such-tables"))
    with pytest.raises(ValueError):
        run_report(spark, missing, target, start, end, system)
    assert not os.path.exists(target)


def test_single_file_delivery(spark, data_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="job-"), "report")
    out = catalog.report_job(spark, data_dir, "6000", target=target, single_file=True)
    data_files = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert len(data_files) == 1
    assert _rows(out) == _rows(catalog.ekp_report(spark, data_dir))


def test_period_store_replaces_only_its_own_key(spark, data_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    out = catalog.report_period_replace(spark, data_dir, store=store)
    offices = read_offices(spark, os.path.join(data_dir, "filial_map.parquet"))
    rules = read_rules(spark, os.path.join(data_dir, "purpose_rules.parquet"))
    expected = Counter()
    for system, start, end in [("6000", "2023-01-01", "2023-06-30"), ("9000", "2023-01-01", "2023-06-30"), ("6000", "2023-07-01", "2023-12-31")]:
        table = {"6000": "ekp_postings", "9000": "eks_postings"}[system]
        report = build_report(read_postings(spark, os.path.join(data_dir, f"{table}.parquet")), offices, rules, start, end, system)
        period = {"period_start": F.lit(dt.date.fromisoformat(start)), "period_end": F.lit(dt.date.fromisoformat(end))}
        expected += _rows(report.withColumns(period).select(out.columns))
    assert _rows(out) == expected


def test_monthly_backfill_equals_separate_reports(spark, data_dir):
    postings = read_postings(spark, os.path.join(data_dir, "eks_postings.parquet"))
    offices = read_offices(spark, os.path.join(data_dir, "filial_map.parquet"))
    rules = read_rules(spark, os.path.join(data_dir, "purpose_rules.parquet"))
    months = monthly_reports(postings, offices, rules, "9000", dt.date(2023, 6, 1), dt.date(2023, 7, 1))
    for first, last in [("2023-06-01", "2023-06-30"), ("2023-07-01", "2023-07-31")]:
        one = build_report(postings, offices, rules, first, last, "9000")
        tagged = months.filter(F.col("report_month") == F.lit(dt.date.fromisoformat(first))).drop("report_month")
        assert _rows(tagged) == _rows(one)


def test_scalable_monthly_backfill_equals_separate_scalable_reports(spark, data_dir):
    postings = read_postings(spark, os.path.join(data_dir, "eks_postings.parquet"))
    offices = read_offices(spark, os.path.join(data_dir, "filial_map.parquet"))
    rules = read_rules(spark, os.path.join(data_dir, "purpose_rules.parquet"))
    months = monthly_reports(postings, offices, rules, "9000", dt.date(2024, 2, 1), dt.date(2024, 3, 1), check="anti")
    for first, last in [("2024-02-01", "2024-02-29"), ("2024-03-01", "2024-03-31")]:
        one = build_report(postings, offices, rules, first, last, "9000", check="anti")
        tagged = months.filter(F.col("report_month") == F.lit(dt.date.fromisoformat(first))).drop("report_month")
        assert _rows(tagged) == _rows(one)


def test_shared_scope_gives_the_same_report(spark, data_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="job-"), "report")
    sources = LedgerSources.in_folder(data_dir)
    out = run_report(spark, sources, target, "2023-04-01", "2024-09-30", "9000", share_scope=True)
    assert _rows(out) == _rows(catalog.eks_report(spark, data_dir))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_an_empty_rerun_clears_its_stored_period_only(spark, data_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    read = lambda: catalog.read_period_store(spark, store, catalog.PERIOD_STORE)
    catalog.store_report(spark, data_dir, store, "6000", "2023-07-01", "2023-12-31")
    others = _rows(read())
    catalog.store_report(spark, data_dir, store, "6000", "2023-01-01", "2023-06-30")
    assert read().count() > sum(others.values()) > 0
    nothing = read_postings(spark, os.path.join(data_dir, "ekp_postings.parquet")).limit(0)
    catalog.store_report(spark, data_dir, store, "6000", "2023-01-01", "2023-06-30", postings=nothing)
    assert _rows(read()) == others


def test_a_failed_rerun_leaves_the_stored_period_as_it_was(spark, data_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    catalog.store_report(spark, data_dir, store, "6000", "2023-01-01", "2023-06-30")
    read = lambda: _rows(catalog.read_period_store(spark, store, catalog.PERIOD_STORE))
    before = read()
    broken = read_postings(spark, os.path.join(data_dir, "ekp_postings.parquet")).withColumn(
        "dt_amount", F.raise_error(F.lit("made-up fault")).cast("decimal(38,18)")
    )
    with pytest.raises(Exception, match="made-up fault"):
        catalog.store_report(spark, data_dir, store, "6000", "2023-01-01", "2023-06-30", postings=broken)
    assert read() == before and before
