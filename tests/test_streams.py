"""Streamed jobs: final results equal the batch queries, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bags import bag
from ledgerlens import catalog
from ledgerlens.functions.periods import parse_period
from ledgerlens.operators.rules import PurposeFilter, rules_for
from ledgerlens.profiles import EKS
from ledgerlens.sources.readers import read_postings, read_rules
from ledgerlens.streaming import jobs
from ledgerlens.streaming import streams as st
from rows import DAY, account, posting, postings

PERIOD = parse_period("2023-04-01", "2024-09-30")


def _stage(spark, data_root, parts=4):
    src = os.path.join(data_root, "sf0.01", "eks_postings.parquet")
    staged = tempfile.mkdtemp(prefix="landing-")
    table = read_postings(spark, src)
    for i, piece in enumerate(table.randomSplit([1.0] * parts, seed=11)):
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(staged, f"tmp{i}"))
    files = []
    for i in range(parts):
        part_dir = os.path.join(staged, f"tmp{i}")
        files += [os.path.join(part_dir, f) for f in sorted(os.listdir(part_dir)) if f.endswith(".parquet")]
    return table, files


def test_kept_current_aggregates_survive_restart_and_late_rows(spark, data_root):
    table, files = _stage(spark, data_root)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    folder = tempfile.mkdtemp(prefix="stream-")
    results = {}
    # Deliver the files one run at a time; each run resumes from the same checkpoint.
    for i, path in enumerate(files):
        os.link(path, os.path.join(incoming, f"part-{i:05d}.parquet"))
        stream = st.postings_stream(spark, incoming, files_per_batch=1)
        first = st.first_per_document(stream, EKS, PERIOD)
        results["dedup"] = st.kept_current(first, ["docum_id"], os.path.join(folder, "dedup"), buckets=4)
        counts = st.daily_counts(st.postings_stream(spark, incoming, files_per_batch=1), EKS, PERIOD)
        results["counts"] = st.kept_current(counts, ["load_day"], os.path.join(folder, "counts"), buckets=4)
    want_dedup = bag(map(tuple, catalog.one_posting_per_document(spark, os.path.join(data_root, "sf0.01")).collect()))
    assert bag(map(tuple, results["dedup"].collect())) == want_dedup
    scope = table.filter((F.col("asnu_code_fk") == "9000") & PERIOD.contains("partition_dt"))
    want_counts = Counter({r.load_day: r.n for r in scope.groupBy(F.to_date("partition_dt").alias("load_day")).agg(F.count("*").alias("n")).collect()})
    assert Counter({r.load_day: r.postings for r in results["counts"].collect()}) == want_counts


def test_a_stopped_rewrite_is_completed_when_its_batch_is_repeated(spark, tmp_path):
    store, schema = str(tmp_path / "store"), "key long, value string"
    table = lambda *rows: spark.createDataFrame(list(rows), schema)
    keys = lambda *found: spark.createDataFrame([(k,) for k in found], "key long")
    stored = lambda: {tuple(r) for r in st.current_rows(spark, store, table().schema).collect()}
    assert stored() == set()
    st.replace_rows(store, table((1, "a"), (2, "b"), (None, "c"), (None, "d")), keys(1, 2, None), 0, buckets=1)
    st.replace_rows(store, table((2, "e")), keys(2, None), 1, buckets=1)
    assert stored() == {(1, "a"), (2, "e")}
    # Stopped between the removal of the old bucket and the arrival of the new one.
    for file in (tmp_path / "store" / "bucket=0").iterdir():
        file.unlink()
    st.replace_rows(store, table((2, "e")), keys(2, None), 1, buckets=1)
    assert stored() == {(1, "a"), (2, "e")}
    st.replace_rows(store, table(), keys(1, 2), 2, buckets=1)
    assert stored() == set()


def test_append_stream_restarts_without_loss_or_repeats(spark, data_root):
    table, files = _stage(spark, data_root, parts=2)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    folder = tempfile.mkdtemp(prefix="stream-")
    rules = read_rules(spark, os.path.join(data_root, "sf0.01", "purpose_rules.parquet"))
    purpose = PurposeFilter.from_rules(rules_for(rules, EKS.system))
    out = None
    for i, path in enumerate(files):
        os.link(path, os.path.join(incoming, f"part-{i:05d}.parquet"))
        stream = st.postings_stream(spark, incoming)
        out = st.append_stream(st.rule_rows(stream, EKS, PERIOD, purpose), os.path.join(folder, "out"), os.path.join(folder, "ck"))
    want = catalog.purpose_rule_matches(spark, os.path.join(data_root, "sf0.01"))
    assert bag(map(tuple, out.collect())) == bag(map(tuple, want.collect()))


def test_report_stream_equals_batch_report(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = jobs.ekp_report_stream(spark, data_dir)
    want = catalog.ekp_report(spark, data_dir)
    assert got.columns == want.columns
    assert bag(map(tuple, got.collect())) == bag(map(tuple, want.collect()))


def test_office_and_maxima_streams_equal_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for streamed, batch in [
        (jobs.office_lookup_stream, catalog.office_lookup_effective),
        (jobs.collection_maxima_stream, catalog.collection_agreement_maxima),
    ]:
        assert bag(map(tuple, streamed(spark, data_dir).collect())) == bag(map(tuple, batch(spark, data_dir).collect()))


@pytest.mark.parametrize(
    ("table", "streamed", "batch"),
    [
        ("ekp_postings", jobs.ekp_report_stream, catalog.ekp_report),
        ("eks_postings", jobs.eks_report_scalable_stream, catalog.eks_report_scalable),
    ],
)
def test_report_streams_resume_and_revise_only_changed_documents(spark, data_root, table, streamed, batch):
    data_dir = os.path.join(data_root, "sf0.01")
    ledger, folder = tempfile.mkdtemp(prefix="ledger-"), tempfile.mkdtemp(prefix="report-stream-")
    for name in ("filial_map", "purpose_rules"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), os.path.join(ledger, f"{name}.parquet"))
    whole = read_postings(spark, os.path.join(data_dir, f"{table}.parquet"))
    for part in whole.randomSplit([90.0, 9.9, 0.1], seed=5):
        part.coalesce(1).write.mode("append").parquet(os.path.join(ledger, f"{table}.parquet"))
        got = streamed(spark, ledger, folder)
        assert bag(map(tuple, got.collect())) == bag(map(tuple, batch(spark, ledger).collect()))
    revised = dict(spark.read.parquet(os.path.join(folder, "report")).where("NOT filler").groupBy("batch_id").count().collect())
    assert revised.get(2, 0) < revised[0] / 20


def test_a_new_donor_check_or_copy_revises_the_documents_it_concerns(spark):
    old = [
        posting(id_pk=1, docum_id=Decimal(1), dt_account=account("45918")),
        posting(id_pk=2, docum_id=Decimal(2), dt_account=account("45918"), partition_dt=DAY + dt.timedelta(days=1)),
        posting(id_pk=3, docum_id=Decimal(3), dt_account=account("91704")),
        posting(id_pk=4, docum_id=None, dt_account=account("45918"), document_collection=Decimal(6)),
    ]

    def revised(**values):
        fresh = posting(id_pk=9, docum_id=Decimal(9), **values)
        found = jobs.documents_to_revise(postings(spark, *old), postings(spark, fresh), EKS)
        return {None if r.docum_id is None else int(r.docum_id) for r in found.collect()}

    assert revised(dt_agreement_id_ek=Decimal(1), kt_agreement_id_ek=Decimal(1)) == {9}
    assert revised(dt_agreement_id_ek=Decimal(1), kt_agreement_id_ek=Decimal(1), dt_account=account("91704"), is_check=True) == {9, 3}
    # A larger agreement id takes the donors away from every load day of the collection.
    assert revised(dt_agreement_id_ek=Decimal(8), kt_agreement_id_ek=Decimal(8)) == {9, 1, 2}
    assert revised(dt_agreement_id_ek=Decimal(8), document_collection=Decimal(6)) == {9, None}
