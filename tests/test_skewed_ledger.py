"""A generated ledger with a hot collection and odd rows; every query with reference SQL must still agree.

All rows are made up for the test: one collection holds a third of the postings
and spans the whole period, a tenth of the document ids are null, some rows are
replicated, accounts include 15-character template accounts, stubs and nulls,
and purposes vary in case and spacing.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from bags import diff, duckdb_bag, spark_bag
from ledgerlens import catalog, schemas
from ledgerlens.plans.sql import available, reference_sql
from ledgerlens.streaming import jobs as streams
from rows import UTC

PREFIXES = ["91703", "91704", "91803", "45918", "47425", "60324", "32505", "45818", "40702", "44512", "45601"]
PURPOSES = ["loan repayment 1", "Loan Repayment 1", "loan  repayment 22", "fee and refund", "interest on facility x8",
            "overdraft cover 3", "погашение ссуды 12", "misc", None, ""]


def _account(rng):
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.1:
        return rng.choice(["917", " 91704810000000000001"])
    if roll < 0.18:
        return "47423" + "".join(rng.choice("0123456789") for _ in range(8)) + "55"
    return rng.choice(PREFIXES) + "810" + "".join(rng.choice("0123456789") for _ in range(12))


def _agreement(rng):
    return None if rng.random() < 0.1 else Decimal(rng.randrange(1, 40))


def _ledger(rng, system, n):
    start = dt.datetime(2023, 3, 25, tzinfo=UTC)
    rows = []
    for i in range(n):
        hot = rng.random() < 1 / 3
        day = start + dt.timedelta(days=rng.randrange(0, 560), hours=rng.choice([0, 0, 0, 0, 10]))
        collection = Decimal(1) if hot else (None if rng.random() < 0.1 else Decimal(rng.randrange(2, 60)))
        row = {
            "id_pk": 1000 * int(system) + i,
            "docum_id": None if rng.random() < 0.1 else Decimal(rng.randrange(1, n // 2)),
            "dt_subject_name": rng.choice(["A", "Б", None, " x "]),
            "kt_subject_name": rng.choice(["C", None]),
            "value_date": day - dt.timedelta(days=rng.choice([0, 1, 400])),
            "payment_purpose": rng.choice(PURPOSES),
            "dt_account": _account(rng),
            "kt_account": _account(rng),
            "dt_amount": Decimal(rng.randrange(-10_000, 10_000_000)) / 1000,
            "kt_amount": Decimal(rng.randrange(-10_000, 10_000_000)) / 1000,
            "docum_filial_ek": rng.choice([Decimal(6100000018327728), Decimal(6100000005815216), Decimal(7), None]),
            "docum_filial_dp_code": rng.choice(["ekp_gl", "eks_gl", "EKP_GL", None]),
            "dt_agreement_id_ek": _agreement(rng),
            "dt_agreement_number": rng.choice(["N1", None]),
            "dt_agreement_date": rng.choice([dt.date(2020, 1, 1), None]),
            "kt_agreement_id_ek": _agreement(rng),
            "kt_agreement_number": rng.choice(["K1", None]),
            "document_collection": collection,
            "is_check": rng.random() < 0.03 if rng.random() > 0.05 else None,
            "partition_dt": day,
            "asnu_code_fk": system if rng.random() > 0.05 else rng.choice([None, "7000", " " + system]),
        }
        rows.append(tuple(row.get(c) for c in schemas.POSTING_COLUMNS))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


def _arrivals(rng, rows):
    """Most rows arrive within a day; some late, some twice, some never, and some before they were loaded."""
    ids, days = schemas.POSTING_COLUMNS.index("id_pk"), schemas.POSTING_COLUMNS.index("partition_dt")
    arrived = [
        (row[ids], row[days] + dt.timedelta(hours=rng.choice([-5, 2, 8, 20, 72, 73, 300]), minutes=rng.choice([0, 1])))
        for row in rows
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    return [(i, *row) for i, row in enumerate(arrived)]


@pytest.fixture(scope="module")
def skewed_dir(spark):
    rng = random.Random(7)
    folder = tempfile.mkdtemp(prefix="skewed-ledger-")
    for name, system in (("ekp", "6000"), ("eks", "9000")):
        rows = _ledger(rng, system, 1500)
        spark.createDataFrame(rows, schemas.POSTINGS).repartition(3).write.parquet(f"{folder}/{name}_postings.parquet")
        arrivals = "arrival_id long, id_pk long, arrived_at timestamp"
        spark.createDataFrame(_arrivals(rng, rows), arrivals).write.parquet(f"{folder}/{name}_arrivals.parquet")
    offices = [
        ("ekp_gl", 6100000018327728, "0001", "Офис", dt.date(1900, 1, 1), dt.date(9999, 12, 31), "1"),
        ("ekp_gl", 6100000018327728, "0001", "Офис (реорг.)", dt.date(2024, 2, 1), dt.date(9999, 12, 31), "2"),
        ("eks_gl", 6100000005815216, "0002", "Branch", dt.date(1900, 1, 1), dt.date(2023, 12, 31), "3"),
        ("eks_gl", 6100000005815216, "0002", "Branch", dt.date(2024, 2, 1), None, "4"),
    ]
    spark.createDataFrame(offices, schemas.OFFICES).write.parquet(f"{folder}/filial_map.parquet")
    far = (dt.date(1900, 1, 1), dt.date(9999, 12, 31))
    rules = [
        (1, "6000", "sheet_302", "INCLUDE", "loan repayment 1", *far),
        (2, "9000", "sheet_302", "INCLUDE", "loan repayment 1", dt.date(2024, 1, 1), dt.date(9999, 12, 31)),
        (3, "9000", "sheet_302", "INCLUDE", "fee%refund", *far),
        (4, "9000", "sheet_302", "INCLUDE", "facility _8", *far),
        (5, "9000", "sheet_302", "INCLUDE", None, *far),
        (6, "9000", "sheet_302", "include", "misc", *far),
        (7, "9000", "sheet_302", "EXCLUDE", "overdraft", *far),
        (8, "6000", "sheet_301", "EXCLUDE", "misc", *far),
    ]
    spark.createDataFrame(rules, schemas.RULES).write.parquet(f"{folder}/purpose_rules.parquet")
    return folder


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql_on_skewed_ledger(spark, skewed_dir, name):
    query = getattr(catalog, name, None) or getattr(streams, name)
    cols, got = spark_bag(query(spark, skewed_dir))
    ref_cols, want = duckdb_bag(reference_sql(name), skewed_dir)
    assert cols == ref_cols
    assert got == want, diff(got, want)
