"""Build small posting, office and rule tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens import schemas

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 3, 5, tzinfo=UTC)


def account(prefix: str, width: int = 20) -> str:
    """A made-up account number starting with `prefix`."""
    return (prefix + "8100000000000000000000")[:width]


def posting(**values) -> tuple:
    """One posting with neutral defaults; keyword arguments override columns."""
    row = {
        "id_pk": 1,
        "docum_id": Decimal(40),
        "dt_subject_name": "Birch",
        "kt_subject_name": "Cedar",
        "dt_agreement_id_ek": Decimal(7),
        "kt_agreement_id_ek": Decimal(7),
        "docum_filial_ek": Decimal(310),
        "docum_filial_dp_code": "ekp_gl",
        "document_collection": Decimal(5),
        "partition_dt": DAY,
        "asnu_code_fk": "6000",
    }
    row.update(values)
    unknown = set(row) - set(schemas.POSTING_COLUMNS)
    if unknown:
        raise KeyError(unknown)
    return tuple(row.get(c) for c in schemas.POSTING_COLUMNS)


def postings(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.POSTINGS)


def office(sk=310, dp="ekp_gl", code="3100", start=dt.date(1900, 1, 1), end=dt.date(9999, 12, 31), name="office"):
    return (dp, sk, "0001", name, start, end, code)


def offices(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.OFFICES)


def rule(id_pk, pattern, system="6000", report="sheet_302", use="INCLUDE"):
    return (id_pk, system, report, use, pattern, dt.date(1900, 1, 1), dt.date(9999, 12, 31))


def rules(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.RULES)
