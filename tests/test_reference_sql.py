"""Every query with reference SQL returns the same bag of rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from bags import diff, duckdb_bag, spark_bag
from ledgerlens import catalog
from ledgerlens.plans.sql import available, reference_sql
from ledgerlens.streaming import jobs as streams

NAMES = available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.exists(os.path.join(data_dir, "eks_postings.parquet")):
        pytest.skip(f"no {folder} tables")
    query = getattr(catalog, name, None) or getattr(streams, name)
    cols, got = spark_bag(query(spark, data_dir))
    ref_cols, want = duckdb_bag(reference_sql(name), data_dir)
    assert cols == ref_cols
    assert got == want, diff(got, want)


def test_every_reference_sql_has_a_query():
    assert all(hasattr(catalog, n) or hasattr(streams, n) for n in NAMES)
