"""Sources and sinks round-trip through fresh temporary folders."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from bags import bag
from ledgerlens import schemas
from ledgerlens.__main__ import main
from ledgerlens.sources.readers import LedgerSources, read_offices, read_postings, read_rules, read_system_postings
from ledgerlens.sources.writers import load_ledger, postings_once_by, write_period_store
from rows import UTC, account, posting, postings


def _made_up_postings(spark):
    return postings(
        spark,
        posting(id_pk=1, dt_account=account("91704"), kt_account=account("45918"), docum_id=Decimal("12345678901234567"),
                dt_amount=Decimal("10.005"), partition_dt=dt.datetime(2024, 3, 1, tzinfo=UTC)),
        posting(id_pk=2, dt_account=None, payment_purpose="Оплата по договору", document_collection=None),
        posting(id_pk=2, dt_account=None, payment_purpose="Оплата по договору", document_collection=None),
    )


def test_json_postings_round_trip_under_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    original = _made_up_postings(spark)
    original.write.mode("overwrite").json(folder)
    back = read_postings(spark, folder, fmt="json")
    assert back.schema == schemas.POSTINGS
    assert bag(map(tuple, back.collect())) == bag(map(tuple, original.collect()))
    inferred = read_postings(spark, folder, fmt="json", infer=True)
    assert [f.dataType for f in inferred.schema] == [f.dataType for f in schemas.POSTINGS]
    assert inferred.count() == 3


def test_multiline_json_dimensions(spark):
    folder = tempfile.mkdtemp(prefix="dims-")
    offices = [{"usl_div_dp_code": "ekp_gl", "usl_div_sk": 6100000018327728, "usl_div_code": "0012",
                "usl_div_name": "Отделение N 1", "start_date": "1900-01-01", "end_date": "9999-12-31", "filial_code_fk": "1"}]
    rules = [{"id_pk": 3, "asnu_code_fk": "6000", "tax_doc_type_code": "sheet_302", "use_type": "INCLUDE",
              "payment_purpose_pattern": "loan repayment 1 ", "start_date": "1900-01-01", "end_date": "9999-12-31"}]
    with open(os.path.join(folder, "offices.json"), "w", encoding="utf-8") as f:
        json.dump(offices, f, ensure_ascii=False, indent=2)
    with open(os.path.join(folder, "rules.json"), "w", encoding="utf-8") as f:
        json.dump(rules, f, indent=2)
    o = read_offices(spark, os.path.join(folder, "offices.json"), fmt="json").collect()
    r = read_rules(spark, os.path.join(folder, "rules.json"), fmt="json").collect()
    assert o[0].usl_div_sk == 6100000018327728 and o[0].usl_div_code == "0012" and o[0].end_date == dt.date(9999, 12, 31)
    assert r[0].payment_purpose_pattern == "loan repayment 1 "


def test_system_dataset_lookup_rejects_unknown_codes(spark):
    sources = LedgerSources.in_folder("/nonexistent")
    for code in ("7000", " 9000", None):
        try:
            read_system_postings(spark, sources, code)
        except ValueError:
            continue
        raise AssertionError(f"{code!r} was accepted")


def test_command_line_job_writes_the_report(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    main([
        "--system", "6000", "--start", "2023-04-01", "--end", "2024-09-30",
        "--postings", os.path.join(data_dir, "ekp_postings.parquet"),
        "--offices", os.path.join(data_dir, "filial_map.parquet"),
        "--rules", os.path.join(data_dir, "purpose_rules.parquet"),
        "--target", target, "--single-file",
    ])
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) == 1
    assert spark.read.parquet(target).columns == schemas.REPORT.fieldNames()


def test_inferred_json_keeps_all_digits_of_long_ids(spark, tmp_path):
    path = tmp_path / "postings.json"
    path.write_text('{"id_pk": 5, "docum_id": 12345678901234567, "dt_amount": 1.5}\n{"id_pk": 6, "docum_id": 1.25}\n')
    rows = read_postings(spark, str(path), fmt="json", infer=True).select("id_pk", "docum_id", "dt_amount").orderBy("id_pk").collect()
    assert [(r.id_pk, str(r.docum_id.normalize())) for r in rows] == [(5, "12345678901234567"), (6, "1.25")]


def test_loading_the_ledger_again_leaves_the_same_store_and_quarantine(spark, tmp_path):
    mine = postings(spark, posting(id_pk=1), posting(id_pk=1), posting(id_pk=2, asnu_code_fk=" 6000"), posting(id_pk=3, asnu_code_fk=None))
    for _ in range(2):
        load_ledger([("ekp_postings", "6000", mine)], str(tmp_path / "store"), str(tmp_path / "aside"))
        assert [r.id_pk for r in spark.read.parquet(str(tmp_path / "store")).collect()] == [1]
        aside = spark.read.parquet(str(tmp_path / "aside"))
        assert sorted((r.table_name, r.id_pk) for r in aside.collect()) == [("ekp_postings", 2), ("ekp_postings", 3)]


def test_copies_in_different_places_are_kept_once(spark, tmp_path):
    later = dt.datetime(2024, 3, 9, tzinfo=UTC)
    mine = postings(
        spark, posting(id_pk=1, partition_dt=later), posting(id_pk=1), posting(id_pk=2), posting(id_pk=2, asnu_code_fk="7000"),
        posting(id_pk=None), posting(id_pk=None, partition_dt=later), posting(id_pk=3, partition_dt=None),
    )
    load_ledger([("ekp_postings", "6000", mine), ("more_postings", "6000", mine)], str(tmp_path / "store"), str(tmp_path / "aside"))
    stored = spark.read.parquet(str(tmp_path / "store")).collect()
    assert bag((r.id_pk, r.load_day) for r in stored) == bag([(1, dt.date(2024, 3, 5)), (None, dt.date(2024, 3, 5)), (3, None)] * 2)
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert sorted((r.table_name, r.id_pk) for r in aside) == [("ekp_postings", 2), ("more_postings", 2)]


def test_one_shuffle_drops_copies_and_lays_out_the_ledger(spark):
    mine = postings(spark, posting(), posting())
    first, second = (mine.selectExpr("*", f"'{table}' AS table_name", "date(partition_dt) AS load_day") for table in ("ekp_postings", "eks_postings"))
    once = postings_once_by(first.union(second), ["asnu_code_fk", "load_day"])
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert once.count() == 2


def test_rows_known_to_be_empty_clear_the_key_they_replace(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, key string")
    write_period_store(rows, store, ["key"], replaced=[("a",), ("b",)])
    write_period_store(rows.where("false"), store, ["key"], replaced=[("a",)])
    assert spark.read.schema(rows.schema).parquet(store).collect() == [(2, "b")]
