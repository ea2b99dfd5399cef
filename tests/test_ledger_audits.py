"""Settlement, reversals, agreement history, party names, circles, bursts and stored sketches on small made-up ledgers."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bags import bag
from ledgerlens import catalog
from ledgerlens.operators.pattern_index import matching_pairs
from ledgerlens.operators.rules import PATTERN, PurposeFilter, rule_matches
from ledgerlens.plans.agreements import terms_history, with_terms
from ledgerlens.plans.movements import activity_bursts, payment_circles
from ledgerlens.plans.parties import name_corrections
from rows import DAY, UTC, posting, postings


def _day(n, hour=0):
    return DAY + dt.timedelta(days=n, hours=hour)


def test_every_posting_finds_the_terms_of_its_day(spark):
    terms = lambda i, day, kind, closed=None: posting(
        id_pk=i, partition_dt=_day(day), dt_agreement_type=kind, dt_agreement_date_close=closed, kt_agreement_id_ek=None
    )
    df = postings(spark, terms(1, 0, "a"), terms(2, 2, "a"), terms(3, 4, None), terms(4, 4, "b"), terms(5, 6, "a"))
    history = terms_history(df)
    assert [(r.valid_from, r.valid_to, r.agreement_type) for r in history.orderBy("valid_from").collect()] == [
        (_day(0).date(), _day(3).date(), "a"), (_day(4).date(), _day(5).date(), "b"), (_day(6).date(), dt.date(9999, 12, 31), "a"),
    ]
    found = with_terms(df.withColumn("day", F.col("partition_dt").cast("date")), history, "dt_agreement_id_ek", "day")
    assert {r.id_pk: r.known_agreement_type for r in found.collect()} == {1: "a", 2: "a", 3: "b", 4: "b", 5: "a"}


def test_mistyped_names_get_the_usual_spelling(spark):
    long = "Общество с ограниченной ответственностью «Северный торговый дом и партнёры»"
    names = ["Birch"] * 5 + ["Brich", "Birhc", "Birc", "BIRCH ", "Bir ch", "Birchh", "Larch", None, " "] + [long] * 3 + [long[:-1], "X" + long, long.replace("торговый", "торговый,")]
    df = postings(spark, *[posting(id_pk=i, dt_subject_name=n, kt_subject_name=None) for i, n in enumerate(names)])
    got = {r.name: (r.mentions, r.suggested_name) for r in name_corrections(df).collect()}
    usual = long.lower()
    assert got["birch"] == (6, "birch")
    assert {got[n][1] for n in ("birc", "birchh", "bir ch")} == {"birch"}
    assert all(got[n][1] == n for n in ("brich", "birhc", "larch"))
    assert {got[n.lower()][1] for n in (long, long[:-1], "X" + long, long.replace("торговый", "торговый,"))} == {usual}
    assert len(got) == 11


def test_a_hub_does_not_hide_circles(spark):
    pairs = [("h", f"a{i}") for i in range(30)] + [(f"a{i}", f"b{i}") for i in range(30)] + [(f"b{i}", "h") for i in range(0, 30, 2)] + [("h", "b0"), ("b0", "a0"), ("a0", "h")]
    df = postings(spark, *[posting(id_pk=i, dt_account=a, kt_account=b, dt_amount=Decimal(i + 1)) for i, (a, b) in enumerate(pairs)])
    got = {(r.account_1, r.account_2, r.account_3) for r in payment_circles(df).collect()}
    assert got == {(f"a{i}", f"b{i}", "h") for i in range(0, 30, 2)} | {("a0", "h", "b0")}


def _like(text, pattern):
    import re

    return re.search("".join("." if c == "_" else ".*" if c == "%" else re.escape(c) for c in pattern), text, re.S) is not None


def test_ten_thousand_patterns_match_as_one_by_one_without_testing_all_pairs(spark):
    rng = random.Random(6)
    words = ["loan", "repayment", "fee", "ссуда", "interest", "x8", "a"]
    draw = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", str(rng.randrange(40))]) for _ in range(n))
    texts = [draw(rng.randrange(1, 7)) for _ in range(150)] + ["", None, "ab", "100%_sure"]
    patterns = list({draw(rng.randrange(1, 4)) for _ in range(10_000)} | {"fee%loan", "repay_ent 1", "a", "%", "x8_f", "_", "0%_s"}) + [None]
    frames = [spark.createDataFrame([(v,) for v in values], "v string") for values in (texts, patterns)]
    found = matching_pairs(*frames)
    want = {(t, p) for t in texts for p in patterns if t is not None and p is not None and _like(t, p)}
    got = found.collect()
    assert len(got) == len(want)
    assert set(map(tuple, got)) == want
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()


def test_pieces_of_long_texts_are_never_broadcast(spark):
    texts, patterns = (spark.createDataFrame([(v,)], "v string").coalesce(1) for v in ("interest on the loan, " * 200, "on the loan"))
    plan = matching_pairs(texts, patterns)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=merge") == plan.count("Join ") == 3


def test_large_rule_tables_give_the_same_rows_as_small_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = catalog.read_system_postings(spark, folder).select("id_pk", "asnu_code_fk", "payment_purpose")
    table = catalog.read_rules(spark, folder).select("id_pk", "asnu_code_fk", PATTERN)
    small, large = PurposeFilter.from_rules(table), PurposeFilter.from_rules(table, limit=2)
    assert small.is_literal and not large.is_literal
    assert bag(map(tuple, large.apply(df).collect())) == bag(map(tuple, small.apply(df).collect()))
    many = table.union(spark.range(300).select(F.col("id") + 10_000, F.lit("9000"), F.concat(F.lit("no such purpose "), "id")))
    assert bag(map(tuple, rule_matches(df, many).collect())) == bag(map(tuple, rule_matches(df, table).collect()))


def test_sketches_answer_for_any_period(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = catalog.active_in_any_period(spark, folder).collect()
    assert len(got) == 600
    exact = catalog._postings_once(spark, folder, "partition_dt", "docum_id", "dt_account", "kt_account").collect()
    close = 0
    for row in got:
        end = dt.datetime(row.last_month.year + row.last_month.month // 12, row.last_month.month % 12 + 1, 1, tzinfo=UTC)
        inside = [p for p in exact if p.asnu_code_fk == row.asnu_code_fk and row.first_month <= p.partition_dt.astimezone(UTC).date() < end.date()]
        for estimate, values in (
            (row.documents, {p.docum_id for p in inside}), (row.accounts, {a for p in inside for a in (p.dt_account, p.kt_account)}),
        ):
            count = len(values - {None})
            assert abs(estimate - count) <= 0.1 * count
            close += abs(estimate - count) <= 0.05 * count
    assert close >= 0.95 * 2 * len(got)
