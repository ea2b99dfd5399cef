"""Property tests on random small inputs: components, pairings and de-duplication against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.linking import keep_first, pair_with_unrelated, unrelated_fanout
from rows import UTC, posting, postings

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=12))


keys = st.tuples(st.integers(min_value=0, max_value=3), st.integers(min_value=1, max_value=4))


@SETTINGS
@given(st.lists(keys, min_size=1, max_size=12), st.lists(keys, min_size=0, max_size=8))
def test_blocked_pairing_and_fanout_agree_with_brute_force(spark, mains, checks):
    def frame(pairs, base):
        return postings(
            spark,
            *[
                posting(id_pk=base + i, document_collection=Decimal(g), partition_dt=dt.datetime(2024, 1, day, tzinfo=UTC))
                for i, (g, day) in enumerate(pairs)
            ],
        ).select("id_pk", "document_collection", "partition_dt")

    main, checked = frame(mains, 0), frame(checks, 1000)
    brute = Counter()
    for i, (g, d) in enumerate(mains):
        partners = [1000 + j for j, (g2, d2) in enumerate(checks) if g2 != g and d2 != d]
        for p in partners or [None]:
            brute[(i, p)] += 1
    for limit in (1_000, 2):
        got = Counter((r.id_pk, r.check_id_pk) for r in pair_with_unrelated(main, checked, broadcast_limit=limit).collect())
        assert got == brute
    fan = {r.id_pk: max(1, r["__pairs"]) for r in unrelated_fanout(main, checked.select("document_collection", "partition_dt")).collect()}
    assert fan == {i: sum(n for (m, _), n in brute.items() if m == i) for i in range(len(mains))}


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(1, 9)), min_size=1, max_size=20), st.integers(1, 5))
def test_keep_first_picks_the_lowest_id_per_key(spark, rows, parts):
    df = postings(spark, *[posting(id_pk=pk, docum_id=None if d is None else Decimal(d), payment_purpose=f"p{pk}") for d, pk in rows])
    got = {r.docum_id: r.id_pk for r in keep_first(df.repartition(parts), ["docum_id"], [F.col("id_pk")]).collect()}
    want: dict = {}
    for d, pk in rows:
        key = None if d is None else Decimal(d)
        want[key] = min(pk, want.get(key, pk))
    assert got == want
