"""Nearest vectors against brute force; the error bounds make the search all but exact."""

import numpy as np

from ledgerlens.llm import nearest_vectors as nv


def brute(rows, ids, k):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = []
    for q in sorted(i for i in usable if i in ids):
        best = sorted(((-float(np.einsum("j,j->", v, usable[q])), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])))[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return out


def test_nearest_with_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nv, "ROWS_PER_BLOCK", 300)
    monkeypatch.setattr(nv, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 32))
    data = (centres[rng.integers(0, 12, 900)] + 0.4 * rng.standard_normal((900, 32))).astype(np.float32)
    data[100:200] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(1000, None), (1020, []), (1040, [0.0] * 32), (1060, [1.0] * 31 + [None]), (1080, [float("nan")] * 32), (1100, [float("inf")] * 32), (None, [1.0] * 32), (1120, [1.0, 2.0]), rows[20]]
    got = nv.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 20).collect()
    want = brute(rows, set(range(0, 2000, 20)), 20)
    have = {(r.query_id, r.vec_id): r.score for r in got}
    assert len(got) == len(have) == len(want)
    hits = [(q, i) in have for q, _, i, _ in want]
    assert np.mean(hits) >= 0.99
    assert all(abs(have[q, i] - s) < 1e-9 for q, _, i, s in want if (q, i) in have)
    for q in {r.query_id for r in got}:
        mine = sorted((r["rank"], r.score, r.vec_id) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == [*range(1, len(mine) + 1)]
        assert mine == sorted(mine, key=lambda m: (-m[1], m[2]))


def test_estimates_stay_within_their_bounds():
    rng = np.random.default_rng(5)
    data, turn = rng.standard_normal((2000, 64)), nv.rotation(64, 1)
    estimate, width = nv.estimated_products(data[:50], nv.one_bit_codes(data, turn), turn)
    assert (np.abs(estimate - data[:50] @ data.T) <= width).mean() > 0.99


def test_no_vectors(spark):
    assert nv.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").collect() == []
