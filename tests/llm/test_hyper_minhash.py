"""Near copies against a brute-force join of all pairs, and sketches against exact similarities."""

import random

import numpy as np
import pytest

from ledgerlens.llm.hyper_minhash import estimated_similarity, near_copies, registers
from test_similar_sets import brute, edited


@pytest.mark.parametrize(("k", "similarity"), [(4, 80), (5, 80), (3, 90)])
def test_groups_match_all_pairs(documents, k, similarity):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "One", "one two", "two one", "a b c d e f"]
    for size in (8, 9, 10, 12, 30, 61, 200, 900):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts += [edited(rng, base, e) for e in (0, 0, 0, 1, 1, 1, 2, 2, 3, 4, 6, 9, 14, 20, 30)]
        texts += [" ".join(base[:-1]), " ".join(base[1:]), " ".join(base + base), " ".join(base).upper()]
        # Different texts that share a long passage.
        texts += [" ".join(base + [f"v{rng.randrange(10**6)}" for _ in range(size)]) for _ in range(8)]
    ids = [i * 7 % 1009 for i in range(len(texts))]
    ids[20] = None
    rows = list(zip(ids, texts, strict=True))
    found = near_copies(documents(texts, ids), k, similarity).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == brute(rows, k, similarity)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_a_chain_of_near_copies_is_one_group(documents):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([f"x{j}" for j in range(i)] + words[i:]) for i in range(30)]
    found = near_copies(documents(texts), 3, 90).collect()
    assert {(r.component_id, r.kept) for r in found} == {(0, True), (0, False)}


def test_no_documents(documents):
    assert near_copies(documents([])).collect() == []


def test_estimates_are_close_to_the_exact_similarity():
    rng = np.random.default_rng(2)
    for share in (0.0, 0.3, 0.8, 1.0):
        errors = []
        for _ in range(40):
            both = rng.integers(0, 2**64, 4000, dtype=np.uint64)
            cut = int(4000 * (1 - share) / 2)
            one, other = np.unique(both[cut:]), np.unique(both[: 4000 - cut])
            found, used = estimated_similarity(*(registers(s)[None] for s in (one, other)), np.array([len(one)]), np.array([len(other)]))
            errors.append(found[0] - len(np.intersect1d(one, other)) / len(np.union1d(one, other)))
            assert used[0] == 128
        assert abs(np.mean(errors)) < 0.03
        assert np.abs(errors).max() < 0.2
