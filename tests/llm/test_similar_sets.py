"""Similarity groups against a brute-force join of all pairs."""

import random

import pytest

from ledgerlens.llm.similar_sets import similar_groups


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute(rows, k, similarity):
    sets = [shingles(t, k) for _, t in rows]
    group = list(range(len(rows)))

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                group[top(i)] = top(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[top(i)] = min(doc, ids.get(top(i), doc))
    return sorted(((d, len(s), ids.get(top(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("k", "similarity"), [(3, 90), (5, 80)])
def test_groups_match_all_pairs(documents, k, similarity):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "One", "one two", "two one", "a b c d e f"]
    for size in (9, 10, 11, 30, 60, 61, 200):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts += [edited(rng, base, e) for e in (0, 0, 0, 1, 1, 1, 2, 2, 3, 4, 6, 9, 14)]
        texts += [" ".join(base[:-1]), " ".join(base[1:]), " ".join(base + base), " ".join(base).upper()]
    ids = [i * 7 % 1009 for i in range(len(texts))]
    ids[20] = None
    rows = list(zip(ids, texts, strict=True))
    got = sorted((tuple(r) for r in similar_groups(documents(texts, ids), k, similarity).collect()), key=str)
    assert got == brute(rows, k, similarity)


def test_a_chain_of_near_copies_is_one_group(documents):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([f"x{j}" for j in range(i)] + words[i:]) for i in range(30)]
    got = similar_groups(documents(texts), 3, 90).collect()
    assert {r.component_id for r in got} == {0}


def test_no_documents(documents):
    assert similar_groups(documents([]), 3, 90).collect() == []
