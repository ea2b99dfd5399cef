"""Contained benchmark items against exact containment of all pairs."""

import random

from ledgerlens.llm.contamination import contained_items


def shingles(text, k):
    words = text.encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def brute(docs, items, k=5):
    out = []
    for d, t in docs:
        for i, q in items:
            width = min(k, len((q or "").split()))
            if width:
                item, doc = shingles(q, width), shingles(t or "", width)
                if 100 * len(item & doc) >= 80 * len(item):
                    out.append((d, i, len(item & doc), len(item)))
    return sorted(out, key=str)


def test_items_in_documents_of_all_lengths(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(2000)}" for _ in range(n)]
    items = [(i, " ".join(words(rng.choice((2, 4, 5, 6, 14, 30, 59, 200))))) for i in range(60)] + [(97, None), (98, ""), (None, "no id at all here ok"), (3, "same id other text once more")]
    docs = [(0, None), (1, ""), (2, " "), (None, items[4][1])]
    for d in range(3, 80):
        parts = words(rng.choice((0, 10, 300, 3000)))
        for _, text in rng.sample(items[:60], rng.choice((0, 1, 2, 40))):
            held = text.split()
            for _ in range(rng.choice((0, 0, 1, 2))):
                held[rng.randrange(len(held))] = "changed"
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = held
        docs.append((d, rng.choice((" ", "\n", "  ")).join(parts).upper()))
    got = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute(docs, items)


def test_no_items_or_no_documents(spark):
    docs, items = (spark.createDataFrame([(1, "a b c d e f")], f"{n} long, text string") for n in ("doc_id", "item_id"))
    assert contained_items(docs, items.limit(0)).collect() == [] == contained_items(docs.limit(0), items).collect()
