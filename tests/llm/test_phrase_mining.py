"""Mined phrases against plain counting, and automata against plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import phrase_mining
from ledgerlens.llm.count_automata import CountAutomaton, union
from ledgerlens.llm.phrase_mining import mine_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least, top):
    counts, words_of = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    candidates = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    inside = Counter()
    for phrase, n in candidates.items():
        for k in range(2, len(phrase) - 1):
            for i in range(1, len(phrase) - k + 1):
                part = (phrase[0], *phrase[i : i + k])
                inside[part] = max(inside[part], n)
    found = {}
    for phrase, a in candidates.items():
        if 100 * inside[phrase] < 80 * a:
            cuts = [(counts[phrase[:k]], counts[(phrase[0], *phrase[k:])]) for k in range(2, len(phrase))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(phrase[0], []).append((-score, -a, " ".join(phrase[1:]).encode(), l, r))
    return sorted(
        (lang, rank, text.decode(), -a, l, r, words_of[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:top], 1)
    )


def _made_up_rows():
    """Made-up texts with set phrases, chance company, repeats, odd separators and letters."""
    rng = random.Random(3)
    common, rare = ["new", "york", "city", "hall", "of", "the", "straße", "Éa", "x"], [f"w{i}" for i in range(300)]
    rows = [(None, "und is a language here, und is a language there"), ("und", "und is a language"), ("en", None), ("en", ""), ("en", " ;\t. ")]
    for i in range(400):
        words = []
        for _ in range(rng.randrange(1, 60)):
            words += rng.choice([["New", "York", "City", "Hall"], ["of", "the"], ["the"], [rng.choice(common)], [rng.choice(rare)]])
            words[-1] += rng.choice(["", "", "", "", ",", ".", "\n", "\t", " ", "\v"])
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(words)))
    return rows + rows[5:40] * 2


@pytest.mark.parametrize(("top", "held", "at_once", "per_range"), [(2000, 500_000, 64, 8000), (7, 20, 2, 5)])
def test_phrases_equal_plain_counting(spark, monkeypatch, top, held, at_once, per_range):
    for name, value in (("HELD", held), ("AT_ONCE", at_once), ("PER_RANGE", per_range)):
        monkeypatch.setattr(phrase_mining, name, value)
    rows = _made_up_rows()
    documents = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(5)
    got = mine_phrases(documents, least=4, top=top)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == plain(rows, 4, top)


def test_no_documents_and_nothing_frequent(spark):
    for rows in ([], [("en", "one two three"), (None, None)]):
        assert mine_phrases(spark.createDataFrame(rows, "lang string, text string")).collect() == []


def test_an_automaton_gives_back_its_phrases_and_sums():
    rng = random.Random(1)
    draw = lambda: Counter(tuple(rng.choice("abcd") for _ in range(rng.randrange(1, 5))) for _ in range(200))
    shards = [draw() for _ in range(3)]
    total = sum(shards, Counter())
    automaton = union(CountAutomaton.build(sorted(s.items())) for s in shards)
    assert automaton.items() == sorted(total.items())
    beginnings = {p[:k] for p in total for k in range(len(p) + 1)}
    sums = {b: sum(n for p, n in total.items() if p[: len(b)] == b) for b in beginnings}
    assert automaton.totals() == sorted(sums.items())
    asked = [*sorted(beginnings), ("e",), ("a", "zz")]
    assert automaton.look_up(asked) == [sums.get(b, 0) for b in asked]
    # States with the same continuations are shared, so there are fewer than beginnings.
    assert len(automaton.finals) < len(beginnings) / 2
