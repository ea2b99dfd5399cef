"""Findings against Python's regular expressions. All secrets are made up for the tests."""

import random
import re

from ledgerlens.llm.secret_scan import log_ratio, log_ratios, scan_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)


def brute(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_rules_and_models(spark):
    rng = random.Random(4)
    made = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    lower = "abcdefghijklmnopqrstuvwxyz"
    mixed = lower + lower.upper() + "0123456789"
    hexa = made("0123456789abcdef", 40)
    texts = [
        None, "", "nothing here", f"Password = '{made(mixed, 12)}' é AKIA{made('ABC123', 16)}", f"token=secret: {made(mixed, 9)}", "token=secret=longer-value",
        f"é🙂 {hexa} x{hexa} AKIA12 AKIAAKIA{'Z' * 12}", f"api_key:{hexa}\x01\x02\x03 passwd\"=\"{hexa}", f"see {made(mixed, 40)} now", "ordinarywords" * 3,
        "API-KEY=12345678 apikey : 12345678 ApI_KeY= short",
    ] + [" ".join(rng.choice(["house", "mountain", "language", "ordinary", "wordsandmore", "together"]) for _ in range(50))] * 3
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r.doc_id: r.found for r in scan_secrets(df).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert [(s.start, s["rank"], s.stop) for s in got[i] if s.kind != "random"] == brute(t or ""), t
    assert [s.kind for s in got[8]] == ["random"] and got[9] == []


def test_models_tell_random_strings_from_words(spark):
    rng = random.Random(1)
    words = ["configuration", "documentation", "management", "application", "environment", "international", "understanding"]
    noise = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789") for _ in range(24))
    samples = [(w, False) for w in words * 20] + [(noise(), True) for _ in range(300)] + [(None, True), ("", False), ("a", None)]
    ratios = log_ratios(spark.createDataFrame(samples, "value string, random boolean"))
    unseen = [(noise(), True) for _ in range(50)] + [(a + b, False) for a in words for b in words]
    rows = spark.createDataFrame(unseen, "value string, random boolean").withColumn("score", log_ratio("value", ratios)).collect()
    assert all((r.score > 0) == r.random for r in rows)


def test_identifiers_anywhere_are_ordinary(spark):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-") for _ in range(n))
    clean = ["-" * 26, "2024-01-15-release-notes", "2023-11-02-meeting-minutes", "environment/application/management_2024", "understandinginternational"]
    words = ["configuration", "documentation", "management", "application", "environment", "international", "understanding"]
    texts = [" ".join(rng.choices(words, k=5)) for _ in range(3000)] + [f"secret={noise(30)}" for _ in range(200)] + [f"{c} of the documentation" for c in clean] + [f"see {noise(40)} now"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [f.kind for f in r.found] for r in scan_secrets(df).where("doc_id >= 3200").collect()}
    assert found == {3200 + i: [] for i in range(len(clean))} | {3200 + len(clean): ["random"]}


def test_no_documents(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
