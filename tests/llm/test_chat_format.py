"""Maximal conversations against a comparison of all pairs. All turns are made up for the tests."""

import random

from ledgerlens.llm import chat_format
from ledgerlens.llm.chat_format import maximal_chats

SCHEMA = "conv_id long, turn long, role string, text string, n_turns string"


def brute(rows):
    chats = {}
    for conv, turn, role, text, _ in set(rows):
        if conv is not None:
            chats.setdefault(conv, []).append((turn is None, turn or 0, (role is not None, role or ""), (text is not None, text or "")))
    chats = {c: [(r, t) for *_, r, t in sorted(v)] for c, v in chats.items()}
    keep = [c for c, v in chats.items() if not any((len(w) > len(v) or (len(w) == len(v) and d < c)) and w[: len(v)] == v for d, w in chats.items())]
    return {c: "".join(f"<|im_start|>{r[1]}\n{t[1]}<|im_end|>\n" for r, t in chats[c]) for c in keep}


def test_only_maximal_conversations_are_rendered(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "TURNS_PER_PART", 4)
    rng = random.Random(2)
    rows = []
    for conv in range(120):
        length, branch = rng.randrange(1, 12), rng.randrange(3)
        rows += [(conv, t, "user" if t % 2 == 0 else "assistant", f"says {t if t < 3 else (t, branch)}", "x") for t in range(length)]
    rows += [(500, 0, None, None, None), (501, 0, None, "", None), (502, None, "user", "late", None), (502, 0, "user", "first", None)]
    rows += [(None, 0, "user", "nobody's", None), rows[0], rows[0]]
    got = maximal_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    parts = {}
    for r in sorted(got, key=lambda r: (r.conv_id, r.part)):
        parts[r.conv_id] = parts.get(r.conv_id, "") + r.text
    assert parts == brute(rows)


def test_no_turns(spark):
    assert maximal_chats(spark.createDataFrame([], SCHEMA)).collect() == []
