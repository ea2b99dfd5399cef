"""Aligned tokens of two tokenizers against plain loops over single bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from ledgerlens.llm import token_alignment
from ledgerlens.llm.token_alignment import align_tokenizers, line_up

# Made-up texts: ordinary and odd white space, other alphabets, special tokens as plain text, repeats.
TEXTS = [
    "The quick brown fox, the quick red fox.\nAnd  two spaces\t", "naïve café — 东京 🙂🙂", "<|endoftext|> and </s> are plain text",
    "", None, " ", "x", "one ▁ marks a space in the piece model", "The quick brown fox, the quick red fox.\nAnd  two spaces\t",
    " " * 6000 + "far", "interoperability " * 300, "0123456789" * 40, "\x00 \x7f\u0085 end",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _plain(texts, files):
    byte_level = tokenizers.Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = token_alignment.byte_letters()
    found, totals = [], Counter()
    for text in texts:
        whole, sides = (" " + (text or "")).encode(), []
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spelled = [
            [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a],
            [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b],
        ]
        if any(b"".join(s) != whole for s in spelled):
            a, b, spelled = [], [], [[], []]
        for ids, tokens in zip((a, b), spelled, strict=True):
            at, placed = 0, []
            for i, token in zip(ids, tokens, strict=True):
                placed.append((i, at, at + len(token)))
                at += len(token)
            sides.append(placed)
        cuts = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if lo < e <= hi) for side in sides) for lo, hi in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in sides[0] for j, t, f in sides[1] if s < f and t < e]
        totals.update(links)
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, j), n in totals.items():
        most[j] = max(most[j], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(totals[p] == most[p[1]] for p in links), sum(totals[p] for p in links), ";".join(groups))
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("chunk", [1, 1 << 22])
def test_groups_and_counts_equal_plain_loops(spark, files, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK", chunk)
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3)
    got = {r.doc_id: r for r in align_tokenizers(documents, *files).collect()}
    for i, want in enumerate(_plain(TEXTS, files)):
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == want
        assert row.groups_sha256 == (hashlib.sha256(want[-1].encode()).hexdigest() if want[-1] else "")
    assert len(got) == len(TEXTS)


def test_an_empty_table_and_rows_without_ids(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(empty, *files).count() == 0
    rows = spark.createDataFrame([(None, "same text"), (None, "same text"), (3, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_links > 0, r.groups_sha256 == "") for r in align_tokenizers(rows, *files, keep_groups=False).collect())
    assert got == [(0, True, False), (0, True, False), (3, False, True)]


def test_a_token_may_overlap_with_many():
    order, group, first, second = line_up(np.array([5, 1, 2]), np.array([1, 1, 3, 3]))
    assert group[-1] == 1
    links = {(int(order[i]), int(order[j])) for i, j in zip(first, second, strict=True)}
    assert {(min(p), max(p)) for p in links} == {(0, 3), (0, 4), (0, 5), (1, 6), (2, 6)}
