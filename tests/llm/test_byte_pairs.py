"""Byte-pair encoding against the tokenizers library and against a plain merging loop."""

from __future__ import annotations

import hashlib
import os
import time

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.byte_pairs import BytePairs, encode_documents

# Made up for the test: white space of all kinds, special tokens inside texts, marks, other scripts, unusual code points.
TEXTS = [
    "", " ", "\n\n  x\t y  z\u0085", "it's we'LL they've 12345 a1b2", "<|endoftext|>", "a<|endoftext|> b<|endoftext|",
    "Жизнь — 你好 \U0001f600‍\U0001f525 é", "\x00\x1f\x7f�", "=" * 700, "ab " * 5000, "long" * 1000, "x",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    found = tokenizers.Tokenizer.from_file(tokenizer_file)
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def pairs(tokenizer_file) -> BytePairs:
    with open(tokenizer_file, encoding="utf-8") as file:
        return BytePairs(file.read())


def test_ids_and_decoded_texts_equal_the_library(documents, tokenizer_file, library):
    texts = [*TEXTS, None, "x"]
    found = {r.doc_id: r for r in encode_documents(documents(texts), tokenizer_file).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (found[i].ids, found[i].n_tokens, found[i].decoded) == (ids, len(ids), decoded)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_an_empty_table_has_no_encoded_rows(documents, tokenizer_file):
    assert encode_documents(documents([]), tokenizer_file, keep_ids=False).count() == 0


def merged_plainly(pairs: BytePairs, word: bytes) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left."""
    ids = [int(pairs.of_byte[b]) for b in word]
    while True:
        ranked = [(pairs.merge_of[pair][0], k) for k in range(len(ids) - 1) if (pair := ids[k] << 32 | ids[k + 1]) in pairs.merge_of]
        if not ranked:
            return ids
        rank, k = min(ranked)
        ids[k : k + 2] = [int(pairs.merged[rank])]


@settings(max_examples=200, deadline=None)
@given(word=st.text("aehnrst éж", min_size=1, max_size=60))
def test_both_ways_of_merging_equal_a_plain_loop(pairs, word):
    spelled = word.encode()
    want = np.array(merged_plainly(pairs, spelled), "<u4").tobytes()
    assert pairs._merge([spelled], 1 << (len(spelled) - 1).bit_length()) == [want]
    assert pairs._merge_long(spelled) == want


def test_a_very_long_word_is_merged_quickly(pairs, library):
    word = "".join("etaoinshrdlu"[i * i % 97 % 12] for i in range(80_000))
    start = time.process_time()
    ids = pairs.encode([word])[0]
    assert time.process_time() - start < 5
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
