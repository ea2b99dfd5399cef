"""Word and shingle hashes of whole texts, computed on Arrow string buffers.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. All
words of a batch are hashed at once: a word's hash is a difference of prefix
sums over the batch's bytes, so no Python string is made. Shingle hashes
combine the hashes of k successive words. Every hash is 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64

_is_space = np.zeros(256, bool)
_is_space[list(WHITE_SPACE)] = True
_byte_codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_byte_codes[ord("A") : ord("Z") + 1] = _byte_codes[ord("a") : ord("z") + 1]
_word_factors = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | _U(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least n positions."""
    size = max(CHUNK_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        tables = (np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64))
        if size > CHUNK_BYTES:
            return tables
        _powers[size] = tables
    return _powers[size]


def utf8_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about chunk_bytes.

    Yields (index of the first text, bytes, n + 1 offsets into them). A null is an empty text.
    """
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    n = len(texts)
    if not n:
        return
    texts = texts.fill_null("") if texts.null_count else texts
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word; no word reaches from one text into the next."""
    inside = ~_is_space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes from `begin` to `end`, with A-Z lower-cased."""
    up, down = _power_tables(len(data))
    sums = np.cumsum(_byte_codes[data] * up[: len(data)], dtype=np.uint64)
    before = np.where(begin > 0, sums[begin - 1], _U(0))
    return mix((sums[end] - before) * down[begin] + (end - begin).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (n + 1 entries)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    begin, end = word_bounds(data, offsets)
    return hash_spans(data, begin, end), np.searchsorted(begin, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of `words` words.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    for _, data, offsets in utf8_chunks(texts):
        hashes, first = word_hashes(data, offsets)
        joined = shingle_sequence(hashes, words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * _word_factors[: b - a]).sum(dtype=np.uint64, keepdims=True) + _U(b - a))
            else:
                yield np.zeros(0, np.uint64)


def shingle_sequence(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of the `words` words from each position on, for all positions that have as many."""
    n = max(0, len(hashes) - words + 1)
    total = np.full(n, words, np.uint64)
    for k in range(words):
        total += hashes[k : k + n] * _word_factors[k]
    return mix(total)
