"""Byte-level byte-pair encoding and decoding of whole texts.

A text is cut into words by the byte-level split pattern, and each distinct word is
merged once. Merging keeps a segment tree over the ranks of adjacent token pairs: its
root is the lowest rank, leftmost first, and a merge changes three leaves, whose
parents are then renewed. Many words of like length run through their trees together;
a long word, which few others match in length, runs through its own.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The byte-level split pattern, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 150_000
#: Tree leaves merged at once.
LEAVES_AT_ONCE = 1 << 18
#: Words of more bytes are merged one by one.
LONG_WORD = 512
_NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary: encodes texts to ids as its tokenizer file defines, and decodes them."""

    def __init__(self, definition: str) -> None:
        """`definition` is the JSON text of a tokenizer file with a byte-level BPE model."""
        parts = json.loads(definition)
        letters, vocabulary = byte_letters(), parts["model"]["vocab"]
        spell = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.bytes_of: dict[int, bytes] = {i: spell(t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.of_byte = np.zeros(256, np.int64)
        for token, i in vocabulary.items():
            if len(token) == 1:
                self.of_byte[letters[token]] = i
        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.merged = pairs[order], order, merged
        self.merge_of = dict(zip(pairs.tolist(), enumerate(merged.tolist()), strict=True))
        self.specials = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))) if self.special else None
        self.known = {w: i.to_bytes(4, "little") for w, i in self.special.items()}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids; _NO_PAIR where none exists or a side is missing (-1)."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == pair), self.ranks[at], _NO_PAIR)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most `width` bytes (a power of two), as little-endian 32-bit numbers.

        Leaf k of a word's tree holds rank * width + k for the pair that starts at its k-th byte.
        """
        n, rows = len(words), np.arange(len(words))
        lengths = np.array([len(w) for w in words])
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][filled] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NO_PAIR, np.int64)
        leaf = lambda rank, k: np.where(rank == _NO_PAIR, _NO_PAIR, rank * width + k)
        tree[:, width:] = leaf(self._rank(ids[:, :-1], ids[:, 1:]), np.arange(width))
        for low in (1 << np.arange(width.bit_length() - 2, -1, -1)).tolist() if width > 1 else []:
            level = tree[:, 2 * low : 4 * low]
            tree[:, low : 2 * low] = np.minimum(level[:, ::2], level[:, 1::2])
        while len(live := rows[tree[rows, 1] != _NO_PAIR]):
            rows = live
            rank, k = np.divmod(tree[rows, 1], width)
            gone = after[rows, k]
            then = after[rows, gone]
            ids[rows, k] = self.merged[rank]
            ids[rows, gone] = -1
            after[rows, k] = then
            linked = then <= width
            before[rows[linked], then[linked]] = k[linked]
            previous = before[rows, k]
            follower = np.where(then < width, ids[rows, np.minimum(then, width)], -1)
            self._set(tree, rows, gone, np.full(len(rows), _NO_PAIR), width)
            self._set(tree, rows, k, leaf(self._rank(ids[rows, k], follower), k), width)
            has = previous >= 0
            rows_p, p, k_p = rows[has], previous[has], k[has]
            self._set(tree, rows_p, p, leaf(self._rank(ids[rows_p, p], ids[rows_p, k_p]), p), width)
        kept = ids[:, :width] >= 0
        flat, ends = ids[:, :width][kept].astype("<u4"), np.cumsum(kept.sum(1))
        return [part.tobytes() for part in np.split(flat, ends[:-1])]

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, k: np.ndarray, value: np.ndarray, width: int) -> None:
        """Set a leaf of each row's tree and renew the nodes above it."""
        node = k + width
        tree[rows, node] = value
        while node.size and node[0] > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def _merge_long(self, word: bytes) -> bytes:
        """Ids of one long word; a change climbs its tree only as far as it alters a node."""
        size = len(word)
        width = 1 << (size - 1).bit_length()
        ids = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        tree = [_NO_PAIR] * (2 * width)

        def leaf(k: int, follower: int) -> int:
            merge = self.merge_of.get(ids[k] << 32 | ids[follower]) if follower < size else None
            return merge[0] * width + k if merge else _NO_PAIR

        def renew(k: int, value: int) -> None:
            node = k + width
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    return
                value = min(value, tree[node ^ 1])
                node >>= 1

        tree[width : width + size] = [leaf(k, k + 1) for k in range(size)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            rank, k = divmod(tree[1], width)
            gone = after[k]
            ids[k], ids[gone] = int(self.merged[rank]), -1
            after[k] = then = after[gone]
            if then < size:
                before[then] = k
            renew(gone, _NO_PAIR)
            renew(k, leaf(k, then))
            if before[k] >= 0:
                renew(before[k], leaf(before[k], k))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode the words that aren't known yet, those of like length together."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            spelled = word.encode()
            if len(spelled) > LONG_WORD:
                self.known[word] = self._merge_long(spelled)
                continue
            by_width.setdefault(1 << (len(spelled) - 1).bit_length(), []).append((word, spelled))
        for width, group in by_width.items():
            step = max(1, LEAVES_AT_ONCE // width)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self.known.update(zip((w for w, _ in part), self._merge([s for _, s in part], width), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers; new words of all texts merge together."""
        cut = [self._words(t) for t in texts]
        unknown = set().union(*cut).difference(self.known)
        if len(self.known) + len(unknown) > REMEMBERED:
            self.known = {w: i.to_bytes(4, "little") for w, i in self.special.items()}
            unknown = set().union(*cut).difference(self.known)
        self.learn(unknown)
        known = self.known
        return [b"".join([known[w] for w in words]) for words in cut]

    def _words(self, text: str) -> list[str]:
        """The words of a text; each special token in it is a word of its own."""
        if not self.specials or not self.specials.search(text):
            return SPLIT.findall(text)
        words, at = [], 0
        for found in self.specials.finditer(text):
            words += [*SPLIT.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return words + SPLIT.findall(text[at:])

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become the replacement character."""
        spell = self.bytes_of
        return b"".join([spell[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode(errors="replace")


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> BytePairs:
    """One vocabulary, with the words it knows, for all tasks of a Python worker."""
    return BytePairs(definition)


def encode_documents(documents: DataFrame, tokenizer_file: str, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns (doc_id, n_tokens, ids, decoded, ids_sha256, decoded_sha256) for each row; other columns are
    ignored. A null text counts as empty and has no tokens. `ids` holds the token ids and `decoded` the text
    they stand for; both are left out unless `keep_ids`. The digests are of the ids as little-endian unsigned
    32-bit numbers and of the decoded text in UTF-8. The tokenizer file is read by Spark, so any path that
    the cluster can read will do.
    """
    definition = documents.sparkSession.read.text(tokenizer_file, wholetext=True).first()[0]
    kept = "ids array<int>, decoded string, " if keep_ids else ""
    return documents.select("doc_id", "text").mapInArrow(
        _encoder(definition, keep_ids), f"doc_id long, n_tokens long, {kept}ids_sha256 string, decoded_sha256 string"
    )


def _encoder(definition: str, keep_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                encoded = pairs.encode([t or "" for t in part.column(1).to_pylist()])
                decoded = [pairs.decode(e) for e in encoded]
                columns = {"doc_id": part.column(0), "n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64())}
                if keep_ids:
                    columns["ids"] = pa.array([np.frombuffer(e, "<i4") for e in encoded], pa.list_(pa.int32()))
                    columns["decoded"] = pa.array(decoded, pa.string())
                columns["ids_sha256"] = pa.array([hashlib.sha256(e).hexdigest() for e in encoded], pa.string())
                columns["decoded_sha256"] = pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return run
