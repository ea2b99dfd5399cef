"""Find documents that hold items of a benchmark, however long the documents are.

An item is contained in a document if the document has most of the item's word
shingles. Shingles that no item has can't count, so each document is first reduced to
those that some item has; that leaves every containment as it is. The reduced sets are
partitioned by size, since the size fixes how similar an item and a set that contains it
must be, and so how many MinHash values suffice to find the item. What shares a value is
then checked by exact containment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import mix, shingle_sequence, utf8_chunks, word_hashes

#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: Chance to miss an item that is contained.
MISS = 1e-9
#: Beyond so many MinHash values, a set's shingles themselves are looked up.
MOST_VALUES = 256
_U = np.uint64


def contained_items(documents: DataFrame, items: DataFrame, words: int = 5, containment: int = 80) -> DataFrame:
    """(doc_id, item_id, shared, n_shingles) for each document and each item that it contains.

    `documents` has doc_id and text, `items` has item_id and text; other columns are ignored. `shared` of an
    item's `n_shingles` distinct shingles of `words` words are in the document: at least `containment` per
    cent. Words are runs of characters other than ASCII white space, with A-Z lower-cased. An item with fewer
    words is one shingle, which must occur as a whole. A null or empty item is in no document. Rows with null
    or repeated ids are compared like any other. Items are taken in passes, so any number will do.
    """
    spark, found = documents.sparkSession, None
    keyed = items.where("text IS NOT NULL").select("item_id", "text", F.xxhash64("item_id", "text").alias("k"))
    passes = 1 + keyed.count() // ITEMS_PER_PASS
    for n in range(passes):
        rows = keyed.where(F.pmod("k", F.lit(passes)) == n).select("item_id", "text").toArrow()
        part = documents.select("doc_id", "text").mapInArrow(_search(rows, words, containment), "doc_id long, item_id long, shared int, n_shingles int")
        found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame([], "doc_id long, item_id long, shared int, n_shingles int")


class ItemIndex:
    """The shingles of some items, and the MinHash values by which they are found."""

    def __init__(self, sets: list[np.ndarray], containment: int) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.need = -(-self.sizes * containment // 100)
        self.share = containment / 100
        pairs = np.concatenate([np.stack([s, np.full(len(s), i, np.uint64)], 1) for i, s in enumerate(sets)]) if sets else np.zeros((0, 2), np.uint64)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.shingles, self.starts = np.unique(pairs[:, 0], return_index=True)
        self.holders = np.split(pairs[:, 1].astype(np.int64), self.starts[1:])
        self.sets = sets
        self.minima: dict[tuple[int, int], list[int]] = {}
        filled = np.flatnonzero(self.sizes)
        if len(filled):
            joined, first = np.concatenate(sets), (np.cumsum(self.sizes) - self.sizes)[filled]
            for value in range(MOST_VALUES):
                for i, least in zip(filled.tolist(), np.minimum.reduceat(self._hashed(joined, value), first).tolist(), strict=True):
                    self.minima.setdefault((value, least), []).append(i)

    @staticmethod
    def _hashed(shingles: np.ndarray, value: int) -> np.ndarray:
        return mix(shingles ^ _U((value + 1) * 0x9E3779B97F4A7C15 % 2**64))

    def values_needed(self, size: int) -> int:
        """MinHash values that find any item contained in a set of this size class but for a chance of MISS.

        Sets are partitioned by the power of two above their size. The smallest similarity that an item of q
        shingles can have to a set of x that contains it is share * q / (x + q - share * q).
        """
        largest = 1 << (size - 1).bit_length()
        q = int(self.sizes[self.sizes > 0].min())
        similarity = min(1 - 1e-12, self.share * q / (largest + q - self.share * q))
        return math.ceil(math.log(MISS) / math.log(1 - similarity))

    def search(self, reduced: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, shared shingles) of the items contained in a set of shingles that items have."""
        values = self.values_needed(len(reduced))
        if values <= MOST_VALUES:
            near = {i for v in range(values) for i in self.minima.get((v, int(self._hashed(reduced, v).min())), ())}
        else:
            near = {int(i) for at in np.searchsorted(self.shingles, reduced) for i in self.holders[at]}
        for i in sorted(near):
            shared = len(np.intersect1d(self.sets[i], reduced, assume_unique=True))
            if shared >= self.need[i]:
                yield i, shared


def _item_sets(texts: pa.Array, words: int) -> tuple[list[np.ndarray], list[int]]:
    """The shingles of each item, and how many words they have: fewer than `words` for the shortest items."""
    sets, lengths = [], []
    for _, data, offsets in utf8_chunks(texts):
        hashes, first = word_hashes(data, offsets)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            lengths.append(min(words, b - a))
            sets.append(np.unique(shingle_sequence(hashes[a:b], lengths[-1])) if b > a else np.zeros(0, np.uint64))
    return sets, lengths


def _search(items: pa.Table, words: int, containment: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "item_id", "shared", "n_shingles"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, lengths = _item_sets(pa.array(items.column("text").to_pylist(), pa.string()), words)
        ids, index = items.column("item_id").to_pylist(), ItemIndex(sets, containment)
        widths = sorted(set(lengths) - {0})
        for batch in batches:
            rows = []
            for start, data, offsets in utf8_chunks(batch.column(1)) if widths else ():
                hashes, first = word_hashes(data, offsets)
                known = [_known(hashes, first, width, index.shingles) for width in widths]
                owner, shingle = (np.concatenate(x) for x in zip(*known, strict=True))
                order = np.argsort(owner, kind="stable")
                owner, shingle = owner[order], shingle[order]
                docs, cuts = np.unique(owner, return_index=True)
                for doc, mine in zip(docs.tolist(), np.split(shingle, cuts[1:]), strict=len(docs) > 0):
                    rows += [(batch.column(0)[start + doc].as_py(), ids[i], n, len(sets[i])) for i, n in index.search(np.unique(mine))]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def _known(hashes: np.ndarray, first: np.ndarray, width: int, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each shingle of `width` words that some item has; shingles don't cross texts."""
    sequence = shingle_sequence(hashes, width)
    # A table of 2^20 bits rules out most shingles before the exact search.
    table = np.zeros(1 << 20, bool)
    table[shingles >> _U(44)] = True
    at = np.flatnonzero(table[sequence >> _U(44)])
    place = np.minimum(np.searchsorted(shingles, sequence[at]), len(shingles) - 1)
    at = at[shingles[place] == sequence[at]]
    owner = np.searchsorted(first, at, "right") - 1
    inside = at + width <= first[owner + 1]
    return owner[inside], sequence[at[inside]]
