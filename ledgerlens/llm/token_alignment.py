"""Line up the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes, so every token is an interval. All
intervals are sorted by their start, and the farthest end so far is kept as a running
maximum. Where a start reaches it, no token reaches across, and a new group of tokens
begins. Inside a group, each token overlaps with those that start before it ends.

Which tokens of the two vocabularies belong together is counted over the whole corpus.
Texts are taken in chunks: a chunk's pairs of token ids are counted before they are
shuffled, and only their totals come back to the chunk.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_pairs import byte_letters
from ledgerlens.llm.storage import stored

#: Characters of text that are encoded and lined up at once, about.
BLOCK = 1 << 18
#: Characters of text whose pairs are counted together before the shuffle, about.
CHUNK = 1 << 22
#: The byte-level split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the faster byte-level encoder can't split it.
LONG_SPACE = re.compile(r"\s{5000}")


class TwoTokenizers:
    """A byte-level BPE vocabulary (A) and a piece model (B); both encode a text with one space before it."""

    def __init__(self, definition: str, pieces: bytes) -> None:
        """`definition` is the JSON text of a byte-level tokenizer file, `pieces` the content of a sentencepiece model."""
        parts, letters = json.loads(definition), byte_letters()
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.thorough = tokenizers.Tokenizer.from_str(definition)
        self.thorough.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        spelled = [self._spell(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_a = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = spelled
        self.size_a, self.size_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))

    def _spell(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and of B for each text; both are empty if the text is, or if one of them changes its bytes."""
        of_a = [self._bytes(" " + t) if t else [] for t in texts]
        of_b = self.pieces.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            whole = (" " + text).encode()
            if not text or any(b"".join([spell[i] for i in ids]) != whole for ids, spell in ((of_a[k], self.bytes_a), (of_b[k], self.bytes_b))):
                of_a[k], of_b[k] = [], []
        return of_a, of_b

    def _bytes(self, text: str) -> list[int]:
        return self.thorough.encode(text, add_special_tokens=False).ids if LONG_SPACE.search(text) else self.fast.encode_ordinary(text)


def line_up(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and overlaps of two sequences of tokens, given by their sizes, that cover the same bytes.

    Returns the order of all tokens by their start (those of A are numbered first, then those of B), the
    group of each token in that order, and the places in it of both tokens of each overlapping pair.
    """
    sizes = np.concatenate((size_a, size_b))
    end = np.concatenate((np.cumsum(size_a), np.cumsum(size_b)))
    start = end - sizes
    order = np.lexsort((np.arange(len(sizes)) >= len(size_a), start))
    start, end = start[order], end[order]
    reached = np.maximum.accumulate(end)
    group = np.cumsum(np.concatenate((np.zeros(min(1, len(end)), bool), start[1:] >= reached[:-1])))
    # Tokens of one sequence don't overlap, so all that start before a token ends are of the other one.
    until = np.searchsorted(start, end)
    partners = until - np.arange(len(end)) - 1
    first = np.repeat(np.arange(len(end)), partners)
    second = np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners) + first + 1
    return order, group, first, second


class Spelling:
    """Ids as decimal text, joined by what stands between tokens."""

    def __init__(self, ids: int) -> None:
        self.table = np.array([[f"{i}{mark}".encode() for i in range(ids)] for mark in ("", ",", "|", ";")])

    def join(self, ids: np.ndarray, marks: np.ndarray) -> bytes:
        return self.table[marks, ids].tobytes().replace(b"\0", b"")


@lru_cache(maxsize=1)
def _loaded(definition: str, pieces: bytes) -> tuple[TwoTokenizers, Spelling]:
    """One pair of tokenizers for all tasks of a Python worker."""
    both = TwoTokenizers(definition, pieces)
    return both, Spelling(max(len(both.size_a), len(both.size_b)))


def aligned_texts(texts: list[str], both: TwoTokenizers, spelling: Spelling) -> Iterator[tuple[int, int, int, int, bytes, np.ndarray, np.ndarray]]:
    """Tokens of A and B, groups, links, the groups as text, and the distinct pairs of linked ids with their counts, for each text."""
    of_a, of_b = both.encode(texts)
    n_a, n_b = (np.array([len(ids) for ids in of]) for of in (of_a, of_b))
    ids_a, ids_b = (np.array([i for ids in of for i in ids], np.int64) for of in (of_a, of_b))
    order, group, first, second = line_up(both.size_a[ids_a], both.size_b[ids_b])
    text = np.concatenate((np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)))[order]
    ids, of_b_side = np.concatenate((ids_a, ids_b))[order], order >= len(ids_a)

    pair = np.where(of_b_side[first], ids[second] * len(both.size_b) + ids[first], ids[first] * len(both.size_b) + ids[second])
    most = len(both.size_a) * len(both.size_b)
    pairs, times = np.unique(text[first] * most + pair, return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * most)
    links = np.bincount(text[first], minlength=len(texts))

    listed = np.argsort(2 * group + of_b_side, kind="stable")
    text, group, ids, of_b_side = text[listed], group[listed], ids[listed], of_b_side[listed]
    marks = np.zeros(len(ids), np.int64)
    marks[:-1] = np.where(text[1:] != text[:-1], 0, np.where(group[1:] != group[:-1], 3, 1 + (of_b_side[1:] != of_b_side[:-1])))
    tokens = np.concatenate(([0], np.cumsum(n_a + n_b)))
    for k in range(len(texts)):
        lo, hi, a, b = tokens[k], tokens[k + 1], bounds[k], bounds[k + 1]
        groups = int(group[hi - 1] - group[lo]) + 1 if hi > lo else 0
        yield int(n_a[k]), int(n_b[k]), groups, int(links[k]), spelling.join(ids[lo:hi], marks[lo:hi]), pairs[a:b] - k * most, times[a:b]


def align_tokenizers(documents: DataFrame, byte_level_file: str, piece_file: str, keep_groups: bool = True) -> DataFrame:
    """Encode each whole text with a byte-level BPE file (A) and a sentencepiece model (B) and line the tokens up.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups, groups_sha256) for each row; other
    columns are ignored. Both tokenizers see one space before the text, and special tokens in a text are plain
    text. Groups are cut where tokens of both end; `groups` lists them as `a1,a2|b1;a3|b2,b3` and is left out
    unless `keep_groups`. A link is a token of A and one of B that overlap. A pair of ids counts as often as it is
    linked in all texts: count_sum adds this up over a text's links, and n_best says how many links have a pair
    that is the most frequent one of its B id, ties included. Null and empty texts, and texts whose bytes a
    tokenizer changes, have no tokens: their numbers are 0, `groups` and its digest empty. Rows with a null or
    repeated doc_id are treated like any other. Both files are read by Spark, so any path that the cluster can
    read will do.
    """
    spark = documents.sparkSession
    definition = spark.read.text(byte_level_file, wholetext=True).first()[0]
    pieces = bytes(spark.read.format("binaryFile").load(piece_file).select("content").first()[0])
    of_b = _loaded(definition, pieces)[0].pieces.get_piece_size()
    kept = "groups string, " if keep_groups else ""
    numbers = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, {kept}groups_sha256 string"
    aligned = stored(
        documents.select("doc_id", "text").mapInArrow(
            _aligner(definition, pieces, keep_groups), f"chunk long, {numbers}, places array<int>, times array<int>, pairs array<long>, totals array<long>"
        ),
        "aligned-tokens",
    )
    # The pairs of a chunk stand in its first row, each with its count there.
    linked = aligned.where("pairs IS NOT NULL").select("chunk", F.inline(F.arrays_zip("pairs", "totals"))).toDF("chunk", "pair", "times")
    counts = linked.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair") % of_b)
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = linked.select("chunk", "pair").join(counts, "pair")
    summed = aligned.drop("pairs", "totals").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        _add_counts, numbers.replace("n_links long,", "n_links long, n_best long, count_sum long,")
    )
    return summed


def _aligner(definition: str, pieces: bytes, keep_groups: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, spelling = _loaded(definition, pieces)
        chunk, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for doc_ids, texts in _blocks(batches):
            rows += [(i, *found) for i, found in zip(doc_ids, aligned_texts(texts, both, spelling), strict=True)]
            size += sum(map(len, texts))
            if size >= CHUNK:
                yield _chunk_rows(chunk, rows, keep_groups)
                chunk, rows, size = chunk + 1, [], 0
        if rows:
            yield _chunk_rows(chunk, rows, keep_groups)

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of successive rows, BLOCK characters or a little more at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(i)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def _chunk_rows(chunk: int, rows: list[tuple], keep_groups: bool) -> pa.RecordBatch:
    """Rows of one chunk; each names its pairs by their places in the chunk's list, which the first row holds."""
    doc_ids, n_a, n_b, groups, links, written, pairs, times = zip(*rows, strict=True)
    ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
    known, places = np.unique(np.concatenate(pairs), return_inverse=True)
    times = np.concatenate(times)
    first = lambda values: pa.array([values, *[None] * (len(rows) - 1)], pa.list_(pa.int64()))
    columns = {"chunk": pa.array([chunk] * len(rows), pa.int64()), "doc_id": pa.array(doc_ids, pa.int64())}
    columns |= {name: pa.array(v, pa.int64()) for name, v in (("n_a", n_a), ("n_b", n_b), ("n_groups", groups), ("n_links", links))}
    if keep_groups:
        columns["groups"] = pa.array([w.decode() for w in written], pa.string())
    columns["groups_sha256"] = pa.array([hashlib.sha256(w).hexdigest() if w else "" for w in written], pa.string())
    columns |= {name: pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for name, v in (("places", places), ("times", times))}
    columns |= {"pairs": first(known), "totals": first(np.bincount(places, times, len(known)).astype(np.int64))}
    return pa.RecordBatch.from_pydict(columns)


def _add_counts(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of each text's links; both tables are of one chunk."""
    order = np.argsort(known["pair"].to_numpy())
    count, best = known["count"].to_numpy()[order], known["best"].to_numpy()[order]
    places, times = (texts[c].combine_chunks() for c in ("places", "times"))
    bounds = np.concatenate(([0], np.cumsum(places.value_lengths().to_numpy())))
    places, times = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = lambda each: pa.array(np.diff(np.concatenate(([0], np.cumsum(each * times)))[bounds]).astype(np.int64))
    at = texts.column_names.index("n_links") + 1
    added = texts.add_column(at, "n_best", sums(best[places])).add_column(at + 1, "count_sum", sums(count[places]))
    return added.drop_columns(["chunk", "places", "times"])
