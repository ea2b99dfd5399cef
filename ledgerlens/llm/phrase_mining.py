"""Phrases whose words occur together far more often than apart.

1. Words, then pairs of frequent words, and so on up to one word less than the longest
   phrases have, are counted by their hashes. A phrase can only be frequent if all its parts
   are, so everything else is passed over from here on. The hashes of what is frequent are
   marked in a bit table of limited size; a false mark only costs work, since all counts
   below are exact.
2. Each shard of the texts takes the phrase that starts at each word, as long as it can be
   frequent, and builds a count automaton of the sorted phrases for each range of prefixes.
3. The automata of a range are united and their weights summed, a few shards at a time. The
   count of any phrase is then the weight of all phrases that begin with it.
4. Every frequent phrase is cut in two in all ways. The count of the first part is known on
   the way to the phrase; the rest is looked up in the automaton of its own range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.count_automata import COLUMNS, CountAutomaton, union
from ledgerlens.llm.marked_hashes import MarkedHashes
from ledgerlens.llm.shingles import hash_spans, mix, utf8_chunks, word_bounds
from ledgerlens.llm.storage import stored

#: Frequent words and word sequences for each range of prefixes, about.
PER_RANGE = 4_000
#: Different phrases that a shard holds before it writes them out, about.
HELD = 600_000
#: Automata united at once.
AT_ONCE = 64
_U = np.uint64
_fields = COLUMNS.replace("array<", "").replace(">", "").split(", ")
NAMES = [f.split(" ")[0] for f in _fields]

# Bytes that end a piece of text, and all bytes between words.
_ends_piece = np.zeros(256, bool)
_ends_piece[list(b".,;:!?\n\v\f\r")] = True
_spaced = np.arange(256, dtype=np.uint8)
_spaced[_ends_piece] = ord(" ")


@dataclass
class Words:
    """The words of some texts: their bytes, hashes that differ by language, whether the next word continues the piece, and the text of each."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    goes_on: np.ndarray
    text: np.ndarray

    def sequences(self, known: list[MarkedHashes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and hashes of all words, then of all pairs that consist of frequent words, and so on.

        `known` marks the frequent sequences of one word, of two, and so on; there is one step more than that.
        """
        places, keys = np.arange(len(self.hashes)), self.hashes.copy()
        yield places, keys
        for size, marked in enumerate(known, 1):
            frequent = np.zeros(len(keys), bool)
            frequent[places] = marked.has(keys[places])
            places = np.flatnonzero(frequent[:-1] & frequent[1:] & self.goes_on[:-1])
            keys[places] = mix(keys[places] * _U(3) + self.hashes[places + size])
            yield places, keys[places]


def mine_phrases(documents: DataFrame, least: int = 30, most_words: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language whose words keep company most.

    Texts are cut into pieces at `.,;:!?` and line ends, pieces into words at spaces and tabs, with A-Z
    lower-cased. A phrase has 2 to `most_words` successive words of a piece and occurs `least` times or more;
    a is how often. Cut in two, its parts occur l and r times, and the score is 2000000 * a / (l + r), rounded
    down, for the cut where that is lowest, with the shorter first part on ties. n is the number of words in the
    language. Phrases inside a longer frequent one that occurs at least `covered` per cent as often are left
    out. The `top` best are returned, by score, a, and phrase. A null lang counts as `und`, a null text has no
    words; repeated rows count each time, and other columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("lang_hash", F.xxhash64("lang"))
    counted = _frequent(texts, least, [])
    sizes = counted.where("lang IS NOT NULL").select("lang", "n")
    known, frequent = [], 0
    while len(known) < most_words - 1:
        counted = _frequent(texts, least, known) if known else counted.where("lang IS NULL")
        known.append(MarkedHashes.of(counted, "gram"))
        frequent += counted.count()
    ranges = 1 + frequent // PER_RANGE

    automata = _united(stored(texts.mapInArrow(_shard_automata(known, ranges), f"range int, part int, {COLUMNS}"), "shard-automata"))
    phrases = stored(automata.mapInArrow(_phrases(least), "lang string, words array<string>, a long, firsts array<long>"), "frequent-phrases")

    cuts = phrases.select("lang", "words", "a", F.posexplode("firsts").alias("k", "l")).withColumn("rest", F.expr("slice(words, k + 2, size(words))"))
    rests = cuts.select("lang", "rest").distinct().withColumn("range", F.expr(f"CAST(crc32(CAST(concat(lang, ' ', rest[0]) AS BINARY)) % {ranges} AS INT)"))
    counted = rests.groupBy("range").cogroup(automata.groupBy("range")).applyInArrow(_look_up, "lang string, rest array<string>, r long")
    # The product is a decimal, which no count can overflow.
    score = F.expr("CAST(2000000 AS DECIMAL(38, 0)) * a div (l + r)").alias("score")
    scored = cuts.join(counted, ["lang", "rest"]).groupBy("lang", "words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("lowest"))

    inner = "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))"
    longer = phrases.where("size(words) > 2").select("lang", F.explode(F.expr(inner)).alias("words"), F.col("a").alias("longer"))
    longest = longer.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    free = scored.join(longest, ["lang", "words"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.select("lang", F.array_join("words", " ").alias("phrase"), "a", "lowest.*").withColumn("rank", F.row_number().over(best).cast("long"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _frequent(texts: DataFrame, least: int, known: list[MarkedHashes]) -> DataFrame:
    """The hashes of frequent word sequences, one word longer than the known ones; without any, also the number of words in each language."""
    counted = texts.mapInArrow(_count_hashes(known), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return stored(counted.where(f"lang IS NOT NULL OR n >= {least}"), "frequent-hashes")


def _words(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch of (lang, text, lang_hash), some texts at a time."""
    languages = batch.column(2).to_numpy().view(np.uint64)
    for start, data, offsets in utf8_chunks(batch.column(1)):
        spaced = _spaced[data]
        begin, end = word_bounds(spaced, offsets) if len(data) else (np.zeros(0, np.int64),) * 2
        if len(begin):
            text = np.searchsorted(offsets, begin, "right") - 1
            breaks = np.cumsum(_ends_piece[data])[begin]
            goes_on = np.append((breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1]), False)
            yield Words(data, begin, end, mix(hash_spans(spaced, begin, end) ^ languages[start + text]), goes_on, start + text)


def _count_hashes(known: list[MarkedHashes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the hashes of word sequences, one word longer than the known ones, and of each language's words."""

    def rows(langs: list, grams: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
        grams = pa.nulls(len(counts), pa.int64()) if grams is None else pa.array(grams.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), grams, pa.array(counts, pa.int64())], ["lang", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            of_text = np.zeros(batch.num_rows, np.int64)
            for words in _words(batch):
                of_text += np.bincount(words.text, minlength=batch.num_rows)
                *_, (_, hashes) = words.sequences(known)
                held.append(hashes)
            if not known:
                names = batch.column(0).dictionary_encode()
                totals = np.bincount(names.indices.to_numpy(), of_text, len(names.dictionary)).astype(np.int64)
                yield rows(names.dictionary.to_pylist(), None, totals)
            if sum(map(len, held)) > 1 << 22:
                grams, counts = np.unique(np.concatenate(held), return_counts=True)
                yield rows([None] * len(grams), grams, counts)
                held = []
        if held:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            yield rows([None] * len(grams), grams, counts)

    return run


class _Shard:
    """Counts of the longest phrase at each word that may be frequent, as rows of word hashes."""

    def __init__(self, known: list[MarkedHashes]) -> None:
        self.known = known
        self.clear()

    def clear(self) -> None:
        self.spelled: dict[int, tuple[str, str]] = {}
        #: Hash, count and words of each phrase, in parts that may repeat one another's phrases.
        self.parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, len(self.known) + 1), np.uint64))]

    def merge(self) -> int:
        """Bring all parts into one and return its size."""
        keys, counts, rows = map(np.concatenate, zip(*self.parts, strict=True))
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        self.parts = [(keys, np.bincount(place, counts, len(keys)).astype(np.int64), rows[first])]
        return len(keys)

    def add(self, words: Words, langs: list[str]) -> None:
        length, keys = np.zeros(len(words.hashes), np.int64), np.zeros(len(words.hashes), np.uint64)
        for size, (places, hashes) in enumerate(words.sequences(self.known), 1):
            if size <= len(self.known):
                frequent = self.known[size - 1].has(hashes)
                places, hashes = places[frequent], hashes[frequent]
            length[places], keys[places] = size, hashes
        at = np.flatnonzero(length)
        for i in at[np.unique(words.hashes[at], return_index=True)[1]].tolist():
            if (word := int(words.hashes[i])) not in self.spelled:
                self.spelled[word] = (langs[words.text[i]], words.data[words.begin[i] : words.end[i] + 1].tobytes().lower().decode())
        found, first, times = np.unique(keys[at], return_index=True, return_counts=True)
        first = at[first]
        rows = np.stack([np.where(length[first] > k, words.hashes[np.minimum(first + k, len(keys) - 1)], _U(0)) for k in range(len(self.known) + 1)], 1)
        self.parts.append((found, times, rows))

    def automata(self, ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
        """An automaton for each range of prefixes; a phrase starts with its language."""
        self.merge()
        _, counts, rows = self.parts[0]
        vocabulary = sorted(self.spelled.items(), key=lambda item: item[1])
        hashes = np.array([h for h, _ in vocabulary], np.uint64)
        by_hash = np.argsort(hashes)
        # Words are numbered from 1 in their order, so that sorted rows are sorted phrases.
        ranks = np.where(rows > 0, by_hash[np.searchsorted(hashes, rows, sorter=by_hash) % max(1, len(hashes))] + 1, 0)
        of_first = np.array([0, *(crc32(f"{lang} {word}".encode()) % ranges for _, (lang, word) in vocabulary)])[ranks[:, 0]]
        order = np.lexsort((*ranks.T[::-1], of_first))
        words = [None, *(word for _, (_, word) in vocabulary)]
        langs = [None, *(lang for _, (lang, _) in vocabulary)]
        for part in np.split(order, np.flatnonzero(np.diff(of_first[order])) + 1) if len(order) else []:
            phrases = ((langs[row[0]], *[words[r] for r in row if r]) for row in ranks[part].tolist())
            yield int(of_first[part[0]]), CountAutomaton.build(zip(phrases, counts[part].tolist(), strict=True))


def _shard_automata(known: list[MarkedHashes], ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Automata of the phrases that may be frequent, for each range of prefixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part = _Shard(known), TaskContext.get().partitionId()
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for words in _words(batch):
                shard.add(words, langs)
                if sum(len(keys) for keys, _, _ in shard.parts) > 1.5 * HELD and shard.merge() > HELD:
                    yield from (_rows([(r, part, automaton)]) for r, automaton in shard.automata(ranges))
                    shard.clear()
        yield from (_rows([(r, part, automaton)]) for r, automaton in shard.automata(ranges))

    return run


def _rows(automata: list[tuple[int, int, CountAutomaton]]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "long": pa.int64()}
    columns = {"range": pa.array([r for r, _, _ in automata], pa.int32()), "part": pa.array([p for _, p, _ in automata], pa.int32())}
    columns |= {name: pa.array([getattr(a, name) for _, _, a in automata], pa.list_(kinds[f.split(" ")[1]])) for name, f in zip(NAMES, _fields, strict=True)}
    return pa.RecordBatch.from_pydict(columns)


def _read(table: pa.Table | pa.RecordBatch) -> list[CountAutomaton]:
    return [CountAutomaton(*parts) for parts in zip(*(table.column(name).to_pylist() for name in NAMES), strict=True)]


def _united(automata: DataFrame) -> DataFrame:
    """One automaton for each range; shards are united AT_ONCE at a time, so no task gets more of them."""
    parts = (automata.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        parts = -(-parts // AT_ONCE)
        groups = automata.withColumn("part", F.expr(f"CAST(part div {AT_ONCE} AS INT)")).groupBy("range", "part")
        automata = stored(groups.applyInArrow(_unite, f"range int, part int, {COLUMNS}"), "united-automata")
        if parts == 1:
            return automata


def _unite(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_rows([(key[0].as_py(), key[1].as_py(), union(_read(table)))])])


def _phrases(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The frequent phrases of two words or more, with their counts and those of their beginnings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton in _read(batch):
                rows: list[tuple] = []
                above: list[int] = []
                for phrase, total in automaton.totals():
                    above = [*above[: len(phrase)], total]
                    if len(phrase) > 2 and total >= least:
                        rows.append((phrase[0], phrase[1:], total, above[2:-1]))
                columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
                kinds = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "words", "a", "firsts"])

    return run


def _look_up(rests: pa.Table, automata: pa.Table) -> pa.Table:
    """How often each phrase occurs, by the automaton of its range."""
    phrases = [(lang, *rest) for lang, rest in zip(rests["lang"].to_pylist(), rests["rest"].to_pylist(), strict=True)]
    counts = _read(automata)[0].look_up(phrases) if phrases else []
    return pa.table({"lang": rests["lang"], "rest": rests["rest"], "r": pa.array(counts, pa.int64())})
