"""Near copies found with HyperMinHash sketches.

A document's shingle hashes fall into buckets by their leading bits. Of the smallest hash
in each bucket, a register keeps the number of leading zeros and the ten bits after the
first one: 16 bits, whatever the size of the set. Two registers agree about as often as the
sets' Jaccard similarity says.

1. Documents with equal shingle sets are one set from here on.
2. Four registers make a band of 64 bits. Sets that agree in a band are candidates; at a
   similarity of 0.8, fewer than one pair in ten million agrees in none of the 32 bands.
3. Candidates whose registers agree too seldom are dropped, after taking off the agreement
   that registers have by chance. The others are compared by their whole sets.
4. In each band, every set is compared with one leader first. Sets that are in one group by
   then need no further comparison; the others are compared across groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.marked_hashes import MarkedHashes
from ledgerlens.llm.shingles import mix, shingle_sets
from ledgerlens.llm.storage import stored
from ledgerlens.operators.components import connected_components

REGISTERS = 128
#: 64-bit words of a set's parity: each shingle flips one bit, so sets with k different bits differ in k shingles at least.
PARITY = 8
MANTISSA = 10
EMPTY = np.uint16(65535)
#: A band of four empty registers; sets that agree in it have nothing in common there.
EMPTY_BAND = -1
#: Share of registers of sets without common shingles that agree, times 2 ** MANTISSA, when the sets have one size.
BY_CHANCE = 0.16992
#: Standard deviations by which similar sets may fall short of the expected agreement.
MARGIN = 5.0
_U = np.uint64
_REST = 64 - (REGISTERS - 1).bit_length()


def near_copies(documents: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `documents` (doc_id, text; other columns are ignored).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a document's set holds
    its distinct shingles of `words` words, or its whole word sequence if it is shorter. Two documents link
    when the intersection of their sets has at least `similarity` per cent of the union's size; from 80 on, a
    link is practically never missed. component_id is the smallest doc_id that links reach, and kept marks the
    row that has it. A null, empty or blank text has no shingles, links with nothing and is kept. Rows with a
    null or repeated doc_id are grouped by their text like any other; a group without any doc_id has a null
    component_id, and all rows of a kept doc_id are kept.
    """
    signed = stored(
        documents.select("doc_id", "text").mapInArrow(_sketches(words), "doc_id long, set_id long, n long, bands array<long>, parity array<long>"), "sketches"
    )
    with_words = signed.where("n > 0").select("doc_id", F.col("n").alias("n_shingles"), "set_id")
    sets = stored(
        signed.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n", "bands", "parity"))), "shingle-sets"
    )
    entries = stored(_shared_bands(sets), "shared-bands")

    to_leaders = _pairs(entries.where("set_id != leader").select("set_id", "leader"))
    links = stored(_confirmed(to_leaders, sets, documents, words, similarity), "leader-links")
    groups = connected_components(links)
    links = stored(_confirmed(_pairs_across(entries, sets, groups, similarity), sets, documents, words, similarity), "other-links")
    groups = connected_components(groups.toDF("a", "b").union(links)).toDF("set_id", "component")

    grouped = sets.select("set_id", "first_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("set_id", "component_id")
    alone = signed.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    found = with_words.join(labels, "set_id").select("doc_id", "n_shingles", "component_id").union(alone)
    return found.withColumn("kept", F.expr("doc_id <=> component_id"))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The register of each bucket for a sorted set of hashes; a larger number has fewer leading zeros."""
    first = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << _U(_REST))
    bounds = np.append(first[1:], len(shingles))
    rest = shingles[np.minimum(first, len(shingles) - 1)] & _U((1 << _REST) - 1)
    # A float holds just that: the place of the first one bit, then the bits after it.
    short = (rest + _U(1)).astype(np.float64).view(np.uint64) >> _U(52 - MANTISSA)
    return np.where(first < bounds, short - _U(1023 << MANTISSA), _U(EMPTY)).astype(np.uint16)


def estimated_similarity(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity for rows of registers and set sizes, corrected for chance, and how many registers say so."""
    used = ((one != EMPTY) | (other != EMPTY)).sum(1)
    agree = ((one == other) & (one != EMPTY)).sum(1)
    chance = BY_CHANCE / (1 << MANTISSA) * 4 * n_one * n_other / (n_one + n_other) ** 2
    return (agree / used - chance) / (1 - chance), used


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + _U(len(shingles))).view(np.int64)[0])


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows) if rows else [], pa.int64()))


def _sketches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bands of registers of each text, and the parity of its set."""
    none = np.zeros(0, np.int64)

    def parity(shingles: np.ndarray) -> np.ndarray:
        bits = np.bincount((mix(shingles) & _U(64 * PARITY - 1)).astype(np.int64), minlength=64 * PARITY) & 1
        return np.packbits(bits.astype(np.uint8)).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, bands, parities = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else 0)
                bands.append(registers(shingles).view(np.int64) if len(shingles) else none)
                parities.append(parity(shingles) if len(shingles) else none)
            columns = [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), _lists(bands), _lists(parities)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n", "bands", "parity"])

    return run


def _shared_bands(sets: DataFrame) -> DataFrame:
    """(key, set_id, leader) for every band that several sets have.

    The leader is the set that shares most bands with others, all told: the original of many edited copies, say.
    """
    bands = sets.select("set_id", F.posexplode("bands").alias("place", "band")).where(f"band != {EMPTY_BAND}")
    # The count and the join read one shuffle.
    keyed = bands.select(F.xxhash64("place", "band").alias("key"), "set_id").repartition("key")
    shared = keyed.groupBy("key").agg(F.count("set_id").alias("holders")).where("holders > 1")
    weighed = keyed.join(shared, "key").withColumn("weight", F.sum("holders").over(Window.partitionBy("set_id")))
    entries = stored(weighed.select("key", "set_id", "weight"), "weighed-bands")
    leaders = entries.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("most"))
    return entries.select("key", "set_id").join(leaders.select("key", F.col("most.set_id").alias("leader")), "key")


def _pairs(pairs: DataFrame) -> DataFrame:
    left, right = pairs.columns
    return pairs.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).distinct()


def _pairs_across(entries: DataFrame, sets: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Sets that agree in a band but are in different groups so far.

    The sizes and the parity of both must allow a link; that rules out most sets that are nearly similar enough.
    """
    grouped = entries.join(groups.toDF("set_id", "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    main = grouped.groupBy("key").agg(F.max(F.struct(F.col("set_id") == F.col("leader"), "component")).alias("main"), (F.min("component") < F.max("component")).alias("open"))
    grouped = grouped.join(main.where("open").select("key", F.col("main.component").alias("main")), "key")
    placed = grouped.join(sets.select("set_id", "n", "parity"), "set_id").drop("leader")
    left = placed.where("component != main").select(*(F.col(c).alias(f"{c}_a") for c in ("key", "set_id", "component", "n", "parity")))
    different = " + ".join(f"bit_count(parity_a[{i}] ^ parity[{i}])" for i in range(PARITY))
    across = left.join(
        placed,
        F.expr(
            "key_a = key AND component_a != component AND (component = main OR set_id_a < set_id)"
            f" AND 100 * least(n_a, n) >= {similarity} * greatest(n_a, n)"
            f" AND ({different}) * {100 + similarity} <= (n_a + n) * {100 - similarity}"
        ),
    )
    return _pairs(across.select("set_id_a", "set_id"))


def _confirmed(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; only those that their registers allow are compared."""
    sketches = [sets.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("bands").alias(f"bands_{c}")) for c in "ab"]
    likely = pairs.join(sketches[0], "a").join(sketches[1], "b").select("a", "b", "n_a", "n_b", "bands_a", "bands_b")
    likely = stored(likely.mapInArrow(_likely(similarity), "a long, b long, sizes long"), "likely-pairs")
    compared = MarkedHashes.of(likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id")
    grams = documents.select("doc_id", "text").mapInArrow(_whole_sets(words, compared), "set_id long, grams array<long>").dropDuplicates(["set_id"])
    overlap = F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap")
    found = likely.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b").select("a", "b", "sizes", overlap)
    return found.where(f"100 * overlap >= {similarity} * (sizes - overlap)").select("a", "b")


def _likely(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    least = similarity / 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n_a, n_b = (batch.column(k).to_numpy() for k in (2, 3))
                one, other = (batch.column(k).flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for k in (4, 5))
                found, used = estimated_similarity(one, other, n_a.astype(float), n_b.astype(float))
                passes = found >= least - MARGIN * np.sqrt(least * (1 - least) / used)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n_a + n_b)], ["a", "b", "sizes"]).filter(pa.array(passes))

    return run


def _whole_sets(words: int, compared: MarkedHashes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of the texts whose sets are marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = [(_set_id(s), s.view(np.int64)) for s in shingle_sets(batch.column(1).slice(start, 500), words) if len(s)]
                marked = compared.has(np.array([i for i, _ in found], np.int64).view(np.uint64))
                kept = [row for row, m in zip(found, marked.tolist(), strict=True) if m]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in kept], pa.int64()), _lists([s for _, s in kept])], ["set_id", "grams"])

    return run
