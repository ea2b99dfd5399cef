"""Groups of documents whose word shingles overlap, found by an exact n-gram Jaccard join.

Shingle hashes have one global order. Vertical partitioning cuts that order into
fragments, so every document falls into small segments, one for each fragment.
Two similar documents differ in few shingles, so most of their segments are equal.
That gives candidates; their overlap is then counted fragment by fragment and
summed for each pair.

1. Documents with equal shingle sets are one set from here on.
2. A set of n shingles may differ from a similar one in d shingles at most, so in d
   segments at most. Any two similar sets share one of their d + 1 rarest segments
   (prefix filtering); only those are compared.
3. Of the sets that share a segment, each is compared with one leader only. What is
   linked by then needs no further comparison; the rest is compared across the groups
   found so far, behind an exact bound on the difference.
4. Links become groups by connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import mix, shingle_sets
from ledgerlens.llm.storage import stored
from ledgerlens.operators.components import connected_components

#: Sets are compared within classes of size; each class reaches this many times its smallest size.
CLASS_RATIO = 1.5
#: Parts of the shingle order whose overlaps are counted apart.
FRAGMENTS = 4
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def similar_groups(documents: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `documents` (doc_id, text; other columns are ignored).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a document's set holds
    its distinct shingles of `words` words, or its whole word sequence if it is shorter. Two documents link
    when the intersection of their sets has at least `similarity` per cent of the union's size. component_id
    is the smallest doc_id that links reach. A null, empty or blank text has no shingles, links with nothing
    and keeps its own doc_id. Rows with a null or repeated doc_id are grouped by their text like any other; a
    group without any doc_id has a null component_id.
    """
    signed = stored(
        documents.select("doc_id", "text").mapInArrow(
            _signatures(words, similarity),
            "doc_id long, set_id long, n int, variant long, spare int, keys array<long>, parity array<long>",
        ),
        "shingle-signatures",
    )
    members = signed.where("variant = set_id").select("doc_id", F.col("n").cast("long").alias("n_shingles"), "set_id")
    with_words = members.where("n_shingles > 0")
    sets = with_words.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))

    entries = stored(_rare_segments(signed), "shared-segments")
    compared = sets.join(entries.select("set_id").distinct(), "set_id").select("first_id").distinct()
    texts = documents.select("doc_id", "text").join(compared, F.expr("doc_id <=> first_id"), "left_semi")
    fragments = stored(
        texts.mapInArrow(_fragments(words), "set_id long, fragment int, n int, grams array<long>").dropDuplicates(["set_id", "fragment"]),
        "shingle-fragments",
    )

    near_leaders = stored(_links(_leader_pairs(entries), fragments, similarity), "leader-links")
    groups = connected_components(near_leaders)
    others = stored(_links(_pairs_across(entries, groups, similarity), fragments, similarity), "other-links")
    groups = connected_components(groups.toDF("a", "b").union(others)).toDF("set_id", "component")

    grouped = sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("set_id", "component_id")
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return with_words.join(labels, "set_id").select("doc_id", "n_shingles", "component_id").union(alone)


def _difference(size: int, similarity: int) -> int:
    """The most shingles by which a set of this size and a similar one that is no smaller can differ."""
    return (size + size * 100 // similarity) * (100 - similarity) // (100 + similarity)


def _class_starts() -> np.ndarray:
    """The smallest set size of each size class."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS_RATIO)))
    return np.array(starts)


def _segment_keys(shingles: np.ndarray, size_class: int, difference: int) -> np.ndarray:
    """A hash of each non-empty segment, when the shingle order is cut for sets of this class.

    The order is cut into more fragments than similar sets can differ in. A set with so few segments that
    all might differ gets one more key, which it shares with its like.
    """
    count = _U(difference + difference // 16 + 6)
    fragment = ((shingles >> _U(32)) * count) >> _U(32)
    starts = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1])))
    keys = mix(np.add.reduceat(mix(shingles), starts) + fragment[starts] * _STEP + _U(size_class))
    if len(keys) <= difference:
        keys = np.append(keys, mix(np.array([size_class], np.uint64)))
    return keys


def _parity(shingles: np.ndarray, difference: int) -> np.ndarray:
    """Bits that each shingle flips one of: sets with k different bits differ in k shingles at least."""
    words = 1 + 6 * difference // 64
    bits = np.bincount((mix(shingles ^ _STEP) % _U(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    """An even number that names a set, so that the next odd one can name its second variant."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + _U(len(shingles))).view(np.int64)[0]) & ~1


def _arrays(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _signatures(words: int, similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each document, and a second variant if it can be similar to sets of the class below."""
    starts = _class_starts()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words), strict=True):
                n = len(shingles)
                if not n:
                    rows.append((doc_id, 0, 0, 0, 0, shingles, shingles))
                    continue
                set_id, room = _set_id(shingles), _difference(n, similarity) + 1
                own = int(np.searchsorted(starts, n, "right")) - 1
                for below in (0, 1):
                    if below and (not own or n * similarity > (int(starts[own]) - 1) * 100):
                        continue
                    most = _difference(int(starts[own - below + 1]) - 1, similarity)
                    keys = _segment_keys(shingles, own - below, most)
                    rows.append((doc_id, set_id, n, set_id + below, room - len(keys), keys, _parity(shingles, most)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, k) for c, k in zip(columns[:5], kinds, strict=True)), _arrays(columns[5]), _arrays(columns[6])],
                ["doc_id", "set_id", "n", "variant", "spare", "keys", "parity"],
            )

    return run


def _fragments(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of each text, one row for each fragment of the global order that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.arange(1, FRAGMENTS, dtype=np.uint64) * _U(2**64 // FRAGMENTS)
        for batch in batches:
            rows: list[tuple] = []
            for shingles in shingle_sets(batch.column(1), words):
                if len(shingles):
                    set_id = _set_id(shingles)
                    parts = np.split(shingles, np.searchsorted(shingles, cuts))
                    rows += [(set_id, k, len(shingles), part) for k, part in enumerate(parts) if len(part)]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()), _arrays(columns[3])],
                ["set_id", "fragment", "n", "grams"],
            )

    return run


def _rare_segments(signed: DataFrame) -> DataFrame:
    """The segments by which a set must be compared: among its room rarest ones, those that other sets have too."""
    variants = signed.where("n > 0 AND variant IS NOT NULL")
    # The count and the join read one shuffle, since both need the same columns and null checks of it.
    segments = variants.select("variant", "keys").distinct().select(F.explode("keys").alias("key"), "variant").repartition("key")
    shared = segments.groupBy("key").agg(F.count("variant").alias("holders")).where("holders > 1")
    each = Window.partitionBy("variant")
    about = variants.select("variant", "set_id", "n", "parity", "spare").dropDuplicates(["variant"])
    return (
        segments.join(shared, "key")
        .withColumn("place", F.row_number().over(each.orderBy("holders", "key")))
        .withColumn("found", F.count("*").over(each))
        .withColumn("weight", F.sum("holders").over(each))
        .join(about, "variant")
        .where("place <= spare + found")
        .select("key", "set_id", "n", "weight", "parity")
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _leader_pairs(entries: DataFrame) -> DataFrame:
    """Each set with the one that shares most of all among those with the same segment."""
    leaders = entries.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("most")).select("key", F.col("most.set_id").alias("b"))
    return _ordered(entries.select("key", F.col("set_id").alias("a")).join(leaders, "key").where("a != b"))


def _pairs_across(entries: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """The sets that share a segment but are in different groups so far, unless their parity bits rule a link out."""
    placed = entries.join(groups.toDF("set_id", "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    main = placed.groupBy("key").agg(
        F.max(F.struct("weight", "set_id", "component")).alias("most"), (F.min("component") < F.max("component")).alias("open")
    )
    placed = placed.join(main.where("open").select("key", F.col("most.component").alias("main")), "key")
    left = placed.where("component != main").select("key", *(F.col(c).alias(f"{c}_a") for c in ("set_id", "component", "n", "parity")))
    bits = "aggregate(zip_with(parity_a, parity, (x, y) -> bit_count(x ^ y)), 0, (total, x) -> total + x)"
    pairs = left.join(
        placed.withColumnRenamed("key", "other_key"),
        F.expr(
            "key = other_key AND component_a != component AND (component = main OR set_id_a < set_id)"
            f" AND 100 * least(n_a, n) >= {similarity} * greatest(n_a, n)"
            f" AND {bits} * {100 + similarity} <= (n_a + n) * {100 - similarity}"
        ),
    )
    return _ordered(pairs.select(F.col("set_id_a").alias("a"), F.col("set_id").alias("b")))


def _links(pairs: DataFrame, fragments: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose overlaps, counted in each fragment and summed, reach the similarity."""
    first = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    second = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    return (
        pairs.join(first, "a")
        .join(second, ["b", "fragment"])
        .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
        .groupBy("a", "b")
        .agg(F.sum("overlap").alias("overlap"), F.max("sizes").alias("sizes"))
        .where(f"100 * overlap >= {similarity} * (sizes - overlap)")
        .select("a", "b")
    )
