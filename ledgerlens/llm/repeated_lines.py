"""Delete runs of lines that an earlier document has already.

Each document is a sequence of line hashes. A window holds the fewest successive lines
that have enough words to count as a run, counted from its first line on or from its last
line back; winnowing selects the smallest hash of every window as its fingerprint. Equal
windows have equal fingerprints, so any repeated run shares one. Where a fingerprint
occurs again, the windows around it are compared. Every line of a longer run lies in a
window that starts or ends inside the run, so all lines of later copies go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import mix, utf8_chunks, word_hashes
from ledgerlens.llm.storage import stored

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15


def without_repeated_runs(documents: DataFrame, least_words: int = 50, count: str = "removed_lines") -> DataFrame:
    """The rows of `documents` with repeated runs cut out of `text`, and the number of lines removed from each.

    A run is a sequence of lines with `least_words` words or more in all; lines are equal if their words are,
    with A-Z lower-cased. Lines that have no words are passed over. Of equal runs the first stays: that in
    the row with the smallest doc_id (a null comes first), then that with the smallest hash of the text, then
    the first in the text. A copy that overlaps the first run in the same text loses only what lies beyond it.
    Rows that agree in doc_id and text count as one document and are all changed alike. A text of which only
    blank lines are left becomes empty; null and empty texts stay as they are. Other columns are kept; the column
    named by `count` holds the number of lines, instead of any that `documents` has under that name.
    """
    named = documents.withColumn("__text_id", F.xxhash64("text"))
    windows = stored(
        named.select("doc_id", "__text_id", "text").mapInArrow(
            _windows(least_words), "doc_id long, text_id long, mark long, place int, content long, first int, last int"
        ),
        "line-windows",
    )
    # Neighbouring windows often share a fingerprint; only one that occurs at another place too can mean a copy.
    places = windows.select("mark", F.xxhash64("doc_id", "text_id", "place").alias("spot"))
    again = places.groupBy("mark").agg((F.min("spot") < F.max("spot")).alias("again")).where("again").select("mark")
    matched = windows.join(again, "mark", "left_semi").select("doc_id", "text_id", "content", "first", "last").distinct()
    origins = (
        matched.groupBy("content")
        .agg(F.min(F.struct("doc_id", "text_id", "first", "last")).alias("origin"), F.count("*").alias("times"))
        .where("times > 1")
        .select("content", "origin")
    )
    here = "doc_id <=> origin.doc_id AND text_id = origin.text_id"
    ranges = (
        matched.join(origins, "content")
        .where(f"NOT ({here} AND first = origin.first)")
        .withColumn("first", F.expr(f"IF({here}, greatest(first, origin.last + 1), first)"))
        .where("first <= last")
        .groupBy(F.col("doc_id").alias("__doc_id"), F.col("text_id").alias("__range_id"))
        .agg(F.collect_list("first").alias("__first"), F.collect_list("last").alias("__last"))
    )
    joined = named.join(ranges, F.expr("doc_id <=> __doc_id AND __text_id = __range_id"), "left")
    kept = [c for c in documents.columns if c != count]
    # Only texts that lose something go through Python.
    whole = joined.where("__first IS NULL").select(*kept, F.lit(0).alias(count))
    cut = joined.where("__first IS NOT NULL").withColumn("__cut", _cut()("text", "__first", "__last"))
    return whole.union(cut.select(*(F.col("__cut.text") if c == "text" else c for c in kept), F.col("__cut.removed").alias(count)))


def _cut() -> Callable:
    """A function of text, first and last lines of ranges: the text without them, and how many lines that took."""

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts, strict=True):
            lines = text.split("\n")
            change = np.zeros(len(lines) + 1, int)
            np.add.at(change, first, 1)
            np.add.at(change, np.asarray(last) + 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            left = "\n".join(line for line, g in zip(lines, gone.tolist(), strict=True) if not g)
            rows.append((left if left.strip(" \t\n\v\f\r") else "", int(gone.sum())))
        return pd.DataFrame(rows, columns=["text", "removed"])

    # Spark then neither repeats the work for a filter on its result nor runs it before the join.
    return cut.asNondeterministic()


def _windows(least_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "text_id", "mark", "place", "content", "first", "last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in utf8_chunks(batch.column(2)):
                doc, mark, content, *numbers = line_windows(data, offsets, least_words)
                at = pa.array(doc + start)
                place, first, last = (pa.array(n, pa.int32()) for n in numbers)
                values = [pa.array(mark.view(np.int64)), place, pa.array(content.view(np.int64)), first, last]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *values], names)

    return run


def line_windows(data: np.ndarray, offsets: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """Text, fingerprint, content hash, the fingerprint's line, first and last line of each window of the texts in a chunk.

    The shortest window from each line that has words on, and the shortest one up to it, if the text has
    enough words there. A window that is both is given once.
    """
    breaks = np.flatnonzero(data == ord("\n")) + 1
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks[breaks < len(data)]).astype(np.int64)
    hashes, word = word_hashes(data, np.append(starts, len(data)))
    kept = np.flatnonzero(np.diff(word) > 0)
    if not len(kept):
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    counts = np.diff(word)[kept]
    place = np.arange(len(hashes)) - np.repeat(word[:-1][kept], counts)
    lines = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * _U(_STEP)), word[:-1][kept]))
    doc = np.searchsorted(offsets, starts[kept], "right") - 1
    # The number of a line in its text is the number of line ends before it.
    ends_before = np.searchsorted(breaks, starts[kept], "right")
    number = ends_before - np.searchsorted(breaks, offsets[doc], "right")

    total = np.concatenate(([0], np.cumsum(counts)))
    begin = np.arange(len(kept))
    end = np.searchsorted(total, total[:-1] + least_words)
    full = end < len(total)
    up_to = begin + 1
    back = np.searchsorted(total, total[1:] - least_words, "right") - 1
    # One that has too few words without its last line is the shortest from its first line on as well.
    longer = (back >= 0) & (total[:-1] - total[back] >= least_words)
    begin, end = np.append(begin[full], back[longer]), np.append(end[full], up_to[longer])
    same = doc[begin] == doc[end - 1]
    begin, end = begin[same], end[same]

    mark, place, content = lines[begin], begin.copy(), mix(lines[begin])
    step, open_ = 1, begin + 1 < end
    while open_.any():
        line = lines[begin[open_] + step]
        place[open_] = np.where(line < mark[open_], begin[open_] + step, place[open_])
        mark[open_] = np.minimum(mark[open_], line)
        content[open_] = mix(content[open_] * _U(3) + line)
        step += 1
        open_ = begin + step < end
    return doc[begin], mark, content, number[place], number[begin], number[end - 1]
