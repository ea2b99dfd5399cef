"""Sets of hashes in a bit table of limited size, to pass over what can't matter inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table, at most (16 MB).
MOST_BITS = 1 << 27


@dataclass
class MarkedHashes:
    """A bit for the leading bits of every hash in a set. All of them are found, and a few others may be."""

    table: np.ndarray
    shift: int

    @classmethod
    def of(cls, hashes: DataFrame, column: str) -> MarkedHashes:
        """Mark the values of a long column without nulls; eight bits for each or more, up to MOST_BITS."""
        bits = min(MOST_BITS, max(64, 1 << (8 * hashes.count()).bit_length()))
        shift = 65 - bits.bit_length()
        marked = hashes.select(F.shiftrightunsigned(column, shift).alias("slot")).groupBy(F.shiftright("slot", 6).alias("place"))
        words = marked.agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")).toArrow()
        table = np.zeros(bits // 64, np.uint64)
        table[words["place"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
        return cls(table, shift)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(self.shift)
        return (self.table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

    def split(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """The rows of `df` whose hash in `column` is surely not in the set, and all others; nothing is shuffled."""
        place = df.columns.index(column)

        def part(marked: bool) -> DataFrame:
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield batch.filter(pa.array(self.has(batch.column(place).to_numpy().view(np.uint64)) == marked))

            return df.mapInArrow(run, df.schema)

        return part(False), part(True)
