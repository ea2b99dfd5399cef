"""Scans of the three ledger inputs under fixed schemas.

Parquet is the default format; JSON (line-delimited postings, multi-line arrays
for the two small dimensions) is accepted for extracts delivered that way.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.profiles import POSTINGS_TABLE, profile_for


def _read(spark: SparkSession, path: str, schema, fmt: str, multiline: bool) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("multiLine", multiline).json(path)
    raise ValueError(f"unsupported input format: {fmt!r}")


def read_postings(spark: SparkSession, path: str, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    """Postings under the fixed 33-column schema; every stored row, unfiltered.

    `infer=True` takes the columns that the file has (JSON values as text, so
    that long ids keep all digits) and casts them to the fixed schema; a value
    that does not fit, or a column absent from every record, comes back as null.
    """
    if infer:
        raw = spark.read.parquet(path) if fmt == "parquet" else spark.read.option("primitivesAsString", True).json(path)
        present = set(raw.columns)
        return raw.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).try_cast(f.dataType).alias(f.name)
                for f in schemas.POSTINGS.fields
            ]
        )
    return _read(spark, path, schemas.POSTINGS, fmt, multiline=False)


def read_offices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The office dimension under its fixed 7-column schema."""
    return _read(spark, path, schemas.OFFICES, fmt, multiline=True)


def read_rules(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The purpose-rule table under its fixed 7-column schema."""
    return _read(spark, path, schemas.RULES, fmt, multiline=True)


@dataclass(frozen=True)
class LedgerSources:
    """Where the postings of each system, the offices and the rules are stored."""

    postings: dict[str, str] = field(default_factory=dict)
    offices: str = ""
    rules: str = ""
    fmt: str = "parquet"

    @classmethod
    def in_folder(cls, folder: str, fmt: str = "parquet") -> LedgerSources:
        """Tables stored as `<folder>/<table>.<fmt>`."""
        ext = "parquet" if fmt == "parquet" else "json"
        return cls(
            postings={code: os.path.join(folder, f"{table}.{ext}") for code, table in POSTINGS_TABLE.items()},
            offices=os.path.join(folder, f"filial_map.{ext}"),
            rules=os.path.join(folder, f"purpose_rules.{ext}"),
            fmt=fmt,
        )

    def postings_path(self, system: str) -> str:
        profile_for(system)
        if system not in self.postings:
            raise ValueError(f"no postings dataset configured for system {system!r}")
        return self.postings[system]


def read_system_postings(spark: SparkSession, sources: LedgerSources, system: str) -> DataFrame:
    """The postings dataset belonging to one source system; unknown codes are rejected before reading."""
    path = sources.postings_path(system)
    return read_postings(spark, path, sources.fmt)
