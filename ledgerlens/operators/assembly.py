"""Assembling report branches into the fixed report schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens import schemas
from ledgerlens.functions.periods import MICROS_PER_DAY

# UTC calendar date of a timestamp column, independent of the session time zone.
UTC_DATE_SQL = "date_from_unix_date(CAST(floor(unix_micros({ts}) / " + str(MICROS_PER_DAY) + ") AS INT))"


def combine(*branches: DataFrame) -> DataFrame:
    """Bag union of branches, aligned by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), branches)


def side_has_agreement() -> Column:
    """Whether a flagged side also carries an agreement id."""
    return (F.col("dt_is_in_sheet") & F.col("dt_agreement_id_ek").isNotNull()) | (
        F.col("kt_is_in_sheet") & F.col("kt_agreement_id_ek").isNotNull()
    )


def flagged_side_has_agreement(df: DataFrame) -> DataFrame:
    """Keep rows where a flagged side also carries an agreement id."""
    return df.filter(side_has_agreement())


def stamp(df: DataFrame, system: str, report: str) -> DataFrame:
    """Constant system and report codes."""
    return df.withColumns({"asnu_code_fk": F.lit(system), "tax_doc_type_code": F.lit(report)})


def conform(df: DataFrame, schema: StructType = schemas.REPORT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select, order and cast to the report schema.

    Amounts round half up to two decimals and become null where they do not fit;
    the load timestamp becomes its UTC date. `extra` columns are kept after the
    schema's columns, unchanged.
    """
    cols = []
    for f in schema.fields:
        value = UTC_DATE_SQL.format(ts=f.name) if f.name == "partition_dt" else f.name
        cols.append(f"try_cast({value} AS {f.dataType.simpleString()}) AS {f.name}")
    return df.selectExpr(*cols, *extra)
