"""Per-side flags and the side-neutral view of agreement details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import accounts
from ledgerlens.functions.accounts import SIDES

FLAGS = ("dt_is_in_sheet", "kt_is_in_sheet")
# The five attributes that travel with an agreement: (side-neutral name, per-side suffix).
AGREEMENT_FIELDS = (
    ("agreement_id", "agreement_id_ek"),
    ("agreement_number", "agreement_number"),
    ("agreement_date", "agreement_date"),
    ("agreement_date_close", "agreement_date_close"),
    ("subject_name", "subject_name"),
)


def _side_field(side: str, suffix: str) -> str:
    return f"{side}_{suffix}"


def with_flags(df: DataFrame, dt_flag: Column, kt_flag: Column) -> DataFrame:
    return df.withColumns({"dt_is_in_sheet": dt_flag, "kt_is_in_sheet": kt_flag})


def flag_in(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Flag each side whose prefix is in the list; a null account gives false."""
    return with_flags(df, accounts.flag_in("dt", masks), accounts.flag_in("kt", masks))


def flag_not_in(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Flag each side whose prefix is not in the list; a null account gives true."""
    return with_flags(df, accounts.flag_not_in("dt", masks), accounts.flag_not_in("kt", masks))


def flag_template(df: DataFrame, template: str) -> DataFrame:
    """Flag each side whose account matches the template; null gives false."""
    return with_flags(df, accounts.flag_template("dt", template), accounts.flag_template("kt", template))


def side_struct(side: str) -> Column:
    return F.struct(
        F.lit(side).alias("side"),
        *[F.col(_side_field(side, suffix)).alias(name) for name, suffix in AGREEMENT_FIELDS],
    )


def side_view(df: DataFrame, keep: Sequence[str] = ("id_pk", "document_collection", "partition_dt")) -> DataFrame:
    """Unpivot each posting into a debit row and a credit row of side-neutral agreement fields.

    One pass with `inline`, not a union of two scans.
    """
    return df.select(*keep, F.inline(F.array(*[side_struct(s) for s in SIDES])))


def apply_donor(df: DataFrame, prefix: str = "donor_") -> DataFrame:
    """Overwrite both sides' five agreement attributes with the donor's, nulls included."""
    return df.withColumns(
        {
            _side_field(side, suffix): F.col(f"{prefix}{name}")
            for side in SIDES
            for name, suffix in AGREEMENT_FIELDS
        }
    )
