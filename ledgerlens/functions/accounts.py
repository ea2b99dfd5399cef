"""Account-mask predicates.

All of these are plain Catalyst expressions (substring, IN, LIKE), so they stay
inside whole-stage code generation. Each is written as one SQL expression, so
building a plan costs one call into the JVM per predicate. Predicates return
SQL three-valued results (a null account gives null); `flag` coalesces to a
definite boolean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SIDES = ("dt", "kt")


def sql_text(value: str) -> str:
    """A SQL string literal holding exactly `value`."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def prefix(account: str | Column, width: int = 5) -> Column:
    """First `width` characters of an account; a shorter account is its own prefix."""
    col = F.col(account) if isinstance(account, str) else account
    return F.substring(col, 1, width)


def side_in_sql(side: str, masks: Sequence[str], width: int = 5) -> str:
    if not masks:
        return "false"
    return f"(substring({side}_account, 1, {width}) IN ({', '.join(sql_text(m) for m in masks)}))"


def side_not_in_sql(side: str, masks: Sequence[str], width: int = 5) -> str:
    if not masks:
        return f"(CASE WHEN {side}_account IS NOT NULL THEN true END)"
    return f"(NOT {side_in_sql(side, masks, width)})"


def template_sql(side: str, template: str) -> str:
    return f"({side}_account LIKE {sql_text(template)})"


def flag_sql(pred: str) -> str:
    return f"coalesce({pred}, false)"


def side_in(side: str, masks: Sequence[str], width: int = 5) -> Column:
    """That side's prefix is in the list; null when the account is null."""
    return F.expr(side_in_sql(side, masks, width))


def side_not_in(side: str, masks: Sequence[str], width: int = 5) -> Column:
    """That side's prefix is known and outside the list; null when the account is null."""
    return F.expr(side_not_in_sql(side, masks, width))


def either_side_in(masks: Sequence[str], width: int = 5) -> Column:
    """Debit or credit prefix is in the list."""
    return F.expr(f"{side_in_sql('dt', masks, width)} OR {side_in_sql('kt', masks, width)}")


def either_side_not_in(masks: Sequence[str], width: int = 5) -> Column:
    """At least one side's prefix is known to lie outside the list.

    This is not the negation of `either_side_in`: a null account decides nothing.
    """
    return F.expr(f"{side_not_in_sql('dt', masks, width)} OR {side_not_in_sql('kt', masks, width)}")


def flag(pred: Column) -> Column:
    """A definite boolean: null counts as false."""
    return F.coalesce(pred, F.lit(False))


def flag_in(side: str, masks: Sequence[str]) -> Column:
    """That side's prefix is in the list; a null account gives false."""
    return F.expr(flag_sql(side_in_sql(side, masks)))


def flag_not_in(side: str, masks: Sequence[str]) -> Column:
    """That side's prefix is not in the list; a null account gives true."""
    return F.expr(f"NOT {flag_sql(side_in_sql(side, masks))}")


def side_is_template(side: str, template: str) -> Column:
    """That side's account matches the LIKE template (case-sensitive, untrimmed)."""
    return F.expr(template_sql(side, template))


def flag_template(side: str, template: str) -> Column:
    """That side's account matches the template; null gives false."""
    return F.expr(flag_sql(template_sql(side, template)))


def corresponds(template: str, corresp: Sequence[str]) -> Column:
    """One side matches the template and the other side's 3-character prefix is a correspondent."""
    if not corresp:
        return F.lit(False)
    dt_to_kt = f"({template_sql('dt', template)} AND {side_in_sql('kt', corresp, 3)})"
    kt_to_dt = f"({template_sql('kt', template)} AND {side_in_sql('dt', corresp, 3)})"
    return F.expr(f"{dt_to_kt} OR {kt_to_dt}")
