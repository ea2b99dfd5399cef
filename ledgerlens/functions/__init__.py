"""Column-level building blocks: account masks, period bounds, text folding."""

from ledgerlens.functions.accounts import (
    corresponds,
    either_side_in,
    either_side_not_in,
    prefix,
    side_in,
    side_is_template,
    side_not_in,
)
from ledgerlens.functions.periods import Period, parse_period, utc_date, utc_midnight
from ledgerlens.functions.text import fold_text, matches_any

__all__ = [
    "Period",
    "corresponds",
    "either_side_in",
    "either_side_not_in",
    "fold_text",
    "matches_any",
    "parse_period",
    "prefix",
    "side_in",
    "side_is_template",
    "side_not_in",
    "utc_date",
    "utc_midnight",
]
