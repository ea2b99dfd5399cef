"""Report periods and UTC day arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Period:
    """A report period: load days from `start` 00:00 UTC to `end` 00:00 UTC, both inclusive.

    The upper bound is midnight of the end day, so postings loaded later on the
    end day fall outside the period.
    """

    start: dt.date
    end: dt.date

    @property
    def lower(self) -> dt.datetime:
        return dt.datetime.combine(self.start, dt.time(), tzinfo=dt.timezone.utc)

    @property
    def upper(self) -> dt.datetime:
        return dt.datetime.combine(self.end, dt.time(), tzinfo=dt.timezone.utc)

    def contains(self, ts: str | Column) -> Column:
        col = F.col(ts) if isinstance(ts, str) else ts
        return col.between(F.lit(self.lower), F.lit(self.upper))


def _parse_day(text: object, name: str) -> dt.date:
    if not isinstance(text, str):
        raise ValueError(f"period {name} must be yyyy-MM-dd text, got {text!r}")
    try:
        day = dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"period {name} {text!r} is not a valid yyyy-MM-dd date") from exc
    if day.strftime("%Y-%m-%d") != text:
        raise ValueError(f"period {name} {text!r} is not a valid yyyy-MM-dd date")
    return day


def parse_period(start: object, end: object) -> Period:
    """Validate yyyy-MM-dd bounds; raises ValueError on bad text."""
    if isinstance(start, dt.date) and isinstance(end, dt.date):
        return Period(start, end)
    return Period(_parse_day(start, "start"), _parse_day(end, "end"))


def utc_midnight(day: str | Column) -> Column:
    """Timestamp of 00:00 UTC on a date; null stays null."""
    col = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(col).cast("long") * F.lit(MICROS_PER_DAY))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp; null stays null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))
