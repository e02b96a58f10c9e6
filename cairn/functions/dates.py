"""Date column expressions: strict parsing and whole-day arithmetic.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date counts only when written as four-digit year, two-digit month and
# two-digit day separated by hyphens.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str | Column) -> Column:
    """Trimmed ``YYYY-MM-DD`` text as a date; anything else, including
    impossible calendar days such as ``2021-02-30``, becomes null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_bad_date_text(c: str | Column) -> Column:
    """True when the text is present and not blank but is no valid date."""
    t = F.trim(_col(c))
    return F.coalesce(t.isNotNull() & (t != F.lit("")) & parse_ymd(c).isNull(), F.lit(False))


def day_diff(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` for date columns (signed)."""
    return F.datediff(_col(end), _col(start))


def floor_day_diff_ts(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end`` for timestamps, floored like a
    calendar-free time delta (minus twelve hours gives minus one day)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def epoch_micros_ntz(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))


def date_minus_days(d: str | Column, days: str | Column) -> Column:
    """Zone-free timestamp ``d`` (a date, at midnight) minus a possibly
    fractional number of days; half days give noon."""
    micros = F.round(_col(days) * F.lit(86_400_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", -micros, _col(d).cast("timestamp_ntz"))


def date_plus_days(d: str | Column, days: str | Column) -> Column:
    micros = F.round(_col(days) * F.lit(86_400_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, _col(d).cast("timestamp_ntz"))


def day_number(c: str | Column) -> Column:
    """Days since 1970-01-01 of a date."""
    return F.datediff(_col(c), F.lit("1970-01-01").cast("date"))


def from_day_number(c: str | Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), _col(c).cast("int"))
