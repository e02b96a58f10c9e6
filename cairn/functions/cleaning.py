"""Stateless cleaning expressions for single columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is digits with at most one dot somewhere, and at least one digit.
NUMERIC_TEXT_PATTERN = r"^[0-9]*\.?[0-9]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_to_null(c: str | Column) -> Column:
    """0 becomes null; every other value, null included, is unchanged."""
    col = _col(c)
    return F.when(col != F.lit(0), col)


def sentinel_to_null(c: str | Column, placeholders: Iterable[str]) -> Column:
    """Whole-value, case-sensitive placeholders become null."""
    col = _col(c)
    values = list(placeholders)
    return F.when(~col.isin(values), col)


def null_to_zero(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def collapse_prefix(c: str | Column, prefix: str, label: str) -> Column:
    """Values starting with ``prefix`` merge into ``label``."""
    col = _col(c)
    return F.when(col.startswith(prefix), F.lit(label)).otherwise(col)


def reconcile_flag(flag: str | Column, evidence: str | Column, value: str, flag_value: str = "Y") -> Column:
    """The flag becomes ``flag_value`` wherever ``evidence`` equals ``value``."""
    return F.when(_col(evidence) == F.lit(value), F.lit(flag_value)).otherwise(_col(flag))


def clean_postal_code(c: str | Column, min_value: float = 100, pad_below: float = 10000) -> Column:
    """Normalise a typed postal code.

    Null stays null; text other than digits with at most one dot becomes
    null; the number below ``min_value`` becomes null; below ``pad_below``
    it is multiplied by ten once; the result is its integer part as text
    without leading zeros. The integer part of large values is taken from
    the text itself so that long digit strings never overflow.
    """
    col = _col(c)
    well_formed = col.rlike(NUMERIC_TEXT_PATTERN) & col.rlike("[0-9]")
    value = col.try_cast("double")
    int_text = F.regexp_replace(F.regexp_extract(col, r"^([0-9]*)", 1), r"^0+(?=[0-9])", "")
    scaled = F.floor(value * F.lit(10)).cast("long").cast("string")
    return (
        F.when(~well_formed | col.isNull(), F.lit(None).cast("string"))
        .when(value < F.lit(min_value), F.lit(None).cast("string"))
        .when(value < F.lit(pad_below), scaled)
        .otherwise(int_text)
    )


def clip(c: str | Column, lo: Column | float, hi: Column | float) -> Column:
    """Clip to [lo, hi] keeping nulls null (``least``/``greatest`` would
    turn a null into the cap)."""
    col = _col(c)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(col > hi_c, hi_c).when(col < lo_c, lo_c).otherwise(col)


def safe_log(c: str | Column) -> Column:
    """0 for 0, natural log if positive, null if null or negative."""
    col = _col(c)
    return F.when(col == F.lit(0), F.lit(0.0)).when(col > F.lit(0), F.log(col))


def binary_code(c: str | Column, ones: Iterable[str], zeros: Iterable[str]) -> Column:
    """1 for values in ``ones``, 0 for ``zeros``, null otherwise."""
    col = _col(c)
    return F.when(col.isin(list(ones)), F.lit(1)).when(col.isin(list(zeros)), F.lit(0)).cast("int")
