"""Imputers that learn from a training table and fill only the nulls of
any table they are applied to.

Scalars (medians, modes) travel as literals; per-group statistics stay
DataFrames and are applied with left joins, so nothing data-sized reaches
the driver. Modes break ties towards the smallest value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Interpolated medians of several columns in one aggregate."""
    row = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value per column, smallest on ties."""
    row = df.agg(*[F.mode(c, True).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_with(c: str, value) -> Column:
    return F.coalesce(F.col(c), F.lit(value)) if value is not None else F.col(c)


def group_modes(df: DataFrame, keys: Sequence[str], target: str, name: str = "__mode") -> DataFrame:
    """``keys..., <name>``: the most frequent non-null ``target`` per group
    with non-null keys; ties to the smallest value. Counting per
    ``(keys, value)`` first lets Spark combine hot groups map-side."""
    k = list(keys)
    valid = df.where(F.col(target).isNotNull())
    for c in k:
        valid = valid.where(F.col(c).isNotNull())
    counts = valid.groupBy(*k, target).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(*k).agg(F.min(F.struct((-F.col("__n")).alias("neg_n"), F.col(target).alias("v"))).alias("__b"))
    return best.select(*k, F.col("__b.v").alias(name))


@dataclass
class GroupModeImputer:
    """Fills ``target`` with the mode of its group, falling back through
    coarser levels and finally the overall mode. A null key never matches
    a group; unseen groups fall through."""

    target: str
    levels: Sequence[Sequence[str]]

    def fit(self, df: DataFrame) -> GroupModeModel:
        lookups = [group_modes(df, keys, self.target, f"__m{i}") for i, keys in enumerate(self.levels)]
        overall = modes(df, [self.target])[self.target]
        return GroupModeModel(self.target, [list(k) for k in self.levels], lookups, overall)


@dataclass
class GroupModeModel:
    target: str
    levels: list[list[str]]
    lookups: list[DataFrame]
    overall: object

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        names = []
        for i, (keys, lookup) in enumerate(zip(self.levels, self.lookups)):
            out = out.join(lookup, keys, "left")
            names.append(F.col(f"__m{i}"))
        filled = F.coalesce(F.col(self.target), *names, F.lit(self.overall))
        return out.withColumn(self.target, filled).drop(*[f"__m{i}" for i in range(len(self.levels))])


@dataclass
class GroupMeanImputer:
    """Fills ``target`` with the mean of its group; rows with a null key or
    an unseen group stay null."""

    target: str
    keys: Sequence[str]

    def fit(self, df: DataFrame) -> GroupMeanModel:
        k = list(self.keys)
        valid = df.where(F.col(self.target).isNotNull())
        for c in k:
            valid = valid.where(F.col(c).isNotNull())
        lookup = valid.groupBy(*k).agg(F.avg(self.target).alias("__mean"))
        return GroupMeanModel(self.target, k, lookup)


@dataclass
class GroupMeanModel:
    target: str
    keys: list[str]
    lookup: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.join(self.lookup, self.keys, "left")
        return out.withColumn(self.target, F.coalesce(F.col(self.target), F.col("__mean"))).drop("__mean")
