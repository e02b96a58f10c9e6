"""Stratified splitting, stratified folds and class weights.

Rows are ordered within their class by a seeded hash of the key, so the
assignment does not depend on row order or partitioning. Ranks are exact
but computed without a window over a whole class: rows are bucketed by the
hash, bucket sizes give cumulative offsets, and rows are numbered only
within ``(class, bucket)``. A class holding a third of all rows therefore
spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import materialise

ROWS_PER_BUCKET = 1_000_000


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A repeatable value in [0, 1) from the key and seed."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed), k)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def _between_quantiles(df: DataFrame, buckets: int) -> DataFrame:
    """Adds ``__bucket``, the place of ``__u`` among its quantiles; null
    comes first."""
    cuts = sorted(set(df.approxQuantile("__u", [i / buckets for i in range(1, buckets)], 1 / (8 * buckets))))
    if not cuts:
        return df.withColumn("__bucket", F.lit(0))
    place = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="__place", outputCol="__bucket")
    return place.transform(df.withColumn("__place", F.coalesce("__u", F.lit(-math.inf)))).drop("__place")


def rank_within_class(df: DataFrame, key: str, label: str, seed: int | None = 0, min_buckets: int = 64) -> DataFrame:
    """Adds ``__rank`` (0-based position within the class) and ``__size``
    (class size). With a seed the order is the seeded hash, else the key.

    Hashes are spread evenly, so buckets of equal width hold about as many
    rows each. Keys are not, so their buckets lie between approximate
    quantiles. The number of buckets grows with the largest class.
    """
    order = seeded_uniform(key, seed) if seed is not None else F.col(key).cast("double")
    # Several steps read the rows, so they are computed once.
    base = materialise(df.withColumn("__u", order))
    sizes = base.groupBy(label).agg(F.count(F.lit(1)).alias("__size"))
    largest = sizes.agg(F.max("__size")).first()[0] or 0
    buckets = max(min_buckets, int(largest // ROWS_PER_BUCKET) + 1)
    if seed is not None:
        with_b = base.withColumn("__bucket", F.floor(F.col("__u") * F.lit(buckets)).cast("int"))
    else:
        with_b = _between_quantiles(base, buckets)
    counts = with_b.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__bn"))
    off_w = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__bn").over(off_w), F.lit(0))).drop("__bn")
    in_w = Window.partitionBy(label, "__bucket").orderBy("__u", key)
    # Tables of a few values a class are sent to the rows, or all rows of a
    # class would meet in one task.
    ranked = with_b.withColumn("__r", F.row_number().over(in_w) - 1).join(F.broadcast(offsets), [label, "__bucket"]).join(F.broadcast(sizes), label)
    return ranked.withColumn("__rank", (F.col("__off") + F.col("__r")).cast("long")).drop("__u", "__bucket", "__r", "__off")


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.3, seed: int = 0,
                     train: str = "train", test: str = "val", output: str = "split") -> DataFrame:
    """Adds ``output``: ``round(test_share * n_c)`` rows of every class go to
    ``test``, the rest to ``train``."""
    ranked = rank_within_class(df, key, label, seed)
    quota = F.floor(F.col("__size") * F.lit(test_share) + F.lit(0.5))
    return ranked.withColumn(output, F.when(F.col("__rank") < quota, F.lit(test)).otherwise(F.lit(train))).drop("__rank", "__size")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int | None = 42, output: str = "fold") -> DataFrame:
    """Adds ``output`` in 0..k-1. Shuffled (with a seed) the fold is the
    rank modulo k; unshuffled (``seed=None``) folds are contiguous runs in
    key order. Either way fold sizes within a class differ by at most 1."""
    ranked = rank_within_class(df, key, label, seed)
    if seed is None:
        fold = F.floor(F.col("__rank") * F.lit(k) / F.col("__size"))
    else:
        fold = F.pmod(F.col("__rank"), F.lit(k))
    return ranked.withColumn(output, fold.cast("int")).drop("__rank", "__size")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """``label, claims, weight, inverse``: balanced weight ``n / (K n_c)``
    and ``1 / n_c`` per class."""
    # Read twice, so the rows are counted once.
    counts = materialise(df.groupBy(label).agg(F.count(F.lit(1)).alias("claims")))
    tot = counts.agg(F.sum("claims").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = tot["n"] or 0, tot["k"] or 0
    return counts.select(
        label, "claims", (F.lit(float(n)) / (F.lit(float(k)) * F.col("claims"))).alias("weight"),
        (F.lit(1.0) / F.col("claims")).alias("inverse"),
    )


def with_balanced_weights(df: DataFrame, label: str, output: str = "weight") -> DataFrame:
    """Adds the balanced class weight of each row's class (a lookup of one
    row per class, which adaptive execution broadcasts when small)."""
    w = class_weights(df, label).select(label, F.col("weight").alias(output))
    return df.join(w, label)
