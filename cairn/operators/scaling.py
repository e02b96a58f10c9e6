"""Scalers: standardisation and the Yeo-Johnson power transform.

Both learn a handful of scalars per column with single aggregates over the
training table and apply them as column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class StandardScalerModel:
    """``(x - mean) / s`` with the population deviation ``s``; a deviation
    of 0 (or an all-null column) is read as 1. Nulls stay null."""

    stats: dict[str, tuple[float | None, float | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (mean, sd) in self.stats.items():
            scale = sd if sd not in (None, 0.0) and not math.isnan(sd) else 1.0
            center = mean if mean is not None else 0.0
            exprs[c] = (F.col(c).cast("double") - F.lit(center)) / F.lit(scale)
        return df.withColumns(exprs)


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> StandardScalerModel:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return StandardScalerModel({c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns})


def yeo_johnson(x: Column, lam: float) -> Column:
    """The Yeo-Johnson transform of ``x`` for a fixed ``lam``."""
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + F.lit(1.0), F.lit(lam)) - F.lit(1.0)) / F.lit(lam)
    if abs(lam - 2.0) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(F.lit(1.0) - x, F.lit(2.0 - lam)) - F.lit(1.0)) / F.lit(2.0 - lam)
    return F.when(x >= F.lit(0.0), pos).otherwise(neg)


@dataclass
class YeoJohnsonModel:
    """Fitted lambdas, then standardisation of the transformed values."""

    lambdas: dict[str, float]
    scaler: StandardScalerModel

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.withColumns({c: yeo_johnson(F.col(c).cast("double"), lam) for c, lam in self.lambdas.items()})
        return self.scaler.transform(out)


def fit_yeo_johnson(
    df: DataFrame, columns: Sequence[str], bounds: tuple[float, float] = (-5.0, 5.0), grid: int = 15, passes: int = 8
) -> YeoJohnsonModel:
    """Fits lambda per column by maximum likelihood:
    ``-(n/2) ln var_pop(psi) + (lambda - 1) * sum sign(x) ln(1 + |x|)``.

    The log-likelihood is concave in lambda, so a grid that narrows around
    the best point converges to the maximum. Each pass is one aggregate
    computing ``var_pop`` for every (column, lambda) candidate at once.
    Candidates whose variance overflows or vanishes are discarded.
    """
    cols = list(columns)
    x = {c: F.col(c).cast("double") for c in cols}
    base = df.select(*[x[c].alias(c) for c in cols]).persist()
    base_row = base.agg(
        *[F.count(c).alias(f"n_{c}") for c in cols],
        *[F.sum(F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))).alias(f"s_{c}") for c in cols],
    ).first()
    lo = {c: bounds[0] for c in cols}
    hi = {c: bounds[1] for c in cols}
    best = {c: 1.0 for c in cols}
    for _ in range(passes):
        cands = {c: [lo[c] + (hi[c] - lo[c]) * i / (grid - 1) for i in range(grid)] for c in cols}
        aggs = [F.var_pop(yeo_johnson(F.col(c), lam)).alias(f"v_{c}_{i}") for c in cols for i, lam in enumerate(cands[c])]
        row = base.agg(*aggs).first()
        for c in cols:
            n, s = base_row[f"n_{c}"], base_row[f"s_{c}"] or 0.0
            scores = []
            for i, lam in enumerate(cands[c]):
                v = row[f"v_{c}_{i}"]
                if v is None or not math.isfinite(v) or v <= 0.0:
                    scores.append(-math.inf)
                else:
                    scores.append(-0.5 * n * math.log(v) + (lam - 1.0) * s)
            k = max(range(grid), key=lambda i: scores[i])
            if scores[k] == -math.inf:
                continue
            best[c] = cands[c][k]
            step = (hi[c] - lo[c]) / (grid - 1)
            lo[c], hi[c] = max(bounds[0], best[c] - step), min(bounds[1], best[c] + step)
    transformed = base.select(*[yeo_johnson(F.col(c), best[c]).alias(c) for c in cols])
    scaler = fit_standard_scaler(transformed, cols)
    base.unpersist()
    return YeoJohnsonModel(best, scaler)
