"""Association statistics: chi-square independence tests, Cramer's V and
Spearman rank correlation, for many column pairs in one pass.

All pairs are stacked into one long table ``(pair, a, b)`` and reduced to
cell counts with a single ``groupBy`` (partial aggregation keeps the
shuffle at one row per cell per map task). Margins and test statistics
are computed on the small cell table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.stats import chi2_p_value


def _stack_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], cast: str) -> DataFrame:
    """``(pair_id, col_a, col_b, a, b)`` for every row and pair with both
    values non-null."""
    entries = [
        F.struct(
            F.lit(i).alias("pair_id"), F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
            F.col(a).cast(cast).alias("a"), F.col(b).cast(cast).alias("b"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    long = df.select(F.inline(F.array(*entries)))
    return long.where(F.col("a").isNotNull() & F.col("b").isNotNull())


def chi2_tests(df: DataFrame, pairs: Sequence[tuple[str, str]], yates: bool = True) -> DataFrame:
    """Pearson chi-square test of independence for each ``(a, b)`` pair.

    Expected counts use the observed margins; with one degree of freedom
    (a 2 x 2 table) each ``|observed - expected|`` is first reduced by 0.5,
    not below 0. In a 2 x 2 table that gap is the same in all four cells,
    so the corrected statistic is ``max(D - 0.5, 0)^2 * n^3 / (r1 r2 c1 c2)``
    with ``D = |O11 - r1 c1 / n|``; zero cells need no materialising.
    Otherwise the statistic is ``n * (sum O^2 / (row * col) - 1)``.

    Returns ``col_a, col_b, chi2, dof, p_value, n, r, k``.
    """
    cells = _stack_pairs(df, pairs, "string").groupBy("pair_id", "col_a", "col_b", "a", "b").agg(F.count(F.lit(1)).alias("o"))
    row_w = Window.partitionBy("pair_id", "a")
    col_w = Window.partitionBy("pair_id", "b")
    pair_w = Window.partitionBy("pair_id")
    cells = cells.select(
        "*",
        F.sum("o").over(row_w).alias("row"),
        F.sum("o").over(col_w).alias("col"),
        F.min("a").over(pair_w).alias("a1"),
        F.min("b").over(pair_w).alias("b1"),
    )
    o, row, col = F.col("o").cast("double"), F.col("row").cast("double"), F.col("col").cast("double")
    per_pair = cells.groupBy("pair_id", "col_a", "col_b").agg(
        F.sum("o").cast("long").alias("n"),
        F.count_distinct("a").alias("r"),
        F.count_distinct("b").alias("k"),
        F.sum(o * o / (row * col)).alias("s"),
        F.sum(F.when((F.col("a") == F.col("a1")) & (F.col("b") == F.col("b1")), o).otherwise(0.0)).alias("o11"),
        F.max(F.when(F.col("a") == F.col("a1"), row)).alias("r1"),
        F.max(F.when(F.col("b") == F.col("b1"), col)).alias("c1"),
    )
    n = F.col("n").cast("double")
    dof = ((F.col("r") - 1) * (F.col("k") - 1)).cast("int")
    pearson = F.greatest(n * (F.col("s") - F.lit(1.0)), F.lit(0.0))
    r1, c1 = F.col("r1"), F.col("c1")
    gap = F.abs(F.col("o11") - r1 * c1 / n)
    corrected = F.pow(F.greatest(gap - F.lit(0.5), F.lit(0.0)), 2) * F.pow(n, 3) / (r1 * (n - r1) * c1 * (n - c1))
    stat = F.when(dof == 1, corrected).otherwise(pearson) if yates else pearson
    out = per_pair.select("pair_id", "col_a", "col_b", stat.alias("chi2"), dof.alias("dof"), "n", "r", "k")
    return out.withColumn("p_value", F.when(F.col("dof") > 0, chi2_p_value(F.col("chi2"), F.col("dof"))))


def cramers_v(chi2: Column, n: Column, r: Column, k: Column) -> Column:
    """``sqrt(chi2 / (n (min(r, k) - 1)))``; null for a single-valued side."""
    m = F.least(r, k) - F.lit(1)
    return F.when(m > 0, F.sqrt(chi2 / (n.cast("double") * m)))


def cramers_v_matrix(df: DataFrame, columns: Sequence[str], yates: bool = True) -> DataFrame:
    """V for every ordered pair of distinct columns plus 1 on the diagonal.
    Only the upper triangle is computed; the lower one mirrors it."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    tests = chi2_tests(df, pairs, yates)
    upper = tests.select("col_a", "col_b", cramers_v(F.col("chi2"), F.col("n"), F.col("r"), F.col("k")).alias("v"))
    lower = upper.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "v")
    spark = df.sparkSession
    diag = spark.createDataFrame([(c, c, 1.0) for c in columns], "col_a string, col_b string, v double")
    return upper.unionByName(lower).unionByName(diag)


def mid_ranks(counted: DataFrame, group: Sequence[str], value: str, n: str, buckets: int = 64) -> DataFrame:
    """Mid-rank of every distinct ``value`` within each group: rows below
    plus ``(ties + 1) / 2``. Every row of ``counted`` stands for ``n`` rows.

    Distinct values are range-bucketed by approximate quantiles, ranked
    within ``(group, bucket)`` and offset by the row counts of lower
    buckets, so no single task sorts a whole group. Returns
    ``group..., value, mid_rank``.
    """
    g = list(group)
    counts = counted.groupBy(*g, value).agg(F.sum(n).alias("__c"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*g).agg(F.percentile_approx(value, probs, 1000).alias("__b"))
    v = F.col(value)
    with_b = counts.join(bounds, g).withColumn(
        "__bucket", F.size(F.filter(F.array_distinct(F.col("__b")), lambda b: b < v))
    ).drop("__b")
    bucket_tot = with_b.groupBy(*g, "__bucket").agg(F.sum("__c").alias("__bt"))
    off_w = Window.partitionBy(*g).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_tot.withColumn("__off", F.coalesce(F.sum("__bt").over(off_w), F.lit(0))).drop("__bt")
    in_w = Window.partitionBy(*g, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = with_b.withColumn("__run", F.sum("__c").over(in_w)).join(offsets, [*g, "__bucket"])
    below = F.col("__off") + F.col("__run") - F.col("__c")
    return ranked.select(*g, value, (below + (F.col("__c") + F.lit(1)) / F.lit(2.0)).alias("mid_rank"))


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman's rho for every ordered pair of distinct columns over the
    rows where both are non-null: the Pearson correlation of mid-ranks,
    null when either side is constant. Returns ``col_a, col_b, rho, n``.

    Rows are first counted by their pair of values. Ranks are joined to
    these counts, never to rows.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    key = ["pair_id", "col_a", "col_b"]
    cells = _stack_pairs(df, pairs, "double").groupBy(*key, "a", "b").agg(F.count(F.lit(1)).alias("c"))
    ra = mid_ranks(cells, ["pair_id"], "a", "c").withColumnRenamed("mid_rank", "ra")
    rb = mid_ranks(cells, ["pair_id"], "b", "c").withColumnRenamed("mid_rank", "rb")
    sizes = cells.groupBy("pair_id").agg(F.sum("c").alias("n"))
    ranked = cells.join(ra, ["pair_id", "a"]).join(rb, ["pair_id", "b"]).join(sizes, "pair_id")
    # Ranks average (n + 1) / 2 whatever the ties.
    x, y = (F.col(r) - (F.col("n") + 1) / 2 for r in ("ra", "rb"))
    stats = ranked.groupBy(*key, "n").agg(F.sum(F.col("c") * x * y).alias("xy"), F.sum(F.col("c") * x * x).alias("xx"), F.sum(F.col("c") * y * y).alias("yy"))
    upper = stats.select("col_a", "col_b", F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")).alias("rho"), "n")
    lower = upper.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "rho", "n")
    return upper.unionByName(lower)
