"""Reports over the stored log of hyper-parameter search trials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table


def normalise_params(c: str | Column) -> Column:
    """``name=value`` pairs split at commas and semicolons, trimmed, sorted
    and joined by ``', '`` so that equal settings compare equal."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.filter(F.transform(F.split(col, "[,;]"), lambda x: F.trim(x)), lambda x: x != F.lit(""))
    return F.array_join(F.array_sort(parts), ", ")


def best_params_across_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, the parameter set with the best mean validation F1 over
    folds (ties to the smaller parameter text)."""
    trials = read_table(spark, base_dir, "tuning_trials").distinct()
    ok = trials.where((F.col("status") == "ok") & F.col("val_f1").isNotNull()).withColumn("params", normalise_params("params"))
    per = ok.groupBy("model_name", "params").agg(
        F.avg("val_f1").alias("mean_val_f1"), F.count(F.lit(1)).alias("trials"), F.count_distinct("fold").cast("int").alias("folds")
    )
    best = per.groupBy("model_name").agg(
        F.min(F.struct((-F.col("mean_val_f1")).alias("neg"), F.col("params").alias("p"))).alias("b")
    )
    return per.join(best.select("model_name", F.col("b.p").alias("params")), ["model_name", "params"]).select(
        "model_name", "params", "mean_val_f1", "trials", "folds"
    )


BEST_PARAMS_ACROSS_FOLDS_SQL = """WITH t AS (SELECT DISTINCT * FROM tuning_trials),
n AS (SELECT model_name, fold, val_f1,
        array_to_string(list_sort(list_filter(list_transform(regexp_split_to_array(params, '[,;]'), lambda x: trim(x)),
                                              lambda x: x <> '')), ', ') AS params
      FROM t WHERE status = 'ok' AND val_f1 IS NOT NULL),
p AS (SELECT model_name, params, avg(val_f1) AS mean_val_f1, count(*) AS trials, CAST(count(DISTINCT fold) AS INTEGER) AS folds
      FROM n GROUP BY model_name, params),
r AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY mean_val_f1 DESC, params) AS rn FROM p)
SELECT model_name, params, mean_val_f1, trials, folds FROM r WHERE rn = 1"""
