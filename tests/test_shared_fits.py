"""Models fitted in shared passes against Spark's own estimators and on
rows whose answer is known."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cairn.operators import models, sampling


def table(spark, n=600, margin=0.0, classes=2, folds=2):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(n, 3))
    z = x @ np.array([1.5, -2.0, 0.5]) - 0.7
    if margin:
        x, z = x[np.abs(z) > margin], z[np.abs(z) > margin]
        y = (z > 0).astype(int)
    elif classes == 2:
        y = (z + draw.logistic(size=n) > 0).astype(int)
    else:
        y = np.digitize(z, [-2, 1])
    rows = [(f, "val" if i % folds == f else "train", int(c), Vectors.dense(v)) for f in range(folds) for i, (c, v) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, ["fold", "split", "label", "features"]).repartition(3)


def jobs_of(spark, name, work):
    """What ``work`` returns and how many Spark jobs it took."""
    spark.sparkContext.setJobGroup(name, name)
    result = work()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return result, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_rows_find_their_bucket_without_a_search_through_bounds(spark):
    rows = spark.range(3000).withColumn("kind", F.col("id") % 3)
    ranked = sampling.rank_within_class(rows, "id", "kind", 7)
    assert "lambda" not in ranked._jdf.queryExecution().toString()
    assert sorted((r["kind"], r["__rank"]) for r in ranked.collect()) == [(k, i) for k in range(3) for i in range(1000)]


def test_one_against_the_rest_shares_passes_and_agrees_with_the_estimator(spark):
    rows = table(spark, classes=3, folds=1).withColumn("split", F.lit("train")).cache()
    scored, jobs = jobs_of(spark, "against the rest", lambda: models.one_vs_rest_scores(rows, rows, "features", "label", 5))
    assert jobs < 60
    for c in range(3):
        alone = LogisticRegression(regParam=1 / rows.count(), standardization=False, tol=1e-10, maxIter=500).fit(
            rows.withColumn("label", (F.col("label") == c).cast("double")))
        pairs = alone.transform(scored.drop("label")).select(F.col("scores")[c], models.probability_of(1)).collect()
        assert np.allclose(*zip(*pairs), atol=2e-3)
    assert scored.where("scores[3] <> 0 OR scores[4] <> 0").isEmpty()
