"""Decided claims whose recorded injury type should be looked at again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.common import LABELS_CTE, labels
from cairn.sources.tables import read_table


def suspect_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims for which a model, on data it has not seen, is confident of
    another injury type than the recorded one.

    How confident a model must be differs by type: a score reaches a type if
    it is at least the mean score of the claims recorded as that type. The
    best type reached is suggested. Scores are compared at nine decimals.
    """
    scores = read_table(spark, base_dir, "claim_scores").where("split = 'val' AND probabilities IS NOT NULL")
    latest = scores.groupBy("run_id", "claim_id").agg(
        F.max(F.struct("scored_at", F.transform("probabilities", lambda p: -p).alias("less"))).alias("last"))
    rows = latest.join(labels(spark, base_dir).where("class_index IS NOT NULL"), "claim_id").select(
        "run_id", "claim_id", "class_index", F.transform("last.less", lambda p: -p).alias("p"))
    # One row per run with at most as many entries as there are types.
    means = rows.groupBy("run_id", "class_index").agg(F.round(F.avg(F.get("p", "class_index")), 9).alias("mean"))
    means = means.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("class_index", "mean"))).alias("means"))
    reached = F.filter(
        F.transform("p", lambda p, i: F.struct(F.round(p, 9).alias("p"), (-i).alias("less"))),
        lambda x: x["p"] >= F.element_at("means", -x["less"]),
    )
    best = rows.join(means, "run_id").withColumn("best", F.array_max(reached)).withColumn("suggested_index", -F.col("best.less"))
    return best.where("suggested_index <> class_index").select(
        "run_id", "claim_id", "class_index", "suggested_index", F.get("p", "class_index").alias("class_probability"),
        F.get("p", "suggested_index").alias("suggested_probability"))


SUSPECT_LABELS_SQL = f"""WITH {LABELS_CTE},
s AS (SELECT run_id, claim_id, probabilities AS p, row_number() OVER (PARTITION BY run_id, claim_id ORDER BY scored_at DESC, probabilities) AS rn
      FROM claim_scores WHERE split = 'val' AND probabilities IS NOT NULL),
r AS (SELECT run_id, claim_id, class_index, p FROM s JOIN lab USING (claim_id) WHERE rn = 1 AND class_index IS NOT NULL),
m AS (SELECT run_id, class_index, round(avg(p[class_index + 1]), 9) AS mean FROM r GROUP BY ALL),
c AS (SELECT r.*, m.class_index AS suggested_index, p[m.class_index + 1] AS q,
             row_number() OVER (PARTITION BY run_id, claim_id ORDER BY round(p[m.class_index + 1], 9) DESC, m.class_index) AS rn
      FROM r JOIN m USING (run_id) WHERE round(p[m.class_index + 1], 9) >= mean)
SELECT run_id, claim_id, class_index, suggested_index, p[class_index + 1] AS class_probability, q AS suggested_probability
FROM c WHERE rn = 1 AND suggested_index <> class_index"""
