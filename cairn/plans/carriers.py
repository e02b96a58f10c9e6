"""What was known about a claim's carrier when the claim was assembled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import parse_ymd
from cairn.plans.common import CURRENT_CLAIMS_CTE, claim_records, claims, sql_ymd
from cairn.sources.claims import normalise_label
from cairn.sources.tables import read_table

N_TYPES = 8
COUNTERS = ["known", *[f"t{i}" for i in range(1, N_TYPES + 1)]]


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    """``claim_id, day`` and what changed that day, as counters: the claim
    became known, or its known outcome moved to another injury type. An
    outcome counts from the day when the claim is known too."""
    seen = claim_records(spark, base_dir).groupBy("claim_id").agg(F.min("loaded_at").alias("seen"))
    digit = F.substring("label", 1, 1).try_cast("int")
    outcomes = read_table(spark, base_dir, "claim_outcomes").select("claim_id", "recorded_at", normalise_label("claim_injury_type").alias("label"))
    outcomes = outcomes.groupBy("claim_id", "recorded_at").agg(F.min("label").alias("label"))
    before = F.lag("type").over(Window.partitionBy("claim_id").orderBy("recorded_at"))
    moves = outcomes.select("claim_id", "recorded_at", digit.alias("type")).withColumn("before", before).join(seen, "claim_id")
    changed = [(F.coalesce((F.col("type") == i).cast("long"), F.lit(0)) - F.coalesce((F.col("before") == i).cast("long"), F.lit(0))).alias(f"t{i}")
               for i in range(1, N_TYPES + 1)]
    moves = moves.select("claim_id", F.to_date(F.greatest("recorded_at", "seen")).alias("day"), F.lit(0).cast("long").alias("known"), *changed)
    first = seen.select("claim_id", F.to_date("seen").alias("day"), F.lit(1).cast("long").alias("known"), *[F.lit(0).cast("long").alias(c) for c in COUNTERS[1:]])
    return first.unionByName(moves)


def carrier_track_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per claim, its carrier's other claims and how they were decided, as
    known before the claim's assembly day. Later loads, decisions and
    relabels change nothing, so the figures may train a model.

    Changes are added up per carrier and day first. A carrier's running
    totals then have one row per day, however many claims it holds.
    """
    cc = claims(spark, base_dir).select("claim_id", "carrier_name", parse_ymd("assembly_date").alias("assembled"))
    events = _events(spark, base_dir).join(cc, "claim_id")
    daily = events.where("carrier_name IS NOT NULL").groupBy("carrier_name", "day").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    asked = cc.where("assembled IS NOT NULL")
    # Days that are asked for join the days with changes, so one running sum
    # answers both.
    days = asked.where("carrier_name IS NOT NULL").select("carrier_name", F.date_sub("assembled", 1).alias("day")).distinct()
    steps = daily.unionByName(days, allowMissingColumns=True).groupBy("carrier_name", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTERS])
    so_far = Window.partitionBy("carrier_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select("carrier_name", F.date_add("day", 1).alias("assembled"), *[F.sum(c).over(so_far).alias(c) for c in COUNTERS])
    own = events.where("day < assembled").groupBy("claim_id").agg(*[F.sum(c).alias(f"own_{c}") for c in COUNTERS])
    rows = asked.join(totals, ["carrier_name", "assembled"], "left").join(own, "claim_id", "left")
    # Without a carrier there are no totals, and the claim's own count too.
    others = {c: F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.col(c) - F.coalesce(F.col(f"own_{c}"), F.lit(0))).cast("long") for c in COUNTERS}
    types = F.array(*[F.col(c) for c in COUNTERS[1:]])
    counted = rows.select("claim_id", *[x.alias(c) for c, x in others.items()]).withColumn("decided", F.aggregate(types, F.lit(0).cast("long"), lambda a, b: a + b))
    return counted.select("claim_id", F.col("known").alias("prior_claims"), F.col("decided").alias("prior_decided"),
                          F.when(F.col("decided") > 0, F.transform(types, lambda n: n / F.col("decided"))).alias("type_shares"))


# Compares every claim with every peer, for small tables.
CARRIER_TRACK_RECORD_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
seen AS (SELECT claim_id, min(loaded_at) AS seen FROM claim_records GROUP BY claim_id),
c AS (SELECT claim_id, carrier_name, CAST({sql_ymd("assembly_date")} AS TIMESTAMP) AS day FROM cc),
p AS (SELECT c.claim_id, q.claim_id AS peer FROM c JOIN c q ON c.carrier_name = q.carrier_name AND c.claim_id <> q.claim_id
      JOIN seen ON seen.claim_id = q.claim_id AND seen.seen < c.day),
o AS (SELECT p.claim_id, p.peer, arg_min(upper(trim(claim_injury_type)), (-epoch_us(recorded_at), upper(trim(claim_injury_type)))) AS label
      FROM p JOIN c USING (claim_id) JOIN claim_outcomes x ON x.claim_id = p.peer AND x.recorded_at < c.day GROUP BY ALL),
k AS (SELECT claim_id, count(*) AS n FROM p GROUP BY ALL),
d AS (SELECT claim_id, count(*) AS n, [{", ".join(f"count(*) FILTER (label[1] = '{i}') / count(*)" for i in range(1, N_TYPES + 1))}] AS shares FROM o GROUP BY ALL)
SELECT c.claim_id, coalesce(k.n, 0) AS prior_claims, coalesce(d.n, 0) AS prior_decided, d.shares AS type_shares
FROM c LEFT JOIN k USING (claim_id) LEFT JOIN d USING (claim_id) WHERE c.day IS NOT NULL"""
