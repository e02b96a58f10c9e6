"""Watching the claim feed over time: the history of every claim's versions
and the drift of model inputs between quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import parse_ymd
from cairn.plans.common import CURRENT_CLAIMS_CTE, NUMERIC_COLUMNS, RECORD_COLUMNS, ZERO_MEANS_MISSING, claim_records, claims, sql_ymd
from cairn.plans.modelling import materialise

COMPARED_COLUMNS = [c for c in RECORD_COLUMNS if c not in ("claim_id", "loaded_at", "source_file")]
CATEGORY_INPUTS = [
    "gender", "attorney", "alt_dispute", "covid_indicator", "carrier_type", "county", "district", "medical_fee_region",
    "industry_code", "cause_code", "nature_code", "body_part_code",
]


def claim_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct version of a claim with the period in which it held
    and the columns that it changed. The state at any time is the version
    whose period covers it; the last version has no end."""
    versions = Window.partitionBy("claim_id").orderBy("loaded_at", "source_file", *RECORD_COLUMNS)
    rows = claim_records(spark, base_dir).distinct().select(
        "*", F.row_number().over(versions).alias("version"), F.lead("loaded_at").over(versions).alias("valid_to"),
        F.lag(F.struct(*COMPARED_COLUMNS)).over(versions).alias("before"),
    )
    differs = [F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED_COLUMNS]
    return rows.select("claim_id", "version", F.col("loaded_at").alias("valid_from"), "valid_to", "source_file", F.array_compact(F.array(*differs)).alias("changed"))


CLAIM_HISTORY_SQL = f"""WITH v AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
         {", ".join(f"lag({c}) OVER w AS before_{c}" for c in COMPARED_COLUMNS)}
  FROM (SELECT DISTINCT * FROM claim_records)
  WINDOW w AS (PARTITION BY claim_id ORDER BY loaded_at NULLS FIRST, source_file NULLS FIRST, {", ".join(f"{c} NULLS FIRST" for c in RECORD_COLUMNS)}))
SELECT claim_id, CAST(version AS INTEGER) AS version, loaded_at AS valid_from, valid_to, source_file,
       list_filter([{", ".join(f"CASE WHEN version > 1 AND {c} IS DISTINCT FROM before_{c} THEN '{c}' END" for c in COMPARED_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS changed
FROM v"""


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model input and quarter of assembly: the share of missing values
    and the distance to all earlier quarters together. That is the largest
    gap between the cumulative distributions of a number, and half the sum
    of differences in share for a category, null being one."""
    quarter = F.trunc(parse_ymd("assembly_date"), "quarter").alias("quarter")
    numbers = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in NUMERIC_COLUMNS}
    numbers |= {c: F.when(numbers[c] != 0, numbers[c]) for c in ZERO_MEANS_MISSING}
    inputs = [F.struct(F.lit(c).alias("column_name"), v.alias("number"), F.lit(None).cast("string").alias("category")) for c, v in numbers.items()]
    inputs += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).cast("string").alias("category")) for c in CATEGORY_INPUTS]
    values = claims(spark, base_dir).select(quarter, F.explode(F.array(*inputs)).alias("i")).where("quarter IS NOT NULL").select("quarter", "i.*")
    # From here on the work grows with distinct values, not with claims.
    counts = materialise(values.groupBy("column_name", "quarter", "number", "category").agg(F.count(F.lit(1)).alias("n")))
    quarters = [r["quarter"] for r in counts.select("quarter").distinct().orderBy("quarter").collect()]

    numeric = F.col("column_name").isin(NUMERIC_COLUMNS)
    missing = F.col("number").isNull() & F.col("category").isNull()
    sizes = counts.groupBy("column_name", "quarter").agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing"), F.sum(F.when(~numeric | ~missing, F.col("n")).otherwise(0)).alias("size"),
    )
    so_far = Window.partitionBy("column_name").orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("size_before", F.sum("size").over(so_far))

    def by_quarter(df: DataFrame, *keys: str) -> DataFrame:
        held = [F.sum(F.when(F.col("quarter") == F.lit(q), F.col("n")).otherwise(0)) for q in quarters]
        return df.groupBy(*keys).agg(F.array(*held).alias("held") if held else F.array().cast("array<bigint>").alias("held"))

    def spread(df: DataFrame) -> DataFrame:
        """One row per value and quarter, with the count of all quarters before."""
        each = [F.struct(F.lit(q).alias("quarter"), F.col("held")[i].alias("n"), sum((F.col("held")[j] for j in range(i)), F.lit(0)).cast("long").alias("n_before")) for i, q in enumerate(quarters)]
        return df.select("column_name", F.explode(F.array(*each)).alias("e")).select("column_name", "e.*").join(F.broadcast(sizes), ["column_name", "quarter"])

    gap = F.abs(F.try_divide("n", "size") - F.try_divide("n_before", "size_before"))
    if not quarters:
        return sizes.select("column_name", F.col("quarter").alias("quarter_start"), "rows", F.lit(0.0).alias("missing_share"), F.lit(0.0).alias("distance"))
    categories = spread(by_quarter(counts.where(~numeric), "column_name", "category")).groupBy("column_name", "quarter").agg((F.sum(gap) / 2).alias("distance"))

    # Running totals in two steps, over whole units and then inside each,
    # so no task sorts all values of a column.
    held = by_quarter(counts.where(numeric & ~missing).withColumn("unit", F.floor("number")), "column_name", "unit", "number")
    held = held.select("column_name", "unit", "number", *[F.col("held")[i].alias(f"h{i}") for i in range(len(quarters))])
    below = Window.partitionBy("column_name").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    units = held.groupBy("column_name", "unit").agg(*[F.sum(f"h{i}").alias(f"u{i}") for i in range(len(quarters))])
    units = units.select("column_name", "unit", *[F.coalesce(F.sum(f"u{i}").over(below), F.lit(0)).alias(f"u{i}") for i in range(len(quarters))])
    inside = Window.partitionBy("column_name", "unit").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = held.join(units, ["column_name", "unit"]).select("column_name", F.array(*[F.sum(f"h{i}").over(inside) + F.col(f"u{i}") for i in range(len(quarters))]).alias("held"))
    distances = spread(running).groupBy("column_name", "quarter").agg(F.max(gap).alias("distance")).unionByName(categories)
    return sizes.join(distances, ["column_name", "quarter"], "left").select(
        "column_name", F.col("quarter").alias("quarter_start"), "rows", (F.col("missing") / F.col("rows")).alias("missing_share"), "distance"
    )


def _input_sql() -> str:
    numbers = [f"SELECT q, '{c}' AS column_name, " + (f"nullif(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END, 0)" if c in ZERO_MEANS_MISSING else f"CASE WHEN NOT isnan({c}) THEN {c} END")
               + " AS number, NULL AS category, true AS numeric FROM t" for c in NUMERIC_COLUMNS]
    return " UNION ALL ".join(numbers + [f"SELECT q, '{c}', NULL, CAST({c} AS VARCHAR), false FROM t" for c in CATEGORY_INPUTS])


FEATURE_DRIFT_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
t AS (SELECT *, CAST(date_trunc('quarter', {sql_ymd("assembly_date")}) AS DATE) AS q FROM cc WHERE {sql_ymd("assembly_date")} IS NOT NULL),
long AS ({_input_sql()}),
size AS (SELECT column_name, q, count(*) AS "rows", count_if(number IS NULL AND category IS NULL) AS missing,
                count_if(NOT numeric OR number IS NOT NULL) AS n FROM long GROUP BY ALL),
sizes AS (SELECT *, sum(n) OVER (PARTITION BY column_name ORDER BY q ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM size),
held AS (SELECT column_name, numeric, number, category, q, count(*) AS n FROM long WHERE NOT numeric OR number IS NOT NULL GROUP BY ALL),
grid AS (SELECT v.*, d.q, coalesce(h.n, 0) AS n
         FROM (SELECT DISTINCT column_name, numeric, number, category FROM held) v CROSS JOIN (SELECT DISTINCT q FROM t) d
         LEFT JOIN held h ON h.column_name = v.column_name AND h.q = d.q AND h.number IS NOT DISTINCT FROM v.number AND h.category IS NOT DISTINCT FROM v.category),
upto AS (SELECT * REPLACE (CASE WHEN numeric THEN sum(n) OVER (PARTITION BY column_name, q ORDER BY number) ELSE n END AS n) FROM grid),
both_sides AS (SELECT *, sum(n) OVER (PARTITION BY column_name, number, category ORDER BY q ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before FROM upto),
gaps AS (SELECT b.column_name, b.q, b.numeric, abs(b.n / nullif(s.n, 0) - b.n_before / nullif(s.earlier, 0)) AS gap FROM both_sides b JOIN sizes s USING (column_name, q)),
distances AS (SELECT column_name, q, CASE WHEN numeric THEN max(gap) ELSE sum(gap) / 2 END AS distance FROM gaps GROUP BY column_name, q, numeric)
SELECT column_name, q AS quarter_start, "rows", missing / "rows" AS missing_share, distance FROM sizes LEFT JOIN distances USING (column_name, q)"""
