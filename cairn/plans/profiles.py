"""Profiling reports over the current claims: column summaries, report
delays, class counts, frequency tables and target relations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import day_diff, parse_ymd
from cairn.operators import profiling as prof
from cairn.plans.common import (
    CURRENT_CLAIMS_CTE,
    DATE_COLUMNS,
    LABELS_CTE,
    NUMERIC_COLUMNS,
    PARSED_CC_CTE,
    RECORD_COLUMNS,
    SPECIAL_FUND_LABEL,
    claim_records,
    claims,
    clean_carrier_type,
    labels,
    with_parsed_dates,
)
from cairn.session import materialise
from cairn.sources.tables import CLAIM_RECORD_SCHEMA

CATEGORY_COLUMNS = [
    "gender", "carrier_type", "carrier_name", "county", "district", "medical_fee_region",
    "industry_desc", "cause_desc", "nature_desc", "body_part_desc",
]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
DISTINCT_COLUMNS = ["claim_id", "carrier_name", "zip_code", "county", "cause_desc", "source_file"]


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range, counts, missing share, distinct values, mean, median,
    deviation and mode of the numeric claim columns."""
    return prof.numeric_profile(claims(spark, base_dir), NUMERIC_COLUMNS)


def _sql_unpivot(cols: list[str], cast: str, src: str) -> str:
    """Two CTEs: ``w`` casts the columns and ``long`` unpivots them, nulls kept."""
    sel = ", ".join(f"CAST({c} AS {cast}) AS {c}" for c in cols)
    return (f"w AS (SELECT {sel} FROM {src}),\n"
            f"long AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(cols)})))")


NUMERIC_PROFILE_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
{_sql_unpivot(NUMERIC_COLUMNS, 'DOUBLE', 'cc')},
modes AS (SELECT column_name, value AS mode FROM (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rn
  FROM long WHERE value IS NOT NULL GROUP BY column_name, value) WHERE rn = 1)
SELECT l.column_name, min(value) AS min, max(value) AS max, max(value) - min(value) AS value_range,
  count(value) AS non_null, count(*) - count(value) AS nulls, 100.0 * (count(*) - count(value)) / count(*) AS null_pct,
  count(DISTINCT value) AS distinct_values, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
  stddev_samp(value) AS std, any_value(m.mode) AS mode
FROM long l LEFT JOIN modes m USING (column_name) GROUP BY l.column_name"""


def date_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest, latest, calendar span, counts, mean, median and modal
    date, and spread in days of each parsed date column."""
    return prof.date_profile(with_parsed_dates(claims(spark, base_dir)), DATE_COLUMNS)


DATE_PROFILE_SQL = f"""WITH {PARSED_CC_CTE},
{_sql_unpivot(DATE_COLUMNS, 'DATE', 'pcc')},
long2 AS (SELECT column_name, datediff('day', DATE '1970-01-01', value) AS d FROM long),
modes AS (SELECT column_name, d AS mode_d FROM (
  SELECT column_name, d, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, d) AS rn
  FROM long2 WHERE d IS NOT NULL GROUP BY column_name, d) WHERE rn = 1),
agg AS (SELECT l.column_name, min(d) AS min_d, max(d) AS max_d, count(d) AS non_null, count(*) - count(d) AS nulls,
  count(DISTINCT d) AS distinct_values, avg(d) AS mean_d, quantile_cont(d, 0.5) AS median_d, any_value(mode_d) AS mode_d,
  stddev_samp(d) AS std_days FROM long2 l LEFT JOIN modes USING (column_name) GROUP BY l.column_name),
e AS (SELECT *, DATE '1970-01-01' + CAST(min_d AS INTEGER) AS earliest, DATE '1970-01-01' + CAST(max_d AS INTEGER) AS latest FROM agg),
m AS (SELECT *, (year(latest) - year(earliest)) * 12 + month(latest) - month(earliest) AS m0 FROM e),
m2 AS (SELECT *, CASE WHEN CAST(earliest + to_months(CAST(m0 AS INTEGER)) AS DATE) > latest THEN m0 - 1 ELSE m0 END AS mm FROM m)
SELECT column_name, earliest, latest, CAST(floor(mm / 12) AS INTEGER) AS span_years, CAST(mm % 12 AS INTEGER) AS span_months,
  CAST(datediff('day', CAST(earliest + to_months(CAST(mm AS INTEGER)) AS DATE), latest) AS INTEGER) AS span_days,
  non_null, nulls, distinct_values,
  DATE '1970-01-01' + CAST(floor(mean_d) AS INTEGER) AS mean_date,
  DATE '1970-01-01' + CAST(floor(median_d) AS INTEGER) AS median_date,
  DATE '1970-01-01' + CAST(mode_d AS INTEGER) AS mode_date, std_days
FROM m2"""


LAG_ENDS = {"assembly": "assembly_date", "c2": "c2_date", "c3": "c3_date"}


def negative_lag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims whose reports or assembly precede the accident."""
    cc = with_parsed_dates(claims(spark, base_dir), ["accident_date", *LAG_ENDS.values()])
    aggs = [F.count_if(F.col(end) < F.col("accident_date")).alias(name) for name, end in LAG_ENDS.items()]
    totals = cc.agg(*aggs, F.count(F.lit(1)).alias("claims"))
    entries = [F.struct(F.lit(n).alias("lag_name"), F.col(n).alias("negative_claims")) for n in LAG_ENDS]
    return totals.select(F.inline(F.array(*entries)), "claims").select(
        "lag_name", F.col("negative_claims").cast("long"), F.col("claims").cast("long")
    )


NEGATIVE_LAG_COUNT_SQL = f"WITH {PARSED_CC_CTE} " + " UNION ALL ".join(
    f"SELECT '{n}' AS lag_name, count_if({e} < accident_date) AS negative_claims, count(*) AS claims FROM pcc"
    for n, e in LAG_ENDS.items()
)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled current claims per class of both targets."""
    lab = claims(spark, base_dir).select("claim_id", "agreement_reached").join(labels(spark, base_dir), "claim_id")
    long = lab.select(
        F.inline(
            F.array(
                F.struct(F.lit("claim_injury_type").alias("target"), F.col("claim_injury_type").alias("class_value")),
                F.struct(F.lit("agreement_reached").alias("target"), F.col("agreement_reached").cast("string").alias("class_value")),
            )
        )
    )
    return long.where(F.col("class_value").isNotNull()).groupBy("target", "class_value").agg(F.count(F.lit(1)).alias("claims"))


CLASS_DISTRIBUTION_SQL = f"""WITH {CURRENT_CLAIMS_CTE}, {LABELS_CTE},
j AS (SELECT * FROM cc JOIN lab USING (claim_id))
SELECT 'claim_injury_type' AS target, claim_injury_type AS class_value, count(*) AS claims FROM j GROUP BY 2
UNION ALL
SELECT 'agreement_reached', CAST(agreement_reached AS VARCHAR), count(*) FROM j WHERE agreement_reached IS NOT NULL GROUP BY 2"""


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent values of each categorical claim column."""
    return prof.top_values(claims(spark, base_dir), CATEGORY_COLUMNS, 10)


TOP_CATEGORIES_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
{_sql_unpivot(CATEGORY_COLUMNS, 'VARCHAR', 'cc')},
r AS (SELECT column_name, value, count(*) AS claims,
      row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rank FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, claims FROM r WHERE rank <= 10"""


def contingency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier type against district, empty combinations included."""
    return prof.contingency(claims(spark, base_dir), "carrier_type", "district").select("carrier_type", "district", "n", "is_zero")


CONTINGENCY_TABLE_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
t AS (SELECT carrier_type, district FROM cc WHERE carrier_type IS NOT NULL AND district IS NOT NULL),
c AS (SELECT carrier_type, district, count(*) AS n FROM t GROUP BY 1, 2),
g AS (SELECT * FROM (SELECT DISTINCT carrier_type FROM t) CROSS JOIN (SELECT DISTINCT district FROM t))
SELECT g.carrier_type, g.district, coalesce(c.n, 0) AS n, coalesce(c.n, 0) = 0 AS is_zero
FROM g LEFT JOIN c USING (carrier_type, district)"""


def carrier_category(c: str = "carrier_type") -> Column:
    return F.coalesce(clean_carrier_type(c), F.lit("Missing"))


def carrier_injury_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """After cleaning carrier type, how decided injury types divide within
    each carrier category (count, category total and percent)."""
    cc = claims(spark, base_dir).select("claim_id", carrier_category().alias("category"))
    lab = cc.join(labels(spark, base_dir).select("claim_id", "claim_injury_type"), "claim_id")
    return prof.category_target_share(lab, "category", "claim_injury_type")


CARRIER_INJURY_SHARE_SQL = f"""WITH {CURRENT_CLAIMS_CTE}, {LABELS_CTE},
t AS (SELECT CASE WHEN carrier_type IS NULL OR carrier_type = 'UNKNOWN' THEN 'Missing'
                  WHEN starts_with(carrier_type, '5') THEN '{SPECIAL_FUND_LABEL}' ELSE carrier_type END AS category,
             lab.claim_injury_type FROM cc JOIN lab USING (claim_id)),
c AS (SELECT category, claim_injury_type, count(*) AS n FROM t GROUP BY 1, 2),
g AS (SELECT * FROM (SELECT DISTINCT category FROM t) CROSS JOIN (SELECT DISTINCT claim_injury_type FROM t)),
f AS (SELECT g.category, g.claim_injury_type, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (category, claim_injury_type))
SELECT category, claim_injury_type, n, CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) AS total,
       100.0 * n / sum(n) OVER (PARTITION BY category) AS pct FROM f"""


def box_stats_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of weekly wage per agreement class, wages above the
    95th percentile trimmed."""
    return prof.box_stats_by_target(materialise(claims(spark, base_dir, "average_weekly_wage", "agreement_reached")), "average_weekly_wage", "agreement_reached", 0.95)


BOX_STATS_BY_TARGET_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
b AS (SELECT average_weekly_wage AS v, agreement_reached AS y FROM cc
      WHERE average_weekly_wage IS NOT NULL AND agreement_reached IS NOT NULL),
k AS (SELECT * FROM b WHERE v <= (SELECT quantile_cont(v, 0.95) FROM b)),
q AS (SELECT y, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM k GROUP BY y)
SELECT q.y AS agreement_reached, n, q1, median, q3, q3 - q1 AS iqr,
  min(CASE WHEN v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
  max(CASE WHEN v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
  CAST(count_if(NOT (v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS BIGINT) AS outliers
FROM q JOIN k USING (y) GROUP BY q.y, n, q1, median, q3"""


MISSINGNESS_COLUMNS = [c for c in RECORD_COLUMNS if c not in ("claim_id", "loaded_at", "source_file", "agreement_reached")]
MISSINGNESS_NUMERIC = [
    f.name for f in CLAIM_RECORD_SCHEMA.fields
    if f.name in MISSINGNESS_COLUMNS and f.dataType.typeName() in ("integer", "long", "double")
]


def missingness_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement class shares among missing, zero and existing values of
    every claim column."""
    return prof.missingness_by_target(claims(spark, base_dir), MISSINGNESS_COLUMNS, "agreement_reached", MISSINGNESS_NUMERIC)


def _sql_status(c: str) -> str:
    if c in MISSINGNESS_NUMERIC:
        return f"CASE WHEN {c} IS NULL THEN 'Missing' WHEN {c} = 0 THEN 'Is 0' ELSE 'Existing' END AS {c}"
    return f"CASE WHEN {c} IS NULL THEN 'Missing' ELSE 'Existing' END AS {c}"


MISSINGNESS_BY_TARGET_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
s AS (SELECT agreement_reached, {", ".join(_sql_status(c) for c in MISSINGNESS_COLUMNS)} FROM cc WHERE agreement_reached IS NOT NULL),
long AS (UNPIVOT s ON {", ".join(MISSINGNESS_COLUMNS)} INTO NAME column_name VALUE status),
c AS (SELECT column_name, status, agreement_reached, count(*) AS n FROM long GROUP BY 1, 2, 3)
SELECT column_name, status, agreement_reached, n, 100.0 * n / sum(n) OVER (PARTITION BY column_name, status) AS pct FROM c"""


def _anchored_lags(df: DataFrame) -> DataFrame:
    """``(claim_id, anchor, lag_days)`` for each event that came first among
    its rivals (null rivals ignored): C-2 on or before C-3 and assembly;
    C-3 before C-2 and on or before assembly; assembly before both."""
    a, c2, c3, asm = (F.col(c) for c in ("accident_date", "c2_date", "c3_date", "assembly_date"))

    def ok(cond: Column, rival: Column) -> Column:
        return rival.isNull() | cond

    anchors = {
        "c2": (c2, c2.isNotNull() & ok(c2 <= c3, c3) & ok(c2 <= asm, asm)),
        "c3": (c3, c3.isNotNull() & ok(c3 < c2, c2) & ok(c3 <= asm, asm)),
        "assembly": (asm, asm.isNotNull() & ok(asm < c2, c2) & ok(asm < c3, c3)),
    }
    entries = [
        F.when(cond & a.isNotNull(), F.struct(F.lit(name).alias("anchor"), day_diff(a, end).alias("lag_days")))
        for name, (end, cond) in anchors.items()
    ]
    return df.select("claim_id", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("e")).select(
        "claim_id", "e.anchor", F.col("e.lag_days").cast("int").alias("lag_days")
    )


def date_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from accident to each report or assembly that came first."""
    cc = claims(spark, base_dir).select("claim_id", *[parse_ymd(c).alias(c) for c in ("accident_date", "c2_date", "c3_date", "assembly_date")])
    return _anchored_lags(cc)


DATE_LAG_SQL = f"""WITH {PARSED_CC_CTE}
SELECT claim_id, 'c2' AS anchor, CAST(datediff('day', accident_date, c2_date) AS INTEGER) AS lag_days FROM pcc
  WHERE accident_date IS NOT NULL AND c2_date IS NOT NULL AND (c3_date IS NULL OR c2_date <= c3_date)
    AND (assembly_date IS NULL OR c2_date <= assembly_date)
UNION ALL
SELECT claim_id, 'c3', CAST(datediff('day', accident_date, c3_date) AS INTEGER) FROM pcc
  WHERE accident_date IS NOT NULL AND c3_date IS NOT NULL AND (c2_date IS NULL OR c3_date < c2_date)
    AND (assembly_date IS NULL OR c3_date <= assembly_date)
UNION ALL
SELECT claim_id, 'assembly', CAST(datediff('day', accident_date, assembly_date) AS INTEGER) FROM pcc
  WHERE accident_date IS NOT NULL AND assembly_date IS NOT NULL AND (c2_date IS NULL OR assembly_date < c2_date)
    AND (c3_date IS NULL OR assembly_date < c3_date)"""


def date_lag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of the
    anchored lags, rounded half to even."""
    lags = date_lag(spark, base_dir)
    v = F.col("lag_days")
    agg = lags.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("q"),
        F.max(v).alias("max"),
    )

    def r(c: Column) -> Column:
        return F.bround(c, 0).cast("long")

    return agg.select(
        "anchor", "n", r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
        r(F.col("q")[0]).alias("q1"), r(F.col("q")[1]).alias("median"), r(F.col("q")[2]).alias("q3"), r(F.col("max")).alias("max"),
    )


DATE_LAG_SUMMARY_SQL = f"""WITH l AS ({DATE_LAG_SQL})
SELECT anchor, count(*) AS n, CAST(round_even(avg(lag_days), 0) AS BIGINT) AS mean,
  CAST(round_even(stddev_samp(lag_days), 0) AS BIGINT) AS std, CAST(min(lag_days) AS BIGINT) AS min,
  CAST(round_even(quantile_cont(lag_days, 0.25), 0) AS BIGINT) AS q1,
  CAST(round_even(quantile_cont(lag_days, 0.5), 0) AS BIGINT) AS median,
  CAST(round_even(quantile_cont(lag_days, 0.75), 0) AS BIGINT) AS q3, CAST(max(lag_days) AS BIGINT) AS max
FROM l GROUP BY anchor"""


def approx_numeric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based percentiles of the numeric columns for fast profiling;
    each value is an actual value within 1% rank of the requested one."""
    return prof.approx_quantiles(claims(spark, base_dir), NUMERIC_COLUMNS, QUANTILE_PROBS, accuracy=1000)


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values of key and categorical
    columns over the whole feed (relative error about 1%)."""
    return prof.approx_distinct(claim_records(spark, base_dir), DISTINCT_COLUMNS, rsd=0.01)
