"""Preparation jobs over the current claims: capping, imputation, derived
features, encoders and scalers. Every statistic is learned once from the
current claims and applied by expression or lookup join."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import cleaning as fc
from cairn.functions.dates import date_minus_days, date_plus_days, day_diff, parse_ymd
from cairn.operators.cleaning import fit_quantile_bounds, top_k_keep
from cairn.operators.encoding import CountEncoder, binary_encode as encode_binary, fit_label_encoder, fit_one_hot
from cairn.operators.imputation import GroupMeanImputer, GroupModeImputer, fill_with, medians, modes
from cairn.operators.scaling import fit_standard_scaler, fit_yeo_johnson
from cairn.plans.common import (
    BINARY_ONES,
    BINARY_ZEROS,
    CURRENT_CLAIMS_CTE,
    LABELS_CTE,
    NUMERIC_COLUMNS,
    ORIGIN_DATE,
    PARSED_CC_CTE,
    PLACEHOLDERS,
    claims,
    clean_carrier_type,
    first_report_submitter,
    labels,
    sql_ymd,
    with_parsed_dates,
)
from cairn.session import materialise

log = logging.getLogger(__name__)


def winsorize_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, birth year, wage and exam count clipped to their 0.5% and
    99.5% quantiles learned from the current claims."""
    cc = materialise(claims(spark, base_dir, "claim_id", *NUMERIC_COLUMNS))
    return fit_quantile_bounds(cc, NUMERIC_COLUMNS).clip(cc)


def _sql_bounds(cols) -> str:
    return ", ".join(
        f"quantile_cont({c}, 0.005) AS lo_{c}, quantile_cont({c}, 0.995) AS hi_{c}, "
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}"
        for c in cols
    )


def _sql_clip(c: str) -> str:
    return f"CAST(CASE WHEN {c} > hi_{c} THEN hi_{c} WHEN {c} < lo_{c} THEN lo_{c} ELSE {c} END AS DOUBLE) AS {c}"


WINSORIZE_NUMERIC_SQL = f"""WITH {CURRENT_CLAIMS_CTE}, b AS (SELECT {_sql_bounds(NUMERIC_COLUMNS)} FROM cc)
SELECT claim_id, {", ".join(_sql_clip(c) for c in NUMERIC_COLUMNS)} FROM cc, b"""


def drop_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drops claims beyond a 1.5 IQR fence that lies past the quantile cap,
    then clips the survivors to the caps."""
    cc = materialise(claims(spark, base_dir, "claim_id", *NUMERIC_COLUMNS))
    return fit_quantile_bounds(cc, NUMERIC_COLUMNS).drop_outliers(cc)


def _sql_keep(c: str) -> str:
    up = f"q3_{c} + 1.5 * (q3_{c} - q1_{c})"
    low = f"q1_{c} - 1.5 * (q3_{c} - q1_{c})"
    return (f"NOT coalesce({up} > hi_{c} AND {c} > {up}, false) AND NOT coalesce({low} < lo_{c} AND {c} < {low}, false)")


DROP_OUTLIERS_SQL = f"""WITH {CURRENT_CLAIMS_CTE}, b AS (SELECT {_sql_bounds(NUMERIC_COLUMNS)} FROM cc)
SELECT claim_id, {", ".join(_sql_clip(c) for c in NUMERIC_COLUMNS)} FROM cc, b
WHERE {" AND ".join(_sql_keep(c) for c in NUMERIC_COLUMNS)}"""


ANCHORS = [("c2", "c2_date"), ("c3", "c3_date"), ("assembly", "assembly_date")]


def _anchor(prefix: str = "") -> tuple[Column, Column]:
    """The earliest non-null of C-2, C-3 and assembly (ties in that order):
    its name and its date."""
    first = F.least(*[F.col(c) for _, c in ANCHORS])
    name = F.when(F.lit(False), F.lit(None).cast("string"))
    for n, c in ANCHORS:
        name = name.when(F.col(c) == first, F.lit(n))
    return name, first


def impute_accident_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing accident dates from the earliest report minus the median lag
    learned for that report; half days give noon."""
    cc = with_parsed_dates(claims(spark, base_dir))
    name, first = _anchor()
    cc = cc.select("claim_id", "accident_date", name.alias("anchor"), first.alias("anchor_date"))
    known = cc.where(F.col("accident_date").isNotNull() & F.col("anchor").isNotNull())
    lag = day_diff("accident_date", "anchor_date")
    med = {r["anchor"]: r["m"] for r in known.groupBy("anchor").agg(F.median(lag).alias("m")).collect()}
    median_col = F.when(F.lit(False), F.lit(None).cast("double"))
    for n, _ in ANCHORS:
        if med.get(n) is not None:
            median_col = median_col.when(F.col("anchor") == F.lit(n), F.lit(med[n]))
    imputed = date_minus_days(F.col("anchor_date"), median_col)
    return cc.select(
        "claim_id",
        F.when(F.col("accident_date").isNotNull(), F.col("accident_date").cast("timestamp_ntz")).otherwise(imputed).alias("accident_ts"),
        F.when(F.col("accident_date").isNull(), F.col("anchor")).alias("anchor"),
    )


_SQL_ANCHOR = ("CASE WHEN c2_date = least(c2_date, c3_date, assembly_date) THEN 'c2' "
               "WHEN c3_date = least(c2_date, c3_date, assembly_date) THEN 'c3' "
               "WHEN assembly_date = least(c2_date, c3_date, assembly_date) THEN 'assembly' END")


def _sql_shift(d: str, days: str, sign: str) -> str:
    return f"(CAST({d} AS TIMESTAMP) {sign} to_microseconds(CAST(round({days} * 86400000000) AS BIGINT)))"


IMPUTE_ACCIDENT_DATE_SQL = f"""WITH {PARSED_CC_CTE},
a AS (SELECT claim_id, accident_date, {_SQL_ANCHOR} AS anchor, least(c2_date, c3_date, assembly_date) AS anchor_date FROM pcc),
m AS (SELECT anchor, quantile_cont(datediff('day', accident_date, anchor_date), 0.5) AS med FROM a
      WHERE accident_date IS NOT NULL AND anchor IS NOT NULL GROUP BY anchor)
SELECT claim_id,
  CASE WHEN accident_date IS NOT NULL THEN CAST(accident_date AS TIMESTAMP) ELSE {_sql_shift('anchor_date', 'm.med', '-')} END AS accident_ts,
  CASE WHEN accident_date IS NULL THEN a.anchor END AS anchor
FROM a LEFT JOIN m USING (anchor)"""


def impute_report_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing employer and employee report dates as the accident date plus
    the median lag."""
    cc = with_parsed_dates(claims(spark, base_dir), ["accident_date", "c2_date", "c3_date"])
    row = cc.agg(*[F.median(day_diff("accident_date", c)).alias(c) for c in ("c2_date", "c3_date")]).first()
    out = []
    for c, name in (("c2_date", "c2_ts"), ("c3_date", "c3_ts")):
        fill = date_plus_days(F.col("accident_date"), F.lit(row[c])) if row[c] is not None else F.lit(None).cast("timestamp_ntz")
        out.append(F.coalesce(F.col(c).cast("timestamp_ntz"), fill).alias(name))
    return cc.select("claim_id", *out)


IMPUTE_REPORT_DATES_SQL = f"""WITH {PARSED_CC_CTE},
m AS (SELECT quantile_cont(datediff('day', accident_date, c2_date), 0.5) AS m2,
             quantile_cont(datediff('day', accident_date, c3_date), 0.5) AS m3 FROM pcc)
SELECT claim_id, coalesce(CAST(c2_date AS TIMESTAMP), {_sql_shift('accident_date', 'm2', '+')}) AS c2_ts,
       coalesce(CAST(c3_date AS TIMESTAMP), {_sql_shift('accident_date', 'm3', '+')}) AS c3_ts FROM pcc, m"""


def impute_age_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age from accident year minus birth year and the reverse, remaining
    gaps from medians."""
    cc = claims(spark, base_dir).select(
        "claim_id", parse_ymd("accident_date").alias("acc"),
        fc.zero_to_null("age_at_injury").cast("double").alias("age"), fc.zero_to_null("birth_year").alias("by"),
    )
    med = medians(cc, ["age", "by"])
    year = F.year("acc").cast("double")
    age = F.coalesce(F.col("age"), year - F.col("by"), F.lit(med["age"]))
    by = F.coalesce(F.col("by"), F.when(F.col("acc").isNotNull(), year - age), F.lit(med["by"]))
    return cc.select("claim_id", age.alias("age_at_injury"), by.alias("birth_year"))


IMPUTE_AGE_BIRTH_YEAR_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
t AS (SELECT claim_id, {sql_ymd('accident_date')} AS acc, CAST(nullif(age_at_injury, 0) AS DOUBLE) AS age,
      nullif(birth_year, 0) AS byr FROM cc),
m AS (SELECT median(age) AS ma, median(byr) AS mb FROM t),
a AS (SELECT t.*, coalesce(age, year(acc) - byr, ma) AS age2, mb FROM t, m)
SELECT claim_id, age2 AS age_at_injury,
       coalesce(byr, CASE WHEN acc IS NOT NULL THEN year(acc) - age2 END, mb) AS birth_year FROM a"""


def _mode_inputs(df: DataFrame) -> DataFrame:
    return df.select(
        "claim_id",
        fc.sentinel_to_null("alt_dispute", PLACEHOLDERS["alt_dispute"]).alias("alt_dispute"),
        clean_carrier_type().alias("carrier_type"),
    )


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing dispute flag and carrier type filled with the most frequent
    value (smallest text on ties)."""
    cc = _mode_inputs(claims(spark, base_dir))
    m = modes(cc, ["alt_dispute", "carrier_type"])
    return cc.select("claim_id", fill_with("alt_dispute", m["alt_dispute"]).alias("alt_dispute"),
                     fill_with("carrier_type", m["carrier_type"]).alias("carrier_type"))


def _sql_mode(col: str, src: str) -> str:
    return f"(SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"


IMPUTE_MODE_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
t AS (SELECT claim_id, CASE WHEN alt_dispute = 'U' THEN NULL ELSE alt_dispute END AS alt_dispute,
      CASE WHEN carrier_type = 'UNKNOWN' THEN NULL WHEN starts_with(carrier_type, '5') THEN '5X SPECIAL FUND'
           ELSE carrier_type END AS carrier_type FROM cc)
SELECT claim_id, coalesce(alt_dispute, {_sql_mode('alt_dispute', 't')}) AS alt_dispute,
       coalesce(carrier_type, {_sql_mode('carrier_type', 't')}) AS carrier_type FROM t"""


GROUP_MODE_TARGETS = [
    ("medical_fee_region", ["county", "district"]),
    ("gender", ["industry_desc"]),
    ("body_part_desc", ["industry_desc"]),
]


def impute_group_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing fee region, gender and body part filled with the mode of the
    claim's group, falling back to the overall mode."""
    used = ["claim_id", "county", "district", "industry_desc", "body_part_desc", "medical_fee_region", "gender"]
    cc = materialise(claims(spark, base_dir, *used)).select(
        "claim_id", "county", "district", "industry_desc", "body_part_desc",
        fc.sentinel_to_null("medical_fee_region", PLACEHOLDERS["medical_fee_region"]).alias("medical_fee_region"),
        fc.sentinel_to_null("gender", PLACEHOLDERS["gender"]).alias("gender"),
    )
    out = cc
    for target, keys in GROUP_MODE_TARGETS:
        out = GroupModeImputer(target, [keys]).fit(cc).transform(out)
    return out.select("claim_id", "medical_fee_region", "gender", "body_part_desc")


def _sql_group_mode(target: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in [target, *keys])
    return f"""{target}_g AS (SELECT {k}, {target} AS {target}_m FROM (
      SELECT {k}, {target}, row_number() OVER (PARTITION BY {k} ORDER BY count(*) DESC, {target}) AS rn
      FROM t WHERE {nn} GROUP BY {k}, {target}) WHERE rn = 1)"""


IMPUTE_GROUP_MODE_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
t AS (SELECT claim_id, county, district, industry_desc, body_part_desc,
      CASE WHEN medical_fee_region = 'UK' THEN NULL ELSE medical_fee_region END AS medical_fee_region,
      CASE WHEN gender IN ('U', 'X') THEN NULL ELSE gender END AS gender FROM cc),
{", ".join(_sql_group_mode(t, k) for t, k in GROUP_MODE_TARGETS)}
SELECT claim_id,
  coalesce(t.medical_fee_region, medical_fee_region_m, {_sql_mode('medical_fee_region', 't')}) AS medical_fee_region,
  coalesce(t.gender, gender_m, {_sql_mode('gender', 't')}) AS gender,
  coalesce(t.body_part_desc, body_part_desc_m, {_sql_mode('body_part_desc', 't')}) AS body_part_desc
FROM t LEFT JOIN medical_fee_region_g USING (county, district) LEFT JOIN gender_g USING (industry_desc)
  LEFT JOIN body_part_desc_g USING (industry_desc)"""


def impute_group_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing weekly wages filled with the mean wage of the industry."""
    cc = claims(spark, base_dir).select("claim_id", "industry_desc", fc.zero_to_null("average_weekly_wage").alias("average_weekly_wage"))
    return GroupMeanImputer("average_weekly_wage", ["industry_desc"]).fit(cc).transform(cc).select("claim_id", "average_weekly_wage")


IMPUTE_GROUP_MEAN_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
t AS (SELECT claim_id, industry_desc, nullif(average_weekly_wage, 0) AS w FROM cc),
g AS (SELECT industry_desc, avg(w) AS mw FROM t WHERE w IS NOT NULL AND industry_desc IS NOT NULL GROUP BY industry_desc)
SELECT claim_id, coalesce(w, mw) AS average_weekly_wage FROM t LEFT JOIN g USING (industry_desc)"""


WAGE_PREDICTORS_TEXT = ["industry_desc", "gender", "attorney", "carrier_type", "county_top"]


def impute_wage_forest(spark: SparkSession, base_dir: str, trees: int = 10, seed: int = 0) -> DataFrame:
    """Missing or zero weekly wages predicted by a 10-tree regression forest
    trained on claims with a known wage. Predictors: industry, gender,
    attorney, carrier type, birth year and the county if among the 50 most
    frequent. Text predictors are indexed (unseen and null values get
    their own index); a missing birth year takes the training median."""
    used = ["claim_id", *WAGE_PREDICTORS_TEXT[:-1], "county", "birth_year", "average_weekly_wage"]
    cc = claims(spark, base_dir, *used)
    cc = top_k_keep(cc, "county", 50, "county_top").select(
        "claim_id", *WAGE_PREDICTORS_TEXT[:-1], "county_top", fc.zero_to_null("birth_year").alias("birth_year"),
        fc.zero_to_null("average_weekly_wage").alias("wage"),
    )
    known = cc.where(F.col("wage").isNotNull())
    by_median = medians(known, ["birth_year"])["birth_year"]
    cc = cc.withColumn("birth_year", fill_with("birth_year", by_median))
    known = cc.where(F.col("wage").isNotNull())
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in WAGE_PREDICTORS_TEXT]
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in WAGE_PREDICTORS_TEXT] + ["birth_year"], outputCol="features")
    forest = RandomForestRegressor(labelCol="wage", featuresCol="features", numTrees=trees, maxDepth=10, maxBins=128, seed=seed)
    model = Pipeline(stages=[*indexers, assembler, forest]).fit(known)
    scored = model.transform(cc)
    return scored.select(
        "claim_id",
        F.coalesce(F.col("wage"), F.col("prediction")).alias("average_weekly_wage"),
        F.col("wage").isNull().alias("was_imputed"),
    )


INDICATOR_COLUMNS = [
    "c2_date", "c3_date", "first_hearing_date", "average_weekly_wage", "ime4_count", "industry_desc", "body_part_desc", "carrier_type",
]


def missing_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-value flags for eight claim columns and a non-zero flag for
    weekly wage."""
    cc = with_parsed_dates(claims(spark, base_dir), ["c2_date", "c3_date", "first_hearing_date"])
    cc = cc.withColumn("carrier_type", fc.sentinel_to_null("carrier_type", PLACEHOLDERS["carrier_type"]))
    flags = [F.col(c).isNull().cast("int").alias(f"{c}_missing") for c in INDICATOR_COLUMNS]
    nonzero = F.when(F.col("average_weekly_wage") == F.lit(0), F.lit(0)).otherwise(F.lit(1)).alias("average_weekly_wage_nonzero")
    return cc.select("claim_id", *flags, nonzero)


def _sql_missing(c: str) -> str:
    expr = "CASE WHEN carrier_type = 'UNKNOWN' THEN NULL ELSE carrier_type END" if c == "carrier_type" else c
    return f"CAST(({expr}) IS NULL AS INTEGER) AS {c}_missing"


MISSING_INDICATORS_SQL = f"""WITH {PARSED_CC_CTE}
SELECT claim_id, {", ".join(_sql_missing(c) for c in INDICATOR_COLUMNS)},
  CASE WHEN average_weekly_wage = 0 THEN 0 ELSE 1 END AS average_weekly_wage_nonzero FROM pcc"""


def derive_claim_features(df: DataFrame) -> DataFrame:
    """Report delays, reporter, assembly quarter, day offsets from the
    origin date and log wage, from parsed dates."""
    acc, c2, c3, asm = (F.col(c) for c in ("accident_date", "c2_date", "c3_date", "assembly_date"))
    origin = F.lit(ORIGIN_DATE).cast("date")
    later_report = F.when(c2.isNull() | (c3.isNotNull() & (c2 <= c3)), c3).otherwise(c2)
    return df.withColumns({
        "days_until_first_report": day_diff(acc, F.least(c2, c3)),
        "days_until_assembly": day_diff(acc, asm),
        "first_report_submitter": first_report_submitter(),
        "assembly_quarter": F.quarter(asm),
        "assembly_day_offset": day_diff(origin, asm),
        "accident_day_offset": day_diff(origin, acc),
        "report_day_offset": day_diff(origin, later_report),
        "log_average_weekly_wage": fc.safe_log("average_weekly_wage"),
    })


DERIVED_COLUMNS = [
    "days_until_first_report", "days_until_assembly", "first_report_submitter", "assembly_quarter",
    "assembly_day_offset", "accident_day_offset", "report_day_offset", "log_average_weekly_wage",
]


def derived_claim_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived features of every current claim."""
    cc = with_parsed_dates(claims(spark, base_dir), ["accident_date", "c2_date", "c3_date", "assembly_date"])
    out = derive_claim_features(cc).select("claim_id", *DERIVED_COLUMNS)
    return out.withColumn("assembly_quarter", F.col("assembly_quarter").cast("int"))


DERIVED_CLAIM_FEATURES_SQL = f"""WITH {PARSED_CC_CTE}
SELECT claim_id, CAST(datediff('day', accident_date, least(c2_date, c3_date)) AS INTEGER) AS days_until_first_report,
  CAST(datediff('day', accident_date, assembly_date) AS INTEGER) AS days_until_assembly,
  CASE WHEN c3_date IS NULL OR c2_date <= c3_date THEN 'Employer' ELSE 'Employee' END AS first_report_submitter,
  CAST(quarter(assembly_date) AS INTEGER) AS assembly_quarter,
  CAST(datediff('day', DATE '{ORIGIN_DATE}', assembly_date) AS INTEGER) AS assembly_day_offset,
  CAST(datediff('day', DATE '{ORIGIN_DATE}', accident_date) AS INTEGER) AS accident_day_offset,
  CAST(datediff('day', DATE '{ORIGIN_DATE}', CASE WHEN c2_date IS NULL OR (c3_date IS NOT NULL AND c2_date <= c3_date)
       THEN c3_date ELSE c2_date END) AS INTEGER) AS report_day_offset,
  CASE WHEN average_weekly_wage = 0 THEN 0.0 WHEN average_weekly_wage > 0 THEN ln(average_weekly_wage) END AS log_average_weekly_wage
FROM pcc"""


BINARY_COLUMNS = ["attorney", "alt_dispute", "covid_indicator", "gender", "first_report_submitter"]


def binary_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-valued claim columns as 1 and 0; anything else null. The number
    of unmapped values per column is logged."""
    cc = with_parsed_dates(claims(spark, base_dir), ["c2_date", "c3_date"]).withColumn("first_report_submitter", first_report_submitter())
    coded, report = encode_binary(cc, BINARY_COLUMNS, BINARY_ONES, BINARY_ZEROS)
    log.warning("unmapped two-valued entries: %s", report.first().asDict())
    return coded.select("claim_id", *BINARY_COLUMNS)


BINARY_ENCODE_SQL = f"""WITH {PARSED_CC_CTE},
t AS (SELECT *, CASE WHEN c3_date IS NULL OR c2_date <= c3_date THEN 'Employer' ELSE 'Employee' END AS first_report_submitter FROM pcc)
SELECT claim_id, {", ".join(
    f"CAST(CASE WHEN {c} IN ('Y', 'F', 'Employee') THEN 1 WHEN {c} IN ('N', 'M', 'Employer') THEN 0 END AS INTEGER) AS {c}"
    for c in BINARY_COLUMNS)} FROM t"""


COUNT_COLUMNS = [
    "carrier_type", "carrier_name", "county", "district", "medical_fee_region", "zip_code",
    "industry_desc", "cause_desc", "nature_desc", "body_part_desc",
]


def count_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each categorical value replaced by how many current claims share it."""
    cc = claims(spark, base_dir).select("claim_id", *COUNT_COLUMNS)
    model = CountEncoder(COUNT_COLUMNS).fit(cc)
    return model.transform(cc).select("claim_id", *[f"ce_{c}" for c in COUNT_COLUMNS])


COUNT_ENCODE_SQL = f"""WITH {CURRENT_CLAIMS_CTE}
SELECT claim_id, {", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN count(*) FILTER (WHERE {c} IS NOT NULL) OVER (PARTITION BY {c}) END AS ce_{c}"
    for c in COUNT_COLUMNS)} FROM cc"""


ONE_HOT_COLUMNS = ["district", "medical_fee_region"]


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 0/1 indicator per claim, column and observed value."""
    cc = materialise(claims(spark, base_dir, "claim_id", *ONE_HOT_COLUMNS))
    return fit_one_hot(cc, ONE_HOT_COLUMNS).transform(cc, "claim_id")


ONE_HOT_ENCODE_SQL = f"""WITH {CURRENT_CLAIMS_CTE} """ + " UNION ALL ".join(
    f"SELECT claim_id, '{c}' AS column_name, v.category, CAST(coalesce(cc.{c} = v.category, false) AS INTEGER) AS hot "
    f"FROM cc CROSS JOIN (SELECT DISTINCT {c} AS category FROM cc WHERE {c} IS NOT NULL) v"
    for c in ONE_HOT_COLUMNS
)


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decided injury types as integers 0 to K-1 in sorted label order."""
    lab = materialise(claims(spark, base_dir, "claim_id").join(labels(spark, base_dir).select("claim_id", "claim_injury_type"), "claim_id"))
    return fit_label_encoder(lab, "claim_injury_type").transform(lab, "claim_injury_type", "label_id")


LABEL_ENCODE_SQL = f"""WITH {CURRENT_CLAIMS_CTE}, {LABELS_CTE},
j AS (SELECT claim_id, lab.claim_injury_type FROM cc JOIN lab USING (claim_id))
SELECT claim_id, claim_injury_type, CAST(dense_rank() OVER (ORDER BY claim_injury_type) - 1 AS INTEGER) AS label_id FROM j"""


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric claim columns standardised with mean and population deviation."""
    cc = materialise(claims(spark, base_dir, "claim_id", *NUMERIC_COLUMNS))
    return fit_standard_scaler(cc, NUMERIC_COLUMNS).transform(cc)


SCALE_FEATURES_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
                       for c in NUMERIC_COLUMNS)} FROM cc)
SELECT claim_id, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in NUMERIC_COLUMNS)} FROM cc, s"""


YEO_JOHNSON_COLUMNS = ["age_at_injury", "average_weekly_wage", "ime4_count"]


def yeo_johnson_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yeo-Johnson power transform with maximum-likelihood lambda per
    column, then standardisation; long output, one row per claim and
    column."""
    cc = claims(spark, base_dir).select(
        "claim_id", fc.zero_to_null("age_at_injury").cast("double").alias("age_at_injury"),
        fc.zero_to_null("average_weekly_wage").alias("average_weekly_wage"), F.col("ime4_count").cast("double"),
    )
    model = fit_yeo_johnson(cc, YEO_JOHNSON_COLUMNS)
    scaled = model.transform(cc)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(model.lambdas[c]).alias("lambda"), F.col(c).alias("value"))
               for c in YEO_JOHNSON_COLUMNS]
    return scaled.select("claim_id", F.inline(F.array(*entries)))
