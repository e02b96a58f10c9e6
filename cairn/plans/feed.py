"""Jobs over the raw claim feed: current versions, row-level cleaning,
validation and pairing with decided outcomes.

Each job takes ``(spark, base_dir)``, reads the stored tables under
``base_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import cleaning as fc
from cairn.functions.dates import is_bad_date_text, parse_ymd
from cairn.operators.cleaning import assert_unique, drop_all_null, top_k_keep
from cairn.plans.common import (
    CODE_DESC_COLUMNS,
    COVID_NATURE,
    CURRENT_CLAIMS_CTE,
    DATE_COLUMNS,
    LABELS_CTE,
    LOAD_COLUMNS,
    PLACEHOLDERS,
    RECORD_COLUMNS,
    SPECIAL_FUND_LABEL,
    SPECIAL_FUND_PREFIX,
    ZERO_MEANS_MISSING,
    claim_records,
    claims,
    clean_carrier_type,
    labels,
    sql_ymd,
    with_parsed_dates,
)
from cairn.session import materialise
from cairn.sources.claims import latest_versions, unknown_outcomes
from cairn.sources.tables import read_table

log = logging.getLogger(__name__)

CONTENT_COLUMNS = [c for c in RECORD_COLUMNS if c not in LOAD_COLUMNS]


def latest_claim_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each claim, all columns unchanged, with the
    number of distinct rows the feed holds for it."""
    return latest_versions(claim_records(spark, base_dir), count_versions=True)


LATEST_CLAIM_VERSIONS_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
v AS (SELECT claim_id, count(*) AS versions FROM (SELECT DISTINCT * FROM claim_records) GROUP BY claim_id)
SELECT cc.*, CAST(v.versions AS INTEGER) AS versions FROM cc JOIN v USING (claim_id)"""


def drop_empty_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that carry something beyond key, assembly date and load details."""
    kept = drop_all_null(claim_records(spark, base_dir), CONTENT_COLUMNS)
    return kept.select("claim_id", "loaded_at", "source_file")


DROP_EMPTY_ROWS_SQL = (
    "SELECT claim_id, loaded_at, source_file FROM claim_records WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c in CONTENT_COLUMNS)
)


def parse_claim_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five date text columns of every record as dates."""
    return claim_records(spark, base_dir).select("claim_id", "loaded_at", *[parse_ymd(c).alias(c) for c in DATE_COLUMNS])


PARSE_CLAIM_DATES_SQL = "SELECT claim_id, loaded_at, " + ", ".join(f"{sql_ymd(c)} AS {c}" for c in DATE_COLUMNS) + " FROM claim_records"


def zeros_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero age, birth year and weekly wage become null in every record."""
    return claim_records(spark, base_dir).select(
        "claim_id", "loaded_at", *[fc.zero_to_null(c).alias(c) for c in ZERO_MEANS_MISSING]
    )


ZEROS_TO_NULL_SQL = "SELECT claim_id, loaded_at, " + ", ".join(f"nullif({c}, 0) AS {c}" for c in ZERO_MEANS_MISSING) + " FROM claim_records"


def sentinel_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder codes meaning unknown become null."""
    return claim_records(spark, base_dir).select(
        "claim_id", "loaded_at", *[fc.sentinel_to_null(c, v).alias(c) for c, v in PLACEHOLDERS.items()]
    )


SENTINEL_TO_NULL_SQL = (
    "SELECT claim_id, loaded_at, "
    + ", ".join(
        f"CASE WHEN {c} IN ({', '.join(repr(x) for x in v)}) THEN NULL ELSE {c} END AS {c}" for c, v in PLACEHOLDERS.items()
    )
    + " FROM claim_records"
)


def clean_postal_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed postal codes normalised to digit text, junk nulled."""
    return claim_records(spark, base_dir).select("claim_id", "loaded_at", fc.clean_postal_code("zip_code").alias("zip_code_clean"))


def _sql_postal(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL OR NOT regexp_full_match({c}, '[0-9]*\\.?[0-9]*') OR NOT regexp_matches({c}, '[0-9]') THEN NULL "
        f"WHEN CAST({c} AS DOUBLE) < 100 THEN NULL "
        f"WHEN CAST({c} AS DOUBLE) < 10000 THEN CAST(CAST(floor(CAST({c} AS DOUBLE) * 10) AS BIGINT) AS VARCHAR) "
        f"ELSE CAST(CAST(floor(CAST({c} AS DOUBLE)) AS HUGEINT) AS VARCHAR) END)"
    )


CLEAN_POSTAL_CODE_SQL = f"SELECT claim_id, loaded_at, {_sql_postal('zip_code')} AS zip_code_clean FROM claim_records"


def reconcile_covid_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The COVID flag becomes Y wherever the nature of injury is COVID-19."""
    return claim_records(spark, base_dir).select(
        "claim_id", "loaded_at", fc.reconcile_flag("covid_indicator", "nature_desc", COVID_NATURE).alias("covid_indicator")
    )


RECONCILE_COVID_FLAG_SQL = (
    "SELECT claim_id, loaded_at, CASE WHEN nature_desc = 'COVID-19' THEN 'Y' ELSE covid_indicator END AS covid_indicator "
    "FROM claim_records"
)


def collapse_special_fund(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier types starting with 5 merge into one special-fund label."""
    return claim_records(spark, base_dir).select(
        "claim_id", "loaded_at", fc.collapse_prefix("carrier_type", SPECIAL_FUND_PREFIX, SPECIAL_FUND_LABEL).alias("carrier_type")
    )


COLLAPSE_SPECIAL_FUND_SQL = (
    "SELECT claim_id, loaded_at, CASE WHEN starts_with(carrier_type, '5') THEN '5X SPECIAL FUND' ELSE carrier_type END "
    "AS carrier_type FROM claim_records"
)


def clean_fields(df: DataFrame) -> DataFrame:
    """All stateless cleaning rules of the preset in one projection."""
    return df.select(
        "claim_id",
        *[parse_ymd(c).alias(c) for c in DATE_COLUMNS],
        fc.zero_to_null("age_at_injury").alias("age_at_injury"),
        fc.zero_to_null("birth_year").alias("birth_year"),
        F.col("average_weekly_wage"),
        F.coalesce(F.col("ime4_count"), F.lit(0.0)).alias("ime4_count"),
        fc.sentinel_to_null("gender", PLACEHOLDERS["gender"]).alias("gender"),
        fc.sentinel_to_null("alt_dispute", PLACEHOLDERS["alt_dispute"]).alias("alt_dispute"),
        fc.reconcile_flag("covid_indicator", "nature_desc", COVID_NATURE).alias("covid_indicator"),
        clean_carrier_type().alias("carrier_type"),
        fc.sentinel_to_null("medical_fee_region", PLACEHOLDERS["medical_fee_region"]).alias("medical_fee_region"),
        fc.clean_postal_code("zip_code").alias("zip_code"),
    )


def clean_claim_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims with every stateless cleaning rule applied."""
    return clean_fields(claims(spark, base_dir))


CLEAN_CLAIM_FIELDS_SQL = f"""WITH {CURRENT_CLAIMS_CTE}
SELECT claim_id, {", ".join(f"{sql_ymd(c)} AS {c}" for c in DATE_COLUMNS)},
  nullif(age_at_injury, 0) AS age_at_injury, nullif(birth_year, 0) AS birth_year, average_weekly_wage,
  coalesce(ime4_count, 0) AS ime4_count,
  CASE WHEN gender IN ('U', 'X') THEN NULL ELSE gender END AS gender,
  CASE WHEN alt_dispute = 'U' THEN NULL ELSE alt_dispute END AS alt_dispute,
  CASE WHEN nature_desc = 'COVID-19' THEN 'Y' ELSE covid_indicator END AS covid_indicator,
  CASE WHEN carrier_type = 'UNKNOWN' THEN NULL WHEN starts_with(carrier_type, '5') THEN '5X SPECIAL FUND'
       ELSE carrier_type END AS carrier_type,
  CASE WHEN medical_fee_region = 'UK' THEN NULL ELSE medical_fee_region END AS medical_fee_region,
  {_sql_postal('zip_code')} AS zip_code
FROM cc"""


def drop_undescribed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims with at least one industry, cause, nature or body
    part code or description."""
    return drop_all_null(claims(spark, base_dir), CODE_DESC_COLUMNS).select("claim_id")


DROP_UNDESCRIBED_ROWS_SQL = (
    f"WITH {CURRENT_CLAIMS_CTE} SELECT claim_id FROM cc WHERE " + " OR ".join(f"{c} IS NOT NULL" for c in CODE_DESC_COLUMNS)
)


def keep_top_counties(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Each claim's county if among the ``k`` most frequent, else null."""
    return top_k_keep(claims(spark, base_dir), "county", k, "county_top").select("claim_id", "county_top")


KEEP_TOP_COUNTIES_SQL = f"""WITH {CURRENT_CLAIMS_CTE},
top AS (SELECT county FROM cc WHERE county IS NOT NULL GROUP BY county ORDER BY count(*) DESC, county LIMIT 50)
SELECT claim_id, CASE WHEN county IN (SELECT county FROM top) THEN county END AS county_top FROM cc"""


def validate_claim_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the feed breaking each data quality rule.

    One ``groupBy`` over all columns collapses exact repeats (map-side for
    hot copies); every rule is then a weighted count over the distinct
    rows, so the whole report is one shuffle.
    """
    records = claim_records(spark, base_dir)
    grouped = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    empty = F.lit(True)
    for c in CONTENT_COLUMNS:
        empty = empty & F.col(c).isNull()
    acc, asm = parse_ymd("accident_date"), parse_ymd("assembly_date")
    rules = [("bad_date", c, is_bad_date_text(c)) for c in DATE_COLUMNS]
    rules += [("empty_row", "*", empty), ("accident_after_assembly", "accident_date", F.coalesce(acc > asm, F.lit(False)))]
    aggs = [F.sum(F.when(cond, n).otherwise(0)).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)]
    aggs += [F.sum(n).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    totals = grouped.agg(*aggs)
    entries = [F.struct(F.lit(chk).alias("check"), F.lit(col).alias("column_name"), F.col(f"r{i}").alias("failing_rows"))
               for i, (chk, col, _) in enumerate(rules)]
    entries.append(F.struct(F.lit("repeated_row").alias("check"), F.lit("*").alias("column_name"),
                            (F.col("rows") - F.col("distinct_rows")).alias("failing_rows")))
    return totals.select(F.inline(F.array(*entries)), F.col("rows").alias("checked_rows")).select(
        "check", "column_name", F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows"),
        F.coalesce(F.col("checked_rows"), F.lit(0)).cast("long").alias("checked_rows"),
    )


def _sql_bad(c: str) -> str:
    return f"(trim({c}) IS NOT NULL AND trim({c}) <> '' AND {sql_ymd(c)} IS NULL)"


VALIDATE_CLAIM_RECORDS_SQL = (
    "WITH t AS (SELECT count(*) AS n FROM claim_records), d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM claim_records)) "
    + " UNION ALL ".join(
        [f"SELECT 'bad_date' AS \"check\", '{c}' AS column_name, CAST(count_if({_sql_bad(c)}) AS BIGINT) AS failing_rows, "
         f"(SELECT n FROM t) AS checked_rows FROM claim_records" for c in DATE_COLUMNS]
        + ["SELECT 'empty_row', '*', CAST(count_if(" + " AND ".join(f"{c} IS NULL" for c in CONTENT_COLUMNS)
           + ") AS BIGINT), (SELECT n FROM t) FROM claim_records",
           "SELECT 'repeated_row', '*', (SELECT n FROM t) - (SELECT n FROM d), (SELECT n FROM t)",
           f"SELECT 'accident_after_assembly', 'accident_date', CAST(count_if({sql_ymd('accident_date')} > "
           f"{sql_ymd('assembly_date')}) AS BIGINT), (SELECT n FROM t) FROM claim_records"]
    )
)


def attach_outcomes_with_report(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled current claims, and the outcome rows naming unknown claims."""
    cc = claims(spark, base_dir, "claim_id", "agreement_reached")
    paired = cc.join(labels(spark, base_dir), "claim_id", "inner").select(
        "claim_id", "agreement_reached", "claim_injury_type", "class_index"
    )
    unknown = unknown_outcomes(read_table(spark, base_dir, "claim_outcomes"), claim_records(spark, base_dir))
    return paired, unknown


def attach_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One keyed training row per labelled current claim.

    Outcomes whose claim is in no record are counted and logged, and the
    output key is checked to be unique before the frame is returned.
    """
    paired, unknown = attach_outcomes_with_report(spark, base_dir)
    log.warning("outcome rows naming no known claim: %d", unknown.count())
    paired = materialise(paired)
    assert_unique(paired, ["claim_id"])
    return paired


ATTACH_OUTCOMES_SQL = f"""WITH {CURRENT_CLAIMS_CTE}, {LABELS_CTE}
SELECT claim_id, cc.agreement_reached, lab.claim_injury_type, lab.class_index FROM cc JOIN lab USING (claim_id)"""


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role of each claim column (binary, date, numeric, code, categorical)
    from its distinct values, type and name."""
    from cairn.operators.cleaning import infer_roles

    cc = with_parsed_dates(claims(spark, base_dir)).drop("claim_id", "loaded_at", "source_file")
    return infer_roles(cc)


def _roles_sql() -> str:
    from cairn.sources.tables import CLAIM_RECORD_SCHEMA

    parts = []
    for f in CLAIM_RECORD_SCHEMA.fields:
        c = f.name
        if c in ("claim_id", "loaded_at", "source_file"):
            continue
        expr = sql_ymd(c) if c in DATE_COLUMNS else c
        numeric = f.dataType.typeName() in ("integer", "long", "double")
        if c.endswith("_date"):
            other = "'date'"
        elif numeric and not c.endswith("_code"):
            other = "'numeric'"
        elif c.endswith("_code") and c != "zip_code":
            other = "'code'"
        else:
            other = "'categorical'"
        parts.append(
            f"SELECT '{c}' AS column_name, CASE WHEN count(DISTINCT {expr}) = 2 THEN 'binary' ELSE {other} END AS role, "
            f"count(DISTINCT {expr}) AS distinct_values FROM cc"
        )
    return f"WITH {CURRENT_CLAIMS_CTE} " + " UNION ALL ".join(parts)


COLUMN_ROLES_SQL = _roles_sql()

