"""The claims preset: table names, column groups and cleaning rules of the
workers' compensation claim feed, plus loaders shared by the claims jobs.

Also holds SQL fragments used by the reference queries written for DuckDB
(the ``*_SQL`` constants beside each job), which restate what each job
returns over the same stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import cleaning as fc
from cairn.functions.dates import parse_ymd
from cairn.sources.claims import current_claims, current_labels
from cairn.sources.tables import CLAIM_RECORD_SCHEMA, read_table

RECORD_COLUMNS = [f.name for f in CLAIM_RECORD_SCHEMA.fields]
DATE_COLUMNS = ["accident_date", "assembly_date", "c2_date", "c3_date", "first_hearing_date"]
LOAD_COLUMNS = ["claim_id", "assembly_date", "loaded_at", "source_file"]
NUMERIC_COLUMNS = ["age_at_injury", "birth_year", "average_weekly_wage", "ime4_count"]
CODE_DESC_COLUMNS = [
    "industry_code", "industry_desc", "cause_code", "cause_desc",
    "nature_code", "nature_desc", "body_part_code", "body_part_desc",
]

# Whole-value placeholders that mean "unknown", per column.
PLACEHOLDERS = {
    "gender": ["U", "X"],
    "alt_dispute": ["U"],
    "medical_fee_region": ["UK"],
    "carrier_type": ["UNKNOWN"],
}
SPECIAL_FUND_PREFIX = "5"
SPECIAL_FUND_LABEL = "5X SPECIAL FUND"
COVID_NATURE = "COVID-19"
ZERO_MEANS_MISSING = ["age_at_injury", "birth_year", "average_weekly_wage"]
ORIGIN_DATE = "2020-01-01"

# Two-valued text columns and the values coded as 1 and as 0.
BINARY_ONES = ["Y", "F", "Employee"]
BINARY_ZEROS = ["N", "M", "Employer"]


def claim_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claim_records")


def claims(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current claims: the current version of every claim in the feed, with
    the given columns or all."""
    return current_claims(claim_records(spark, base_dir), columns or None)


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """``claim_id, claim_injury_type, class_index`` per decided claim."""
    return current_labels(read_table(spark, base_dir, "claim_outcomes"))


def with_parsed_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.withColumns({c: parse_ymd(c) for c in (columns or DATE_COLUMNS)})


def clean_carrier_type(c: str = "carrier_type"):
    """UNKNOWN becomes null and special funds merge into one label."""
    return fc.collapse_prefix(fc.sentinel_to_null(c, PLACEHOLDERS["carrier_type"]), SPECIAL_FUND_PREFIX, SPECIAL_FUND_LABEL)


def first_report_submitter(c2: str = "c2_date", c3: str = "c3_date"):
    """Employer if the employee's report is missing or not earlier than the
    employer's, else Employee."""
    return F.when(F.col(c3).isNull() | (F.col(c2) <= F.col(c3)), F.lit("Employer")).otherwise(F.lit("Employee"))


# ---------------------------------------------------------------------------
# SQL fragments for the DuckDB reference queries.

_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in RECORD_COLUMNS)

CURRENT_CLAIMS_CTE = f"""cc AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY claim_id
      ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, {_ORDER_DESC}) AS __rn
    FROM claim_records) WHERE __rn = 1)"""

LABELS_CTE = """lab AS (
  SELECT claim_id, lbl AS claim_injury_type, TRY_CAST(substr(lbl, 1, 1) AS INTEGER) - 1 AS class_index
  FROM (SELECT claim_id, upper(trim(claim_injury_type)) AS lbl,
               row_number() OVER (PARTITION BY claim_id
                                  ORDER BY recorded_at DESC, upper(trim(claim_injury_type))) AS __rn
        FROM claim_outcomes) WHERE __rn = 1)"""


def sql_ymd(c: str) -> str:
    """DuckDB text of the strict ``YYYY-MM-DD`` parse of column ``c``."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END)"
    )


PARSED_CC_CTE = (
    CURRENT_CLAIMS_CTE
    + ",\npcc AS (SELECT * REPLACE ("
    + ", ".join(f"{sql_ymd(c)} AS {c}" for c in DATE_COLUMNS)
    + ") FROM cc)"
)
