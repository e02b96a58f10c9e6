"""Association reports over the current claims: chi-square independence,
Cramer's V, missingness against carrier type and Spearman correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import association as assoc
from cairn.plans.common import CURRENT_CLAIMS_CTE, LABELS_CTE, claims, labels

INDEPENDENCE_PAIRS = [
    ("attorney", "agreement_reached"),
    ("alt_dispute", "agreement_reached"),
    ("carrier_type", "claim_injury_type"),
    ("district", "claim_injury_type"),
    ("gender", "claim_injury_type"),
]
CRAMERS_COLUMNS = [
    "gender", "attorney", "alt_dispute", "covid_indicator", "carrier_type", "district", "medical_fee_region", "industry_desc",
]
MISSING_COLUMNS = ["c2_date", "c3_date", "first_hearing_date", "average_weekly_wage", "ime4_count", "industry_desc"]
SPEARMAN_COLUMNS = ["age_at_injury", "birth_year", "average_weekly_wage", "ime4_count", "industry_code", "nature_code"]


def chi2_independence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square tests between claim attributes and both targets."""
    cc = claims(spark, base_dir).join(labels(spark, base_dir).select("claim_id", "claim_injury_type"), "claim_id", "left")
    tests = assoc.chi2_tests(cc, INDEPENDENCE_PAIRS)
    return tests.select(F.col("col_a").alias("feature"), F.col("col_b").alias("target"), "chi2", "dof", "p_value", "n")


def _sql_chi2(src: str, a: str, b: str, label_a: str, label_b: str) -> str:
    """DuckDB text of one chi-square test row over ``src`` (all cells)."""
    return f"""(WITH t AS (SELECT CAST({a} AS VARCHAR) AS a, CAST({b} AS VARCHAR) AS b FROM {src}
                  WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
  c AS (SELECT a, b, count(*) AS o FROM t GROUP BY a, b),
  ra AS (SELECT a, sum(o) AS row FROM c GROUP BY a), cb AS (SELECT b, sum(o) AS col FROM c GROUP BY b),
  g AS (SELECT ra.a, cb.b, row, col, coalesce(c.o, 0) AS o FROM ra CROSS JOIN cb LEFT JOIN c ON c.a = ra.a AND c.b = cb.b),
  s AS (SELECT (SELECT count(*) FROM ra) AS r, (SELECT count(*) FROM cb) AS k, (SELECT sum(o) FROM c) AS n)
  SELECT '{label_a}' AS col_a, '{label_b}' AS col_b,
    CASE WHEN (r - 1) * (k - 1) = 1
         THEN sum(pow(greatest(abs(o - row * col / n) - 0.5, 0), 2) / (row * col / n))
         ELSE sum(pow(o - row * col / n, 2) / (row * col / n)) END AS chi2,
    CAST((r - 1) * (k - 1) AS INTEGER) AS dof, CAST(n AS BIGINT) AS n, r, k
  FROM g, s GROUP BY r, k, n)"""


CHI2_INDEPENDENCE_STATISTICS_SQL = (
    f"WITH {CURRENT_CLAIMS_CTE}, {LABELS_CTE}, j AS (SELECT cc.*, lab.claim_injury_type FROM cc LEFT JOIN lab USING (claim_id)) "
    + " UNION ALL ".join(
        f"SELECT col_a AS feature, col_b AS target, chi2, dof, NULL::DOUBLE AS p_value, n FROM {_sql_chi2('j', a, b, a, b)}"
        for a, b in INDEPENDENCE_PAIRS
    )
)


def cramers_v_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cramer's V between every pair of categorical claim columns."""
    return assoc.cramers_v_matrix(claims(spark, base_dir), CRAMERS_COLUMNS)


CRAMERS_V_MATRIX_SQL = (
    f"WITH {CURRENT_CLAIMS_CTE}, t AS ("
    + " UNION ALL ".join(
        f"SELECT * FROM {_sql_chi2('cc', a, b, a, b)}" for i, a in enumerate(CRAMERS_COLUMNS) for b in CRAMERS_COLUMNS[i + 1:]
    )
    + "), u AS (SELECT col_a, col_b, CASE WHEN least(r, k) > 1 THEN sqrt(chi2 / (n * (least(r, k) - 1))) END AS v FROM t) "
    + "SELECT col_a, col_b, v FROM u UNION ALL SELECT col_b, col_a, v FROM u UNION ALL "
    + " UNION ALL ".join(f"SELECT '{c}', '{c}', 1.0" for c in CRAMERS_COLUMNS)
)


def missing_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tests whether a column being missing depends on the carrier type."""
    cc = claims(spark, base_dir).where(F.col("carrier_type").isNotNull())
    flags = cc.select("carrier_type", *[F.col(c).isNull().cast("string").alias(f"{c}") for c in MISSING_COLUMNS])
    tests = assoc.chi2_tests(flags, [(c, "carrier_type") for c in MISSING_COLUMNS])
    return tests.select(
        F.col("col_a").alias("column_name"), "chi2", "dof", "p_value", (F.col("p_value") < F.lit(0.05)).alias("significant")
    )


MISSING_ASSOCIATION_STATISTICS_SQL = (
    f"WITH {CURRENT_CLAIMS_CTE}, f AS (SELECT carrier_type, "
    + ", ".join(f"CAST({c} IS NULL AS VARCHAR) AS {c}" for c in MISSING_COLUMNS)
    + " FROM cc WHERE carrier_type IS NOT NULL) "
    + " UNION ALL ".join(
        f"SELECT col_a AS column_name, chi2, dof, NULL::DOUBLE AS p_value, NULL::BOOLEAN AS significant "
        f"FROM {_sql_chi2('f', c, 'carrier_type', c, 'carrier_type')}"
        for c in MISSING_COLUMNS
    )
)


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank correlations between numeric claim columns."""
    return assoc.spearman_matrix(claims(spark, base_dir), SPEARMAN_COLUMNS)


def _sql_spearman(a: str, b: str) -> str:
    return f"""(WITH t AS (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM cc WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
  r AS (SELECT rank() OVER (ORDER BY x) - 1 + (count(*) OVER (PARTITION BY x) + 1) / 2.0 AS rx,
               rank() OVER (ORDER BY y) - 1 + (count(*) OVER (PARTITION BY y) + 1) / 2.0 AS ry FROM t)
  SELECT CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
              THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS rho, count(*) AS n FROM r)"""


SPEARMAN_MATRIX_SQL = (
    f"WITH {CURRENT_CLAIMS_CTE}, u AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, * FROM {_sql_spearman(a, b)}"
        for i, a in enumerate(SPEARMAN_COLUMNS) for b in SPEARMAN_COLUMNS[i + 1:]
    )
    + ") SELECT col_a, col_b, rho, n FROM u UNION ALL SELECT col_b, col_a, rho, n FROM u"
)
