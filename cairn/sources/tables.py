"""Reading the stored tables and the raw claim batch files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The claim feed as the assembly batches deliver it, in file column order.
CLAIM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("accident_date", T.StringType()),
        T.StructField("assembly_date", T.StringType()),
        T.StructField("c2_date", T.StringType()),
        T.StructField("c3_date", T.StringType()),
        T.StructField("first_hearing_date", T.StringType()),
        T.StructField("age_at_injury", T.IntegerType()),
        T.StructField("birth_year", T.DoubleType()),
        T.StructField("average_weekly_wage", T.DoubleType()),
        T.StructField("ime4_count", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("attorney", T.StringType()),
        T.StructField("alt_dispute", T.StringType()),
        T.StructField("covid_indicator", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("carrier_type", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("medical_fee_region", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("industry_code", T.IntegerType()),
        T.StructField("industry_desc", T.StringType()),
        T.StructField("cause_code", T.IntegerType()),
        T.StructField("cause_desc", T.StringType()),
        T.StructField("nature_code", T.IntegerType()),
        T.StructField("nature_desc", T.StringType()),
        T.StructField("body_part_code", T.IntegerType()),
        T.StructField("body_part_desc", T.StringType()),
        T.StructField("agreement_reached", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CLAIM_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("claim_injury_type", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


# What the files themselves hold; the rest is known from the load.
CSV_COLUMNS = [f for f in CLAIM_RECORD_SCHEMA.fields if f.name not in ("loaded_at", "source_file")]


def read_claim_csv(spark: SparkSession, path: str) -> DataFrame:
    """Claim batch files in CSV with a header, read by the declared schema.

    ``source_file`` and ``loaded_at`` come from the file's name and time. A
    line that does not fit the schema keeps its text in ``malformed`` (null
    for all others) instead of failing the load.
    """
    schema = T.StructType([*CSV_COLUMNS, T.StructField("malformed", T.StringType())])
    lines = (
        spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", False)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "malformed").csv(path)
    )
    return lines.select(
        *[f.name for f in CSV_COLUMNS], F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("_metadata.file_name").alias("source_file"), "malformed",
    )
