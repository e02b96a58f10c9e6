"""Structured Streaming jobs over the claim feed and the outcome feed.

Each job is a streaming aggregation whose state lives in Spark's state
store, checkpointed under the job's folder. Every micro-batch emits the
keys it changed (update mode); ``foreachBatch`` writes them to a folder
named by the batch id, overwriting it if the batch is replayed after a
failure, so a restart resumes from the checkpoint without losing or
double counting rows. The current table is the latest update per key.

Late rows are never dropped: there is no watermark, and the state keeps
one entry per key.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import epoch_micros_ntz, parse_ymd
from cairn.plans.common import CURRENT_CLAIMS_CTE, LABELS_CTE, sql_ymd
from cairn.sources.claims import _version_order, normalise_label
from cairn.sources.tables import CLAIM_OUTCOME_SCHEMA, CLAIM_RECORD_SCHEMA
from cairn.session import job_folder, path_exists


# Every micro-batch commits all partitions of the state, so their number
# follows the size of the files, not how many there are.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, base_dir: str, name: str, schema, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A file stream over the stored table ``name`` with a declared schema."""
    path = os.path.join(base_dir, f"{name}[.]parquet")
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)


def run_to_updates(stream: DataFrame, folder: str, query_name: str) -> str:
    """Runs a streaming aggregation over all available input and stops.
    Returns the folder holding one sub-folder of changed rows per batch."""
    updates = os.path.join(folder, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch={batch_id:012d}"))

    query = (
        stream.writeStream.queryName(query_name).outputMode("update")
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(sink).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return updates


def latest_updates(spark: SparkSession, updates: str, keys: list[str], columns: list[str], schema: str) -> DataFrame:
    """The last emitted row of every key across all batch folders."""
    if not path_exists(spark, updates):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(updates)
    best = rows.groupBy(*keys).agg(F.max(F.struct("batch", *[c for c in columns if c not in keys])).alias("__l"))
    return best.select(*keys, *[F.col(f"__l.{c}").alias(c) for c in columns if c not in keys])


def stream_claim_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current version of every claim from the claim feed read as a stream,
    with the number of records seen for it (repeats included), written as a
    table. Passing the same ``state_dir`` again resumes from its checkpoint."""
    folder = state_dir or job_folder(spark, "claim-ingest")
    src = table_stream(spark, base_dir, "claim_records", CLAIM_RECORD_SCHEMA)
    cols = [f.name for f in CLAIM_RECORD_SCHEMA.fields]
    agg = src.groupBy("claim_id").agg(
        F.max(_version_order(cols, ("loaded_at", "source_file"))).alias("v"), F.count(F.lit(1)).alias("records")
    ).select("claim_id", F.col("v.loaded_at"), F.col("v.source_file"), F.col("v.agreement_reached"), "records")
    updates = run_to_updates(agg, folder, "claim_ingest")
    out_cols = ["claim_id", "loaded_at", "source_file", "agreement_reached", "records"]
    current = latest_updates(spark, updates, ["claim_id"], out_cols,
                             "claim_id long, loaded_at timestamp_ntz, source_file string, agreement_reached int, records long")
    # Each run writes a table of its own, so readers of the last one finish.
    table = os.path.join(folder, f"current-claims-{uuid.uuid4().hex[:12]}")
    current.write.parquet(table)
    return spark.read.parquet(table)


STREAM_CLAIM_INGEST_SQL = f"""WITH {CURRENT_CLAIMS_CTE}, n AS (SELECT claim_id, count(*) AS records FROM claim_records GROUP BY claim_id)
SELECT claim_id, loaded_at, source_file, agreement_reached, records FROM cc JOIN n USING (claim_id)"""


def stream_daily_assemblies(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running count of distinct claims per assembly day; a claim counts
    once per date however often it is repeated or corrected."""
    folder = state_dir or job_folder(spark, "daily-assemblies")
    src = table_stream(spark, base_dir, "claim_records", CLAIM_RECORD_SCHEMA)
    pairs = src.select(parse_ymd("assembly_date").alias("assembly_date"), "claim_id").where(F.col("assembly_date").isNotNull())
    counts = pairs.dropDuplicates(["assembly_date", "claim_id"]).groupBy("assembly_date").agg(F.count(F.lit(1)).alias("claims"))
    updates = run_to_updates(counts, folder, "daily_assemblies")
    return latest_updates(spark, updates, ["assembly_date"], ["assembly_date", "claims"], "assembly_date date, claims long")


STREAM_DAILY_ASSEMBLIES_SQL = f"""WITH p AS (SELECT {sql_ymd('assembly_date')} AS assembly_date, claim_id FROM claim_records)
SELECT assembly_date, count(DISTINCT claim_id) AS claims FROM p WHERE assembly_date IS NOT NULL GROUP BY assembly_date"""


def stream_outcome_class_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Claims per decided injury type from the outcome feed read as a
    stream. The stream keeps each claim's current decision (latest record,
    ties to the smallest label); relabels move the claim between classes."""
    folder = state_dir or job_folder(spark, "outcome-classes")
    src = table_stream(spark, base_dir, "claim_outcomes", CLAIM_OUTCOME_SCHEMA)
    current = src.groupBy("claim_id").agg(
        F.min(F.struct((-epoch_micros_ntz("recorded_at")).alias("neg_at"), normalise_label("claim_injury_type").alias("label"))).alias("l")
    ).select("claim_id", F.col("l.label").alias("claim_injury_type"))
    updates = run_to_updates(current, folder, "outcome_classes")
    per_claim = latest_updates(spark, updates, ["claim_id"], ["claim_id", "claim_injury_type"], "claim_id long, claim_injury_type string")
    return per_claim.groupBy("claim_injury_type").agg(F.count(F.lit(1)).alias("claims"))


STREAM_OUTCOME_CLASS_COUNTS_SQL = f"""WITH {LABELS_CTE}
SELECT claim_injury_type, count(*) AS claims FROM lab GROUP BY claim_injury_type"""
