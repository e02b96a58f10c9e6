"""From raw documents to a training corpus, in five stages.

Poor documents go first, then lines and whole documents that repeat, then
documents that hold benchmark items. The last stage decides how often each
document is used, which removes toxic text. Every stage works on all
documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.decontamination import keep_documents_without_items
from cairn.llm.mixing import mix_to_targets
from cairn.llm.near_duplicates import keep_one_of_each_group
from cairn.llm.quality import keep_good_documents
from cairn.llm.queries import labelled_domains
from cairn.llm.repeated_lines import without_repeated_lines
from cairn.llm.stores import stored
from cairn.sources.tables import read_table

# Poor text is gone by the time of mixing, which then weighs two domains.
TARGET_SHARES = {"good": 1.0, "toxic": 0.0}


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_documents_without_items(docs, read_table(spark, base_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents to use, with ``rate`` and the number of ``copies``,
    which replace columns of these names. Rows that share an id get the
    lowest of their rates; rows without an id stay, without a rate."""
    labels = labelled_domains(read_table(spark, base_dir, "labels"))
    rates = mix_to_targets(docs, labels, TARGET_SHARES).groupBy(F.col("id").alias("doc_id")).agg(F.min("rate").alias("rate"), F.min("copies").alias("copies"))
    return docs.drop("rate", "copies").join(rates, "doc_id", "left").where("copies IS NULL OR copies > 0")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training corpus made from the stored documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
