"""The corpus operators applied to the stored tables.

Each function takes the session and the folder of the stored Parquet
tables and covers its whole table with the operator's defaults.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontamination, mixing, near_duplicates, page_text, pseudonyms, quality, quality_neighbours, repeated_lines, repeated_passages, source_divergence, token_count
from cairn.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether it
    meets the minimal and the prose policy."""
    ledger = quality.quality_ledger(read_table(spark, base_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("minimal-1")).alias("base_failed"), quality.passes("prose-1").alias("kept"), "failed_rules",
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, base_dir, "pages"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document. The tokenizer file is taken
    from the folder that the environment variable TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_count.count_tokens(spark, read_table(spark, base_dir, "documents"), path)


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data. The secret comes
    from the setting ``spark.cairn.pseudonym.key``; without it each call
    draws a new one, so pseudonyms link within one result only."""
    setting = spark.conf.get("spark.cairn.pseudonym.key", None)
    key = setting.encode()[:64] if setting else secrets.token_bytes(32)
    return pseudonyms.pseudonymise_documents(read_table(spark, base_dir, "documents"), key)


def near_duplicates_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=2)
    return groups.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return decontamination.find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_lines_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the documents that matches an earlier line."""
    return repeated_lines.repeated_lines(read_table(spark, base_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that recur, as
    counts and a hash of the words kept."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


# Shares of all tokens that each domain should have after mixing.
TARGET_SHARES = {"good": 0.97, "poor": 0.03, "toxic": 0.0}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select(F.col("doc_id").alias("id"), domain.alias("domain"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text
    reach their target shares."""
    labels = labelled_domains(read_table(spark, base_dir, "labels"))
    return mixing.mix_to_targets(read_table(spark, base_dir, "documents"), labels, TARGET_SHARES).withColumnRenamed("id", "doc_id")


# Documents with this share of votes or more count as good.
GOOD_FROM = 0.3


def neighbour_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document by its labelled neighbours. A fifth of
    the documents, by a checksum of their ids, teaches nothing and so shows
    how well the scores hold on new text."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = quality_neighbours.score_documents(read_table(spark, base_dir, "documents"), labels).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of a language and their typical terms."""
    return source_divergence.source_divergence(read_table(spark, base_dir, "documents"))
