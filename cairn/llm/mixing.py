"""Mixing documents so that soft domains reach target weights.

A classifier learned from labelled documents gives every document a
posterior over domains. A document counts for each domain by its tokens
times that posterior. Each document then gets a rate, the number of times
it should be seen, such that the expected tokens per domain come as near
to the targets as rates between zero and a limit allow.

The rates solve a least-squares problem by projected gradient steps. The
residual is weighted by the inverse of the domains' second moments, so
small domains converge as fast as large ones. Only sums over documents,
one number per domain, leave the executors; each step is replayed on the
stored posteriors, so there is no state to lose.

Null and empty texts have no tokens and keep the rate of their posterior.
Labels whose document or domain is null are ignored. Where the labelled
documents know one domain only, all documents belong to it; without any,
they belong to all domains alike and keep their rate.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.stores import stored
from cairn.llm.words import WORD_SEPARATORS

# Words that the classifier looks at: those whose share of documents
# differs most between domains, in at least so many labelled documents.
TELLING_WORDS, LEAST_DOCUMENTS = 2048, 5

# The classifier learns from at most about so many labelled documents,
# drawn by a hash of their ids.
LABELLED_SAMPLE = 20_000

# Times a document may be seen; more repeats teach a model little.
MOST_REPEATS = 4.0
STEPS, TOLERANCE = 30, 1e-4


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_SEPARATORS))


def labelled_words(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """The word lists (``words``) of documents in ``labels`` (``id``,
    ``domain``), each with the place of its domain as ``label``."""
    classes = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labels.where("id IS NOT NULL").select("id", classes.cast("double").alias("label")).where("label >= 0").dropDuplicates(["id"])
    share = min(1.0, LABELLED_SAMPLE / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = docs.join(drawn, "id").select("label", _words(F.col("text")).alias("words"))
    return stored(training, "labelled-words")


def fit_domains(training: DataFrame, k: int) -> PipelineModel:
    """A classifier of word lists into ``k`` domains."""
    vector = CountVectorizerModel.from_vocabulary(telling_words(training, k), inputCol="words", outputCol="features")
    vector = vector.setBinary(True)
    features = vector.transform(training).select("label", "features")
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=2e-4).fit(features)
    return PipelineModel([vector, model])


def telling_words(training: DataFrame, k: int) -> list[str]:
    """The words with the highest chi-square between their presence and
    the ``label``, one of ``k``."""
    sizes = dict(training.groupBy("label").count().collect())
    total = max(1, sum(sizes.values()))
    presence = training.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("label") == i).alias(f"n{i}") for i in range(k)]
    ).where(F.col("n") >= LEAST_DOCUMENTS)
    share, score = F.col("n") / total, F.lit(0.0)
    for i in range(k):
        if size := sizes.get(float(i), 0):
            score = score + size * F.pow(F.col(f"n{i}") / size - share, 2)
    best = presence.orderBy(F.desc(score / (share * (1 - share) + 1e-9)), "word").limit(TELLING_WORDS)
    return [r["word"] for r in best.select("word").collect()] or [""]


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """Per document (``id``, ``text``) its ``n_tokens`` and ``posterior``,
    an array in the order of ``domains``."""
    worded = docs.select("id", _words(F.col("text")).alias("words"))
    k, training = len(domains), labelled_words(docs, labels, domains)
    known = [int(r["label"]) for r in training.select("label").distinct().collect()]
    if len(known) > 1:
        worded = fit_domains(training, k).transform(worded)
        # The classifier ends with the last domain that has a label.
        posterior = F.concat(vector_to_array("probability"), F.array(*[F.lit(0.0)] * (k - 1 - max(known))).cast("array<double>"))
    else:
        posterior = F.array(*[F.lit(float(i in known) if known else 1 / k) for i in range(k)])
    return worded.select("id", F.size("words").cast("long").alias("n_tokens"), posterior.alias("posterior"))


def _dot(posterior: str, weights: list[float]) -> Column:
    total = F.lit(0.0)
    for i, weight in enumerate(weights):
        total = total + F.col(posterior)[i] * F.lit(float(weight))
    return total


def fit_rates(posteriors: DataFrame, targets: list[float], total: float | None = None, most: float = MOST_REPEATS) -> list[list[float]]:
    """Gradient steps, one weight per domain each, that lead every rate
    from 1 to the solution. ``targets`` are shares of ``total`` tokens (by
    default those of the documents)."""
    k = len(targets)
    moments = [F.sum(F.col("n_tokens") * F.col("posterior")[i] * F.col("posterior")[j]) for i in range(k) for j in range(k)]
    size, *second = posteriors.agg(F.sum("n_tokens"), *moments).first()
    if not size:
        return []
    wanted = np.array(targets) * (total or size)
    whiten = np.linalg.pinv(np.array(second, float).reshape(k, k) / size, rcond=1e-9)
    steps: list[list[float]] = []
    before = np.inf
    while len(steps) < STEPS:
        rate = rate_after(steps, most)
        reached = posteriors.agg(*[F.sum(F.col("n_tokens") * rate * F.col("posterior")[i]) for i in range(k)]).first()
        gap = (wanted - np.array(reached, float)) / size
        distance = float(gap @ whiten @ gap)
        if distance < TOLERANCE**2 or before - distance < TOLERANCE * before:
            break
        before = distance
        steps.append((whiten @ gap).tolist())
    return steps


def rate_after(steps: list[list[float]], most: float = MOST_REPEATS) -> Column:
    """The rate that the steps give a document, from its posterior."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.array(*[_dot("posterior", step) for step in steps])
    return F.aggregate(moves, rate, lambda r, move: F.least(F.greatest(r + move, F.lit(0.0)), F.lit(most)))


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id``, ``n_tokens``, ``posterior`` by domain in the
    order of ``targets``, its ``rate`` and ``copies``, the whole number of
    times to use it. Copies match the rate on average and depend on the id
    alone, so every run draws alike."""
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    posteriors = stored(domain_posteriors(plain, labels, list(targets)), "posteriors")
    rated = posteriors.withColumn("rate", rate_after(fit_rates(posteriors, list(targets.values()))))
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("long"))
