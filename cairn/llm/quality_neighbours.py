"""Text quality by the votes of similar labelled documents.

A text is described by its words and by its look: runs of three kinds of
characters (small letter, capital, digit, sorts of punctuation, space, line
end) and words that repeat the one before. Term weights are reduced to a few
latent dimensions, fitted on a bounded sample of labelled documents. Every
document is then compared with all labelled vectors by exact cosine, in
blocks, and its nearest labelled documents vote in proportion to a power of
their similarity.

Only the fitted basis and the labelled vectors reach the tasks. Their size
depends on ``BASIS_SAMPLE`` and ``LABELLED_SAMPLE``, not on the corpus.

Texts without any term (null, empty, or nothing but blanks) and texts that
resemble no labelled document get the share of good labels. Labels that are
null or that name no document are ignored; without labels all scores are
one half. Repeated rows are scored alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.stores import stored
from cairn.llm.words import codes_of, text_slices

# Labelled documents that may vote, and those that the basis is fitted on.
# Both are drawn by a hash of their ids.
LABELLED_SAMPLE, BASIS_SAMPLE = 8000, 2000
DIMENSIONS, NEIGHBOURS, SHARPNESS = 32, 7, 8

WORD_PLACES = 1024
# How much words count against the look of a text.
WORD_WEIGHT = 0.5
# Documents compared at once, and bytes of a text looked at in one go.
BLOCK, LOOK_BYTES = 1024, 1 << 20

_KINDS = [b" \t\v\f\r", b"\n", bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), bytes(range(48, 58)),
          b".,;:?", b"!", b"'\"-()", b"|", b"#*$%&<>", b"/\\_=+@^~`[]{}"]
_N_KINDS = len(_KINDS) + 1
LOOKS = _N_KINDS**3
TERMS = LOOKS + 1 + WORD_PLACES


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, _N_KINDS - 1, np.int16)
    for kind, members in enumerate(_KINDS):
        kinds[list(members)] = kind
    return kinds


_KIND = _kind_of_byte()


def term_counts(texts: list[bytes]) -> np.ndarray:
    """One row per text: how often each look, a repeated word and each place
    of words occurs, as the logarithm of one more."""
    out = np.zeros((len(texts), TERMS), np.float32)
    codes, ends = codes_of([t.split() for t in texts])
    for row, text in enumerate(texts):
        for start in range(0, len(text) - 2, LOOK_BYTES):
            kind = _KIND[np.frombuffer(text, np.uint8)[start:start + LOOK_BYTES + 2]]
            looks = (kind[:-2] * _N_KINDS + kind[1:-1]) * _N_KINDS + kind[2:]
            out[row, :LOOKS] += np.bincount(looks, minlength=LOOKS)
        words = codes[ends[row]:ends[row + 1]]
        out[row, LOOKS] = np.count_nonzero(words[1:] == words[:-1])
        out[row, LOOKS + 1:] = np.bincount((words % np.uint64(WORD_PLACES)).astype(np.int64), minlength=WORD_PLACES)
        if not len(words):
            out[row] = 0
    return np.log1p(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    """The rows at length one; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LatentSpace:
    """Weights of the terms and the directions that documents vary in."""

    weights: np.ndarray
    directions: np.ndarray

    @staticmethod
    def fit(counts: np.ndarray, dimensions: int = DIMENSIONS) -> LatentSpace:
        """The leading singular directions of weighted counts, by subspace
        iteration from a fixed start."""
        rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 0.1
        weights = rarity.astype(np.float32)
        weights[LOOKS + 1:] *= WORD_WEIGHT
        rows = _unit(counts * weights)
        basis = np.random.default_rng(0).normal(size=(rows.shape[1], dimensions + 16)).astype(np.float32)
        for _ in range(4):
            basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
        _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
        return LatentSpace(weights, (basis @ turn.T)[:, :dimensions])

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(counts * self.weights @ self.directions)


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The label (0 to 1) that the nearest ``known`` vectors give each."""
    similarity = np.maximum(vectors @ known.T, 0)
    k = min(NEIGHBOURS, len(known))
    nearest = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    weight = np.take_along_axis(similarity, nearest, axis=1).astype(np.float64) ** SHARPNESS
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1), labels.mean())


def _drawn(df: DataFrame, n: int, size: int) -> DataFrame:
    """About ``n`` of the ``size`` rows, by a hash of their ids."""
    share = min(1.0, n / max(1, size))
    return df.where(F.pmod(F.xxhash64("id", F.lit("drawn")), F.lit(1_000_000)) < int(share * 1_000_000))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score``: how likely each document has label 1, learned from
    ``labels`` (``id``, ``label`` 0 or 1)."""
    spark = docs.sparkSession
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    known = _drawn(known, LABELLED_SAMPLE, known.count())
    sample = stored(plain.join(known, "id").dropDuplicates(["id"]), "labelled-texts")
    size = sample.count()
    if not size:
        return plain.select("id", F.lit(0.5).alias("score"))

    def counts(texts: pa.Array) -> pa.Array:
        rows = [r.astype(np.float16).tobytes() for part in text_slices(texts) for r in term_counts(part)]
        return pa.array(rows, pa.binary())

    basis = _drawn(sample, BASIS_SAMPLE, size).orderBy("id").select(F.arrow_udf(counts, "binary")("text").alias("c")).collect()
    space = spark.sparkContext.broadcast(LatentSpace.fit(np.stack([np.frombuffer(r["c"], np.float16) for r in basis]).astype(np.float32)))

    def vectors(texts: pa.Array) -> pa.Array:
        rows = [space.value.vectors(term_counts(part[i:i + BLOCK])) for part in text_slices(texts) for i in range(0, len(part), BLOCK)]
        return pa.array([r.tobytes() for block in rows for r in block], pa.binary())

    voters = sample.orderBy("id").select("label", F.arrow_udf(vectors, "binary")("text").alias("v")).collect()
    table = spark.sparkContext.broadcast((
        np.stack([np.frombuffer(r["v"], np.float32) for r in voters]), np.array([float(r["label"]) for r in voters]),
    ))

    def scores(texts: pa.Array) -> pa.Array:
        found = [vote(space.value.vectors(term_counts(part[i:i + BLOCK])), *table.value)
                 for part in text_slices(texts) for i in range(0, len(part), BLOCK)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return plain.select("id", F.arrow_udf(scores, "double")("text").alias("score"))
