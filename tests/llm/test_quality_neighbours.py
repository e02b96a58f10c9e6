"""Quality votes: held-out accuracy on stored labels, and odd rows."""

from __future__ import annotations

import numpy as np

from cairn.llm import queries
from cairn.llm.quality_neighbours import score_documents, vote


def test_held_out_documents_are_told_apart(spark, sf001):
    scored = queries.neighbour_quality(spark, sf001)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_rows(spark):
    # Made up: shouted text is labelled as poor, plain text as good.
    docs = [(i, "read the plain words of a calm text again " * (i % 5 + 1), 1.0) for i in range(20)]
    docs += [(100 + i, "BUY!! NOW!! AND!! HERE!! " * (i % 5 + 1), 1.0) for i in range(20)]
    docs += [(200, None, 1.0), (201, "", 1.0), (202, " \n", 1.0), (203, "é" * 3_000_000, 1.0), (0, docs[0][1], 2.0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1) for i in range(10)] + [(100 + i, 0) for i in range(10)] + [(0, 1), (None, 1), (11, None), (999, 0)],
                                   "id long, label int")
    scores = {}
    for r in score_documents(docs, labels).collect():
        assert scores.setdefault(r.id, r.score) == r.score
    assert all(scores[i] > 0.9 for i in range(20)) and all(scores[100 + i] < 0.1 for i in range(20))
    assert scores[200] == scores[201] == scores[202] == 0.5
    assert 0 <= scores[203] <= 1
    assert {r.score for r in score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert score_documents(docs.limit(0), labels).count() == 0


def test_votes_equal_a_plain_ranking():
    draw = np.random.default_rng(1)
    known, new = draw.normal(size=(40, 4)), draw.normal(size=(9, 4))
    labels = (draw.random(40) < 0.5).astype(float)
    for vector, score in zip(new, vote(new, known, labels)):
        best = sorted(((max(float(vector @ k), 0), label) for k, label in zip(known, labels)), reverse=True)[:7]
        assert np.isclose(score, sum(s**8 * label for s, label in best) / sum(s**8 for s, _ in best))
