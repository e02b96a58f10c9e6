"""The stages from raw documents to a training corpus. All texts, ids and
labels are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cairn.llm import mixing, repeated_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate string, component_id int"


def _texts() -> list[str]:
    draw = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("lo", "mi", "ka", "ter", "su", "ne") for b in ("ra", "den", "po", "lis", "mo", "ga", "ru")]
    line = lambda: " ".join(draw.choices(vocabulary, k=14)).capitalize() + "."
    return ["\n".join(line() for _ in range(6)) for _ in range(30)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


def _store(spark, folder, docs, labels, items) -> str:
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def _row(i, text):
    return (i, text, None, None, None, "own", 7)


def test_every_stage_takes_effect(spark, tmp_path, texts):
    item = "which of these seven rivers reaches the northern sea before it meets the old canal at last"
    shared = texts[0].split("\n")[2]
    docs = [_row(i, t) for i, t in enumerate(texts)] + [
        _row(100, "too short"), _row(101, None), _row(102, ""),
        _row(103, texts[3] + "\n" + texts[4]),
        _row(104, texts[5].replace("Lora", "lora")),
        _row(105, "\n".join(reversed(_texts()[6].replace("ra", "re").split("\n"))) + f"\n{item} one"),
        _row(106, f"{shared}\n" + "\n".join(x.replace("mo", "ma").replace("den", "dan").replace("po", "pa").replace("ga", "gu") for x in texts[7].split("\n"))),
        _row(None, texts[8].replace("lis", "las")),
    ]
    folder = _store(spark, tmp_path, docs, [(i, 1, 0) for i in range(20)] + [(None, 1, 1), (5, None, None)], [(1, item), (2, None)])
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(30)) <= set(rows)
    assert not {100, 101, 102, 103, 104, 105} & set(rows)
    assert rows[0]["text"] == texts[0] and shared not in rows[106]["text"]
    assert rows[106]["n_chars"] == len(rows[106]["text"]) and rows[0]["component_id"] == 7
    assert all(r["copies"] >= 1 for i, r in rows.items() if i is not None)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_empty_tables(spark, tmp_path, stage):
    folder = _store(spark, tmp_path, [], [], [])
    out = stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert set(SCHEMA.split()[::2]) <= set(out.columns)
    assert out.count() == 0


@pytest.mark.parametrize("labels, posterior", [([], [0.5, 0.5]), ([(1, "good"), (2, None)], [1.0, 0.0])])
def test_mixing_without_a_choice_of_domains(spark, texts, labels, posterior):
    docs = spark.createDataFrame(list(enumerate(texts[:4])) + [(9, None)], "doc_id long, text string")
    rows = mixing.mix_to_targets(docs, spark.createDataFrame(labels, "id long, domain string"), {"good": 1.0, "toxic": 0.0}).collect()
    assert len(rows) == 5 and all(r["posterior"] == posterior and abs(r["rate"] - 1) < 1e-6 and r["copies"] == 1 for r in rows)


def test_rows_that_share_an_id_lose_their_own_lines_only(spark):
    rows = [(1, "a b c d e\nf g h i j"), (7, "a b c d e\nonly in this row x"), (7, "another row y z\na b c d e"), (7, "p q r s t\nu v w x y"), (None, "a b c d e"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(r["text"] for r in repeated_lines.without_repeated_lines(docs).where("text IS NOT NULL").collect())
    assert left == sorted(["a b c d e\nf g h i j", "only in this row x", "another row y z", "p q r s t\nu v w x y", "a b c d e"])
    assert {(r["doc_id"], r["first_doc"]) for r in repeated_lines.repeated_lines(docs).collect()} == {(7, 1)}


def test_ids_may_be_strings(spark):
    docs = spark.createDataFrame([("b", "one two three\nfour"), ("a", "three two one")], "key string, body string")
    assert [tuple(r) for r in repeated_lines.repeated_lines(docs, "key", "body").collect()] == [("b", 0, "a", 0)]
