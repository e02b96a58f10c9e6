"""Operators that compare documents with each other, against brute-force
versions on small corpora that the tests draw at random."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import components, decontamination, full_text_index, mixing, near_duplicates, repeated_lines, repeated_passages


def _corpus(seed: int) -> list[tuple[int, str | None]]:
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    line = lambda: " ".join(draw.choices(vocabulary, k=draw.choice([2, 6, 12, 30])))
    base = ["\n".join(line() for _ in range(6)) for _ in range(40)]
    texts: list[str | None] = list(base)
    for text in base[:12]:
        for _ in range(4):
            words = text.split(" ")
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    quoted = " ".join(draw.choices(vocabulary, k=50))
    texts += [f"{line()} {quoted} {line()}" for _ in range(8)] + ["go round " * 60, base[0], base[0], None, "", "one", "one", " \n "]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module", params=[1, 2])
def corpus(request):
    return _corpus(request.param)


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, 0) for i, t in corpus], "doc_id long, text string, component_id int")


def _root(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


@pytest.mark.parametrize("tile", [near_duplicates.TILE_SHINGLES, 700])
def test_near_duplicate_groups(docs, corpus, tile, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    sets = {}
    for i, text in corpus:
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    parent = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = _root(parent, a), _root(parent, b)
                parent[max(x, y)] = min(x, y)
    rows = near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), _root(parent, i)) for i, s in sets.items()}


def test_chain_of_edits_in_one_bucket(spark):
    """Each text is near its neighbours only, so one drawn member links few."""
    words = [f"w{i}" for i in range(260)]
    texts = [(i, " ".join(words[3 * i:3 * i + 60])) for i in range(40)]
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (102, 102)]
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {**{i: 0 for i in range(1, 41)}, 101: 100}


@pytest.mark.parametrize("lines_a_tile, words_a_tile, candidates", [(repeated_lines.TILE_LINES, repeated_lines.TILE_WORDS, repeated_lines.CANDIDATES), (4, 30, 1)])
def test_repeated_lines(docs, corpus, lines_a_tile, words_a_tile, candidates, monkeypatch):
    monkeypatch.setattr(repeated_lines, "TILE_LINES", lines_a_tile)
    monkeypatch.setattr(repeated_lines, "TILE_WORDS", words_a_tile)
    monkeypatch.setattr(repeated_lines, "CANDIDATES", candidates)
    lines = [((i, k), set(x.split())) for i, t in corpus for k, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[1]]
    expected = {at for n, (at, s) in enumerate(lines) if any(5 * len(s & o) >= 4 * len(s | o) for _, o in lines[:n])}
    rows = repeated_lines.repeated_lines(docs).collect()
    assert {(r["doc_id"], r["line"]) for r in rows} == expected and len(rows) == len(expected)


def test_lines_whose_first_candidates_fail(spark, monkeypatch):
    """Lines a little too different come before the one that matches."""
    monkeypatch.setattr(repeated_lines, "TILE_WORDS", 100)
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words[:17] + [f"x{i}{k}" for k in range(3)]) for i in range(9)]
    frame = spark.createDataFrame(list(enumerate([*texts, " ".join(words), " ".join(words[:19])])), "doc long, text string")
    lines = frame.selectExpr("doc", "0 AS line", "20 AS size", "7 AS word")
    found = repeated_lines._matches_of(lines.where("doc >= 8").select("doc", "line"), lines, frame).collect()
    assert {r["doc"]: r["first_doc"] for r in found} == {10: 9}


def test_undecided_lines_are_compared_with_likely_ones_only(spark):
    """Lines that share a word but differ in most others need no full sets."""
    texts = [" ".join(["shared", *(f"w{i}-{k}" for k in range(19))]) for i in range(30)]
    texts += [" ".join(["shared", *(f"v{k}" for k in range(n))]) for n in (19, 18)]
    rank = spark.sparkContext.broadcast(np.zeros(repeated_lines.COUNTED_PLACES, np.uint64))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    lines = frame.select("doc", F.explode(repeated_lines.line_sets("text", rank)).alias("l")).select("doc", "l.*")
    # One word for all, as if each line began with the shared one.
    words = lines.select("doc", "line", "map1", "map2", "size", F.lit(0).alias("place"), F.lit(7).alias("word"))
    found = repeated_lines._open_words(lines.where("doc >= 20").select("doc", "line"), words)
    assert {r["doc"] for r in found.collect()} == {30, 31}


def test_short_repeated_lines(spark):
    texts = ["All rights reserved.\n\n版权所有\na b c d\none two three", "版权所有\n \nreserved. All rights\none two four\nd c b a e", "a b c x\nAll rights\n\n版权"]
    rows = repeated_lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {tuple(r) for r in rows} == {(1, 0, 0, 2), (1, 2, 0, 0), (1, 4, 0, 3)}


@pytest.mark.parametrize("crowd", [repeated_passages.SHARD_STRETCHES, 1])
def test_repeated_passages(docs, corpus, crowd, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", crowd)
    words = {i: (t or "").split() for i, t in corpus}
    seen: dict[tuple, int] = {}
    windows = {i: [tuple(w[k:k + 35]) for k in range(len(w) - 34)] for i, w in words.items()}
    for found in windows.values():
        for w in found:
            seen[w] = seen.get(w, 0) + 1
    expected = {}
    for i, w in words.items():
        gone = {j for k, x in enumerate(windows[i]) if seen[x] > 1 for j in range(k, k + 35)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    rows = repeated_passages.without_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == expected


def test_index_finds_every_repeated_window():
    text = np.append(np.random.default_rng(3).integers(1, 4, 300), 0)
    index = full_text_index.TextIndex(text, 4)
    marks = full_text_index.repeated_windows(index, text, np.array([0]), np.array([294]), 6)
    windows = [tuple(text[i:i + 6]) for i in range(295)]
    assert marks[:295].tolist() == [windows.count(w) > 1 for w in windows]


def test_alignment_score_of_edited_copies():
    item = np.arange(20, dtype=np.uint64)
    around = np.arange(100, 110, dtype=np.uint64)
    assert decontamination.align(item, np.concatenate((around, item, around))) == 40
    assert decontamination.align(item, np.concatenate((item[:10], around[:1], item[10:]))) == 39
    assert decontamination.align(item, around) == 0


def test_benchmark_items_are_found(spark):
    draw = random.Random(5)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(vocabulary, k=30))) for i in range(10)] + [(90, None), (91, "too short")]
    text = lambda k: " ".join(draw.choices(vocabulary, k=k))
    edited = items[1][1].split()
    edited[5:7], edited[20] = ["x"], "y"
    rows = [(0, f"{text(50)} {items[0][1].upper()}, {text(50)}"), (1, f"{text(20)} {' '.join(edited)}"), (2, text(300)), (3, None), (4, "")]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 1)}


@pytest.mark.parametrize("block", [decontamination.BLOCK_WORDS, 40])
def test_many_copies_with_the_same_edits_are_found(spark, block, monkeypatch):
    """What is left of the item becomes frequent with its copies, while
    the words that they replace stay rare."""
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    draw = random.Random(6)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [(f"item {i}", " ".join(draw.choices(vocabulary, k=30))) for i in range(3)]
    words = items[1][1].split()
    edited = [w if i % 4 or i > 20 else "x" for i, w in enumerate(words)]
    every_third = [w if i % 3 else "y" for i, w in enumerate(words)]
    around = lambda middle: " ".join([*draw.choices(vocabulary, k=40), *middle, *draw.choices(vocabulary, k=40)])
    copies = [(i, around(edited)) for i in range(60)] + [(60, around(every_third))]
    rows = copies + [(100 + k, " ".join(words[k:k + 3])) for k in range(28)]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, "item 1") for i, _ in copies}


def test_items_in_scripts_without_spaces(spark):
    items = [(1, "长江流经哪些省份最后注入哪个海?"), (2, "北京市"), (3, "แม่น้ำสายใดยาวที่สุดในประเทศ")]
    rows = [(0, "问题:长江流经哪些省份,最后注入哪个海?答案在下面。"), (1, "长江流经哪几个省份最后注入哪片海"), (2, "我们昨天在北京市吃了晚饭"), (3, "ถาม แม่น้ำสายใดยาวที่สุดในประเทศ ตอบ"), (4, "no such text")]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 1), (1, 1), (3, 3)}


def test_item_search_matches_full_alignment():
    """Against aligning every item with the whole text, in texts of few
    different words, where most pairs are shared."""
    draw = random.Random(7)
    vocabulary = [b"w%d" % i for i in range(25)]
    texts = [draw.choices(vocabulary, k=draw.randrange(3, 25)) for _ in range(60)]
    items = decontamination.index_items(list(range(60)), texts)
    for _ in range(20):
        text = draw.choices(vocabulary + [b"other"] * 20, k=150)
        numbers = decontamination.numbered(text, items.vocabulary)
        scores = {i: decontamination.align(decontamination.numbered(t, items.vocabulary), numbers) / (2 * len(t)) for i, t in enumerate(texts)}
        assert decontamination.items_in(text, items, 0.55) == {i: s for i, s in scores.items() if s >= 0.55}


def test_rates_reach_the_targets(spark):
    rows = [(i, 100, [0.9, 0.1] if i % 4 else [0.05, 0.95]) for i in range(400)]
    posteriors = spark.createDataFrame(rows, "id long, n_tokens long, posterior array<double>")
    steps = mixing.fit_rates(posteriors, [0.9, 0.1])
    rated = posteriors.withColumn("rate", mixing.rate_after(steps))
    good = sum(r["n_tokens"] * r["rate"] * r["posterior"][0] for r in rated.collect()) / 40_000
    assert abs(good - 0.9) < 0.01
    assert rated.where("rate < 0").count() == 0


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_lines.repeated_lines(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert decontamination.find_benchmark_items(none, items).count() == 0
