"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cairn.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:] and len(a) == len(b)


def plainly(texts):
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w]) or 0) for w in n)


def found(spark, texts):
    rows = sv.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows.collect())


def made_up_texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(250)]
    words += ["ÉCOLE", "École", "école", "x" * 3000, "x" * 3001, "kettle", "kettles", "kettless"]
    texts = [" ".join(draw.choices(words, weights=[1 / (i % 40 + 1) for i in range(len(words))], k=60)) for _ in range(60)]
    return texts + [None, "", "漢字 don't x2y", "kettles kettle" * 9, "kettle " * 30, "kettless,Kettless;KETTLESS", *["x" * 3000, "x" * 3001] * 4]


def test_equals_comparison_of_all_words(spark):
    texts = made_up_texts()
    expected = plainly(texts)
    assert sum(bool(row[1]) for row in expected) > 30
    assert found(spark, texts) == expected


def test_crowded_lists_meet_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(sv, "TILE_LETTERS", 40)
    texts = made_up_texts()
    assert found(spark, texts) == plainly(texts)


def test_list_search_skips_no_pair():
    draw = random.Random(8)
    for letters in ("ab", "abc", "é漢z"):
        words = sorted({"".join(draw.choices(letters, k=draw.randint(1, 6))) for _ in range(200)})
        lists = np.zeros(len(words), bool)
        lists[[0, len(words) // 3]] = True
        a, b = sv.one_edit_pairs(np.array(words), lists)
        part = np.cumsum(lists)
        expected = {(i, j) for i, x in enumerate(words) for j, y in enumerate(words) if part[i] == part[j] and one_edit(x, y)}
        assert len(a) == len(expected) and set(zip(a.tolist(), b.tolist())) == expected


def test_no_words(spark):
    assert found(spark, []) == []
    assert found(spark, [None, "a bc 123"]) == []
