"""The audit of source differences against plain Python arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cairn.llm import source_divergence as sd

SCHEMA = "doc_id long, lang string, source string, text string, value long"


def plainly(rows, least, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in terms]
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = {s: c for (g, s), c in uses.items() if g == lang}
        everywhere = sum(sources.values(), Counter())

        def share(counts, t):
            total = sum(counts[k] for k in kept)
            return 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept))

        for s, counts in sources.items():
            pairs = [(-sum(abs(share(counts, t) - share(c, t)) for t in kept), o) for o, c in sources.items() if o != s]
            terms = [(share(everywhere, t) - share(counts, t), t) for t in kept if counts[t]]
            terms = sorted(x for x in terms if x[0] < 0)[:top]
            for part, found in (("pair", sorted(pairs)), ("term", terms)):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def made_up(n=600, n_sources=7):
    draw = random.Random(5)
    words = ["Ana", "ana", "ÉTÉ", "été", "naïve", "x1y", "don't", "漢字", "the", "The", "of"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(n):
        source = f"s{int(draw.random() ** 2 * n_sources)}"
        text = " ".join(draw.choices(words, weights=[1 / (j + 1) for j in range(len(words))], k=draw.randint(0, 40)))
        rows.append((i, draw.choice(["en", "fr"]), source, text, 7))
    # Groups without any term, nulls, a repeated row and a language of its own.
    rows += [(900, "en", "empty", None, 1), (901, None, None, "alone", 1), (902, None, "b", "", 1), (0, *rows[0][1:])]
    return rows


def found(spark, rows, **options):
    result = sd.source_divergence(spark.createDataFrame(rows, SCHEMA), **options)
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
    return sorted(tuple(r) for r in result.collect())


def test_equals_plain_arithmetic(spark):
    rows = made_up()
    assert found(spark, rows) == plainly(rows, 30, 50)


def test_blocks_of_terms_and_sources_change_nothing(spark, monkeypatch):
    for name, size in {"TERMS_PER_TASK": 5, "SOURCES_PER_BLOCK": 2, "TERMS_PER_PRODUCT": 3, "COUNTED_ENTRIES": 20}.items():
        monkeypatch.setattr(sd, name, size)
    rows = made_up(200)
    assert found(spark, rows, least_documents=3, top_terms=4) == plainly(rows, 3, 4)


def test_no_documents(spark):
    assert found(spark, []) == []
