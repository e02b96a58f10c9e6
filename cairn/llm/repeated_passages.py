"""Passages that occur more than once in the corpus, word for word.

Every window of 35 words whose sequence also starts anywhere else is
repeated, and every word inside such a window goes.

The corpus is split into shards by content. The rarest-hashed run of eight
words in a window is its anchor; equal windows have equal anchors, so all
places where a window can recur meet in one shard. Neighbouring windows
with one anchor travel together as a stretch of text. Stretches whose
anchor occurs nowhere else are unique and stop there. Stretches that are
equal as a whole are folded and counted. Only the rest, texts that share
an anchor but differ, are indexed: each shard builds a compressed
full-text index of them and searches every stretch in it.

An anchor with more different stretches than an index should hold, as
around a passage that a third of all documents quote, has its windows
counted one by one instead, which splits over any number of tasks.

Null texts have no words. Windows are judged on the input, so what is
removed from one document never changes the verdict on another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.full_text_index import TextIndex, repeated_windows
from cairn.llm.membership import likely_members
from cairn.llm.stores import stored
from cairn.llm.words import codes_of, covered, mix, starts_within, text_slices, window_codes

WINDOW_WORDS, ANCHOR_WORDS = 35, 8
PER_WINDOW = WINDOW_WORDS - ANCHOR_WORDS + 1

# Windows of one stretch. Without a loop there are PER_WINDOW at most.
MOST_WINDOWS = 2 * PER_WINDOW

# Words that one index holds, and different stretches of one anchor that
# still go into an index.
SHARD_WORDS, SHARD_STRETCHES = 400_000, 20_000

_FACTOR = 0x9E3779B97F4A7C15


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    out = values
    while span * 2 <= width:
        out = pick(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return pick(out[:-rest], out[rest:]) if rest else out


def text_stretches(codes: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The stretches of texts given by their word codes and bounds."""
    n = len(codes) - WINDOW_WORDS + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("anchor", "code", "first", "last", "loops")}
    runs = window_codes(codes, ANCHOR_WORDS)
    anchors = _slide(runs, PER_WINDOW, np.minimum)
    valid = starts_within(ends, WINDOW_WORDS)
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchors[1:] != anchors[:-1])
    stop = valid.copy()
    stop[:-1] &= ~valid[1:] | (anchors[1:] != anchors[:-1])
    first, last = np.flatnonzero(new), np.flatnonzero(stop)

    # A looping text can keep one anchor for long; it is cut from its start.
    pieces = (last - first) // MOST_WINDOWS + 1
    piece = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first, last = np.repeat(first, pieces) + piece * MOST_WINDOWS, np.repeat(last, pieces)
    last = np.minimum(last, first + MOST_WINDOWS - 1)

    # A stretch may repeat a window inside itself only if its anchor
    # occurs in it twice.
    padded = np.concatenate((np.zeros(PER_WINDOW - 1, np.uint64), anchors, np.zeros(PER_WINDOW - 1, np.uint64)))
    at = np.flatnonzero(_slide(padded, PER_WINDOW, np.maximum) == runs)
    again = np.concatenate(([0], np.cumsum(runs[at][1:] == runs[at][:-1]), [0]))
    again[-1] = again[-2]
    left, right = np.searchsorted(at, first), np.searchsorted(at, last + PER_WINDOW) - 1
    loops = (right > left) & (again[np.maximum(right, 0)] > again[np.minimum(left, len(again) - 1)])

    # Sums of codes times powers of one odd number give each stretch a
    # code that depends on its words and not on its place.
    power = np.full(len(codes) + 1, _FACTOR, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    inverse = np.full(len(codes) + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * power[:-1], dtype=np.uint64)))
    code = mix((sums[last + WINDOW_WORDS] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    return {"anchor": anchors[first].view(np.int64), "code": code.view(np.int64), "first": first, "last": last, "loops": loops.astype(np.int64)}


def stretches(text: str | Column) -> Column:
    """Per stretch of a text: its ``anchor``, the ``code`` of its words,
    the ``first`` and ``last`` window start and whether it ``loops``."""
    fields = ["anchor", "code", "first", "last", "loops"]

    def cut(texts: pa.Array) -> pa.Array:
        parts, ends = [], [0]
        for part in text_slices(texts):
            codes, bounds = codes_of([t.split() for t in part])
            found = text_stretches(codes, bounds)
            owner = np.searchsorted(bounds, found["first"], side="right") - 1
            found["first"], found["last"] = found["first"] - bounds[owner], found["last"] - bounds[owner]
            parts.append(found)
            ends.extend((ends[-1] + np.cumsum(np.bincount(owner, minlength=len(part)))).tolist())
        values = [pa.array(np.concatenate([p[f] for p in parts]) if parts else np.zeros(0, np.int64), pa.int64()) for f in fields]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([v.cast(k) for v, k in zip(values, kinds)], names=fields))

    return F.arrow_udf(cut, "array<struct<anchor long, code long, first int, last int, loops boolean>>")(text)


def _searched(shard: list[tuple[int, int, int, str]]) -> list[list[tuple[int, int]]]:
    """Per stretch (anchor, code, n, words) of a shard, the ranges of its
    windows that occur more than once."""
    words = [x[3].encode().split() for x in shard]
    codes, ends = codes_of(words)
    known, symbols = np.unique(codes, return_inverse=True)
    # Symbol 0 keeps stretches apart.
    text = np.zeros(len(codes) + len(words), np.int64)
    starts = ends[:-1] + np.arange(len(words))
    text[np.arange(len(codes)) + np.repeat(np.arange(len(words)), np.diff(ends))] = symbols + 1
    lasts = starts + np.diff(ends) - WINDOW_WORDS
    single = np.array([x[2] == 1 for x in shard])
    index = TextIndex(text, len(known) + 1)
    again = repeated_windows(index, text, starts[single], lasts[single], WINDOW_WORDS)
    out = []
    for (_, _, n, _), start, last in zip(shard, starts.tolist(), lasts.tolist()):
        if n > 1:
            out.append([(0, last - start)])
            continue
        edge = np.flatnonzero(np.diff(np.concatenate(([False], again[start:last + 1], [False]))))
        out.append(list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist())))
    return out


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Indexes and searches stretches sorted by anchor, as many anchors at
    a time as one index holds."""
    kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))

    def results(shard: list) -> pa.RecordBatch:
        ranges = [[{"a": a, "b": b} for a, b in r] for r in _searched(shard)]
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in shard], pa.int64()), pa.array([x[1] for x in shard], pa.int64()), pa.array(ranges, kind)], names=["anchor", "code", "ranges"]
        )

    shard, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "code", "n", "words"))):
            if size >= SHARD_WORDS and row[0] != shard[-1][0]:
                yield results(shard)
                shard, size = [], 0
            shard.append(row)
            size += row[3].count(" ") + 1
    if shard:
        yield results(shard)


def _words_between(text: str | Column, places: str | Column) -> Column:
    """The words of each stretch (anchor, code, n, first, last) of a text."""
    kind = "array<struct<anchor long, code long, n long, words string>>"

    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, wanted in zip(texts.cast(pa.binary()), lists.to_pylist()):
            words = (text.as_py() or b"").split()
            out.append([{"anchor": w["anchor"], "code": w["code"], "n": w["n"], "words": b" ".join(words[w["first"]:w["last"] + WINDOW_WORDS]).decode()} for w in wanted])
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("code", pa.int64()), ("n", pa.int64()), ("words", pa.string())])))

    return F.arrow_udf(cut, kind)(text, places)


def _counted_windows(found: DataFrame) -> DataFrame:
    """Repeated windows of stretches, by counting every window."""

    def codes(texts: pa.Array) -> pa.Array:
        pairs = []
        for text in texts.cast(pa.binary()).to_pylist():
            words, _ = codes_of([text.split()])
            one, two = window_codes(words, WINDOW_WORDS), window_codes(mix(words), WINDOW_WORDS)
            pairs.append([{"x": x, "y": y} for x, y in zip(one.view(np.int64).tolist(), two.view(np.int64).tolist())])
        return pa.array(pairs, pa.list_(pa.struct([("x", pa.int64()), ("y", pa.int64())])))

    windows = found.select("anchor", "code", "n", F.posexplode(F.arrow_udf(codes, "array<struct<x long, y long>>")("words")).alias("at", "w"))
    repeated = windows.groupBy("w").agg(F.sum("n").alias("total")).where("total > 1").select("w")
    return windows.join(repeated, "w").groupBy("anchor", "code").agg(F.collect_list(F.struct(F.col("at").alias("a"), F.col("at").alias("b"))).alias("ranges"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Per document (``doc``, ``text``) with repeated windows: ``ranges``
    of window starts, each from ``a`` to ``b``."""
    every = stored(docs.select("doc", F.explode(stretches("text")).alias("s")).select("doc", "s.*"), "stretches")
    weight = F.sum(F.when(F.col("loops"), 2).otherwise(1)).alias("n")
    shared = every.groupBy("anchor").agg(weight).where("n > 1").select("anchor")
    every = stored(every.join(shared, "anchor"), "shared-stretches")

    place = F.min(F.struct("doc", "first", "last")).alias("at")
    distinct = every.groupBy("anchor", "code").agg(F.count(F.lit(1)).alias("n"), F.max("loops").alias("loops"), place)
    anchors = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("loops").alias("any_loop"))
    distinct = stored(distinct.join(anchors, "anchor"), "distinct-stretches")
    whole = distinct.where("kinds = 1 AND n > 1").select("anchor", "code", F.array(F.struct(F.lit(0).alias("a"), (F.col("at.last") - F.col("at.first")).alias("b"))).alias("ranges"))

    mixed = distinct.where("kinds > 1 OR (n = 1 AND any_loop)")
    wanted = mixed.groupBy(F.col("at.doc").alias("doc")).agg(F.collect_list(F.struct("anchor", "code", "n", "at.first", "at.last")).alias("wanted"))
    texts = likely_members(docs, wanted, "doc").join(wanted, "doc")
    found = stored(texts.select(F.explode(_words_between("text", "wanted")).alias("w")).select("w.*"), "stretch-texts")
    crowded = mixed.where(F.col("kinds") > SHARD_STRETCHES).select("anchor").distinct()
    indexed = found.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    searched = indexed.mapInArrow(search_shards, "anchor long, code long, ranges array<struct<a int, b int>>")
    ranges = whole.unionByName(searched).unionByName(_counted_windows(found.join(crowded, "anchor", "left_semi")))

    moved = F.transform("ranges", lambda r: F.struct((r["a"] + F.col("first")).alias("a"), (r["b"] + F.col("first")).alias("b")))
    hits = every.join(ranges.where(F.size("ranges") > 0), ["anchor", "code"]).select("doc", moved.alias("ranges"))
    return hits.groupBy("doc").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def _kept(text: str | Column, ranges: str | Column) -> Column:
    def remove(texts: pa.Array, lists: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, found in zip(texts.cast(pa.binary()), lists):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if found.as_py():
                starts = np.unique(np.concatenate([np.arange(r["a"], r["b"] + 1) for r in found.as_py()]))
                gone = covered(starts, WINDOW_WORDS, len(words))
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], names=["n_words", "n_removed", "text"])

    return F.arrow_udf(remove, "n_words long, n_removed long, text string")(text, ranges)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the words kept, joined by one space. Ids must not repeat."""
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    joined = docs.join(repeated_ranges(docs), "doc", "left")
    return joined.select("doc", _kept("text", "ranges").alias("k")).select(F.col("doc").alias("doc_id"), "k.n_words", "k.n_removed", "k.text")
