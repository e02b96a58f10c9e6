"""Groups of near-duplicate documents by MinHash.

A document is the set of its word shingles. Its signature holds the
minima of many universal hash functions; documents that agree on a whole
band of minima become candidates. A candidate pair is first judged by its
signatures and then confirmed on the full sets, and confirmed links are
joined into components.

Documents with equal sets are folded into one before anything is compared.
In a bucket of many, members are compared with one member at a time and
only while they belong to different components, so a group of thousands of
copies costs a few comparisons each, not one for every pair. The pairs that
stay open are all tried, so no link between components is lost: a bucket is
cut into tiles of bounded size, whose tasks hold the full sets and return
links only.

Null and empty texts have no shingles and link with nothing. A document
with fewer words than a shingle is one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.membership import likely_members
from cairn.llm.stores import stored
from cairn.llm.words import codes_of, mix, text_slices, window_codes

# 32 bands of 4 minima: a pair of similarity 0.8 shares no band once in
# 20 million pairs.
BANDS, BAND_MINIMA = 32, 4
MINIMA = BANDS * BAND_MINIMA

# A signature estimate of a pair at 0.8 falls below 0.6 once in 10 million.
ESTIMATE_MARGIN = 0.2

# Open pairs per bucket member up to which all are tried at once. Beyond
# it, members are compared with a drawn one while that halves the pairs.
OPEN_PAIRS_PER_MEMBER = 8

# Shingles on either side of a tile, which a task holds in memory.
TILE_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = (_RANDOM.integers(0, 1 << 32, (MINIMA, 1), np.uint64).astype(np.uint32) | np.uint32(1))
_SHIFTS = _RANDOM.integers(0, 1 << 32, (MINIMA, 1), np.uint64).astype(np.uint32)


def shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit codes of each text's shingles, with the
    letters A to Z in lower case."""
    codes, ends = codes_of([t.lower().split() for t in texts])
    runs = window_codes(codes, length)
    out = []
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= length:
            out.append(np.unique(runs[start:end - length + 1]))
        elif end > start:
            out.append(window_codes(codes[start:end], int(end - start)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of a non-empty set under the universal hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at:at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def signatures(text: str | Column, length: int) -> Column:
    """A struct of ``n_shingles``, a 128-bit code of the whole set and the
    minima (null for an empty set)."""

    def sign(texts: pa.Array) -> pa.Array:
        sizes, first, second, minima = [], [], [], []
        for part in text_slices(texts):
            for s in shingle_sets(part, length):
                sizes.append(len(s))
                first.append(int(np.sum(s, dtype=np.uint64).view(np.int64)))
                second.append(int(np.sum(mix(s ^ np.uint64(0xA0761D6478BD642F)), dtype=np.uint64).view(np.int64)))
                minima.append(signature(s).view(np.int32) if len(s) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(minima, pa.list_(pa.int32()))],
            names=["n_shingles", "code1", "code2", "minima"],
        )

    return F.arrow_udf(sign, "n_shingles long, code1 long, code2 long, minima array<int>")(text)


def similar(a: str | Column, b: str | Column, length: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts overlap by ``percent``
    of their union."""

    def confirm(left: pa.Array, right: pa.Array) -> pa.Array:
        out, known = [], (None, None)
        for x, y in zip(left.cast(pa.binary()), right.cast(pa.binary())):
            x, y = x.as_py() or b"", y.as_py() or b""
            if known[0] != x:
                known = (x, shingle_sets([x], length)[0])
            one, two = known[1], shingle_sets([y], length)[0]
            both = len(np.intersect1d(one, two, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(one) + len(two) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(confirm, "boolean")(a, b)


def _confirmed(pairs: DataFrame, signed: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) that pass the signature estimate and the full sets."""
    one = signed.select(F.col("id").alias("a"), F.col("minima").alias("ma"))
    two = signed.select(F.col("id").alias("b"), F.col("minima").alias("mb"))
    agree = F.aggregate(F.zip_with("ma", "mb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    likely = stored(pairs.join(one, "a").join(two, "b").where(agree >= (percent / 100 - ESTIMATE_MARGIN) * MINIMA).select("a", "b"), "likely-pairs")
    needed = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stored(likely_members(docs, needed, "id").join(needed, "id"), "compared-texts")
    return (
        likely.join(texts.select(F.col("id").alias("b"), F.col("text").alias("tb")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("ta")), "a")
        .where(similar("ta", "tb", length, percent)).select("a", "b")
    )


def shingles(text: str | Column, length: int) -> Column:
    """The sorted codes of the text's shingles."""

    def codes(texts: pa.Array) -> pa.Array:
        sets = [s.view(np.int64) for part in text_slices(texts) for s in shingle_sets(part, length)]
        ends = np.cumsum([0, *map(len, sets)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets) if sets else [], pa.int64()))

    return F.arrow_udf(codes, "array<long>")(text)


def tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join the components of a tile: each row marked
    ``probe`` is compared with all rows marked ``target`` outside its
    component, first by signature and then by the full set."""
    tile = tile.filter(pc.greater(pc.list_value_length(tile["shingles"]), 0)).sort_by([("target", "descending"), ("id", "ascending")]).combine_chunks()
    ids, component, small, probe, target = (tile[c].to_numpy() for c in ("id", "component", "small", "probe", "target"))
    targets = int(target.sum())
    if not len(ids):
        return pa.table({"a": tile["id"], "b": tile["id"]})
    sketch = tile["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), MINIMA)
    size = tile["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    values, codes = np.unique(tile["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    start = np.cumsum(size) - size
    theirs = codes[:int(size[:targets].sum())]
    mine = np.zeros(len(values), np.uint8)
    component, a, b = component.copy(), [], []
    for x in np.flatnonzero(probe) if targets else []:
        # Two small components meet twice; the smaller id asks.
        asked = (component[:targets] != component[x]) & (~small[:targets] | (ids[:targets] > ids[x]))
        asked &= 100 * np.minimum(size[:targets], size[x]) >= percent * np.maximum(size[:targets], size[x])
        asked = np.flatnonzero(asked)
        asked = asked[np.count_nonzero(sketch[asked] == sketch[x], axis=1) >= (percent / 100 - ESTIMATE_MARGIN) * MINIMA]
        if not len(asked):
            continue
        own = codes[start[x]:start[x] + size[x]]
        mine[own] = 1
        both = np.add.reduceat(mine[theirs], start[:targets], dtype=np.int64)[asked]
        mine[own] = 0
        linked = asked[100 * both >= percent * (size[x] + size[asked] - both)]
        for y in linked[np.unique(component[linked], return_index=True)[1]]:
            a.append(ids[x])
            b.append(ids[y])
            component[component == component[y]] = component[x]
    return pa.table({"a": pa.array(a, tile["id"].type), "b": pa.array(b, tile["id"].type)})


def _links_between(inside: DataFrame, signed: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) between the components that meet in a bucket, for
    ``inside`` (bucket, id, component). The largest component of a bucket
    is not compared with itself."""
    sketch = F.transform("minima", lambda m: m.bitwiseAND(127).cast("tinyint")).alias("sketch")
    inside = stored(inside.join(signed.select("id", "n_shingles"), "id"), "open-members")
    parts = inside.groupBy("bucket", "component").agg(F.sum("n_shingles").alias("volume"))
    cuts = parts.groupBy("bucket").agg(F.max_by("component", F.struct("volume", "component")).alias("main"), F.sum("volume").alias("whole"), F.max("volume").alias("most"))
    cuts = cuts.select("bucket", "main", F.ceil((F.col("whole") - F.col("most")) / TILE_SHINGLES).alias("rows"), F.ceil(F.col("whole") / TILE_SHINGLES).alias("columns"))
    dealt = inside.join(cuts, "bucket").withColumn("small", F.col("component") != F.col("main"))
    dealt = dealt.withColumn("row", F.pmod(F.xxhash64("id"), "rows")).withColumn("column", F.pmod(F.xxhash64("id", F.lit(1)), "columns"))
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda c: F.struct(F.col("row").alias("r"), c.alias("c")))
    down = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda r: F.struct(r.alias("r"), F.col("column").alias("c")))
    tiles = dealt.withColumn("t", F.explode(F.when(F.col("small"), F.array_union(across, down)).otherwise(down))).select(
        F.xxhash64("bucket", "t.r", "t.c").alias("tile"), "id", "component", "small",
        (F.col("small") & (F.col("t.r") == F.col("row"))).alias("probe"), (F.col("t.c") == F.col("column")).alias("target"),
    )
    needed = inside.select("id").distinct()
    sets = likely_members(docs, needed, "id").join(needed, "id").select("id", shingles("text", length).alias("shingles"))
    full = tiles.join(sets.join(signed.select("id", sketch), "id"), "id")
    kind = docs.schema["id"].dataType.simpleString()
    return stored(full.groupBy("tile").applyInArrow(lambda tile: tile_links(tile, percent), f"a {kind}, b {kind}").distinct(), "links")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Per document: ``id``, ``n_shingles``, ``component_id`` (the smallest
    id that it reaches over links) and ``kept`` (it is that document)."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    every = stored(docs.select("id", signatures("text", shingle_words).alias("s")).select("id", "s.*"), "signatures")
    signed = stored(
        every.where("n_shingles > 0").groupBy("code1", "code2", "n_shingles").agg(F.min("id").alias("id"), F.min_by("minima", "id").alias("minima")),
        "distinct-sets",
    )
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.slice("minima", i * BAND_MINIMA + 1, BAND_MINIMA)))
    members = signed.select("id", F.explode(bands).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket").select("bucket", "id", "first", "n"), "buckets")

    pairs = members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(pairs, signed, docs, shingle_words, percent)
    # That tried every pair of a bucket of two, and most buckets that bring
    # unlike documents together hold two.
    members = members.where("n > 2").select("bucket", "id")
    turn, before = 0, float("inf")
    while True:
        components = connected_components(links)
        placed = members.join(components.withColumnRenamed("node", "id"), "id", "left")
        placed = placed.select("bucket", "id", F.coalesce("component", "id").alias("component"))
        sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        still_open = sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count(F.lit(1)).alias("parts"))
        still_open = still_open.where("parts > 1").withColumn("open_pairs", (F.col("n") * F.col("n") - F.col("within")) / 2)
        still_open = stored(still_open, "open-buckets")
        rows, open_pairs = still_open.agg(F.sum("n"), F.sum("open_pairs")).first()
        if not rows:
            break
        inside = placed.join(still_open.select("bucket"), "bucket")
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        if open_pairs <= OPEN_PAIRS_PER_MEMBER * rows or open_pairs > before / 2:
            components = connected_components(known.unionByName(_links_between(inside, signed, docs, shingle_words, percent)))
            break
        turn, before = turn + 1, open_pairs
        lead = F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("lead")
        one = inside.groupBy("bucket").agg(lead).select("bucket", F.col("lead.id").alias("a"), F.col("lead.component").alias("ca"))
        two = inside.select("bucket", F.col("id").alias("b"), F.col("component").alias("cb"))
        pairs = one.join(two, "bucket").where("ca <> cb").select("a", "b").distinct()
        links = known.unionByName(_confirmed(pairs, signed, docs, shingle_words, percent))

    sets = signed.select("code1", "code2", "n_shingles", F.col("id").alias("node")).join(components, "node", "left")
    sets = sets.select("code1", "code2", "n_shingles", F.coalesce("component", "node").alias("component"))
    grouped = every.select("id", "n_shingles", "code1", "code2").join(sets, ["code1", "code2", "n_shingles"], "left")
    return grouped.select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")).withColumn("kept", F.col("id") == F.col("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their group, all columns
    unchanged. Rows that repeat an id stay together."""
    gone = near_duplicate_groups(docs, shingle_words, percent, id_col, text_col).where(~F.col("kept")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
