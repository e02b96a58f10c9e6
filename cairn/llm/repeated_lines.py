"""Lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its words. Two lines match when their sets have a
Jaccard similarity of 0.8 or more. The join is exact: with the words of
every line ordered from rare to common, two matching lines must share one
of their first words (prefix filter). Candidates must then agree in size,
leave enough words after the shared one (positional filter) and differ in
few bits of a parity map of their words, before the full sets decide.

Equal sets are folded first, and a line that has found its match looks no
further, so a line repeated in a third of all documents costs one row per
task and its thousands of variants a few comparisons each. The lines that
share a frequent word are compared in tiles of bounded size.

Lines are ordered by document id and place in the text; of matching lines
the later ones go. Sets of up to three words match only when equal, so
folding settles them. Lines without words match nothing, and null texts
have no lines. Rows that share an id are documents of their own, in order
of a hash of their texts; rows without an id are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.membership import likely_members
from cairn.llm.stores import stored
from cairn.llm.words import codes_of, mix, text_slices

# Distinct words from which a line can match one with other words.
LEAST_JOINED = 4

# Words are counted by hash in so many places, which fixes the size of the
# table that tasks hold. Any order gives right results; rare words first
# gives few candidates.
COUNTED_PLACES = 1 << 16

# Matches of one line kept per shared word until the full sets decide.
CANDIDATES = 4

# Lines that share a word and are compared in one task.
TILE_LINES = 50_000

# Words on either side of a tile that holds full sets.
TILE_WORDS = 2_000_000


def word_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often the words of each place occur in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTED_PLACES, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                codes, _ = codes_of([t.split() for t in part])
                total += np.bincount((codes & np.uint64(COUNTED_PLACES - 1)).astype(np.int64), minlength=COUNTED_PLACES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    counts = docs.select(text_col).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    out = np.zeros(COUNTED_PLACES, np.int64)
    for row in counts.collect():
        out[row["place"]] = row["n"]
    return out


# Lines whose words are sorted at once; their number takes 20 bits.
MOST_LINES = 1 << 20

_SET_FIELDS = [("line", pa.int32()), ("size", pa.int32()), ("code", pa.int64()), ("map1", pa.int64()), ("map2", pa.int64()), ("prefix", pa.list_(pa.int32()))]


def word_sets(codes: np.ndarray, cuts: np.ndarray, rank: np.ndarray) -> dict[str, np.ndarray]:
    """The word sets of lines given by their word codes and bounds, none
    empty: the ``size``, the ``code`` and parity maps of each set, and the
    ``prefix`` words of all lines in one array, ``length`` of them for
    each. Sets too small to be joined have no prefix."""
    # One number holds line, rarity and word, so one sort orders them all.
    # 36 bits tell the words of a line apart.
    line = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts))
    keys = np.sort(line << np.uint64(44) | rank[(codes & np.uint64(COUNTED_PLACES - 1)).astype(np.int64)] << np.uint64(36) | mix(codes) >> np.uint64(28))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    owner = (keys >> np.uint64(44)).astype(np.int64)
    size = np.bincount(owner, minlength=len(cuts) - 1)
    keys &= np.uint64((1 << 44) - 1)
    start = np.cumsum(size) - size
    bit = np.uint64(1) << (keys & np.uint64(63))
    half = (keys >> np.uint64(6)) & np.uint64(1) == 1
    length = np.where(size < LEAST_JOINED, 0, size - -(-4 * size // 5) + 1)
    leading = np.arange(len(keys)) - np.repeat(start, size) < np.repeat(length, size)

    def per_line(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        return combine.reduceat(values, start).view(np.int64) if len(start) else np.zeros(0, np.int64)

    code = per_line(np.add, mix(keys))
    # So few words need all their bits to tell lines apart.
    few = np.flatnonzero((size < LEAST_JOINED)[line.astype(np.int64)])
    few = few[np.lexsort((codes[few], line[few]))]
    whose, word = line[few].astype(np.int64), codes[few]
    new = np.ones(len(few), bool)
    new[1:] = (whose[1:] != whose[:-1]) | (word[1:] != word[:-1])
    whose, word = whose[new], mix(word[new])
    if len(whose):
        begin = np.flatnonzero(np.append(True, whose[1:] != whose[:-1]))
        code[whose[begin]] = np.add.reduceat(word, begin).view(np.int64)
    return {
        "size": size, "length": length, "code": code,
        "map1": per_line(np.bitwise_xor, np.where(half, bit, np.uint64(0))), "map2": per_line(np.bitwise_xor, np.where(half, np.uint64(0), bit)),
        "prefix": keys[leading].astype(np.uint32).view(np.int32),
    }


def line_sets(text: str | Column, rank: Broadcast) -> Column:
    """Per line with words: its place in the text, the size and codes of
    its word set and the words of its prefix."""
    kind = "array<struct<line int, size int, code long, map1 long, map2 long, prefix array<int>>>"

    def sets(texts: pa.Array) -> pa.Array:
        parts, ends = [], [0]
        for part in text_slices(texts):
            lines, places, owners = [], [], []
            for i, text in enumerate(part):
                for at, words in enumerate(map(bytes.split, text.split(b"\n"))):
                    if words:
                        lines.append(words)
                        places.append(at)
                        owners.append(i)
            counts = np.zeros(len(part), np.int64)
            for start in range(0, len(lines), MOST_LINES):
                found = word_sets(*codes_of(lines[start:start + MOST_LINES]), rank.value)
                found["line"] = np.array(places[start:start + MOST_LINES], np.int32)
                parts.append(found)
            counts += np.bincount(np.array(owners, np.int64), minlength=len(part))
            ends.extend((ends[-1] + np.cumsum(counts)).tolist())
        if not parts:
            return pa.array([[] for _ in texts], pa.list_(pa.struct([(n, k) for n, k in _SET_FIELDS])))
        whole = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
        cuts = np.concatenate(([0], np.cumsum(whole["length"])))
        whole["prefix"] = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(whole["prefix"], pa.int32()))
        values = pa.StructArray.from_arrays([pa.array(whole[n]).cast(k) for n, k in _SET_FIELDS], names=[n for n, _ in _SET_FIELDS])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return F.arrow_udf(sets, kind)(text)


def _may_match(rows: dict[str, np.ndarray], one: np.ndarray | int, other: np.ndarray) -> np.ndarray:
    """Whether rows that share a word may belong to matching lines, by their
    sizes, the places of the word and the parity maps."""
    size, size_other = rows["size"][one], rows["size"][other]
    need = -(-4 * (size + size_other) // 9)
    at, at_other = rows["place"][one], rows["place"][other]
    possible = np.minimum(at, at_other) + 1 + np.minimum(size - at - 1, size_other - at_other - 1)
    apart = sum(np.bitwise_count((m[one] ^ m[other]).view(np.uint64)).astype(np.int64) for m in (rows["map1"], rows["map2"]))
    # Every word that differs changes one bit of the two maps.
    return (5 * np.minimum(size, size_other) >= 4 * np.maximum(size, size_other)) & (possible >= need) & (apart <= size + size_other - 2 * need)


def _candidates(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Earlier lines that may match, for rows sorted by tile and line."""
    rows = rows | {name: rows[name].astype(np.int64) for name in ("size", "place")}
    word = rows["tile"]
    total = len(word)
    first = np.concatenate(([True], word[1:] != word[:-1])) if total else np.zeros(0, bool)
    start = np.flatnonzero(first)[np.cumsum(first) - 1] if total else np.zeros(0, np.int64)
    rank = np.arange(total) - start
    found = np.zeros(total, np.int8)
    later, earlier = [], []
    active, step = np.flatnonzero(rank > 0), 0
    while len(active):
        other = start[active] + step
        hit = _may_match(rows, active, other)
        later.append(active[hit])
        earlier.append(other[hit])
        found[active[hit]] += 1
        step += 1
        active = active[(rank[active] > step) & (found[active] < CANDIDATES)]
    later, earlier = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (later, earlier))
    return pa.RecordBatch.from_pydict({
        "doc": rows["doc"][later], "line": rows["line"][later], "first_doc": rows["doc"][earlier], "first_line": rows["line"][earlier],
        "more": found[later] == CANDIDATES,
    })


def match_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs :func:`_candidates` over whole tiles."""
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        rows = {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}
        if held is not None:
            rows = {name: np.concatenate((held[name], rows[name])) for name in rows}
        if not len(rows["tile"]):
            continue
        cut = int(np.searchsorted(rows["tile"], rows["tile"][-1]))
        held = {name: column[cut:] for name, column in rows.items()}
        if cut:
            yield _candidates({name: column[:cut] for name, column in rows.items()})
    if held is not None:
        yield _candidates(held)


def in_tiles(words: DataFrame) -> DataFrame:
    """The rows with a ``tile``: any two lines that share a word meet in
    one. A frequent word's lines are dealt into blocks, and each two blocks
    make a tile."""
    crowded = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE_LINES)
    # Of all rows, fewer than one in TILE_LINES can name a crowded word.
    crowded = F.broadcast(crowded.select("word", F.ceil(F.col("n") * 2 / TILE_LINES).alias("blocks")))
    dealt = words.join(crowded, "word", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    own = F.pmod(F.xxhash64("doc", "line"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(others))
    # Most words have one tile, whose number is short and packs well.
    shared = F.xxhash64("word", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("tile", F.when(F.col("blocks") == 1, F.col("word").cast("long")).otherwise(shared)).drop("word", "blocks", "own", "other")


def same_lines(a: str | Column, b: str | Column) -> Column:
    """Whether the word sets of two lines have a Jaccard similarity of 0.8."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist()):
            one, two = set(x.split()), set(y.split())
            both = len(one & two)
            out.append(5 * both >= 4 * (len(one) + len(two) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")(a, b)


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose lines match on their full sets."""
    ends = F.explode(F.array(F.struct("doc", "line"), F.struct(F.col("first_doc").alias("doc"), F.col("first_line").alias("line")))).alias("e")
    needed = stored(pairs.select(ends).select("e.*").distinct(), "needed-lines")
    every = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    lines = stored(likely_members(every, needed, "doc", "line").join(needed, ["doc", "line"]).distinct(), "compared-lines")
    first = lines.select(F.col("doc").alias("first_doc"), F.col("line").alias("first_line"), F.col("words").alias("first_words"))
    return pairs.join(lines, ["doc", "line"]).join(first, ["first_doc", "first_line"]).where(same_lines("words", "first_words")).select(
        "doc", "line", "first_doc", "first_line"
    )


def line_words(text: str | Column) -> Column:
    """The codes of a line's distinct words."""

    def codes(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(codes_of([t.split()])[0]).view(np.int64) for part in text_slices(texts) for t in part], pa.list_(pa.int64()))

    return F.arrow_udf(codes, "array<long>")(text)


def possible_rows(tile: pa.Table) -> pa.Table:
    """The lines of a tile, marked ``asks`` or not, that may match an
    earlier or later line of the other side."""
    tile = tile.sort_by([("asks", "ascending"), ("size", "ascending")]).combine_chunks()
    rows = {name: tile[name].to_numpy() for name in ("doc", "line", "map1", "map2")} | {name: tile[name].to_numpy().astype(np.int64) for name in ("size", "place")}
    asks, doc, line, size = tile["asks"].to_numpy(), rows["doc"], rows["line"], rows["size"]
    others = int(np.count_nonzero(~asks))
    found = np.zeros(len(asks), bool)
    for x in range(others, len(asks)):
        near = np.arange(*np.searchsorted(size[:others], (-(-4 * size[x] // 5), 5 * size[x] // 4 + 1)))
        near = near[(doc[near] < doc[x]) | (doc[near] == doc[x]) & (line[near] < line[x])]
        hits = near[_may_match(rows, x, near)]
        found[hits] = True
        found[x] = len(hits) > 0
    return tile.filter(pa.array(found)).select(["word", "doc", "line", "size"])


def tile_matches(tile: pa.Table) -> pa.Table:
    """For each line marked ``asks``, the earliest of the tile's other
    lines that matches it, decided on full sets."""
    tile = tile.sort_by([("asks", "ascending"), ("doc", "ascending"), ("line", "ascending")]).combine_chunks()
    asks, doc, line = (tile[c].to_numpy() for c in ("asks", "doc", "line"))
    others = int(np.count_nonzero(~asks))
    sets = tile["codes"].combine_chunks()
    size = sets.value_lengths().to_numpy().astype(np.int64)
    values, words = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    start = np.cumsum(size) - size
    mine, later, earlier = np.zeros(len(values), bool), [], []
    for x in range(others, len(asks)) if others else []:
        # The others are in order, so the earlier ones come first.
        before = np.searchsorted(doc[:others], doc[x])
        before += np.searchsorted(line[before:np.searchsorted(doc[:others], doc[x], "right")], line[x])
        if not before:
            continue
        own = words[start[x]:start[x] + size[x]]
        mine[own] = True
        both = np.add.reduceat(mine[words[:start[before]]], start[:before], dtype=np.int64)
        mine[own] = False
        hits = np.flatnonzero(5 * both >= 4 * (size[x] + size[:before] - both))
        if len(hits):
            later.append(x)
            earlier.append(hits[0])
    later, earlier = np.array(later, np.int64), np.array(earlier, np.int64)
    return pa.table({"doc": doc[later], "line": line[later], "first_doc": doc[earlier], "first_line": line[earlier]})


def _asking_tiles(undecided: DataFrame, words: DataFrame) -> DataFrame:
    """The rows of ``words`` in tiles (word, row, column) in which each line
    ``undecided``, marked ``asks``, meets all lines that share the word."""
    mine = words.join(undecided, ["doc", "line"])
    cuts = mine.groupBy("word").agg(F.ceil(F.sum("size") / TILE_WORDS).alias("rows"))
    theirs = words.join(cuts, "word")
    cuts = stored(theirs.groupBy("word", "rows").agg(F.ceil(F.sum("size") / TILE_WORDS).alias("columns")), "tile-cuts")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    place = lambda n: F.pmod(F.xxhash64("doc", "line"), n)
    asking = mine.join(cuts, "word").select(*words.columns, F.lit(True).alias("asks"), place("rows").alias("row"), numbers("columns").alias("column"))
    asked = words.join(cuts, "word").select(*words.columns, F.lit(False).alias("asks"), numbers("rows").alias("row"), place("columns").alias("column"))
    return asking.unionByName(asked)


def _open_words(undecided: DataFrame, words: DataFrame) -> DataFrame:
    """The rows of ``words`` by which a line ``undecided`` and an earlier one
    may match, as far as sizes and parity maps tell."""
    mine = stored(likely_members(words, undecided, "doc", "line").join(undecided, ["doc", "line"]).select("word").distinct(), "undecided-words")
    near = stored(likely_members(words, mine, "word"), "shared-words")
    found = _asking_tiles(undecided, near).groupBy("word", "row", "column").applyInArrow(possible_rows, "word int, doc long, line int, size int")
    return stored(found.distinct(), "open-words")


def _matches_of(undecided: DataFrame, words: DataFrame, docs: DataFrame) -> DataFrame:
    """Matches of the lines ``undecided`` among all that share a word of
    their prefix. Only matches leave the tiles."""
    tiles = stored(_asking_tiles(undecided, words).select("word", "row", "column", "doc", "line", "asks"), "line-tiles")
    needed = tiles.select("doc", "line").distinct()
    every = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    sets = likely_members(every, needed, "doc", "line").join(needed, ["doc", "line"]).select("doc", "line", line_words("words").alias("codes"))
    found = tiles.join(sets.dropDuplicates(["doc", "line"]), ["doc", "line"]).groupBy("word", "row", "column")
    return found.applyInArrow(tile_matches, "doc long, line int, first_doc long, first_line int")


def numbered_if_repeated(docs: DataFrame, id_col: str, text_col: str) -> DataFrame | None:
    """The documents with a number ``__row`` for each row that has an id, in
    order of the ids; None where the ids do as they are."""
    ids = docs.select(F.col(id_col).alias("id")).where("id IS NOT NULL")
    if dict(ids.dtypes)["id"] in ("bigint", "int") and not ids.groupBy("id").count().where("count > 1").take(1):
        return None
    ordered = docs.orderBy(F.col(id_col), F.xxhash64(F.col(text_col)))
    return stored(ordered.withColumn("__row", F.when(F.col(id_col).isNotNull(), F.monotonically_increasing_id())), "numbered-documents")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line that matches an earlier one: ``doc_id``, ``line``
    (from 0) and ``first_doc`` and ``first_line``, an earlier match."""
    numbered = numbered_if_repeated(docs, id_col, text_col)
    if numbered is None:
        return _repeated_lines(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")))
    found = _repeated_lines(numbered.select(F.col("__row").alias("doc"), F.col(text_col).alias("text")))
    later = numbered.select(F.col("__row").alias("doc_id"), F.col(id_col).alias("later"))
    first = numbered.select(F.col("__row").alias("first_doc"), F.col(id_col).alias("first"))
    return found.join(later, "doc_id").join(first, "first_doc").select(F.col("later").alias("doc_id"), "line", F.col("first").alias("first_doc"), "first_line")


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """The repeated lines of texts whose ``doc`` is a number of their own."""
    docs = docs.where("doc IS NOT NULL AND text IS NOT NULL")
    counts = word_counts(docs, "text")
    # A quarter of a doubling is one step of rarity.
    rank = docs.sparkSession.sparkContext.broadcast(np.minimum(4 * np.log2(counts + 1), 255).astype(np.uint64))
    key = ["code", "map1", "map2", "size"]
    lines = stored(docs.select("doc", F.explode(line_sets("text", rank)).alias("l")).select("doc", "l.*"), "line-sets")
    at = F.struct("doc", "line")
    sets = stored(lines.groupBy(*key).agg(F.min(at).alias("at"), F.first("prefix").alias("prefix")), "distinct-line-sets")
    words = sets.select("at.doc", "at.line", "map1", "map2", "size", F.posexplode("prefix").alias("place", "word"))
    pairs = in_tiles(words).repartition("tile").sortWithinPartitions("tile", "doc", "line").mapInArrow(
        match_sorted, "doc long, line int, first_doc long, first_line int, more boolean"
    )
    pairs = stored(pairs.groupBy("doc", "line", "first_doc", "first_line").agg(F.max("more").alias("more")), "line-pairs")

    # Nearly every line matches its earliest candidate. The other
    # candidates are compared for the rest only.
    lead = F.min(F.struct("first_doc", "first_line")).alias("lead")
    leading = pairs.groupBy("doc", "line").agg(lead).select("doc", "line", "lead.first_doc", "lead.first_line")
    matched = stored(_verified(leading, docs), "matched-lines")
    others = pairs.drop("more").join(matched, ["doc", "line"], "left_anti").join(leading, ["doc", "line", "first_doc", "first_line"], "left_anti")
    matched = stored(matched.unionByName(_verified(others, docs)), "matched-lines")

    # Lines whose kept candidates all failed may have more.
    undecided = pairs.groupBy("doc", "line").agg(F.max("more").alias("more")).where("more").join(matched, ["doc", "line"], "left_anti").select("doc", "line")
    undecided = stored(undecided, "undecided-lines")
    if undecided.take(1):
        matched = matched.unionByName(_matches_of(undecided, _open_words(undecided, words), docs))

    match = F.min(F.struct(F.col("first_doc").alias("doc"), F.col("first_line").alias("line"))).alias("match")
    earliest = matched.groupBy(at.alias("at")).agg(match)
    first = sets.select(*key, "at").join(earliest, "at", "left").select(*key, F.coalesce("match", "at").alias("match"))
    repeated = lines.join(first, key).where(at != F.col("match"))
    return repeated.select(F.col("doc").alias("doc_id"), "line", F.col("match.doc").alias("first_doc"), F.col("match.line").alias("first_line"))


def without_lines(text: str | Column, gone: str | Column) -> Column:
    """A text without the lines whose numbers are in ``gone``."""

    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = []
        for text, lines in zip(texts, numbers):
            dropped = set(lines.as_py() or ())
            out.append("\n".join(x for i, x in enumerate(text.as_py().split("\n")) if i not in dropped) if dropped else None)
        return pa.array(out, pa.string())

    return F.arrow_udf(cut, "string")(text, gone)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated lines, other columns unchanged.
    Documents of which nothing is left go; those that were empty stay."""
    numbered = numbered_if_repeated(docs, id_col, text_col)
    rows = docs.withColumn("__row", F.col(id_col)) if numbered is None else numbered
    found = _repeated_lines(rows.select(F.col("__row").alias("doc"), F.col(text_col).alias("text")))
    gone = found.groupBy(F.col("doc_id").alias("__row")).agg(F.collect_set("line").alias("__gone"))
    joined = rows.join(gone, "__row", "left")
    left = joined.withColumn(text_col, F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(without_lines(text_col, "__gone")))
    return left.where(F.col("__gone").isNull() | F.col(text_col).rlike(r"[^ \t-\r]")).select(*docs.columns)
