"""How far the sources of a language differ in their use of terms.

A term is a run of letters; only A-Z are folded. Each language keeps the
terms that enough of its documents hold. A source gives every kept term a
share, smoothed so that absent terms have one too, and counted in whole
billionths, so all sums are exact. The audit reports the distance between
every two sources of a language, summed over all kept terms, and the terms
that each source uses most above its language.

The distances come from joint tables of count levels. For a block of terms,
each source has one indicator column per level (the share that a count
earns there, zero counts included). The product of these columns with their
transpose counts, for every two sources at once, how many terms have one
level here and another there; each cell is then priced once. Blocks are
independent, so they spread over tasks by shares of the terms and, where a
language has many sources, by pairs of source blocks.

Null texts, languages and sources count as empty. A source without any
kept term still has its distances; a language that keeps no term has
distances of zero and no term rows. Repeated rows count as often as they
occur.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.stores import stored

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SHARE_UNITS = 1_000_000_000
TOP_TERMS = 50

# Entries that a task counts before it hands them on.
COUNTED_ENTRIES = 400_000
# Kept terms and sources that one matrix task takes, and rows of a product.
TERMS_PER_TASK, SOURCES_PER_BLOCK, TERMS_PER_PRODUCT = 8192, 64, 256

# ASCII letters and every byte of longer code points; A-Z are folded.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
_DISTANCES = pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64())])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            held = docs[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                pa.array([held[t] for t in terms], pa.int64()),
            ], schema=_COUNTS)
        uses.clear()
        docs.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text").cast(pa.binary())):
            terms = text.as_py().translate(_TERM_BYTES).split()
            uses[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > COUNTED_ENTRIES:
            yield from counted()
    yield from counted()


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term`` of the kept terms with ``uses``, the occurrences in
    each source that has any."""
    partial = docs.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both groupings. Tasks have counted already, so a
    # common term arrives as one row per source and task.
    by_source = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("docs").alias("docs")
    ).where(F.col("docs") >= least_documents).drop("docs")


def _share(n: str, total: str, kept: str) -> Column:
    """The smoothed share of a count, in whole units from 1; 0 if there is
    no kept term."""
    part = f"(CAST({n} AS DECIMAL(20, 0)) + {SMOOTHING}) * {SHARE_UNITS}BD"
    whole = f"(CAST({total} AS DECIMAL(20, 0)) + {SMOOTHING} * CAST({kept} AS DECIMAL(20, 0)))"
    return F.expr(f"IF({kept} = 0, 0L, 1L + {part} div {whole})")


def _joint_distances(levels: np.ndarray) -> np.ndarray:
    """For every two columns of ``levels`` (terms by sources), the sum of
    the differences of their levels."""
    n_sources = levels.shape[1]
    out = np.zeros((n_sources, n_sources), np.int64)
    # Terms of like counts share their levels, which keeps products narrow.
    levels = levels[np.argsort(levels.sum(axis=1), kind="stable")]
    owner = np.arange(n_sources, dtype=np.int64) << 32
    for start in range(0, len(levels), TERMS_PER_PRODUCT):
        block = levels[start:start + TERMS_PER_PRODUCT]
        columns, at = np.unique(block + owner, return_inverse=True)
        indicators = np.zeros((len(block), len(columns)), np.float32)
        indicators[np.arange(len(block))[:, None], at.reshape(block.shape)] = 1
        joint = (indicators.T @ indicators).astype(np.int64)
        level = columns & 0xFFFFFFFF
        joint *= np.abs(level[:, None] - level[None, :])
        first = np.searchsorted(columns, owner)
        out += np.add.reduceat(np.add.reduceat(joint, first, axis=0), first, axis=1)
    return out


def _block_distances(rows: pa.Table) -> pa.Table:
    """Distances over the terms of one task. Rows without a term give the
    level of a source where it lacks a term."""
    absent = rows.filter(pc.is_null(rows.column("term")))
    present = rows.filter(pc.is_valid(rows.column("term")))
    sources = absent.column("source").to_pylist()
    place = {s: i for i, s in enumerate(sources)}
    terms = present.column("term").combine_chunks().dictionary_encode()
    unheld = absent.column("share").to_numpy()
    levels = np.tile(unheld, (len(terms.dictionary), 1))
    levels[terms.indices.to_numpy(), [place[s] for s in present.column("source").to_pylist()]] = present.column("share").to_numpy()
    # Terms that none of these sources uses are in no task. The first task
    # starts with all terms as absent, each task corrects those that it has.
    unused = absent.column("all_terms")[0].as_py() - len(levels)
    distances = _joint_distances(levels) + unused * np.abs(unheld[:, None] - unheld[None, :])
    # A task for two blocks of sources reports only pairs across them.
    i, j = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
    block = absent.column("block").to_numpy()
    across = np.minimum.outer(block, block) == i
    across &= np.maximum.outer(block, block) == j
    np.fill_diagonal(across, False)
    a, b = np.nonzero(across)
    lang = rows.column("lang")[0].as_py()
    return pa.table([pa.array([lang] * len(a), pa.string()), pa.array([sources[x] for x in a], pa.string()),
                     pa.array([sources[x] for x in b], pa.string()), pa.array(distances[a, b])], schema=_DISTANCES)


def _source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for every two sources of a language. ``shares``
    has the terms that occur, ``sources`` the share of those that do not."""
    sources = sources.withColumns({
        "block": F.pmod(F.xxhash64("source"), F.ceil(F.col("n_sources") / SOURCES_PER_BLOCK)).cast("long"),
        "other": F.explode(F.expr(f"sequence(0L, CAST(ceil(n_sources / {SOURCES_PER_BLOCK}) AS LONG) - 1)")),
    })
    task = [F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")]
    n_shards = f"CAST(ceil(greatest(kept, 1) / {TERMS_PER_TASK}) AS LONG)"
    sources = sources.withColumn("n_shards", F.expr(n_shards))
    row = ["lang", "source", "block", "i", "j", "shard"]
    absent = sources.select("*", *task, F.explode(F.expr("sequence(0L, n_shards - 1)")).alias("shard")).select(
        *row, F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"), F.expr("IF(shard = 0, kept, 0L)").alias("all_terms"))
    present = shares.join(sources.drop("absent"), ["lang", "source"]).select(
        "*", *task, F.pmod(F.xxhash64("term"), F.col("n_shards")).alias("shard")).select(
        *row, "term", "share", F.lit(None).cast("long").alias("all_terms"))
    parts = absent.unionByName(present).groupBy("lang", "i", "j", "shard").applyInArrow(_block_distances, "lang string, a string, b string, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` over documents with
    ``lang``, ``source`` and ``text``.

    Part ``pair`` has one row per other source of the language with the
    distance to it. Part ``term`` has the ``top_terms`` terms that the source
    uses most above its language, with the surplus. Ranks follow falling
    values, then items.
    """
    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(kept_terms(plain, least_documents), "kept-terms")
    uses = terms.select("lang", "term", F.inline("uses"))

    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum(F.expr("aggregate(uses, 0L, (s, u) -> s + u.n)")).alias("lang_total"))
    groups = plain.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n_docs"))
    n_sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    sources = groups.join(n_sources, "lang").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sources = stored(sources.withColumn("absent", _share("0", "total", "kept")), "source-sizes")

    shares = terms.select("lang", "term", F.expr("aggregate(uses, 0L, (s, u) -> s + u.n)").alias("lang_n"), F.inline("uses"))
    shares = shares.join(sources.select("lang", "source", "total", "kept", "lang_total"), ["lang", "source"])
    shares = shares.select("lang", "source", "term", _share("n", "total", "kept").alias("share"), _share("lang_n", "lang_total", "kept").alias("lang_share"))

    pairs = _source_distances(shares.drop("lang_share"), sources).select(
        "lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")
    surplus = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order).alias("rank")
    return pairs.select("*", ranked).unionByName(surplus.select("*", ranked).where(F.col("rank") <= top_terms))
