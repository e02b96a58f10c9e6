"""Benchmark items inside training documents.

Wherever a document and an item share two neighbouring words, however
common these are, the words around them are aligned with the item by
Smith-Waterman, which also scores copies with words changed, dropped or
added. Only alignments that cannot reach the asked score are left out:
those where too few of the item's words occur near the shared pair.

Words are compared in lower case and without punctuation. In scripts
without spaces every letter counts as a word. Null and empty texts match
nothing, nor do items of fewer than three words, or of fewer than eight
letters in such scripts, which would be found in texts of any kind. A copy
in which no two neighbouring words of the item are left is not found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_LETTERS = 3, 8
MATCH, MISMATCH, GAP = 2, -1, -1
PUNCTUATION = b""".,;:!?"'`()[]{}<>|*#$%&~^_=+/\\"""

# Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
SPACELESS_PUNCTUATION = re.compile("[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")

# Words of the items that tasks hold at once. A larger benchmark is taken
# in several blocks, each compared with all documents.
BLOCK_WORDS = 1 << 21
# Words of a text that are searched at once.
PART_WORDS = 1 << 14


def plain_words(text: str | None) -> list[bytes]:
    text = (text or "").lower()
    if not text.isascii() and SPACELESS.search(text):
        text = SPACELESS.sub(r" \g<0> ", SPACELESS_PUNCTUATION.sub(" ", text))
    return text.encode().translate(None, PUNCTUATION).split()


def is_telling(item: str | None, words: list[bytes]) -> bool:
    """Whether an item is long enough to be told from common phrases."""
    letters = len(SPACELESS.findall(item or ""))
    return letters >= LEAST_LETTERS or len(words) - letters >= LEAST_WORDS


@dataclass
class Items:
    """A block of benchmark items: their ``words`` one item after another,
    numbered by ``vocabulary``, with ``start`` and ``length`` of each, and
    their pairs of neighbouring words in order, each with its ``owner``."""

    ids: list
    vocabulary: dict[bytes, int]
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    pairs: np.ndarray
    owner: np.ndarray


def numbered(words: Iterable[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """The number of every word; unknown ones get the next free number."""
    return np.fromiter(map(vocabulary.get, words, repeat(len(vocabulary))), np.int64)


def word_pairs(words: np.ndarray, vocabulary: dict[bytes, int]) -> np.ndarray:
    return words[:-1] * (len(vocabulary) + 1) + words[1:]


def index_items(ids: list, texts: list[list[bytes]]) -> Items:
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
    words = [numbered(t, vocabulary) for t in texts]
    length = np.array([len(w) for w in words], np.int64)
    found = [np.unique(word_pairs(w, vocabulary)) for w in words]
    owner = np.repeat(np.arange(len(found)), np.array([len(f) for f in found], np.int64))
    none = np.zeros(0, np.int64)
    pairs = np.concatenate([none, *found])
    order = np.argsort(pairs, kind="stable")
    return Items(ids, vocabulary, np.concatenate([none, *words]), np.cumsum(length) - length, length, pairs[order], owner[order])


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items (``item_id``, ``item``) in blocks of bounded size, at
    least one."""
    ids, texts, size = [], [], 0
    for row in benchmark.toLocalIterator():
        words = plain_words(row["item"])
        if not is_telling(row["item"], words):
            continue
        if ids and size + len(words) > BLOCK_WORDS:
            yield index_items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(words)
        size += len(words)
    yield index_items(ids, texts)


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """The best Smith-Waterman score of a local alignment."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH), out=new[1:])
        # A run of gaps along the passage costs GAP a step.
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, int(row.max()))
    return best


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``length`` of them."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def score_limits(length: np.ndarray, present: np.ndarray) -> np.ndarray:
    """The most that items of so many words can score where only the words
    marked ``present`` occur: every other word that an alignment spans
    costs a step."""
    start = np.cumsum(length) - length
    gain = np.where(present, MATCH, max(MISMATCH, GAP))
    total = np.cumsum(gain)
    # Each item starts so far below the one before that the minimum begins anew.
    drop = np.repeat(np.arange(len(length)) * (2 * MATCH * len(total)), length)
    least = np.minimum.accumulate(total - gain - drop) + drop
    return np.maximum.reduceat(total - least, start)


def items_in(words: list[bytes], items: Items, least_score: float) -> dict[int, float]:
    """The items that a text holds, by number, with the score of the best
    alignment as a share of the item's own."""
    text = numbered(words, items.vocabulary)
    pairs = word_pairs(text, items.vocabulary)
    at = np.flatnonzero((text[:-1] < len(items.vocabulary)) & (text[1:] < len(items.vocabulary)))
    first, last = (np.searchsorted(items.pairs, pairs[at], side) for side in ("left", "right"))
    count = last - first
    if not count.any():
        return {}
    known = np.zeros(len(items.vocabulary) + 1, bool)
    known[text] = True

    # Most items share too few words with the whole text.
    owner = items.owner[ragged(first, count)]
    likely = np.zeros(len(items.ids), bool)
    likely[owner] = True
    item = np.flatnonzero(likely)
    length = items.length[item]
    likely[item] = score_limits(length, known[items.words[ragged(items.start[item], length)]]) >= least_score * MATCH * length
    entry = np.flatnonzero(likely[owner])
    if not len(entry):
        return {}

    # The others are looked for around the pairs that they share with it;
    # pairs less than an item apart are taken together.
    owner, at = owner[entry], np.repeat(at, count)[entry]
    order = np.argsort(owner, kind="stable")
    owner, at = owner[order], at[order]
    apart = np.flatnonzero((np.diff(owner) != 0) | (np.diff(at) > items.length[owner[1:]])) + 1
    begin, end = np.append(0, apart), np.append(apart, len(at)) - 1
    item = owner[begin]
    length = items.length[item]
    # An alignment of the least score spans no more words of the text.
    reach = np.ceil(length * (1 + MATCH * (1 - least_score))).astype(np.int64)
    low, high = np.maximum(at[begin] - reach, 0), np.minimum(at[end] + 2 + reach, len(text))
    turn = np.repeat(np.arange(len(item)), length)
    word = items.words[ragged(items.start[item], length)] * (len(text) + 1)
    places = np.append(np.sort(text * (len(text) + 1) + np.arange(len(text))), np.iinfo(np.int64).max)
    near = places[np.searchsorted(places, word + low[turn])] < word + high[turn]
    found: dict[int, float] = {}
    for k in np.flatnonzero(score_limits(length, near) >= least_score * MATCH * length):
        i = int(item[k])
        score = align(items.words[items.start[i]:items.start[i] + length[k]], text[low[k]:high[k]]) / (MATCH * int(length[k]))
        if score >= least_score:
            found[i] = max(score, found.get(i, 0.0))
    return found


def items_held(text: str | Column, items: Broadcast, least_score: float, id_type: str, arrow_id: pa.DataType) -> Column:
    """The items of a block that a text holds: ``item_id`` and ``score``."""

    def search(text: str | None) -> list[dict]:
        words, block = plain_words(text), items.value
        # Long texts are cut into parts that overlap by the longest alignment.
        overlap = ceil(int(block.length.max(initial=0)) * (1 + MATCH * (1 - least_score)))
        found: dict[int, float] = {}
        for start in range(0, len(words), PART_WORDS):
            for i, score in items_in(words[start:start + PART_WORDS + overlap], block, least_score).items():
                found[i] = max(score, found.get(i, 0.0))
        return [{"item_id": block.ids[i], "score": score} for i, score in found.items()]

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([search(t.as_py()) for t in texts], pa.list_(pa.struct([("item_id", arrow_id), ("score", pa.float64())])))

    return F.arrow_udf(find, f"array<struct<item_id {id_type}, score double>>")(text)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``,
    ``item_id`` and ``score``, 1 for an exact copy. At 0.5 a third of an
    item's words may be replaced."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item"))
    id_type, arrow_id = items.schema["item_id"].dataType.simpleString(), items.limit(0).toArrow().schema.field("item_id").type
    found = []
    for block in item_blocks(items):
        held = items_held(F.col(text_col), docs.sparkSession.sparkContext.broadcast(block), least_score, id_type, arrow_id)
        found.append(docs.select(F.col(id_col).alias("doc_id"), F.explode(held).alias("i")).select("doc_id", "i.item_id", "i.score"))
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def keep_documents_without_items(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    found = find_benchmark_items(docs, benchmark, least_score, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(*docs.columns)
