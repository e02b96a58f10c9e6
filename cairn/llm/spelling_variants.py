"""Groups the spelling variants of a corpus vocabulary.

Words of at least five letters that occur three times are compared by edit
distance. The form of a word is its most frequent neighbour at one edit, if
that is at least twice as frequent; forms are followed to a root.

Neighbours are found in sorted word lists. A word descends the list through
ranges of words with a shared prefix. It keeps three cells of the edit
matrix, all that one edit can reach. Words that share a prefix share its
rows, and a range is skipped once its prefix alone is two edits away.

One edit leaves one half of a word as it was. Words are therefore compared
with those that share their first half, and backwards with those that share
their last half, which spreads the lists over tasks. Lists too large for a
task are cut into tiles, and every two tiles meet in a task of their own.

Null and empty texts have no words. Repeated rows count as often as they
occur. Without words the result is empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.stores import stored

SHORTEST_WORD, LEAST_USES = 5, 3

# Words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
# Letters of one tile of a word list, and of the lists searched together.
TILE_LETTERS, SEARCH_LETTERS = 1 << 19, 1 << 19
# Words that descend the lists at once.
SEARCHED_WORDS = 1 << 13

# In Latin-1: letters of A-Z folded, U+00C0 to U+00FF kept, the rest apart.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The runs of Latin letters of a text in Latin-1, A-Z folded."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def counted() -> pa.RecordBatch:
        long = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= SHORTEST_WORD}
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(list(long), pa.string()), pa.array(list(long.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(letter_runs(text.as_py() or ""))
            if len(counts) > COUNTED_WORDS:
                yield counted()
    yield counted()


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""
    partial = docs.select(F.col(text_col)).mapInArrow(_partial_counts, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def one_edit_pairs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (in both directions, as places) of words at one edit.

    ``words`` is an array of text, sorted within lists; ``first`` marks
    where a list begins. Only words of one list are compared.
    """
    n = len(words)
    width = words.dtype.itemsize // 4
    letters = np.zeros((n, width + 3), np.uint32)
    letters[:, 1:width + 1] = words.view(np.uint32).reshape(n, width)
    length = np.count_nonzero(letters, axis=1)
    # Letters shared with the word before; less than none starts a list.
    shared = np.full(n, -1)
    shared[1:] = np.argmin(np.pad(letters[1:, 1:] == letters[:-1, 1:], ((0, 0), (0, 1))), axis=1)
    shared[first] = -1

    heads = [np.append(np.flatnonzero(shared < depth), n) for depth in range(width + 2)]
    found = [_descend(np.arange(i, min(i + SEARCHED_WORDS, n)), letters, length, heads) for i in range(0, n, SEARCHED_WORDS)]
    return tuple(np.concatenate(side) for side in zip(*found))


def _descend(word: np.ndarray, letters: np.ndarray, length: np.ndarray, heads: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours of the words at ``word``. ``heads`` are the places, by
    depth, where a prefix of so many letters begins; at depth 0, a list."""
    n, width = len(word), letters.shape[1] - 3
    at = np.searchsorted(heads[0], word, side="right")
    low, high = heads[0][at - 1], heads[0][at]
    # Cells of the row before, at and after the diagonal; 2 means "or more".
    before, here, after = np.full(n, 2, np.int8), np.zeros(n, np.int8), np.ones(n, np.int8)
    found = []
    for depth in range(width + 1):
        if not len(word):
            break
        ends = length[low] == depth
        surplus = length[word] - depth
        distance = np.select([surplus == 0, surplus == -1, surplus == 1], [here, before, after], 2)
        hit = ends & (distance == 1)
        found.append((word[hit], low[hit]))

        below = heads[depth + 1]
        a, b = np.searchsorted(below, low), np.searchsorted(below, high)
        size = b - a
        parent = np.repeat(np.arange(len(word)), size)
        child = a[parent] + np.arange(len(parent)) - np.repeat(np.cumsum(size) - size, size)
        word, before, here, after = word[parent], before[parent], here[parent], after[parent]
        low, high = below[child], below[child + 1]
        letter = letters[low, depth + 1]
        left = length[word] - depth
        new_before = np.minimum(before + (letters[word, depth] != letter), here + 1)
        new_here = np.minimum(np.minimum(here + (letters[word, depth + 1] != letter), after + 1), new_before + 1)
        new_after = np.minimum(after + (letters[word, np.minimum(depth + 2, width + 2)] != letter), new_here + 1)
        before = np.where(left < 0, 2, new_before)
        here, after = np.where(left < 1, 2, new_here), np.where(left < 2, 2, new_after)
        near = (letter != 0) & (np.minimum(np.minimum(before, here), after) <= 1)
        word, low, high, before, here, after = (x[near] for x in (word, low, high, before, here, after))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _same_end(words: np.ndarray, a: np.ndarray, b: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Whether the last ``letters`` of the words at ``a`` and ``b`` agree."""
    return np.fromiter((words[i][-k:] == words[j][-k:] for i, j, k in zip(a, b, letters)), bool, len(a))


def _search(rows: pa.Table) -> pa.RecordBatch:
    """Neighbours within each list of ``rows``."""
    words = np.array(rows.column("key_word").to_pylist())
    n, least, tile = rows.column("n").to_numpy(), rows.column("least").to_numpy(), rows.column("tile").to_numpy()
    backwards = rows.column("backwards").to_numpy(zero_copy_only=False)
    a, b = one_edit_pairs(words, _list_starts(rows))
    length = np.char.str_len(words)
    # Every pair counts in one list: that of its shorter word, forwards if
    # the first halves agree, and where its two tiles meet.
    once = np.minimum(length[a], length[b]) == least[a]
    single = rows.column("i").to_numpy() == rows.column("j").to_numpy()
    once &= single[a] | (tile[a] != tile[b])
    a, b = a[once], b[once]
    again = backwards[a]
    again[again] = _same_end(words, a[again], b[again], least[a[again]] // 2)
    a, b = a[~again], b[~again]
    plain = [w[::-1] if back else w for w, back in zip(words[b].tolist(), backwards[b])]
    source = [w[::-1] if back else w for w, back in zip(words[a].tolist(), backwards[a])]
    return pa.RecordBatch.from_arrays([pa.array(source, pa.string()), pa.array(plain, pa.string()), pa.array(n[b])], names=["word", "near", "near_n"])


_LIST = ["least", "backwards", "half", "i", "j"]


def _list_starts(rows: pa.Table) -> np.ndarray:
    """Where the next list begins."""
    starts = np.zeros(len(rows), bool)
    starts[:1] = True
    for name in _LIST:
        column = rows.column(name).combine_chunks().dictionary_encode().indices.to_numpy()
        starts[1:] |= column[1:] != column[:-1]
    return starts


def _search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches sorted rows, many whole lists at a time."""
    held, letters = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            letters += pc.sum(batch.column("least")).as_py() or 0
        if not letters or batch is not None and letters < SEARCH_LETTERS:
            continue
        rows = pa.Table.from_batches(held)
        least = rows.column("least").to_numpy()
        begin, *starts = np.flatnonzero(_list_starts(rows)).tolist()
        # Lists come by word length, so those searched together are of like
        # lengths. More of the last list may follow.
        for start in starts:
            if start == starts[-1] or least[start] > 2 * least[begin]:
                yield _search(rows.slice(begin, start - begin))
                begin = start
        held, letters = rows.slice(begin).to_batches(), int(least[begin:].sum())
        if batch is None:
            yield _search(rows.slice(begin))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words`` (with
    ``n``) at one edit, in both directions."""
    length = F.char_length("word")
    sides = F.explode(F.array(*[
        F.struct((length - less).alias("least"), F.lit(back).alias("backwards"), (F.reverse("word") if back else F.col("word")).alias("key_word"))
        for less in (0, 1) for back in (False, True)
    ]))
    listed = words.select("n", sides.alias("s")).select("n", "s.*").where(F.col("least") >= SHORTEST_WORD)
    listed = listed.withColumn("half", F.expr("substring(key_word, 1, least div 2)"))
    key = ["least", "backwards", "half"]
    sizes = listed.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sizes = sizes.withColumn("tiles", F.ceil(F.col("size") * F.col("least") / TILE_LETTERS))
    tiled = listed.join(sizes, key).withColumn("tile", F.pmod(F.xxhash64("key_word"), F.col("tiles")))
    tiled = tiled.withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
    tiled = tiled.select(*key, F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "key_word", "n")
    return tiled.repartition(*_LIST).sortWithinPartitions(*_LIST, "key_word").mapInArrow(_search_lists, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``), by
    doubling the steps until every chain has reached its end. Forms must not
    lead back to where they came from."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per word of the vocabulary: its ``form`` (null: none), the ``root``
    that forms lead to (the word itself without a form), its uses ``n``, the
    number ``n_near`` of words at one edit, and the uses ``form_n``."""
    words = stored(vocabulary(docs, text_col), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                    F.expr("IF(-best.less >= 2 * n, best, NULL)").alias("best"))
    known = stored(known.select("word", F.col("best.near").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
