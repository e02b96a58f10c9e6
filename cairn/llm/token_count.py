"""Token counts of whole texts under a public BPE vocabulary.

The tokenizer splits at white space before it merges, so a text's count
is the sum over its white-space separated pieces. Most pieces are one
vocabulary string. Which strings of the vocabulary encode, alone, as a
single token is proved once per task with the tokenizer itself; these
pieces count one each without being merged. The rest goes through the
tokenizer, each piece once per task as long as it is remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Pieces whose counts a task remembers before it starts afresh.
REMEMBERED_PIECES = 400_000


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_token_strings(tokenizer: Tokenizer, word_end: str = "</w>") -> dict[bytes, int]:
    """The strings that end a word in the vocabulary and encode, on their
    own, as exactly one token, each with the count 1."""
    strings = [s.removesuffix(word_end) for s in tokenizer.get_vocab() if s.endswith(word_end)]
    strings = [s for s in strings if s and s.isascii()]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return {s.encode(): 1 for s, e in zip(strings, encoded) if len(e) == 1}


def folds_case(definition: str) -> bool:
    """Whether the tokenizer reads capitals as small letters."""
    normalizer = json.loads(definition).get("normalizer") or {}
    return any(step.get("type") == "Lowercase" for step in normalizer.get("normalizers", [normalizer]))


# A full stop or comma between a letter and white space.
_END_MARK = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")


def parts_marks(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer never joins a letter with the mark after it."""
    return tokenizer.pre_tokenizer is not None and all(len(tokenizer.pre_tokenizer.pre_tokenize_str(f"ab{mark}")) == 2 for mark in ".,")


class PieceCounts(dict):
    """Token counts by piece; unknown pieces are encoded when asked for.

    Pieces that differ in the case of A-Z are one, if the tokenizer folds
    case, and marks at the end of a word are pieces of their own, if it parts
    them. Added tokens are matched before that, so texts that hold one in
    any case are left as they are.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.single = single_token_strings(self.tokenizer)
        self.folds_case, self.parts_marks = folds_case(definition), parts_marks(self.tokenizer)
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        super().__init__(self.single)

    def count(self, text: bytes) -> int:
        if self.folds_case:
            folded = text.lower()
            if not any(token in folded for token in self.added):
                text = _END_MARK.sub(rb" \1", folded) if self.parts_marks else folded
        pieces = text.split()
        unknown = list({p for p in pieces if p not in self})
        if unknown:
            if len(self) + len(unknown) > REMEMBERED_PIECES:
                self.clear()
                self.update(self.single)
                unknown = list({p for p in pieces if p not in self})
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in unknown], add_special_tokens=False)
            self.update(zip(unknown, map(len, encoded)))
        return sum(map(self.__getitem__, pieces))


def n_tokens(text: str | Column, definition: Broadcast) -> Column:
    """Tokens of ``text`` (null: 0) under the broadcast definition."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = PieceCounts(definition.value)
        for texts in batches:
            yield pa.array([counts.count(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.int64())

    return F.arrow_udf(count, "long")(text)


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes`` (UTF-8), ``n_tokens`` without special
    tokens that the text does not hold itself, and ``over_limit``. Null
    and empty texts have none of either. ``tokenizer_file`` is read where
    the session runs; tasks get its content."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text, definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
