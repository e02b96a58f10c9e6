"""Quality rules with a ledger of failures.

Every document is measured once and every rule is evaluated once. The
ledger keeps the measurements and one bit per failed rule. A policy is a
versioned set of rules, so applying another policy, or asking what a rule
contributes, needs the ledger only and never reads the texts again.

A null or empty text has no words and fails ``few_words``. Bits are fixed
for good: a changed rule gets a new bit, and old policies keep theirs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import codes_of, covered, starts_within, text_slices, window_codes

PASSAGE_WORDS = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters", "n_capitals"]

# Bit of each rule and the condition under which a document fails it.
RULES: dict[str, tuple[int, str]] = {
    "few_words": (0, "n_words < 10"),
    "repeated_passages": (1, "100 * n_repeat_words > 20 * n_words"),
    "many_symbols": (2, "10 * n_symbols > n_words"),
    "odd_word_length": (3, "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    "repeated_lines": (4, "2 * n_dup_lines > n_lines"),
    "stuttering": (5, "5 * n_stutters > n_words"),
    "shouting": (6, "10 * n_capitals > 3 * word_chars"),
}

POLICIES: dict[str, tuple[str, ...]] = {
    "minimal-1": ("few_words", "repeated_passages"),
    "prose-1": ("few_words", "repeated_passages", "many_symbols", "odd_word_length", "repeated_lines", "stuttering", "shouting"),
}


def policy_mask(policy: str) -> int:
    return sum(1 << RULES[rule][0] for rule in POLICIES[policy])


def _is_one_of(table: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(table)] = True
    return out


_SYMBOL = _is_one_of(SYMBOLS)
_CAPITAL = _is_one_of(bytes(range(65, 91)))
_SPACE = _is_one_of(b" \t\n\v\f\r")
# Bytes 128 to 191 continue a UTF-8 code point.
_WORD_CHAR = ~_SPACE & ~_is_one_of(bytes(range(128, 192)))


def measure_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measurements of each text."""
    words = [t.split() for t in texts]
    codes, ends = codes_of(words)
    total = len(codes)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    raw = np.frombuffer(b"".join(texts), np.uint8)
    cuts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=cuts[1:])

    runs = np.flatnonzero(starts_within(ends, PASSAGE_WORDS))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(ends))
    keys = window_codes(codes, PASSAGE_WORDS)[runs] ^ (owner[runs] * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = np.zeros(len(runs) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    repeated = runs[order[same[1:] | same[:-1]]]

    again = np.zeros(total, bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])

    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    n_lines = np.array([len(x) for x in lines], np.int64)
    return {
        "n_words": np.diff(ends),
        "word_chars": per_text(_WORD_CHAR[raw], cuts),
        "n_symbols": per_text(_SYMBOL[raw], cuts),
        "n_dup_lines": n_lines - np.array([len(set(x)) for x in lines], np.int64),
        "n_repeat_words": per_text(covered(repeated, PASSAGE_WORDS, total), ends),
        "n_lines": n_lines,
        "n_stutters": per_text(again, ends),
        "n_capitals": per_text(_CAPITAL[raw], cuts),
    }


def _measure(texts: pa.Array) -> pa.Array:
    parts = [measure_texts(part) for part in text_slices(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[m] for p in parts]) if parts else [], pa.int64()) for m in MEASURES], names=MEASURES
    )


def measures(text: str | Column) -> Column:
    """A struct of the measurements of ``text``."""
    return F.arrow_udf(_measure, ", ".join(f"{m} long" for m in MEASURES))(text)


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and
    ``failed_rules``, the bits of all rules that it fails."""
    measured = docs.select(F.col(id_col), measures(F.col(text_col)).alias("m")).select(id_col, *[F.col(f"m.{m}").alias(m) for m in MEASURES])
    return measured.withColumn("failed_rules", failed_rules())


def failed_rules() -> Column:
    """The bits of the rules that a row with the measurements fails."""
    bits = F.lit(0).cast("long")
    for bit, fails in RULES.values():
        bits = bits + F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0))
    return bits


def passes(policy: str, bits: str | Column = "failed_rules") -> Column:
    """Whether a ledger row meets every rule of ``policy``."""
    col = F.col(bits) if isinstance(bits, str) else bits
    return col.bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does: ``n_failed`` documents fail it,
    ``n_only`` of them fail no other rule of the policy and would return
    without it. Documents are first counted by their failure bits, so the
    rules are compared on a table of a few rows."""
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES[r][0]).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return counts.select("bits", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )


def keep_good_documents(docs: DataFrame, policy: str = "prose-1", text_col: str = "text") -> DataFrame:
    """The documents that meet ``policy``, all columns unchanged."""
    names = docs.columns
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), measures(F.col(text_col)).alias("m"))
    bits = held.select("row", "m.*").withColumn("failed_rules", failed_rules())
    return bits.where(passes(policy)).select("row.*")
