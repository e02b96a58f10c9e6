"""The current state of the claim feed and the decided labels.

The feed repeats rows and re-delivers corrected claims. Every claims job
works on one *current version* per claim: the row with the latest
``loaded_at``, then the greatest ``source_file``, then the greatest row
comparing columns in table order with nulls lowest.

Both reductions are a single ``groupBy`` with ``max``/``min`` over a
struct. Those aggregates are algebraic, so Spark combines map-side and a
claim delivered millions of times still shuffles one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.dates import epoch_micros_ntz
from cairn.session import materialise

KEY = "claim_id"


def _version_order(columns: Sequence[str], order_first: Sequence[str]) -> Column:
    """Struct whose natural ordering ranks versions: the ``order_first``
    columns, then every column in table order. Spark compares structs
    field by field with nulls lowest."""
    fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order_first)]
    fields += [F.col(c).alias(c) for c in columns]
    return F.struct(*fields)


def latest_versions(
    records: DataFrame,
    key: str = KEY,
    order_first: Sequence[str] = ("loaded_at", "source_file"),
    count_versions: bool = False,
) -> DataFrame:
    """One row per ``key``: the greatest version (see module docstring).

    With ``count_versions`` an int column ``versions`` counts the distinct
    rows of the key (exact repeats once); a ``distinct`` first collapses
    repeats map-side, so hot repeated rows do not reach one task.
    """
    cols = records.columns
    source = records.distinct() if count_versions else records
    aggs = [F.max(_version_order(cols, order_first)).alias("__v")]
    if count_versions:
        aggs.append(F.count(F.lit(1)).cast("int").alias("versions"))
    grouped = source.groupBy(key).agg(*aggs)
    out = [F.col(f"__v.{c}").alias(c) for c in cols]
    if count_versions:
        out.append(F.col("versions"))
    return grouped.select(*out)


def unclear_keys(records: DataFrame, key: str = KEY, order_first: Sequence[str] = ("loaded_at", "source_file")) -> DataFrame:
    """Keys with different rows that agree in ``order_first``."""
    row = F.xxhash64(*records.columns, *[F.col(c).isNull() for c in records.columns])
    at = F.xxhash64(*order_first, *[F.col(c).isNull() for c in order_first])
    versions = records.groupBy(key, at.alias("__at")).agg(F.min(row).alias("__a"), F.max(row).alias("__b"))
    return versions.where("__a <> __b").select(key).distinct()


def current_claims(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of every claim, with all or only some columns.

    Whole rows are compared only for claims of which load time and file leave
    the current version open. For the others the rows that move hold no more
    than ``columns``.
    """
    if columns is None:
        return latest_versions(records)
    if set(columns) == {KEY}:
        return records.select(KEY).distinct()
    narrow = records.select(*dict.fromkeys([KEY, "loaded_at", "source_file", *columns]))
    unclear = materialise(unclear_keys(records))
    if unclear.isEmpty():
        return latest_versions(narrow).select(*columns)
    clear = latest_versions(narrow.join(unclear, KEY, "left_anti"))
    return clear.select(*columns).unionByName(latest_versions(records.join(unclear, KEY, "left_semi")).select(*columns))


def normalise_label(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def class_index_of(label: str | Column) -> Column:
    """Leading digit of an injury-type label minus one."""
    col = F.col(label) if isinstance(label, str) else label
    return (F.substring(col, 1, 1).try_cast("int") - F.lit(1)).cast("int")


def current_labels(outcomes: DataFrame, label_col: str = "claim_injury_type", at_col: str = "recorded_at") -> DataFrame:
    """Per claim the latest decision (ties: smallest label text), trimmed
    and upper-cased, with its class index."""
    norm = normalise_label(label_col)
    order = F.struct((-epoch_micros_ntz(at_col)).alias("neg_at"), norm.alias("label"))
    return (
        outcomes.groupBy(KEY)
        .agg(F.min(order).alias("__l"))
        .select(
            F.col(KEY),
            F.col("__l.label").alias("claim_injury_type"),
            class_index_of(F.col("__l.label")).alias("class_index"),
        )
    )


def labelled_claims(claims: DataFrame, labels: DataFrame) -> DataFrame:
    """Current claims that have a label (inner join on the claim key)."""
    return claims.join(labels, KEY, "inner")


def unknown_outcomes(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Outcome rows whose claim appears in no claim record."""
    return outcomes.join(records.select(KEY).distinct(), KEY, "left_anti")
