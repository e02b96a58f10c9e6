"""Chat conversations as training texts in budgeted windows.

A conversation is cut into windows of whole turns. Prefix sums of the
turns' tokens place the cuts: a window takes the turns that begin within
its share of the prefix sum, and turns longer than a share stand alone.
Each later window opens with the conversation's system turn and repeats
the last turns before it, up to a limit. Repeated turns, and all turns but
the assistant's, are outside the loss mask, so every assistant text is
learned from exactly once.

Turns are marked by control strings. The same strings inside a text or a
role are escaped, and :func:`read_back` restores every turn exactly.

Turns are ordered by turn number (null first), then role and text; equal
rows all count. A null role or text is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    """No control string can occur in the result: every ``<|`` gets a
    backslash inside, and one that already has some gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def token_estimate(text: Column) -> Column:
    """Runs of letters or digits, and every other visible character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long")


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 256, conv_col: str = "conv_id",
                   turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), the formatted
    ``text``, ``n_repeated`` turns at its start, ``n_tokens`` and
    ``loss_spans``, the offset and length in code points of each assistant
    text to learn from.

    Up to ``history`` tokens of earlier turns are repeated where they fit.
    A window exceeds ``budget`` only where the system turn and one other
    turn do so by themselves: turns are never cut.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("raw"),
    )
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
    rows = rows.withColumns({"head": head, "body": escape(F.col("raw")), "tokens": token_estimate(F.col("raw")) + 4})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "raw")
    rows = rows.select("conv_id", "role", "head", "body", "tokens", F.row_number().over(order).alias("place"))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    system = F.first(F.when(is_system, F.struct(F.concat("head", "body", F.lit(END)).alias("text"), "tokens")), ignorenulls=True).over(so_far)

    # Turns of up to half the room that system turn and history leave can
    # begin anywhere in a share of that size without exceeding the room.
    rows = rows.withColumns({"system": system, "own": F.when(is_system, 0).otherwise(F.col("tokens"))})
    rows = rows.withColumn("share", F.greatest(F.floor((budget - history - F.coalesce("system.tokens", F.lit(0))) / 2), F.lit(1)))
    long_turn = (F.col("own") > F.col("share")).cast("long")
    rows = rows.withColumns({"before": F.sum("own").over(so_far) - F.col("own"), "long_turns": 2 * F.sum(long_turn).over(so_far) - long_turn})
    stretch = F.struct("long_turns", F.when(long_turn == 0, F.floor(F.col("before") / F.col("share"))).otherwise(0).alias("n"))
    rows = rows.withColumn("stretch", F.when(~is_system, stretch))
    rows = rows.withColumn("cut", (F.lag("stretch").over(by_place) != F.col("stretch")).cast("long"))
    rows = rows.withColumn("window", F.coalesce(F.sum("cut").over(so_far), F.lit(0)))

    # Tokens from a turn to the end of its window say whether the next
    # window repeats it; the system turn is repeated on its own.
    to_end = Window.partitionBy("conv_id", "window").orderBy(F.col("place").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("to_end", F.sum("tokens").over(to_end))
    copies = F.array_compact(F.array(
        F.struct(F.col("window").alias("window"), F.lit(False).alias("again")),
        F.when((F.col("to_end") <= history) & ~is_system, F.struct((F.col("window") + 1).alias("window"), F.lit(True).alias("again"))),
    ))
    placed = rows.select("conv_id", "role", "head", "body", "tokens", "place", "system", "own", "to_end", F.explode(copies).alias("c"))
    placed = placed.select("*", "c.window", "c.again").drop("c")
    # Without new turns there is no next window, and the sum is null.
    fresh = F.sum(F.when(~F.col("again"), F.col("own"))).over(Window.partitionBy("conv_id", "window"))
    placed = placed.withColumn("fresh", fresh).where(
        ~F.col("again") | (F.col("to_end") + F.col("fresh") + F.coalesce("system.tokens", F.lit(0)) <= budget)
    )

    lead_in = F.when((F.col("window") > 0) & F.col("system").isNotNull(), F.col("system"))
    within = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("head") + F.char_length("body") + F.lit(len(END))
    at = F.sum(length).over(within) - F.char_length("body") - F.lit(len(END)) + F.coalesce(F.char_length(lead_in["text"]), F.lit(0))
    placed = placed.withColumns({"at": at, "lead_in": lead_in})
    learned = (F.col("role") == "assistant") & ~F.col("again")
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("text"))
    mask = F.when(learned, F.struct(F.col("at").cast("long").alias("start"), F.char_length("body").cast("long").alias("length")))
    return placed.groupBy("conv_id", "window").agg(
        F.first("lead_in").alias("lead_in"), F.array_sort(F.collect_list(turn)).alias("turns"),
        F.array_sort(F.collect_list(mask)).alias("loss_spans"), F.sum("tokens").alias("tokens"), F.count_if("again").alias("again"),
    ).select(
        "conv_id", "window",
        F.concat(F.coalesce("lead_in.text", F.lit("")), F.array_join("turns.text", "")).alias("text"),
        (F.col("again") + F.col("lead_in").isNotNull().cast("long")).alias("n_repeated"),
        (F.col("tokens") + F.coalesce("lead_in.tokens", F.lit(0))).alias("n_tokens"),
        "loss_spans",
    )


def read_back(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role``, ``text``."""
    marked = F.split(text, r"<\|im_end\|>\n", -1)
    marked = F.slice(marked, F.lit(1), F.size(marked) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            unescape(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
            unescape(F.substr(part, F.char_length(role) + 2)).alias("text"),
        )

    return F.transform(marked, turn)


def learned_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    parts = F.transform(spans, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(parts, "")


def window_digest(windows: DataFrame) -> DataFrame:
    """Per conversation, from its windows: the number of new turns, a hash
    of their roles and texts, the size and hash of what is learned from,
    and the size of all formatted texts. Equal digests before and after a
    store or transfer prove that no turn was lost, changed or learned from
    twice."""
    turns = read_back(F.col("text"))
    fresh = F.slice(turns, F.col("n_repeated").cast("int") + 1, F.size(turns))
    parts = windows.select(
        "conv_id", "window", F.char_length("text").alias("chars"), fresh.alias("fresh"),
        learned_text(F.col("text"), F.col("loss_spans")).alias("learned"),
    ).select(
        "conv_id", "chars", F.size("fresh").alias("n"),
        F.struct("window", F.array_join(F.transform("fresh", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), "learned").alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
