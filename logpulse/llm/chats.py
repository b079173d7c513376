"""Conversations as training texts: turn-aligned windows with a loss mask.

Prefix sums of the tokens that turns take at most cut a conversation into windows.
Each window keeps the opening system turn and repeats a little history; only
the answers that are new in a window count for the loss.  Control strings that
stand in a turn's own text are escaped and can be restored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.shared import text_or_empty

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256

# The strings around a turn's text; other roles are named after the opening one.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
OTHER = ("[ROLE]", "[/ROLE]")

# A control string, with any number of backslashes after its first character:
# escaping adds one and restoring removes one.
_CONTROL = r"(/?(?:INST\]|SYS\]|ROLE\]|s>))"
_TURN = r"(?s)(?:\[INST\]|<s>|\[SYS\]|\[ROLE\]).*?(?:\[/INST\]|</s>|\[/SYS\]|\[/ROLE\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def restore(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def most_tokens(text: Column) -> Column:
    """What a turn takes at most, its marks included, by usual byte-level and word-piece vocabularies.

    One for each two letters or digits of ASCII, each other character but a
    space, and two more for characters of three bytes or more.  Invented words
    come close to that; plain English takes less than half.
    """
    return F.regexp_count(text, F.lit("[A-Za-z0-9]{1,2}|[^A-Za-z0-9 ]")) + 2 * F.regexp_count(text, F.lit(r"[^\x{0}-\x{7FF}]")) + 8


def turn_windows(turns: DataFrame, window_tokens: int, history_tokens: int, tokens: str | None = None) -> DataFrame:
    """Each turn in every window that shows it; ``fresh`` where it is new."""
    content = text_or_empty()
    counted = most_tokens(content) if tokens is None else F.coalesce(F.col(tokens), most_tokens(content))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("text"), counted.alias("tokens"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("at", F.row_number().over(in_order)).withColumn("opening", (F.col("at") == 1) & (F.col("role") == "system"))
    whole, turns_of = Window.partitionBy("conv_id"), Window.partitionBy("conv_id", "opening")
    by_place = turns_of.orderBy("at")
    rows = rows.withColumn("left", window_tokens - F.max(F.when(F.col("opening"), F.col("tokens")).otherwise(0)).over(whole))
    rows = rows.withColumn("room", F.col("left") - history_tokens).withColumn("half", F.greatest(F.floor(F.col("room") / 2), F.lit(1)))
    rows = rows.withColumn("end", F.sum("tokens").over(by_place)).withColumn("before", F.col("end") - F.col("tokens"))
    # Turns of up to half the room that end in one step of that length fit together.
    # A longer turn begins a span of its own, and joins the one before if both fit.
    rows = rows.withColumn("long", (F.col("tokens") > F.col("half")).cast("int")).withColumn("part", 2 * F.sum("long").over(by_place) - F.col("long"))
    rows = rows.withColumn("step", F.floor((F.col("end") - 1) / F.col("half"))).withColumn("span", F.dense_rank().over(turns_of.orderBy("part", "step")))
    rows = rows.withColumn("first", F.min("before").over(turns_of.orderBy("span").rangeBetween(-1, 0)))
    joins = (F.col("long") == 1) & (F.col("first") < F.col("before")) & (F.col("end") - F.col("first") <= F.col("room"))
    rows = rows.withColumn("joins", joins.cast("int")).withColumn("window", (F.col("span") - 1 - F.sum("joins").over(by_place)).cast("int"))
    by_window = turns_of.orderBy("window")
    rows = (rows.withColumn("last", F.max("window").over(whole)).withColumn("until", F.max("end").over(by_window.rangeBetween(0, 0)))
            .withColumn("next_until", F.max("end").over(by_window.rangeBetween(1, 1))))
    repeated = (F.col("until") - F.col("before") <= history_tokens) & (F.col("next_until") - F.col("before") <= F.col("left"))
    windows = F.when(F.col("opening"), F.sequence(F.lit(0), "last")).when(repeated, F.array("window", F.col("window") + 1)).otherwise(F.array("window"))
    return (rows.select("conv_id", "at", "role", "text", F.col("window").alias("home"), F.explode(windows).alias("window"))
            .select("conv_id", "window", "at", (F.col("window") == F.col("home")).alias("fresh"), "role", "text"))


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS, tokens: str | None = None) -> DataFrame:
    """``conv_id, window, formatted, repeated, targets`` from rows ``conv_id, turn, role, text``.

    ``repeated`` says how many turns at the beginning were shown before, and
    ``targets`` holds start and length, in code points, of the texts under the
    loss.  A window's turns, with the system turn and the repeated ones, take at
    most ``window_tokens``, unless a single new turn and the system turn are
    longer.  The column named by ``tokens`` holds each turn's own number with its
    marks; without it, or where it is null, :func:`most_tokens` stands in, which
    fills windows less.  A null text or role counts as empty; equal turn numbers follow in order of role and text; repeated rows
    are turns of their own.
    """

    def choose(role: Column, which: int) -> Column:
        other = F.concat(F.lit(OTHER[0]), F.url_encode(role), F.lit("\n")) if which == 0 else F.lit(OTHER[1])
        return reduce(lambda rest, name: F.when(role == name, MARKS[name][which]).otherwise(rest), MARKS, other)

    shown = turn_windows(turns, window_tokens, history_tokens, tokens)
    parts = F.struct("at", "fresh", "role", choose(F.col("role"), 0).alias("open"), escape(F.col("text")).alias("text"), choose(F.col("role"), 1).alias("close"))
    windows = shown.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(parts)).alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("targets"))

    def step(state: Column, part: Column) -> Column:
        first, length = state["end"] + F.length(part["open"]), F.length(part["text"])
        target = F.array(F.struct(first.alias("start"), length.alias("length")))
        counted = part["fresh"] & (part["role"] == "assistant")
        return F.struct((first + length + F.length(part["close"])).alias("end"),
                        F.when(counted, F.concat(state["targets"], target)).otherwise(state["targets"]).alias("targets"))

    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["open"], p["text"], p["close"])), "").alias("formatted"),
        F.size(F.filter("parts", lambda p: ~p["fresh"])).alias("repeated"),
        F.aggregate("parts", start, step, lambda state: state["targets"]).alias("targets"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""

    def turn(found: Column) -> Column:
        inside = F.regexp_replace(found, r"^(?:\[INST\]|<s>|\[SYS\]|\[ROLE\])|(?:\[/INST\]|</s>|\[/SYS\]|\[/ROLE\])$", "")
        named = found.startswith(OTHER[0])
        role = reduce(lambda rest, name: F.when(found.startswith(MARKS[name][0]), name).otherwise(rest), MARKS, F.url_decode(F.substring_index(inside, "\n", 1)))
        text = F.when(named, F.substr(inside, F.locate("\n", inside) + 1, F.length(inside))).otherwise(inside)
        return F.struct(role.alias("role"), restore(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and loss texts, read back from its formatted windows."""
    windows = format_conversations(turns)
    fresh = F.slice(read_turns(F.col("formatted")), F.col("repeated") + 1, F.length("formatted") + 1)
    # The formatted text itself says which turns are new: the repeated ones come first.
    loss = F.transform("targets", lambda t: restore(F.substr(F.col("formatted"), t["start"] + 1, t["length"])))
    read = windows.select("conv_id", "window", F.length("formatted").alias("chars"), F.array_join(loss, "").alias("loss"),
                          F.transform(fresh, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))).alias("turns"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"), F.sum("chars").alias("formatted_chars"))
    texts = F.flatten("parts.turns")
    loss_text = F.array_join("parts.loss", "")
    return whole.select("conv_id", F.size(texts).cast("long").alias("n_turns"), F.sha2(F.array_join(texts, ""), 256).alias("turns_sha256"),
                        F.length(loss_text).cast("long").alias("loss_chars"), F.sha2(loss_text, 256).alias("loss_sha256"), "formatted_chars")
