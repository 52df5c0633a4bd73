"""Conversations as training windows with a token budget and a loss mask.

A long conversation is cut into windows at turn borders: with prefix sums of the turns'
tokens, a window ends where the next turn would exceed its room. Every window starts with
the conversation's system turn and repeats as many of the turns before it as fit the
history budget. Repeated turns are context only: each assistant turn is a training target
exactly once.

Turns are gathered in blocks of turn numbers, never by conversation, so a conversation
may be as long as the whole table. Where the windows of a block lie depends on token
counts and on the last few turns before it; only these are brought together by
conversation, so texts are shuffled once.

The template marks turns with control strings. Wherever such a string, or one of the
common chat templates, occurs inside a text, a backslash is put after its first
character, so a text can never open or close a turn; one more backslash is added to any
that are already there, which makes the escape reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
#: Blocks of characters of which some take more bytes, at most 8, once composed and lower-cased.
GROWING = (r"[\x{130}\x{23A}\x{23E}\x{344}\x{958}-\x{95F}\x{9DC}-\x{9DF}\x{A33}-\x{A5E}\x{B5C}\x{B5D}\x{F43}-\x{FB9}"
           r"\x{2ADC}\x{FA6C}-\x{FAD7}\x{FB1D}-\x{FB4E}\x{1D15E}-\x{1D1C0}]")
#: Turn numbers that are cut into windows together, unless the caller says otherwise.
BLOCK = 1024
#: What follows the first character, < or [, of a control string.
TAILS = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([<\[])(\\*)" + TAILS), F.lit(r"$1\\$2"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([<\[])\\(\\*)" + TAILS), F.lit(r"$1$2"))


def most_tokens(text: Column) -> Column:
    """The most tokens that a tokenizer working on bytes can make of ``text``: one per
    byte, also after it composes (NFC) and lower-cases the text."""
    return F.octet_length(text) + 8 * F.regexp_count(text, F.lit(GROWING))


def last_fitting(turns: Column, room: int) -> Column:
    """How many of the last ``turns`` hold at most ``room`` tokens together."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("n"))
    return F.aggregate(F.reverse(turns), start, lambda s, t: F.struct(
        (s["sum"] + t["tokens"]).alias("sum"), (s["n"] + (s["sum"] + t["tokens"] <= room).cast("int")).alias("n")),
        lambda s: s["n"])


def last(turns: Column, n: Column) -> Column:
    return F.slice(turns, F.size(turns) - n + 1, n)


def cut_blocks(blocks: DataFrame, budget: int, history: int) -> DataFrame:
    """Where the windows of every block lie, without the block's texts.

    Per conversation and block: ``head`` (the system turn, or NULL), ``skip`` (1 if the
    block begins with it), ``past`` (turns of earlier blocks that may be repeated) and
    ``cuts``: each window's number and its places in ``past`` and the block's turns,
    with ``since`` for the first repeated turn, ``begin`` for the first new one and
    ``end`` behind the last.
    """
    fits = last_fitting(F.col("turns"), history)
    # the turn that no longer fits goes along without its text: no older turn is repeated
    tail = F.transform(last("turns", F.least(F.size("turns"), F.col("fits") + 1)), lambda t, i: F.struct(
        t["role"].alias("role"), F.when((i > 0) | (F.col("fits") == F.size("turns")), t["text"]).alias("text"), t["tokens"].alias("tokens")))
    first = F.element_at("turns", 1)
    ends = blocks.withColumn("fits", fits).select(
        "conv", "block", F.transform("turns", lambda t: t["tokens"]).alias("tokens"), tail.alias("tail"),
        F.when(first["role"] == "system", F.struct(first["text"].alias("text"), first["tokens"].alias("tokens"))).alias("opening"))

    conversation = Window.partitionBy("conv").orderBy("block")
    whole = conversation.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("*", F.first("opening").over(conversation).alias("head"), F.row_number().over(conversation).alias("nth"),
                       F.sum(F.size("tokens")).over(whole).alias("n_turns"))
    ends = ends.withColumn("skip", (F.col("head").isNotNull() & (F.col("nth") == 1)).cast("int"))
    # a tail as long as its block holds the system turn too, which every window has anyway
    ends = ends.withColumn("tail", F.when(F.size("tail") == F.size("tokens"), F.slice("tail", F.col("skip") + 1, F.size("tail"))).otherwise(F.col("tail")))
    earlier = F.flatten(F.collect_list("tail").over(conversation.rowsBetween(-max(history, 1), -1)))
    ends = ends.withColumn("past", earlier).withColumn("past", last("past", last_fitting(F.col("past"), history)))

    # sums[i]: the tokens before turn i of the past and the block together
    tokens = F.concat(F.transform("past", lambda t: t["tokens"]), F.slice("tokens", F.col("skip") + 1, F.size("tokens")))
    ends = ends.withColumn("sums", F.aggregate(tokens, F.array(F.lit(0).cast("long")), lambda s, t: F.concat(s, F.array(F.element_at(s, -1) + t))))
    n_past, n_all, at = F.size("past"), F.size("sums") - 1, lambda i: F.get("sums", i)
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.coalesce("head.tokens", F.lit(0)))

    def step(begins: Column, i: Column) -> Column:
        begin = at(F.element_at(begins, -1))
        return F.when((at(i + 1) - begin > room) & (at(i) > begin), F.concat(begins, F.array(i))).otherwise(begins)

    begins = (F.when(n_all > n_past, F.aggregate(F.sequence(n_past, n_all - 1), F.array(n_past), step))
              .when(F.col("n_turns") == 1, F.array(F.lit(0))).otherwise(F.array().cast("array<int>")))
    ends = ends.withColumn("begins", begins)
    before = F.coalesce(F.sum(F.size("begins")).over(conversation.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int")
    cuts = F.transform("begins", lambda p, i: F.struct(
        (F.col("n_before") + i).alias("window"), p.alias("begin"), F.coalesce(F.get("begins", i + 1), n_all).alias("end"),
        (p - F.size(F.filter(F.slice("sums", 1, p), lambda x: at(p) - x <= history))).alias("since")))
    return ends.withColumn("n_before", before).select("conv", "block", "head", "skip", "past", cuts.alias("cuts"))


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 512,
                   count_tokens=most_tokens, block: int = BLOCK) -> DataFrame:
    """One row per window of every conversation.

    ``conversations`` has a row per turn: conv_id, turn, role, text. Turns are taken in
    order of their number ``turn``, ties by role and text; repeated rows stay repeated turns, and NULL
    roles and texts count as empty. Result: conv_id, ``window`` (from 0), ``text``,
    ``n_repeated`` (leading turns that an earlier window already had) and ``loss`` (the
    spans of the text to train on, as start from 0 and length in code points).

    A window holds at most ``budget`` tokens, of which at most ``history`` are repeated
    turns besides the system turn; only a turn that exceeds the room by itself makes a
    larger window, since turns are never cut. ``count_tokens`` counts a turn as it is
    written, control strings included, and gives at least 1; the default never counts too few, so windows hold
    fewer real tokens than ``budget``, and an exact count fills them better.

    One task holds the turns of ``block`` turn numbers at a time, and a window ends where
    they end. With a ``block`` above the highest turn number no window ends early, and
    memory must hold the longest conversation. Other columns are ignored. An empty table
    gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.concat(F.lit(TURN), escaped(role), F.lit(TEXT), escaped(text), F.lit(END))
    # a struct equals another with the same NULL, so rows without an id or number stay together
    blocks = conversations.select(
        F.struct("conv_id").alias("conv"), F.coalesce(F.floor(F.col("turn") / block).cast("long"), F.lit(-(1 << 62))).alias("block"),
        F.struct("turn", role.alias("role"), text.alias("text"), count_tokens(written).cast("long").alias("tokens")).alias("t"),
    ).groupBy("conv", "block").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    said = lambda turns: F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    body = F.slice("turns", F.col("skip") + 1, F.size("turns"))
    cut = F.transform("cuts", lambda c: F.struct(
        c["window"].alias("window"), (c["begin"] - c["since"]).alias("n_past"),
        F.slice("said", c["since"] + 1, c["end"] - c["since"]).alias("turns")))
    windows = (blocks.join(cut_blocks(blocks, budget, history), ["conv", "block"])
               .select("conv", "head", "cuts", F.concat(said("past"), said(body)).alias("said"))
               .select("conv", "head", F.explode(cut).alias("w")))
    n_head = F.col("head").isNotNull().cast("int")
    head = F.array_repeat(F.struct(F.lit("system").alias("role"), F.col("head.text").alias("text")), n_head)
    windows = windows.select("conv.conv_id", "w.window", F.concat(head, "w.turns").alias("_turns"),
                             (F.col("w.n_past") + F.when(F.col("w.window") > 0, n_head).otherwise(0)).alias("n_repeated"))

    parts = F.transform("_turns", lambda t, i: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("lead"), escaped(t["text"]).alias("text"),
        ((t["role"] == "assistant") & (i >= F.col("n_repeated"))).alias("target")))
    spans = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def mark(s: Column, p: Column) -> Column:
        begin, size = s["at"] + F.length(p["lead"]), F.length(p["text"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + len(END)).alias("at"),
                        F.when(p["target"], F.concat(s["loss"], span)).otherwise(s["loss"]).alias("loss"))

    return windows.withColumn("_parts", parts).select(
        "conv_id", "window",
        F.array_join(F.transform("_parts", lambda p: F.concat(p["lead"], p["text"], F.lit(END))), "").alias("text"),
        "n_repeated", F.aggregate("_parts", spans, mark, lambda s: s["loss"]).alias("loss"))


def read_turns(text: str, n_repeated: str) -> Column:
    """The new turns (role, text) of a formatted window."""
    turns = F.split(F.col(text), F.lit(r"<\|turn\|>"), -1)
    new = F.slice(turns, F.col(n_repeated) + 2, F.greatest(F.size(turns) - 1 - F.col(n_repeated), F.lit(0)))
    return F.transform(new, lambda t: F.struct(
        unescaped(F.substring_index(t, TEXT, 1)).alias("role"),
        unescaped(F.substring(t, F.instr(t, F.lit(TEXT)) + len(TEXT),
                              F.length(t) - F.instr(t, F.lit(TEXT)) - len(TEXT) + 1 - len(END))).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them: the
    number and digest of its turns, and the length and digest of all text trained on."""
    windows = format_windows(conversations)
    trained = F.array_join(F.transform("loss", lambda s: unescaped(
        F.substring(F.col("text"), s["start"] + 1, s["length"]))), "")
    turns = read_turns("text", "n_repeated")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = windows.select("conv_id", F.struct("window", said.alias("said"), trained.alias("trained"),
                                              F.size(turns).alias("turns"), F.length("text").alias("chars")).alias("w"))
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("w.turns").alias("n_turns"),
                                        F.sum("w.chars").alias("formatted_chars"))
    said, trained = F.array_join(F.col("w.said"), ""), F.array_join(F.col("w.trained"), "")
    return whole.select("conv_id", "n_turns", F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                        F.length(trained).cast("long").alias("loss_chars"),
                        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
