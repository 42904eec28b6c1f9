"""Formats conversations for training: windows of a token budget, with a mask of what is to be learnt.

Running sums of the turns' token counts place every turn on one axis per conversation. The axis is cut
into cells, and the turns that begin in a cell form one window, so windows hold whole turns and no
conversation has to be gathered to find them. Each window repeats the system turn and a little history
for context; only the assistant turns that are new in it are marked for the loss, so each is learnt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shards import numbered

#: Control strings of the template. Inside a text, a backslash after the ``<`` disarms them.
START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|line|>"
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"
#: Tokens that the template adds to a turn.
TURN_TOKENS = 5
#: Conversations with more turns than this are numbered by many tasks instead of one.
LONG_CONVERSATION = 50_000


def escaped(text: Column) -> Column:
    """``text`` without control strings: every ``<``, backslashes, ``|`` gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The exact inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def token_estimate(text: Column) -> Column:
    """Tokens of a text, taken as one for every four UTF-8 bytes begun."""
    return F.ceil(F.octet_length(text) / 4)


def _placed(turns: DataFrame) -> DataFrame:
    """``turns`` with ``at``, the tokens before each turn in its conversation, and the system turn's text."""
    order = Window.partitionBy("conv").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    opening = F.first(F.when(F.col("role") == SYSTEM_ROLE, F.struct("text", "cost"))).over(order)
    return turns.withColumns({"at": F.sum("cost").over(order) - F.col("cost"), "system": opening})


def _placed_long(turns: DataFrame) -> DataFrame:
    """The same for conversations too long for one task: sums of blocks of rows, then sums inside blocks."""
    ranked, _ = numbered(turns, ["conv", "turn", "role", "text"], "number")
    blocks = ranked.withColumn("block", F.floor(F.col("number") / 1000))
    before = Window.partitionBy("conv").orderBy("block")
    sums = blocks.groupBy("conv", "block").agg(F.sum("cost").alias("cost")).select(
        F.col("conv").alias("of"), F.col("block").alias("of_block"), (F.sum("cost").over(before) - F.col("cost")).alias("before"))
    inside = Window.partitionBy("conv", "block").orderBy("number")
    placed = blocks.withColumn("at", F.sum("cost").over(inside) - F.col("cost")).join(
        sums, F.col("conv").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))).withColumn(
        "at", F.col("at") + F.col("before")).drop("of", "of_block", "before", "block", "number")
    opening = placed.where((F.col("at") == 0) & (F.col("role") == SYSTEM_ROLE)).select(
        F.col("conv").alias("of"), F.struct("text", "cost").alias("system"))
    return placed.join(opening, F.col("conv").eqNullSafe(F.col("of")), "left").drop("of")


def _windows(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """Turns with their places, gathered into windows.

    A window's new turns begin in the same cell. A cell is half as wide as the room beside system turn and
    history, so a last turn that fits into a cell never breaks the budget; a longer one stands alone.
    """
    # Only the turn at place 0 is the system turn; a later turn of that role is one like any other.
    is_system = (F.col("at") == 0) & (F.col("role") == SYSTEM_ROLE)
    kept = F.coalesce(F.col("system.cost"), F.lit(0))
    cell = F.greatest(F.floor((F.lit(budget - history) - kept) / 2), F.lit(1))
    alone = F.col("cost") > F.col("cell")
    celled = placed.withColumn("cell", cell).withColumn("key", F.struct(
        F.floor(F.col("at") / F.col("cell")).alias("cell"), F.when(alone, F.col("at")).alias("alone")))
    of_window = Window.partitionBy("conv", "key")
    spans = celled.withColumns({"start": F.min("at").over(of_window), "end": F.max(F.col("at") + F.col("cost")).over(of_window)})
    # The next window begins where this one ends; its history are the turns whose whole distance from there fits.
    again = (F.col("end") - F.col("at") <= history) & ~is_system
    copies = F.when(again, F.array(F.struct(F.col("start").alias("to"), F.lit(False).alias("old")),
                                   F.struct(F.col("end").alias("to"), F.lit(True).alias("old")))).otherwise(
        F.array(F.struct(F.col("start").alias("to"), F.lit(False).alias("old"))))
    dealt = spans.select("conv", "at", "role", "text", "system", F.explode(copies).alias("copy"))
    return dealt.groupBy("conv", F.col("copy.to").alias("start")).agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "text", F.col("copy.old").alias("old")))).alias("turns"),
        F.first("system").alias("system"), F.bool_and("copy.old").alias("empty")).where("not empty")


def _written(windows: DataFrame) -> DataFrame:
    """Each window's turns as one text, with the places of the texts to learn."""
    opening = F.when((F.col("start") > 0) & F.col("system").isNotNull(), F.array(F.struct(
        F.lit(0).cast("long").alias("at"), F.lit(SYSTEM_ROLE).alias("role"), F.col("system.text").alias("text"),
        F.lit(True).alias("old"))))
    turns = F.concat(F.coalesce(opening, F.slice("turns", 1, 0)), "turns")

    def piece(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
        return F.struct(head.alias("head"), escaped(turn["text"]).alias("body"),
                        ((turn["role"] == TARGET_ROLE) & ~turn["old"]).alias("learn"), turn["old"].alias("old"))

    # One array of pieces exploded into one row: the optimizer then keeps them as a value that all results below read,
    # instead of escaping every text once for each result.
    pieces = windows.select("conv", "start", F.explode(F.array(F.transform(turns, piece))).alias("pieces"))

    def measured(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(part["learn"], F.concat(state["spans"], span)).otherwise(
            state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))
    return pieces.select(
        "conv", "start", F.size(F.filter("pieces", lambda p: p["old"])).alias("n_repeated"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.aggregate("pieces", nothing, measured, lambda s: s["spans"]).alias("loss"))


def formatted(turns: DataFrame, budget: int = 2048, history: int = 256, tokens=token_estimate) -> DataFrame:
    """Training windows of all conversations in ``turns`` (columns conv_id, turn, role, text; others are left out).

    Returns conv_id, ``start`` (tokens of the conversation before the window's new turns), ``n_repeated``
    (turns at the front that earlier windows hold too), ``text`` and ``loss`` (begin and end, in characters
    of ``text``, of every text to learn). ``tokens`` counts the tokens of a text column. Windows keep to
    ``budget`` unless one turn alone, with its context, is longer; turns are never cut.

    NULL texts and roles count as empty. A NULL conv_id is a conversation of its own. Turns equal in number,
    NULL first, are ordered by role and text; repeated rows are turns of their own. An empty table gives
    no window. A conversation of very many turns is placed by many tasks, with the same result.
    """
    rows = turns.select(F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("cost", tokens(F.col("text")) + TURN_TOKENS)
    long = rows.groupBy("conv").count().where(F.col("count") > LONG_CONVERSATION).select(F.col("conv").alias("of"))
    found = [r["of"] for r in long.take(1)]
    if not found:
        windows = _windows(_placed(rows), budget, history)
    else:
        same = F.col("conv").eqNullSafe(F.col("of"))
        windows = _windows(_placed(rows.join(long, same, "left_anti")), budget, history).unionByName(
            _windows(_placed_long(rows.join(long, same, "left_semi")), budget, history))
    return _written(windows).withColumnRenamed("conv", "conv_id")


def read_back(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns`` (role and text of its new turns) and ``learnt`` (texts under the mask), from the text alone."""
    def turn(part: Column) -> Column:
        return F.struct(
            unescaped(F.replace(F.substring_index(part, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescaped(F.substring(part, F.instr(part, "\n") + 1, F.length(part))).alias("text"))

    # Control strings stand nowhere but between turns, so the text splits at them.
    parts = F.split(F.expr(f"substring(text, {len(START) + 1})"), r"<\|im_end\|>\n(?:<\|im_start\|>|$)")
    return windows.withColumns({
        "turns": F.transform(F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated")), turn),
        "learnt": F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["begin"] + 1, s["end"] - s["begin"])))})


def digests(windows: DataFrame) -> DataFrame:
    """One row per conversation: what its windows say, read back from their text.

    n_turns, turns_sha256 (role, line feed, text, line feed of every turn), loss_chars and loss_sha256 (all
    texts under the mask) and formatted_chars (length of all windows). A checksum needs its whole input at
    once, so each conversation's text becomes one value here, unlike in the windows themselves.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_back(windows).select("conv_id", F.length("text").cast("long").alias("chars"), F.struct(
        "start", F.size("turns").alias("n"), said.alias("said"), F.array_join("learnt", "").alias("learnt")).alias("part"))
    joined = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"),
                                          F.sum("part.n").alias("n_turns"), F.sum(F.length("part.learnt")).alias("loss_chars"))
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"), "loss_chars",
                         F.sha2(F.array_join("parts.learnt", ""), 256).alias("loss_sha256"), "formatted_chars")
