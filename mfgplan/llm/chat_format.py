"""Reply trees as formatted conversations.

Messages that answer each other form trees. Every path from a root to a leaf is a possible conversation;
paths are ranked by the mean score of their messages, and the best of each tree are formatted.

Paths are followed by iterative self-joins that double the distance each time: a message knows its ancestor
1, 2, 4, ... steps up, so a thread of n messages needs about log2(n) joins. Only ids and scores take part;
texts are joined once to the chosen paths. Joins go by message, never by tree, so a tree with a large
share of all messages spreads over all tasks.

The template is ``[INST]role[/INST]text</s>`` for each turn. Control strings inside roles and texts get a
backslash after their first character (one more if they already have some), which ``unescape`` takes away,
so every conversation can be read back exactly. The loss mask lists the character ranges of assistant texts.

Null texts and roles are empty. Rows that share a conversation and turn all stay, in the order of role and
text. Rows without a conversation id form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mfgplan.llm.frames import materialise

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_ESCAPABLE = r"(/?INST\]|/s>)"
ANSWERING = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings, reversibly."""
    return F.regexp_replace(text, rf"([\[<])(\\*){_ESCAPABLE}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*){_ESCAPABLE}", "$1$2$3")


def thread_messages(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    return turns.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text").select(
        "tree_id", F.col("message_id").cast("long"),
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).cast("long").alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def same_message(tree: str, message: str) -> Column:
    """Whether the columns stand for message ``m`` of tree ``t``; trees without an id are one tree."""
    return F.col(tree).eqNullSafe(F.col("t")) & (F.col(message) == F.col("m"))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id (null or unknown for roots) and score
    (null counts as 0). Ties go to the smaller leaf id. Returns tree_id, leaf_id, height (steps up from the
    leaf) and message_id. Messages in a circle have no leaf and belong to no path.
    """
    known = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = known.select(F.col("tree_id").alias("t"), F.col("message_id").alias("up"))
    linked = known.join(parents, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("parent_id") == F.col("up")),
                        "left").select("tree_id", "message_id", "up", "score")
    answered = linked.select(F.col("tree_id").alias("t"), F.col("up").alias("m")).filter("m is not null")
    leaves = linked.join(answered.distinct(), same_message("tree_id", "message_id"), "left_anti")
    # Each jump leads from a message to its ancestor 2^k steps up; total is the score of the messages below
    # that ancestor. Messages with fewer ancestors have no such jump, so the tables shrink.
    jumps = [materialise(linked.filter("up is not null").withColumnRenamed("score", "total"))]
    size = jumps[0].count()
    while not jumps[-1].isEmpty() and 2 ** len(jumps) <= 2 * size:
        last = jumps[-1]
        above = last.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.col("up").alias("next"),
                            F.col("total").alias("more"))
        jumps.append(materialise(last.join(above, same_message("tree_id", "up")).select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"))))
    scored = leaves.select("tree_id", "message_id", F.col("message_id").alias("at"), F.lit(0.0).alias("sum"),
                           F.lit(1).cast("long").alias("messages"))
    for k in reversed(range(len(jumps))):
        jump = jumps[k].select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "up", "total")
        scored = materialise(scored.join(jump, same_message("tree_id", "at"), "left").select(
            "tree_id", "message_id", F.coalesce("up", "at").alias("at"),
            (F.col("sum") + F.coalesce("total", F.lit(0.0))).alias("sum"),
            (F.col("messages") + F.when(F.col("up").isNotNull(), 2 ** k).otherwise(0)).alias("messages")))
    roots = known.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "score")
    scored = scored.join(roots, same_message("tree_id", "at")).select(
        "tree_id", "message_id", ((F.col("sum") + F.col("score")) / F.col("messages")).alias("mean"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "message_id"))
    paths = (scored.withColumn("rank", rank).filter(F.col("rank") <= branches)
             .select("tree_id", F.col("message_id").alias("leaf_id"), F.lit(0).cast("long").alias("height"),
                     "message_id"))
    for k in reversed(range(len(jumps))):
        jump = jumps[k].select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "up")
        higher = paths.join(jump, same_message("tree_id", "message_id"))
        paths = materialise(paths.union(higher.select("tree_id", "leaf_id", F.col("height") + 2 ** k, "up")))
    return paths


def format_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen path: tree_id, leaf_id, formatted (text) and loss_mask, an array of
    (start, length) in characters of ``formatted``."""
    paths = best_paths(messages, branches)
    contents = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"),
                               F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE))
    turns = paths.join(contents, same_message("tree_id", "message_id")).select(
        "tree_id", "leaf_id", F.struct(
            (-F.col("height")).alias("place"), head.alias("head"), escape(F.col("text")).alias("body"),
            (F.col("role") == ANSWERING).alias("learned")).alias("turn"))
    whole = turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def mark(seen: Column, turn: Column) -> Column:
        start, length = seen["end"] + F.length(turn["head"]), F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("end"),
                        F.when(turn["learned"], F.concat(seen["mask"], span)).otherwise(seen["mask"]).alias("mask"))

    return whole.select(
        "tree_id", "leaf_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", nothing, mark)["mask"].alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(OPEN) + 1, F.length(p)), CLOSE, 1)).alias("role"),
        unescape(F.substring_index(p, CLOSE, -1)).alias("text")))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """The text under the loss mask, unescaped, span after span."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain conversations and reads them back: conv_id, n_turns, turns_sha256 (of role, line break,
    text and line break per turn), loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars."""
    made = format_paths(thread_messages(turns))
    read = made.select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
