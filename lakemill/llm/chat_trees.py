"""Turn trees of chat messages into training conversations.

Messages point to the one they answer.  Self-joins that double their reach
each time give every message its root and the score of the path to it; the
best leaves of each tree are chosen, and the same joins, run backwards, list the
messages of the chosen paths.  The number of joins grows with the logarithm of
the longest path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemill.llm import words as W

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent`` (null
    at a root) and ``score``.  A path's score is the sum over its messages;
    ties go to the leaf with the least id.  Gives ``tree``, ``leaf``, ``id``
    and ``back``, the steps from the leaf.  A message whose parent is missing
    counts as a root; messages that answer each other in a circle have no root
    and are left out.
    """
    known = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("has_parent"))
    steps = W.stored_table(messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
                           .join(known, ["tree", "parent"], "left")
                           .select("tree", "id", F.when(F.col("has_parent"), F.col("parent")).alias("up"), "total"))
    leaves = steps.join(steps.select("tree", F.col("up").alias("id")).where("id is not null").distinct(), ["tree", "id"], "left_anti")
    ended, jumps, n_messages = [steps.where("up is null")], [steps.where("up is not null")], steps.count()
    while 1 << len(jumps) - 1 < n_messages and not jumps[-1].isEmpty():
        now = jumps[-1]
        above = reduce(DataFrame.union, ended, now).select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        after = W.stored_table(now.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total")))
        ended.append(after.where("up is null"))
        jumps.append(after.where("up is not null"))
    rank = Window.partitionBy("tree").orderBy(F.desc("total"), "id")
    path = [W.stored_table(reduce(DataFrame.union, ended).join(leaves.select("tree", "id"), ["tree", "id"]).withColumn("rank", F.row_number().over(rank))
                           .where(F.col("rank") <= branches).select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("back")))]
    for power in range(len(jumps) - 1, -1, -1):  # each round doubles the messages known; each is written once
        path.append(W.stored_table(reduce(DataFrame.union, path).join(jumps[power], ["tree", "id"]).select(
            "tree", "leaf", F.col("up").alias("id"), (F.col("back") + (1 << power)).alias("back"))))
    return reduce(DataFrame.union, path)


def format_chats(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One conversation per chosen path: ``tree``, ``leaf``, ``formatted`` and ``loss``.

    Each turn reads ``<|im_start|>role``, a line break, the text and
    ``<|im_end|>``; control strings inside roles and texts are escaped.
    ``loss`` lists start and end (exclusive, in characters) of each text of
    ``learned_role``.  Null roles and texts count as empty; of columns other
    than those of :func:`chosen_paths`, ``role`` and ``text`` are read.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;"))
    turns = chosen_paths(messages, branches).join(
        messages.select("tree", "id", role.alias("role"), escape(F.col("text")).alias("text")), ["tree", "id"])
    ordered = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("back")).alias("at"), "role", "text"))).alias("turns"))
    head = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(head(t))
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(t["role"] == learned_role, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return ordered.select(
        "tree", "leaf", F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", none, add, lambda done: done["spans"]).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(F.substring(F.substring_index(p, "\n", 1), len(START) + 1, 1 << 30), F.lit("&#10;"), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.length(F.substring_index(p, "\n", 1)) + 2)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))


def linear_tree(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which each turn answers the one before.

    Turns are numbered anew, by ``turn``, then role and text, so repeated
    turns stay; rows without ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    named = turns.select(F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")).alias("tree"), "conv_id", "turn", "role", "text")
    return named.withColumn("id", F.row_number().over(order).cast("long")).select(
        "tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and read them back: counts and digests of their turns and of the text to learn."""
    formatted = format_chats(linear_tree(turns))
    text = lambda parts: F.array_join(parts, "")
    read = formatted.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    return read.select(
        F.substring("tree", 2, 30).try_cast("long").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
        F.length(text("learned")).cast("long").alias("loss_chars"), F.sha2(text("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
