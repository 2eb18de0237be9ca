"""Conversations from reply trees: root-to-leaf paths, ranked by score and formatted with a template.

Messages name the message they answer. Self-joins double the distance that each
message sees upwards, so a path of n messages takes about log2(n) joins, and a
second pass collects the ancestors of every leaf, each exactly once. Branches
are ranked inside their tree by mean score, and each chosen one becomes one text.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Inside roles and texts a backslash is put before every backslash and
between ``<`` and ``|`` (and before a role's line feeds), so no message can forge a
marker and reading restores the exact text.

Everything is DataFrame expressions. Null roles and texts count as empty, a null
score as 0. A message whose parent is null or missing begins a tree's path.
Message ids must be unique; messages in a circle of replies have no leaf and are
left out. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgshred.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` with no ``<|`` in it; ``restored`` gives it back."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_as_trees(turns: DataFrame) -> DataFrame:
    """Conversations (``conv_id, turn, role, text``) as reply trees in which each turn answers the one before it.

    Turns that tie are ordered by role and text; null ones come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))

    def name(place: Column) -> Column:
        return F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), place)

    return placed.select(
        F.col("conv_id").alias("tree_id"), name(F.col("place")).alias("message_id"),
        F.when(F.col("place") > 1, name(F.col("place") - 1)).alias("parent_id"), "role", "text", F.lit(1.0).alias("score"),
    )


def leaf_paths(messages: DataFrame) -> DataFrame:
    """``leaf, message_id, above``: every message on the path from each leaf to its root, and how far above the leaf it is."""
    parents = messages.select(F.col("message_id").alias("node"), F.col("parent_id").alias("up"))
    known = messages.select(F.col("message_id").alias("up"))
    levels = [stored(parents.join(known, "up", "left_semi").select("node", "up"), "ancestors")]
    longest = math.ceil(math.log2(messages.count() + 2))
    while len(levels) < longest and not levels[-1].isEmpty():
        near, far = levels[-1], levels[-1].select(F.col("node").alias("up"), F.col("up").alias("top"))
        levels.append(stored(near.join(far, "up").select("node", F.col("top").alias("up")), "ancestors"))
    leaves = known.join(parents.select("up"), "up", "left_anti")
    paths = leaves.select(F.col("up").alias("leaf"), F.col("up").alias("node"), F.lit(0).cast("long").alias("above"))
    for k in reversed(range(len(levels))):
        higher = paths.join(levels[k], "node").select("leaf", F.col("up").alias("node"), (F.col("above") + (1 << k)).alias("above"))
        paths = paths.union(higher) if k % 4 else stored(paths.union(higher), "paths")
    return paths.withColumnRenamed("node", "message_id")


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each tree as conversations.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. The
    result has ``tree_id, leaf, score, text`` and ``loss``, the spans of ``text``
    (``start`` from 1, ``size``, in characters) that hold the assistant's words.
    """
    paths = leaf_paths(messages.select("message_id", "parent_id"))
    scores = messages.select("message_id", "tree_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    ranked = paths.join(scores, "message_id").groupBy("tree_id", "leaf").agg(F.avg("score").alias("score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escaped(F.col("text"))
    turns = (
        paths.join(chosen, "leaf")
        .join(messages.select("message_id", "role", head.alias("head"), body.alias("body")), "message_id")
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
    )
    before = Window.partitionBy("leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head") + 1
    placed = turns.withColumn("start", start)
    spoken = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("size")))
    collected = placed.groupBy("tree_id", "leaf", "score").agg(
        F.array_sort(F.collect_list(F.struct("start", "turn"))).alias("turns"), F.array_sort(F.collect_list(spoken)).alias("loss")
    )
    return collected.select("tree_id", "leaf", "score", F.array_join("turns.turn", "").alias("text"), "loss")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, in order, as structs of ``role`` and ``text``."""
    parts = F.filter(F.split(text, r"\Q" + END + r"\E"), lambda p: p != "")

    def turn(part: Column) -> Column:
        head = F.instr(F.regexp_replace(part, r"(?s)\\.", "--"), "\n")  # the first line feed that isn't escaped
        role = F.substring(part, F.lit(len(START) + 1), head - len(START) - 1)
        return F.struct(restored(role).alias("role"), restored(F.substring(part, head + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def read_loss(text: Column, loss: Column) -> Column:
    """The words under the loss mask, restored and joined."""
    return F.array_join(F.transform(loss, lambda s: restored(F.substring(text, s["start"].cast("int"), s["size"].cast("int")))), "")


def conversation_report(formatted: DataFrame) -> DataFrame:
    """What reading each formatted conversation back gives, as counts and digests."""
    read = formatted.withColumn("turns", read_turns(F.col("text"))).withColumn("spoken", read_loss(F.col("text"), F.col("loss")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "tree_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("spoken").cast("long").alias("loss_chars"), F.sha2(F.col("spoken").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
