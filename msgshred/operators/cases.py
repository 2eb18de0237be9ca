"""Review cases: the replies each one drew, however long their chains, and the decisions that stand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.functions.numbers import XML_SPACE
from msgshred.functions.xml_fields import text, xml_fields
from msgshred.session import checkpoint_root
from msgshred.sources.messages import on_queue


def nearest_marked(nodes: DataFrame) -> DataFrame:
    """For each node the first marked one that its parents lead to: ``id, marked_id, steps``.

    ``nodes`` has distinct ``id``, ``parent`` and ``marked``. Every round doubles how far
    each open node sees: it takes over what the node it points to has found, or points
    where that one does. Nodes that have found a marked one, or whose way ends, are
    settled and take no more turns. Rounds end when none is settled any more: what is
    open then leads into a circle, and like all that find nothing is left out.
    """
    checkpoint_root(nodes.sparkSession)
    known = nodes.select(F.col("id").alias("parent"), F.col("marked").alias("found"))
    # a parent that isn't there ends the way as none does
    state = nodes.join(known, "parent").select("id", F.col("parent").alias("to"), F.lit(1).alias("steps"), "found").checkpoint()
    settled, open_ = state.where("found"), state.where("not found")
    before = None
    while (left := open_.count()) and left != before:
        before = left
        onward = settled.union(open_).select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"), F.col("found").alias("next_found"))
        moved = open_.drop("found").join(onward, "to").select(
            "id", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), F.col("next_found").alias("found")
        ).checkpoint()
        settled, open_ = settled.union(moved.where("found")), moved.where("not found")
    return settled.select("id", F.col("to").alias("marked_id"), "steps")


def case_report(messages: DataFrame, case_queue: str = "SCREENING.REVIEW", reply_queue: str = "REPLIES.REVIEW") -> DataFrame:
    """One row per message on ``case_queue``: its hit, and the replies whose correlation ids lead to it first.

    ``replies`` is their number, ``longest`` the most steps from one of them to the
    case, and ``decisions`` the states that those replies give which no other reply answers.
    """
    distinct = messages.dropDuplicates(["messageId"])
    is_case, is_reply = on_queue(case_queue), on_queue(reply_queue)
    nodes = distinct.select(F.col("messageId").alias("id"), F.col("correlationId").alias("parent"), F.coalesce(is_case, F.lit(False)).alias("marked"))
    trimmed = F.trim("content", F.lit(XML_SPACE))

    replies = distinct.where(is_reply).select(F.col("messageId").alias("id"), "correlationId", trimmed.alias("content"))
    reached = nearest_marked(nodes).join(replies.select("id"), "id", "left_semi")
    last = replies.join(replies.select(F.col("correlationId").alias("id")), "id", "left_anti")
    decided = last.select("id", xml_fields(F.col("content"), {"decision": text("State")}).alias("reply")).select("id", "reply.decision")
    drawn = reached.join(decided, "id", "left").groupBy(F.col("marked_id").alias("messageId")).agg(
        F.count("*").alias("replies"), F.max("steps").alias("longest"), F.array_sort(F.collect_list("decision")).alias("decisions")
    )
    hit = xml_fields(trimmed, {"list_id": text("ListId"), "check_name": text("CheckName")})
    cases = distinct.where(is_case).select("messageId", hit.alias("hit"))
    return cases.join(drawn, "messageId", "left").select(
        "messageId", "hit.list_id", "hit.check_name", F.coalesce("replies", F.lit(0)).cast("long").alias("replies"),
        F.coalesce("longest", F.lit(0)).alias("longest"), F.coalesce("decisions", F.array().cast("array<string>")).alias("decisions"),
    )
