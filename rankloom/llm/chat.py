"""Chat transcripts for training: reply trees cut into branches, each formatted as one conversation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.tables import stored

#: What marks a turn: its start, the line end behind the role, its end.
START, ROLE_END, END = "<|turn|>", "\n", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any control string; :func:`unescape` gives it back.

    Control strings are those of this template and others that chat models know: ``<|...``,
    ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``. The first character of each becomes an
    entity, and so does every "&", which makes it reversible.
    """
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.regexp_replace(text, r"<(?=\||/?s>)", "&lt;")
    return F.regexp_replace(text, r"\[(?=/?INST\])", "&#91;")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    for entity, plain in (("&#91;", "["), ("&lt;", "<"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def replies(turns: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: every turn answers the one before it.

    ``turns`` has ``conv_id, turn, role, text``. Rows with an equal turn follow
    each other by role and text; a null turn comes first. Returns ``tree_id,
    message_id, parent_id, role, text, score`` (score 0).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return (turns.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text")
            .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))
            .withColumn("score", F.lit(0.0)))


def branches(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """Root-to-leaf paths of reply trees, best first.

    ``messages`` has ``tree_id, message_id, parent_id`` (null at a root) and
    ``score``. A branch's score is the mean score of its messages (null: 0);
    ties go to the smaller leaf. Returns ``tree_id, rank`` (from 1, at most
    ``keep``), ``message_id`` and ``depth`` (0 at the leaf, rising to the root).

    Both the scores and the paths come from self-joins in which every message
    points twice as far up its tree each time, so a reply chain of n messages
    takes log2(n) joins. A message whose parent is missing is a root. Messages
    on a circle of replies reach no root and belong to no branch. Messages with
    a null tree_id form one tree.
    """
    messages = messages.withColumn("tree_id", F.struct("tree_id"))  # equal also where the id is null
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    links = messages.select("tree_id", "message_id", "parent_id",
                            F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("size"))
    links = links.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), "total", "size")
    jumps = [stored(links, "reply-links")]
    most = jumps[0].groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(jumps) - 1) < most and not jumps[-1].filter("up IS NOT NULL").isEmpty():
        last = jumps[-1]
        above = last.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                            F.col("total").alias("more"), F.col("size").alias("longer"))
        jumps.append(stored(last.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("next").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("size") + F.coalesce("longer", F.lit(0))).alias("size")), "reply-links"))

    parents = jumps[0].select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = jumps[-1].filter("up IS NULL").join(parents, ["tree_id", "message_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("size")), "message_id")
    leaves = leaves.withColumn("rank", F.row_number().over(best))
    if keep is not None:
        leaves = leaves.filter(F.col("rank") <= keep)
    path = leaves.select("tree_id", "rank", "message_id", F.lit(0).cast("long").alias("depth"))
    for n, jump in enumerate(jumps[:-1]):  # the path so far has 2^n messages from the leaf up
        higher = (path.join(jump.select("tree_id", "message_id", "up"), ["tree_id", "message_id"])
                  .filter("up IS NOT NULL")
                  .select("tree_id", "rank", F.col("up").alias("message_id"), F.col("depth") + 2 ** n))
        path = stored(path.union(higher), "reply-paths")
    return path.withColumn("tree_id", F.col("tree_id.tree_id"))


def format_conversations(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """Each chosen branch of each reply tree as one training text.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``.
    Returns ``tree_id, rank, text`` and ``loss``: the spans (``start, end``, in
    characters of the text) that a model is trained on, the assistant's words.
    Null roles and texts count as empty. Control strings inside roles and texts
    are escaped, so no text can end its turn or start another. Messages with a
    null tree_id form one tree.
    """
    path = branches(messages, keep).withColumn("tree_id", F.struct("tree_id"))
    own = messages.select(F.struct("tree_id").alias("tree_id"), "message_id", escape(F.coalesce("role", F.lit(""))).alias("role"),
                          escape(F.coalesce("text", F.lit(""))).alias("text"))
    turn = F.struct((-F.col("depth")).alias("place"), "role", "text")
    turns = (path.join(own, ["tree_id", "message_id"]).groupBy("tree_id", "rank")
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    head = lambda t: F.concat(F.lit(START), F.replace(t["role"], F.lit("\n"), F.lit("&#10;")), F.lit(ROLE_END))
    texts = F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END)))
    # Each turn's end is the running sum of lengths; the assistant's words lie between head and end mark.
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss")),
        lambda done, t: F.struct(
            (done["at"] + F.length(head(t)) + F.length(t["text"]) + len(END)).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["loss"], F.array(F.struct(
                (done["at"] + F.length(head(t))).alias("start"),
                (done["at"] + F.length(head(t)) + F.length(t["text"])).alias("end")))))
            .otherwise(done["loss"]).alias("loss")))
    return turns.select("tree_id.tree_id", "rank", F.array_join(texts, "").alias("text"), spans["loss"].alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the trained-on words that formatted texts hold, taken from the texts alone.

    Returns ``tree_id, rank, turns`` (``role, text`` each), ``learned`` (all text under
    the loss spans, unescaped) and ``formatted_chars``.
    """
    bodies = F.split("text", re.escape(START))
    bodies = F.slice(bodies, 2, F.size(bodies) - 1)
    parts = F.transform(bodies, lambda b: F.struct(
        unescape(F.replace(F.substring_index(b, ROLE_END, 1), F.lit("&#10;"), F.lit("\n"))).alias("role"),
        unescape(F.substring(b, F.length(F.substring_index(b, ROLE_END, 1)) + 2,
                             F.length(b) - F.length(F.substring_index(b, ROLE_END, 1)) - 1 - len(END))).alias("text")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))), "")
    return formatted.select("tree_id", "rank", parts.alias("turns"), learned.alias("learned"),
                            F.length("text").alias("formatted_chars"))
