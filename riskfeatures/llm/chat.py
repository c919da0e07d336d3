r"""Conversations from reply trees, formatted as training text with a loss mask.

Messages form trees through ``parent_id``.  Self-joins that double the reach of every
message's ancestor pointer find each leaf's score and depth in a logarithmic number of
rounds; the best branches of every tree are chosen, their messages enumerated by the same
doubling, and each chosen path becomes one conversation.

A turn is written as ``### role: text``, a line break and ``</turn>``.  Where ``###`` or
``</turn>`` stands inside a text, a backslash is put before it (and before any backslashes that
already precede it), so a text can neither open nor close a turn and reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeatures.session import shared_dir

OPEN, CLOSE = "### ", "\n</turn>\n"
_CONTROL = r"(\\*)(###|</turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + _CONTROL, "$1$2")


def _as_tree(messages: DataFrame) -> DataFrame:
    """One row per (tree_id, node_id) with a parent that exists, or none."""
    nodes = messages.where("tree_id IS NOT NULL AND node_id IS NOT NULL").groupBy("tree_id", "node_id").agg(
        F.max(F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))).alias("m")
    ).select("tree_id", "node_id", "m.*")
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    return nodes.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("parent_id"), "role", "text", "score"
    )


def _pointer_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Ancestors 1, 2, 4, ... steps up, one table per level, and each rooted node's path score and depth."""
    reach = nodes.select(
        "tree_id", "node_id", F.col("parent_id").alias("up"), F.col("score").alias("path_score"), F.lit(1).cast("long").alias("depth")
    ).checkpoint()
    levels, open_before = [], None
    while True:
        still_open = reach.where("up IS NOT NULL").count()
        if still_open in (0, open_before):  # unchanged: what is left hangs on a cycle and has no root
            return levels, reach.where("up IS NULL")
        open_before = still_open
        levels.append(reach.select("tree_id", "node_id", "up").where("up IS NOT NULL"))
        above = reach.select(
            "tree_id", F.col("node_id").alias("up"), F.col("up").alias("next_up"), F.col("path_score").alias("more"), F.col("depth").alias("steps")
        )
        # Only messages with ancestors left are joined; the others are settled.
        climbed = reach.where("up IS NOT NULL").join(above, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("next_up").alias("up"),
            (F.col("path_score") + F.col("more")).alias("path_score"), (F.col("depth") + F.col("steps")).alias("depth"),
        )
        reach = reach.where("up IS NULL").unionByName(climbed).checkpoint()


def format_conversations(messages: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree, each as one conversation.

    ``messages`` has ``tree_id, node_id, parent_id, role, text, score``; other columns are ignored.
    A branch ranks by the mean score of its messages, then the larger leaf id.  A message
    whose parent does not exist starts a tree of its own under the same ``tree_id``; of
    repeated ids one message counts; messages on a cycle, or without ids, belong to no
    path.  Null roles and texts are empty, null scores 0.

    Returns ``tree_id, leaf_id, formatted`` and ``loss_spans``, the code-point ranges (end
    exclusive) of ``formatted`` that hold texts of ``learn_role``.
    """
    shared_dir(messages.sparkSession)
    nodes = _as_tree(messages).checkpoint()
    levels, rooted = _pointer_levels(nodes)
    parents = nodes.select("tree_id", F.col("parent_id").alias("node_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("path_score") / F.col("depth")), F.desc("node_id"))
    leaves = rooted.join(parents, ["tree_id", "node_id"], "left_anti").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= branches
    )
    # A path's messages: the leaf, then everything 1, 2, 4, ... steps above what is known.
    path = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id")
    for level in levels:
        above = path.join(level, ["tree_id", "node_id"]).select("tree_id", "leaf_id", F.col("up").alias("node_id"))
        path = path.unionByName(above).checkpoint()

    turns = path.join(nodes, ["tree_id", "node_id"]).join(rooted.select("tree_id", "node_id", "depth"), ["tree_id", "node_id"])
    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit(": "))
    turns = turns.select(
        "tree_id", "leaf_id", "depth", (F.col("role") == learn_role).alias("learn"),
        head.alias("head"), escape(F.col("text")).alias("body"),
    )
    before = Window.partitionBy("tree_id", "leaf_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("head") + F.char_length("body") + F.lit(len(CLOSE))
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.char_length("head")
    turns = turns.withColumn("start", start)
    span = F.when(F.col("learn"), F.struct(F.col("start").alias("start"), (F.col("start") + F.char_length("body")).alias("end")))
    return turns.groupBy("tree_id", "leaf_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", F.concat("head", "body", F.lit(CLOSE)).alias("turn")))).alias("turns"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    ).select("tree_id", "leaf_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substr(p, F.lit(len(OPEN) + 1), F.instr(p, ":") - F.lit(len(OPEN) + 1))).alias("role"),
        unescape(F.substr(p, F.instr(p, ":") + 2)).alias("text"),
    ))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without separator."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as trees of one branch: each row answers the one before it.

    Rows go by turn; rows sharing a turn go by role and text, and rows without a turn come first.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(by_turn).cast("long").alias("node_id"))
    return rows.select(
        F.col("conv_id").alias("tree_id"), "node_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )
