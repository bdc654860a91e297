"""Reply trees as training conversations: choose branches and format them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorwin.sources.scratch import stored

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """Put one more backslash into everything in a text that looks like a mark of the template."""
    return F.regexp_replace(text, r"<(\\*)(/?turn\b)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn\b)", r"<$1$2")


def _role_mark(role: Column) -> Column:
    role = F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit(">"), F.lit("\\g"))
    return F.concat(F.lit("<turn "), role, F.lit(">"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """All paths from a first message to an unanswered one: (tree, leaf, path of node ids).

    ``messages`` has the columns tree, node and parent. Every message starts
    with the path to its parent; each self-join then doubles how far up all
    paths reach, so a discussion of depth d takes log2(d) of them. A parent
    that doesn't exist counts as none. Messages that reply to each other in a
    circle have no first one and are on no path.
    """
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known")).distinct()
    paths = stored(messages.join(known, ["tree", "parent"], "left")
                   .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("top"), F.array("node").alias("path")), "replies")
    answered = paths.where("top IS NOT NULL").select("tree", F.col("top").alias("node")).distinct()
    reach, longest = 1, paths.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while reach <= longest and not paths.where("top IS NOT NULL").isEmpty():
        above = paths.select("tree", F.col("node").alias("top"), F.col("top").alias("next"), F.col("path").alias("before"))
        paths = stored(paths.join(above, ["tree", "top"], "left").select(
            "tree", "node", F.col("next").alias("top"), F.concat(F.coalesce("before", F.array().cast("array<long>")), "path").alias("path")), "replies")
        reach *= 2
    return paths.where("top IS NULL").join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "path")


def format_branches(messages: DataFrame, tree_col: str = "conv_id", node_col: str = "node", parent_col: str = "parent",
                    role_col: str = "role", text_col: str = "text", score_col: str | None = None, branches: int = 1,
                    learn_from: str = "assistant") -> DataFrame:
    """Write the best ``branches`` of each reply tree as conversations for training.

    Branches are ranked by the mean of ``score_col`` over their messages (null
    and no column: 0), then by the id of the last message. Node ids are whole
    numbers, unique in their tree. Null texts and roles are empty; a null tree
    id is a tree of its own. Returns ``tree_col``, ``branch`` (rank from 1),
    ``score``, ``formatted`` and ``loss_spans``: start and length, in
    characters, of each text by ``learn_from``, on which a model is trained.
    """
    empty = F.lit("")
    rows = stored(messages.select(
        F.struct(F.col(tree_col).alias("id")).alias("tree"), F.col(node_col).cast("long").alias("node"), F.col(parent_col).cast("long").alias("parent"),
        F.coalesce(F.col(role_col).cast("string"), empty).alias("role"), F.coalesce(F.col(text_col).cast("string"), empty).alias("text"),
        (F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)) if score_col else F.lit(0.0)).alias("score")), "messages")
    on_path = reply_paths(rows).select("tree", "leaf", F.posexplode("path").alias("place", "node"))
    scores = on_path.join(rows.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = scores.withColumn("branch", rank).where(F.col("branch") <= branches)

    turns = (on_path.join(chosen, ["tree", "leaf"]).join(rows.drop("score", "parent"), ["tree", "node"])
             .withColumns({"mark": _role_mark(F.col("role")), "text": escape(F.col("text"))}))
    size = F.length("mark") + F.length("text") + len(TURN_END)
    before = F.sum(size).over(Window.partitionBy("tree", "branch").orderBy("place")) - F.length("text") - len(TURN_END)
    turn = F.struct("place", F.concat("mark", "text", F.lit(TURN_END)).alias("piece"), (F.col("role") == learn_from).alias("learn"),
                    F.struct(before.cast("int").alias("start"), F.length("text").alias("length")).alias("span"))
    return (turns.withColumn("turn", turn).groupBy("tree", "branch").agg(F.first("score").alias("score"), F.sort_array(F.collect_list("turn")).alias("turns"))
            .select(F.col("tree.id").alias(tree_col), "branch", "score", F.concat_ws("", "turns.piece").alias("formatted"),
                    F.expr("transform(filter(turns, t -> t.learn), t -> t.span)").alias("loss_spans")))


def read_branches(formatted: DataFrame) -> DataFrame:
    """Add to formatted conversations the ``turns`` (role, text) and ``loss_texts`` that they hold."""
    pieces = F.filter(F.split("formatted", TURN_END), lambda p: p != "")

    def turn(piece: Column) -> Column:
        mark = F.substring_index(piece, ">", 1)
        role = F.replace(F.replace(F.substring(mark, 7, 1 << 30), F.lit("\\g"), F.lit(">")), F.lit("\\b"), F.lit("\\"))
        return F.struct(role.alias("role"), unescape(F.substr(piece, F.length(mark) + 2)).alias("text"))

    spans = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.withColumns({"turns": F.transform(pieces, turn), "loss_texts": spans})


def threads(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations without branches as reply trees: each row answers the one before it.

    Rows are in the order of their turn number, nulls first; rows that share one are ordered by role and text.
    """
    order = Window.partitionBy(id_col).orderBy(turn_col, role_col, text_col)
    return (conversations.select(id_col, turn_col, role_col, text_col).withColumn("node", F.row_number().over(order))
            .select(id_col, "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), role_col, text_col))
