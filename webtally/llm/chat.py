r"""Format reply trees as training conversations, with SQL functions only.

A tree of replies holds a conversation for each of its leaves: the messages from the root down
to that leaf. Self-joins that double the distance covered in each round give every message its
depth and the sum of scores above it, and then lead from the chosen leaves back up, so a
thread of a thousand messages takes ten rounds. The leaves of a tree are ranked by the mean
score of their messages.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``. So that texts can't forge turns,
``<|`` in a text becomes ``<\|``, and ``<\|`` becomes ``<\\|``; taking one backslash away
restores the text. ``loss_spans`` are the characters of the assistant's texts.

Defined results: a null text, role or score is empty or 0; messages without a tree id belong to no
conversation; a message whose parent doesn't exist is a root; messages in a ring of replies have no root and belong to no conversation; equal means
rank the smaller leaf first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Also keeps line feeds out of the line that the role stands on."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def threads(turns: DataFrame) -> DataFrame:
    """Flat conversations (conv_id, turn, role, text) as reply trees with one branch.

    Each row replies to the one before it by turn; rows with equal turns follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("bigint")
    return turns.select(F.col("conv_id").alias("tree_id"), node.alias("node_id"), "role", "text") \
        .withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1)).withColumn("score", F.lit(0.0))


def branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """(tree_id, branch, depth, node_id): messages of the ``keep`` best root-to-leaf paths of each tree.

    messages: tree_id, node_id, parent_id, score. Branches and depths count from 1.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select("tree_id", F.col("node_id").alias("up")).distinct()
    jumps = (nodes.withColumnRenamed("parent_id", "up").join(known.withColumn("known", F.lit(True)), ["tree_id", "up"], "left")
             .select("tree_id", "node_id", F.when(F.col("known"), F.col("up")).alias("up"), F.lit(1).cast("bigint").alias("depth"), "score")
             .checkpoint(eager=True))
    largest = jumps.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    parents, rounds = jumps, []
    # After round r a message's ``up`` is its ancestor 2**r levels above, its depth and score sum those in between.
    while 1 << len(rounds) <= largest and not jumps.where("up is not null").isEmpty():
        rounds.append(jumps.select("tree_id", "node_id", "up"))
        above = jumps.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
                             F.col("score").alias("extra"))
        further = jumps.where("up is not null").join(above, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("score") + F.col("extra")).alias("score"))
        jumps = jumps.where("up is null").select(further.columns).union(further).checkpoint(eager=True)
    rooted = jumps.where("up is null").select("tree_id", "node_id", "depth", "score")
    replied = parents.where("up is not null").select("tree_id", F.col("up").alias("node_id")).distinct()
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("score") / F.col("depth")), "node_id")
    path = (rooted.join(replied, ["tree_id", "node_id"], "left_anti").withColumn("branch", F.row_number().over(rank))
            .where(F.col("branch") <= keep).select("tree_id", "branch", "node_id"))
    # Every distance is a sum of different powers of two: going from the largest down meets each ancestor once.
    for jump in reversed(rounds):
        path = path.join(jump, ["tree_id", "node_id"], "left").select(
            "tree_id", "branch", F.explode(F.array_compact(F.array("node_id", "up"))).alias("node_id"))
    return path.join(rooted.select("tree_id", "node_id", "depth"), ["tree_id", "node_id"]) \
        .select("tree_id", "branch", "depth", "node_id")


def format_conversations(messages: DataFrame, keep: int = 1) -> DataFrame:
    """(tree_id, branch, formatted, loss_spans): each chosen path as one text.

    messages: tree_id, node_id (unique in its tree), parent_id, role, text, score. ``loss_spans`` are
    [start, end) in characters of ``formatted``.
    """
    empty = F.lit("")
    turns = branches(messages, keep).join(messages.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
    head = F.concat(F.lit(START), _escape_role(F.coalesce("role", empty)), F.lit("\n"))
    order = Window.partitionBy("tree_id", "branch").orderBy("depth")
    pieces = (turns.select("tree_id", "branch", "depth", "role", head.alias("head"), escape(F.coalesce("text", empty)).alias("body"))
              .withColumn("piece", F.concat("head", "body", F.lit(END)))
              .withColumn("start", F.sum(F.length("piece")).over(order) - F.length("body") - len(END))
              .withColumn("loss", F.when(F.col("role") == LEARNED, F.struct("start", (F.col("start") + F.length("body")).alias("end")))))
    return pieces.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(F.struct("depth", "piece", "loss"))).alias("t")) \
        .select("tree_id", "branch", F.concat_ws("", "t.piece").alias("formatted"), F.array_compact("t.loss").alias("loss_spans"))


def parse(formatted: str | Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    pieces = F.split(column, r"<\|im_start\|>")
    role = lambda p: F.substring_index(p, "\n", 1)
    text = lambda p: F.substr(p, F.length(role(p)) + 2, F.length(p) - F.length(role(p)) - 1 - len(END))
    return F.transform(F.slice(pieces, 2, F.size(pieces)), lambda p: F.struct(
        _unescape_role(role(p)).alias("role"), unescape(text(p)).alias("text")))


def learned_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    return F.array_join(F.transform(F.col(spans), lambda s: unescape(
        F.substr(F.col(formatted), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def digests(turns: DataFrame) -> DataFrame:
    """What the formatted form of flat conversations says when read back.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    """
    done = format_conversations(threads(turns)).withColumn("turns", parse("formatted")).withColumn("loss", learned_text())
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
