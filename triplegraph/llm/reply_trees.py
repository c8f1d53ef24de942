"""Conversations for chat training from trees of replies.

A message names the message it replies to, so a discussion is a tree and every
path from its root to a leaf is a possible conversation.  Iterative self-joins
measure the paths: each message first knows the one above it, and in every round it
takes over what the highest known one knows, so it sees twice as far.  It keeps only
the length and score of what lies between, never a list, so a round stores one short
row per message however long the threads are.  Branches are ranked by the mean
score of their messages.  Only for the chosen ones do the rounds, taken backwards,
name the messages of the path, and each becomes a text.

In the text a turn is ``<|role|>``, a line break, what was said and ``<|end|>``.
Control strings inside what was said, also those of other common chat formats,
get a backslash after their first character (one more if they have some), which
``read_turns`` takes away again.  ``loss_spans`` lists where assistants speak.

Defined cases: a null text is empty, a null role an empty role; a message whose
parent is missing starts a tree of its own; messages that reply to each other in a
circle, and those below, belong to no path and are left out; equal scores are
ranked by the leaf's id; rows that repeat a message's id count as one message, with
the smallest parent and score and the smallest role and text, and those without an id
are left out; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplegraph.llm.frames import stored

# What follows "<" or "[" in the control strings of common chat formats.
_CONTROL = r"(?=\||/?s>|/?SYS>|/?INST\])"


def escape_text(text: Column) -> Column:
    """Text that holds no control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape_text(text: Column) -> Column:
    """What ``escape_text`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


_ROLE_MARKS = (("%", "%25"), ("|", "%7C"), ("\n", "%0A"))


def _escape_role(role: Column) -> Column:
    for plain, escaped in _ROLE_MARKS:
        role = F.replace(role, F.lit(plain), F.lit(escaped))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, escaped in reversed(_ROLE_MARKS):
        role = F.replace(role, F.lit(escaped), F.lit(plain))
    return role


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees with one branch.

    Each row replies to the one before it, by turn, then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
    return numbered.select(
        "conv_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def _is(message: str) -> Column:
    """Whether the column names the message m of conversation c."""
    return F.col("conv_id").eqNullSafe(F.col("c")) & (F.col(message) == F.col("m"))


def _climb(messages: DataFrame) -> list[DataFrame]:
    """What every message knows after each round, the first one included.

    After round i, ``up`` is the message 2**i replies above, or null if the root is
    nearer; ``length``, ``total`` and ``scored`` are the number of messages from here
    to below ``up``, their scores' sum and how many have one.
    """
    links = messages.where("message_id IS NOT NULL").groupBy("conv_id", "message_id").agg(
        F.min(F.struct("parent_id", "score")).alias("first")
    ).select("conv_id", "message_id", F.col("first.parent_id").alias("up"), F.col("first.score").alias("score"))
    links = stored(links, "reply-links")
    known = links.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"))
    measures = [
        F.lit(1).cast("long").alias("length"), F.coalesce("score", F.lit(0.0)).alias("total"),
        F.col("score").isNotNull().cast("long").alias("scored"),
    ]
    replies = links.where("up IS NOT NULL").join(known, _is("up"), "left").select("conv_id", "message_id", F.col("m").alias("up"), *measures)
    rounds = [stored(links.where("up IS NULL").select("conv_id", "message_id", "up", *measures).union(replies), "reply-rounds")]
    open_before, still_open = None, rounds[0].where("up IS NOT NULL").count()
    # A round always reaches some root, unless only circles are left.
    while still_open and still_open != open_before:
        seen = rounds[-1]
        above = seen.select(
            F.col("conv_id").alias("c"), F.col("message_id").alias("m"), F.col("up").alias("next"),
            *[F.col(name).alias(f"more_{name}") for name in ("length", "total", "scored")],
        )
        further = seen.where("up IS NOT NULL").join(above, _is("up")).select(
            "conv_id", "message_id", F.col("next").alias("up"),
            *[(F.col(name) + F.col(f"more_{name}")).alias(name) for name in ("length", "total", "scored")],
        )
        rounds.append(stored(seen.where("up IS NULL").union(further), "reply-rounds"))
        open_before, still_open = still_open, rounds[-1].where("up IS NOT NULL").count()
    return rounds


def best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages of the best branches of each tree, by mean score; None: of all.

    Columns: conv_id, rank, place (in the branch, from 0) and message_id.
    """
    rounds = _climb(messages)
    replied_to = rounds[0].where("up IS NOT NULL").select(F.col("conv_id").alias("c"), F.col("up").alias("m")).distinct()
    leaves = rounds[-1].where("up IS NULL").join(replied_to, _is("message_id"), "left_anti")
    score = F.when(F.col("scored") > 0, F.col("total") / F.col("scored"))
    best = Window.partitionBy("conv_id").orderBy(score.desc_nulls_last(), "message_id")
    steps = leaves.withColumn("rank", F.row_number().over(best))
    if branches is not None:
        steps = steps.where(F.col("rank") <= branches)
    steps = stored(steps.select("conv_id", "rank", (F.col("length") - 1).alias("place"), "message_id"), "reply-leaves")
    # Each message found so far adds the one 2**i above it, so all are found once.
    # After the last round only circles have something above.
    for i, seen in reversed(list(enumerate(rounds[:-1]))):
        jumps = seen.where("up IS NOT NULL").select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"), "up")
        here = F.struct("place", "message_id")
        there = F.struct((F.col("place") - 2**i).alias("place"), F.col("up").alias("message_id"))
        steps = steps.join(jumps, _is("message_id"), "left").select(
            "conv_id", "rank", F.inline(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there)))
        )
    return steps


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: conv_id, leaf and path (message ids, root first).

    ``messages`` needs no scores.
    """
    links = messages.select("conv_id", "message_id", "parent_id", F.lit(0.0).alias("score"))
    paths = best_branches(links, branches=None).groupBy("conv_id", "rank").agg(
        F.array_sort(F.collect_list(F.struct("place", "message_id"))).alias("steps")
    )
    return paths.select("conv_id", F.element_at("steps.message_id", -1).alias("leaf"), F.col("steps.message_id").alias("path"))


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of each tree of ``messages`` as training texts.

    ``messages`` has conv_id, message_id, parent_id, role, text and score.
    Columns: conv_id, rank, formatted and loss_spans (start from 0, length).
    """
    said = messages.groupBy(F.col("conv_id").alias("c"), F.col("message_id").alias("m")).agg(
        F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("said")
    ).select("c", "m", "said.role", escape_text(F.col("said.text")).alias("body"))
    head = F.concat(F.lit("<|"), _escape_role(F.col("role")), F.lit("|>\n"))
    turns = (
        best_branches(messages, branches)
        .join(said, _is("message_id"))
        .withColumn("head", head)
        .withColumn("piece", F.concat("head", "body", F.lit("<|end|>\n")))
    )
    before = Window.partitionBy("conv_id", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.select(
        "conv_id", "rank", "place", "piece", (F.col("role") == "assistant").alias("learnt"),
        F.struct(
            (F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")).cast("int").alias("start"),
            F.length("body").alias("length"),
        ).alias("span"),
    )
    return (
        placed.groupBy("conv_id", "rank")
        .agg(F.array_sort(F.collect_list(F.struct("place", "piece", "learnt", "span"))).alias("turns"))
        .select(
            "conv_id", "rank",
            F.array_join(F.col("turns.piece"), "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: t["span"]).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were said."""
    pieces = F.split(formatted, r"<\|end\|>\n")

    def turn(piece: Column) -> Column:
        role = F.regexp_extract(piece, r"^<\|([^|]*)\|>\n", 1)
        return F.struct(
            _unescape_role(role).alias("role"),
            unescape_text(F.substring(piece, F.length(role) + 6, F.length(piece))).alias("text"),
        )

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """What the loss covers, as it was said, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape_text(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What ``format_conversations`` returned, read back and digested."""
    said = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return conversations.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"), F.length("formatted").alias("formatted_chars"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
