"""Exact copies of texts, with frequent texts handled apart.

Texts are equal when they are identical after deleting all ASCII white space.
Of equal texts the one with the most code points stays, then the one with the
smallest id.

A text that fills much of a corpus would send all its rows to one task.  So a
Misra-Gries summary (``approx_top_k``, at most ``TRACKED`` counters) first
finds the digests that may be frequent; their groups are counted exactly, with
partial sums in every task, and the winners, at most ``TRACKED`` rows, are
broadcast, so that rows of frequent texts are settled where they are read.  All
other digests go through an ordinary shuffle.  Both ways give the same answer,
so a wrong guess of the summary costs time only.

Defined cases: a null text counts as an empty one; a null id sorts last; of
rows that repeat both id and text one stays; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplegraph.llm.frames import read_table, stored

WHITE_SPACE = (" ", "\n", "\t", "\r", "\x0b", "\x0c")

# Counters of the frequency summary.  A text is surely found when it makes up
# more than about one row in a thousand; rarer ones are small enough to shuffle.
TRACKED = 2048


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space, in lower-case hex."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.sha2(text, 256)


def _precedence(text: Column, doc_id: Column, *ties: Column) -> Column:
    """A value that is smallest for the row of a group that stays."""
    return F.struct(
        (-F.coalesce(F.length(text), F.lit(0))).alias("shorter"),
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        *ties,
    )


def frequent_winners(keys: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """Digest, winner and exact group size of digests that may be frequent.

    ``keys`` has the columns digest and precedence.  At most ``tracked`` rows.
    """
    # Summaries of single tasks are merged in groups first, then once more, so
    # no task merges the summaries of a whole cluster.
    partial = keys.groupBy((F.spark_partition_id() % 64).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(digest, {tracked})").alias("summary")
    )
    # Grouped by a constant, as tasks without rows can't be combined.
    top = partial.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary")).select(
        F.explode(F.expr(f"approx_top_k_estimate(summary, {tracked})")).alias("top")
    )
    candidates = top.select(F.col("top.item").alias("digest"))
    return (
        keys.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.min("precedence").alias("winner"), F.count(F.lit(1)).alias("group_size"))
    )


def mark_copies(documents: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """For every row of ``documents`` (doc_id, text), which row of its group stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text
    without white space).
    """
    keys = stored(
        documents.select(
            text_digest(F.col("text")).alias("digest"),
            _precedence(F.col("text"), F.col("doc_id"), F.monotonically_increasing_id().alias("row")).alias("precedence"),
        ),
        "text-digests",
    )
    winners = stored(frequent_winners(keys, tracked), "frequent-texts")
    group = Window.partitionBy("digest")
    rare = keys.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "precedence",
        F.min("precedence").over(group).alias("winner"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )
    frequent = keys.join(F.broadcast(winners), "digest").select("digest", "precedence", "winner", "group_size")
    return frequent.unionByName(rare).select(
        F.col("precedence.doc_id").alias("doc_id"),
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("precedence.row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(documents: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """``documents`` with one row of each group of equal texts, columns as given.

    Copies of frequent texts are dropped where they are read; only rows that
    may still have a partner are shuffled.
    """
    rows = documents.select(
        text_digest(F.col("text")).alias("digest"),
        _precedence(F.col("text"), F.col("doc_id")).alias("precedence"),
        F.struct("*").alias("document"),
    )
    keys = stored(rows.select("digest", "precedence"), "text-digests")
    winners = stored(frequent_winners(keys, tracked), "frequent-texts")
    best = Window.partitionBy("digest").orderBy("precedence")
    rare = (
        rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .select("document")
    )
    # What is left of a frequent text is its winner, several times if that row
    # is repeated; the aggregate keeps one, with partial results in every task.
    frequent = (
        rows.join(F.broadcast(winners), "digest")
        .where(F.col("precedence") == F.col("winner"))
        .groupBy("digest")
        .agg(F.first("document").alias("document"))
        .select("document")
    )
    return frequent.unionByName(rare).select("document.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return mark_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
