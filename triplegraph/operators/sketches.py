"""Approximate statistics in bounded memory.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), whose
state is at most 2^lg_k small registers per group.  Heavy hitters come from a
frequent-items sketch (``approx_top_k``) of fixed capacity; its candidates,
a set of proven bounded size, are then counted exactly with a broadcast
semi-join, so the reported counts carry no sketch error.  Where the sketch can't
rule out that it missed one of the most frequent values, all are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplegraph.operators.graph import top_by

# Sketch size: 2^16 registers give a relative standard error near 0.4%, so
# estimates stay well inside a few percent of the exact counts.
DEFAULT_LG_K = 16

# A frequent-items sketch is off by at most 3.5 * rows / slots, with at least
# 4/3 slots for each tracked item, and leaves out values within twice that.
_SKETCH_ERROR = 2 * 3.5 * 3 / 4


def _estimate(column: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def object_key(uri, value, datatype, lang):
    """One string per distinct object term; blank objects give null."""
    literal = F.concat_ws("\u0000", F.lit("L"), F.coalesce(value, F.lit("")), F.when(value.isNull(), F.lit("n")),
                          datatype, F.coalesce(lang, F.lit("")))
    return F.when(uri.isNotNull(), F.concat(F.lit("I"), uri)).when(datatype.isNotNull(), literal)


def approx_distinct_counts(triples: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct subjects, predicates and IRI objects, in one pass."""
    return triples.agg(
        _estimate("subject", lg_k).alias("subjects_est"),
        _estimate("predicate", lg_k).alias("predicates_est"),
        _estimate("uri", lg_k).alias("objects_est"),
    )


def approx_distinct_objects_per_predicate(triples: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per predicate, the estimated number of distinct non-blank objects."""
    keyed = triples.select(
        "predicate", object_key(F.col("uri"), F.col("value"), F.col("datatype"), F.col("lang")).alias("o")
    ).where(F.col("o").isNotNull())
    return keyed.groupBy("predicate").agg(
        _estimate("o", lg_k).alias("distinct_objects_est")
    )


def approx_top_values(
    df: DataFrame, column: str, k: int, candidates: int = 200, tracked: int = 20_000
) -> DataFrame:
    """The k most frequent values of ``column``: ``(column, count)``.

    A frequent-items sketch tracking ``tracked`` items proposes ``candidates``
    values; their counts are then taken exactly.  The candidate list has at
    most ``candidates`` rows, so it is safe to broadcast.  A value that isn't on
    it is at most as frequent as the sketch's error allows, or as the last
    candidate's estimate if the list is full.  Unless the k-th count is above
    that, the counts of all values are taken.
    """
    df = df.where(F.col(column).isNotNull())
    found = df.agg(F.expr(f"approx_top_k({column}, {candidates}, {tracked})").alias("top"), F.count("*").alias("rows")).first()
    proposed = df.sparkSession.createDataFrame([(t["item"],) for t in found["top"] or []], df.select(column).schema)
    exact = df.join(F.broadcast(proposed), column, "left_semi").groupBy(column).agg(
        F.count("*").alias("n")
    )
    top = top_by(exact, "n", column, k).select(column, "n")
    rows = top.collect()
    missed = _SKETCH_ERROR * found["rows"] / tracked
    if len(found["top"] or []) >= candidates:
        missed = max(missed, min(t["count"] for t in found["top"]))
    if len(rows) == k and min(r["n"] for r in rows) > missed:
        return df.sparkSession.createDataFrame(rows, top.schema)
    return top_by(df.groupBy(column).agg(F.count("*").alias("n")), "n", column, k).select(column, "n")


def approx_top_referenced(edges: DataFrame, k: int = 20) -> DataFrame:
    """Most referenced edge targets: ``(id, in_degree_est)``."""
    top = approx_top_values(edges.select(F.col("dst").alias("id")), "id", k)
    return top.select("id", F.col("n").cast("double").alias("in_degree_est"))
