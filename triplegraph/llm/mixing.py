"""Mixing sources to target weights by hash thresholds.

Every document gets a fixed hash.  A source whose target is t words takes each
document floor(t / size of the source) times, and once more the documents whose
hash lies below a threshold, chosen so that their words add up to the rest of
the target.  The thresholds come from histograms: words are summed by source
and hash bucket, running sums find the bucket in which the rest is reached, and
only that bucket is cut into finer ones, until it holds one hash value.  So no
step sorts documents, no single task sees a source, and a smaller target always
takes a subset of what a larger one takes.

Targets: sources in code-point order, null last, weigh 3, 1, 2, repeating, and
share ``budget`` times all words; no target exceeds ``most_repeats`` times its
source, and what such a source can't use is shared among the others by weight.

Defined cases: a null text has no words; documents with equal id and text share
a hash and are taken together; the document at the threshold is taken or left,
whichever brings the source nearer to its target; an empty table gives no rows.
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from triplegraph.llm.frames import read_table, split_words, stored

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_REPEATS = 2

# Hashes have 60 bits; a level of the histogram tells 2^12 buckets apart.
HASH_BITS = 60
LEVEL_BITS = 12


@F.pandas_udf(LongType())
def word_count(text: pd.Series) -> pd.Series:
    return pd.Series([len(split_words(t)) for t in text], dtype="int64")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Target words per source; ``sizes`` has the columns source, source_size.

    A source is full when its cap is reached before the common level (words
    per unit of weight) to which all others are filled.  With sources in order
    of cap per weight, the full ones come first, so running sums give the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size").cast("double") * most_repeats)
    order = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * budget
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    leveled = capped.withColumn("level", level)
    open_source = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    return leveled.withColumn("common", F.min(open_source).over(everything)["level"]).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all of it is taken and below which hash once more.

    ``sizes`` has the columns source, size and hash, ``targets`` those of
    ``source_targets``.  Adds the columns repeats and threshold.
    """
    state = stored(
        targets.withColumn(
            "repeats",
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"),
        ).select(
            "*",
            (F.col("target") - F.col("repeats") * F.col("source_size")).alias("rest"),
            F.lit(0).cast("long").alias("threshold"),
            (F.col("target") <= F.col("repeats") * F.col("source_size")).alias("found"),
        ),
        "mix-thresholds",
    )
    for level in range(HASH_BITS // LEVEL_BITS):
        if state.where("not found").isEmpty():
            break
        state = stored(_refined(sizes, state, 2 ** (HASH_BITS - LEVEL_BITS * (level + 1))), "mix-thresholds")
    return state.drop("rest", "found")


def _refined(sizes: DataFrame, state: DataFrame, width: int) -> DataFrame:
    """One level: divide each open bucket into buckets of ``width`` hashes.

    The open bucket of a source starts at its threshold.  The finer bucket in
    which the rest of the target is reached becomes the open one; if it holds
    a single hash, the search ends on the nearer side of that hash.
    """
    searched = state.where("not found").select(F.col("source").alias("name"), "rest", "threshold")
    bucket = F.floor((F.col("hash") - F.col("threshold")) / F.lit(width)).cast("long")
    histogram = (
        sizes.where("size > 0")
        .join(searched, F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("hash") >= F.col("threshold")) & (F.col("hash") - F.col("threshold") < width * 2**LEVEL_BITS))
        .groupBy("name", "rest", (F.col("threshold") + bucket * width).alias("start"))
        .agg(F.sum("size").alias("words"), F.min("hash").alias("lowest"), F.max("hash").alias("highest"))
    )
    upwards = Window.partitionBy("name").orderBy("start")
    cut = (
        histogram.withColumn("below", F.sum("words").over(upwards) - F.col("words"))
        .where("below <= rest")
        .groupBy("name")
        .agg(F.max(F.struct("start", "below", "words", "lowest", "highest")).alias("cut"))
    )
    rest = F.col("rest") - F.col("cut.below")
    single = F.col("cut.lowest") == F.col("cut.highest")
    nearer = F.col("cut.lowest") + (2 * rest > F.col("cut.words")).cast("long")
    return state.join(cut, F.col("source").eqNullSafe(F.col("name")) & ~F.col("found"), "left").select(
        "source", "source_size", "target", "repeats",
        F.when(F.col("cut").isNull(), F.col("rest")).otherwise(rest).alias("rest"),
        F.when(F.col("cut").isNull(), F.col("threshold")).when(single, nearer).otherwise(F.col("cut.start")).alias("threshold"),
        (F.col("found") | F.coalesce(single, F.lit(True))).alias("found"),
    )


def _document_hash():
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _with_thresholds(sizes: DataFrame, budget: float) -> DataFrame:
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return hash_thresholds(sizes, source_targets(stored(totals, "source-sizes"), budget=budget))


def _repeats():
    """How often the mix takes a document."""
    return F.col("repeats") + (F.col("hash") < F.col("threshold")).cast("long")


def mix_shares(documents: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, source), the words the mix takes.

    Columns: doc_id, size, source_size, target, taken (repeats counted).
    """
    sizes = stored(
        documents.select("doc_id", "source", word_count("text").alias("size"), _document_hash().alias("hash")), "text-sizes"
    )
    sources = _with_thresholds(sizes, budget).withColumnRenamed("source", "name")
    return sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _repeats()).alias("taken")
    )


def take_mix(documents: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it."""
    sizes = stored(documents.select("source", word_count("text").alias("size"), _document_hash().alias("hash")), "text-sizes")
    sources = _with_thresholds(sizes, budget).select(F.col("source").alias("name"), "repeats", "threshold")
    rows = documents.select(F.col("source").alias("source"), _document_hash().alias("hash"), F.struct("*").alias("document"))
    return (
        rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select(F.explode(F.array_repeat("document", _repeats().cast("int"))).alias("document"))
        .select("document.*")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes of it."""
    return mix_shares(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
