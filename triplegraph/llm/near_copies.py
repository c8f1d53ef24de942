"""Near copies of texts by circulant MinHash, confirmed on full shingle sets.

A text is described by its set of distinct word shingles.  Two permutations
give all coordinates of its signature: the first scatters the shingles, the
second is shifted circularly by one place per coordinate, and a coordinate is
the least value that a shingle of the set gets.  Bands of coordinates are the
buckets in which near copies meet.

Texts with equal sets form one class, which is compared once.  Classes are first
compared with a centre that they share buckets with; what that links is one
component.  Then pairs of a bucket that still lie in different components are
compared, in cells of bounded size, of which only links leave the task.  So no
pair is listed, and no link between components is missed.  All links are confirmed by
the exact Jaccard similarity of whole sets.

Defined cases: a text with fewer words than a shingle has one shingle, all its
words; a null text, or one without words, has none and links with nothing; rows
that repeat an id are compared by their texts like any others; an empty table
gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.operators.components import connected_components
from triplegraph.llm.frames import read_table, split_words, stored

SHINGLE_WORDS = 5
PERCENT = 80

# 24 bands of 5 coordinates: a pair of similarity 0.8 shares a band with a
# probability above 0.9999, one of 0.3 with one below 0.06.
BANDS = 24
BAND_ROWS = 5

# Shingles on either side of a cell in which sets are compared.
CELL_SHINGLES = 500_000

_CHUNK = 512
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FIRST, _SECOND = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z lower-cased."""
    words = split_words(text, lower=True)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for place in range(width):
        shingles = (shingles ^ (shingles >> np.uint64(31))) * _SPREAD + hashes[place : place + count]
    return np.unique(shingles)


def circulant_signature(shingles: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """MinHash coordinates of a non-empty set from two permutations."""
    scattered = ((shingles * _SPREAD) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)
    least = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(scattered), _CHUNK):
        # The sum wraps around: that is the circular shift of the second permutation.
        values = scattered[start : start + _CHUNK, None] + shifts
        values *= _FIRST
        values ^= values >> np.uint32(15)
        values *= _SECOND
        values ^= values >> np.uint32(13)
        np.minimum(least, values.min(axis=0), out=least)
    return least


def _buckets(shingles: np.ndarray) -> np.ndarray:
    bands = circulant_signature(shingles).reshape(BANDS, BAND_ROWS)
    return np.array([xxh3_64_intdigest(band.tobytes(), seed=i) for i, band in enumerate(bands)], np.uint64).view(np.int64)


def _described(documents: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, row_hash, n_shingles, set_id (digest of the set), buckets."""

    @F.pandas_udf("n_shingles long, set_id binary, buckets array<long>")
    def describe(text: pd.Series) -> pd.DataFrame:
        rows = []
        for whole in text:
            shingles = shingle_set(whole, width)
            rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), _buckets(shingles)) if len(shingles) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "buckets"])

    return documents.select("doc_id", _row_hash().alias("row_hash"), describe("text").alias("set")).select(
        "doc_id", "row_hash", "set.*"
    )


def _row_hash():
    """Tells rows apart, also where ids are null or repeated: 128 bits, as 64 would collide in a large corpus."""
    return F.struct(F.xxhash64("doc_id", "text").alias("high"), F.xxhash64(F.lit(1), "doc_id", "text").alias("low"))


def _shingle_sets(wanted: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """Whole shingle sets of the wanted rows (row_hash), one per set_id."""

    @F.pandas_udf("set_id binary, shingles binary")
    def shingles_of(text: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(whole, width).tobytes() for whole in text]
        return pd.DataFrame({"set_id": [xxh3_128_digest(s) for s in sets], "shingles": sets})

    texts = documents.select(_row_hash().alias("row_hash"), "text").join(wanted, "row_hash", "left_semi")
    return texts.dropDuplicates(["row_hash"]).select(shingles_of("text").alias("set")).select("set.*")


def cell_links(components: np.ndarray, asks: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets of one cell that join different components.

    Every set that ``asks`` is compared with all sets outside its component.
    Returns pairs of positions, one for each two components that are joined.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(codes.max() + 1, np.int32)
    labels = np.unique(components, return_inverse=True)[1]
    links = []
    for one in np.flatnonzero(asks):
        if (labels == labels[one]).all():
            continue
        own = codes[starts[one] : starts[one] + sizes[one]]
        present[own] = 1
        shared = np.add.reduceat(present[codes], starts)
        present[own] = 0
        similar = shared * 100 >= (sizes[one] + sizes - shared) * percent
        for other in np.flatnonzero(similar & (labels != labels[one])):
            if labels[other] != labels[one]:
                links.append((one, other))
                labels[labels == labels[other]] = labels[one]
    return links


def _links_within_cells(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) inside the cells of ``members``.

    ``members`` has the columns cell, set_id, component and asks.  Cells are of
    bounded size, and a task reads them one after another.
    """

    def compare(batches):
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cells = rows["cell"].to_numpy()
            edges = np.flatnonzero(cells[1:] != cells[:-1]) + 1
            if len(edges):
                yield links(rows, [0, *edges])
            rest = rows.iloc[edges[-1] :] if len(edges) else rows
        if rest is not None and len(rest):
            yield links(rest, [0, len(rest)])

    def links(rows, edges):
        found = []
        ids, components, asks = (rows[c].to_numpy() for c in ("set_id", "component", "asks"))
        for start, end in zip(edges, edges[1:]):
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].iloc[start:end]]
            pairs = cell_links(components[start:end], asks[start:end], sets, percent)
            found += [(ids[start + a], ids[start + b]) for a, b in pairs]
        return pd.DataFrame(found, columns=["a", "b"])

    rows = members.join(sets, "set_id").repartition("cell").sortWithinPartitions("cell")
    return rows.select("cell", "set_id", "component", "asks", "shingles").mapInPandas(compare, "a binary, b binary")


def _parts(size: Column) -> Column:
    """Into how many parts the sets of a cell are divided, by their total size."""
    return F.ceil(size / CELL_SHINGLES).cast("int")


def _part_of(parts: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), parts).cast("int")


def _all_parts(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), parts - 1))


def _set_links(classes: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all classes of near copies."""
    spread = classes.select("set_id", "doc_id", "row_hash", F.col("n_shingles").alias("size"), F.explode("buckets").alias("bucket"))
    # The smallest id is the centre: most often the text that others were made from.
    centres = spread.groupBy("bucket").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "set_id"))["set_id"].alias("centre"), F.count(F.lit(1)).alias("members")
    )
    shared = stored(spread.join(centres.where("members > 1"), "bucket"), "shared-buckets")
    sets = stored(_shingle_sets(shared.select("row_hash").distinct(), documents, width), "shingle-sets")

    # First every class with the centre that it meets most often.
    nearest = (
        shared.where("centre != set_id")
        .groupBy("set_id", "size", "centre").agg(F.count(F.lit(1)).alias("met"))
        .groupBy("set_id", "size").agg(F.max(F.struct("met", "centre"))["centre"].alias("centre"))
    )
    parts = nearest.groupBy("centre").agg(_parts(F.sum("size")).alias("parts"))
    around = nearest.join(parts, "centre").select(
        F.xxhash64("centre", _part_of(F.col("parts"))).alias("cell"), "set_id", F.col("set_id").alias("component"), F.lit(True).alias("asks")
    )
    middle = parts.select("centre", _all_parts(F.col("parts")).alias("part")).select(
        F.xxhash64("centre", "part").alias("cell"), F.col("centre").alias("set_id"), F.col("centre").alias("component"), F.lit(False).alias("asks")
    )
    links = stored(_links_within_cells(around.union(middle), sets, percent), "set-links")

    # Then, in buckets that still hold several components, all pairs across them.
    labels = connected_components(links)
    labelled = stored(
        shared.select("bucket", "set_id", "size")
        .join(labels.withColumnRenamed("id", "set_id"), "set_id", "left")
        .select("bucket", "set_id", "size", F.coalesce("component", "set_id").alias("component")),
        "labelled-buckets",
    )
    mixed = (
        labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("members", "component", "size")).alias("largest"),
            F.sum("size").alias("size"),
            F.count(F.lit(1)).alias("components"),
        )
        .where("components > 1")
        # One side of a pair across components is outside the largest one.
        .select(
            "bucket", F.col("largest.component").alias("largest"),
            _parts(F.col("size")).alias("parts"), _parts(F.col("size") - F.col("largest.size")).alias("asking"),
        )
    )
    inside = labelled.join(mixed, "bucket")
    asking = inside.where("component != largest").select(
        "bucket", _part_of(F.col("asking")).alias("row"), _all_parts(F.col("parts")).alias("column"), "set_id", "component", F.lit(True).alias("asks")
    )
    asked = inside.select(
        "bucket", _all_parts(F.col("asking")).alias("row"), _part_of(F.col("parts")).alias("column"), "set_id", "component", F.lit(False).alias("asks")
    )
    across = asking.union(asked).select(F.xxhash64("bucket", "row", "column").alias("cell"), "set_id", "component", "asks")
    return links.union(_links_within_cells(across, sets, percent))


def near_copy_groups(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row of ``documents`` (doc_id, text), its group of near copies.

    ``percent`` is the least Jaccard similarity of a link.  Columns: doc_id,
    row_hash, n_shingles, component (the group itself; null for a text without
    words), component_id (the smallest id of the group), kept.
    """
    described = stored(_described(documents, width), "described-texts")
    classes = stored(
        described.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(F.struct("doc_id", "row_hash", "n_shingles", "buckets")).alias("first")
        ).select("set_id", "first.*"),
        "text-classes",
    )
    groups = connected_components(stored(_set_links(classes, documents, width, percent), "set-links"))
    rows = described.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "doc_id", "row_hash", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    grouped = stored(rows, "grouped-texts")
    # Written first, so that adaptive execution can split the rows of a large group.
    smallest = stored(grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest")), "smallest-ids")
    named = grouped.join(smallest, "component", "left").withColumn(
        "component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    )
    return named.select(
        "doc_id", "row_hash", "n_shingles", "component", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_copies(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one document of each group, columns as given."""
    marks = stored(near_copy_groups(documents.select("doc_id", "text"), width, percent), "near-copies")
    # Where the smallest id of a group is repeated or null, several of its rows are marked as kept.
    several = stored(
        marks.where("kept AND component IS NOT NULL")
        .groupBy("component").agg(F.min("row_hash").alias("first"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1"),
        "groups-kept-repeatedly",
    )
    others = marks.where("kept").join(several, "component").where("row_hash != first")
    dropped = stored(
        marks.where("NOT kept").select("row_hash").union(others.select("row_hash")).distinct().withColumnRenamed("row_hash", "dropped"),
        "dropped-texts",
    )
    # Held in one column, so that no name of a document's columns can clash.
    rows = documents.select(_row_hash().alias("row_hash"), F.struct("*").alias("document"))
    left = rows.join(dropped, F.col("row_hash") == F.col("dropped"), "left_anti")
    if several.isEmpty():
        return left.select("document.*")
    # What is left of such a group are rows with the same id and text.
    first = F.col("row_hash") == F.col("first")
    return left.join(several.select("first"), first, "left_anti").unionByName(
        left.join(several.select("first"), first, "left_semi").dropDuplicates(["row_hash"])
    ).select("document.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: three-word shingles, similarity 0.85."""
    groups = near_copy_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 3, 85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
