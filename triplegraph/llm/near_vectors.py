"""Near-duplicate vectors through an index of pivot permutations.

A vector is described by its ``NEAREST`` most similar reference vectors (pivots),
in order.  Similar vectors see the same pivots, so the index keeps, for every
pivot, the list of vectors that have it among their first ``LISTED``.  Two vectors
of a list that share at least ``SHARED`` pivots are candidates, and candidates are
verified by their cosine in double precision.  Equal vectors form one class, which
is listed and compared once and counts as many links as it has copies.

A list is compared in square cells of bounded size, each by one step of a task.
A pair that meets in several lists counts in the first of them only.  No pair
leaves its task: a cell returns how many links each of its vectors has, and which
vectors hang together.

Pivots come from at most ``SAMPLE`` vectors, chosen by hash, none close to
another, so a large group of copies doesn't use them up; their number grows with
the square root of the table up to ``PIVOTS``.  Vectors of each length have pivots
and lists of their own.

Defined cases: null, empty and zero vectors, and those with null or non-finite
components link with nothing; vectors of different lengths never link; of rows that repeat
an id each is compared, and their links are added up; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.operators.components import connected_components
from triplegraph.llm.frames import read_table, stored

COSINE = 0.95
SAMPLE = 8192
PIVOTS = 1024
NEAREST = 12
LISTED = 4
SHARED = 4
CELL_VECTORS = 2048

# Pivots are less similar to each other than this.
_APART = 0.7


def unit_vectors(vectors: pd.Series, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Vectors that can be compared, scaled to length 1, and their places."""
    usable, places = [], []
    for place, vector in enumerate(vectors):
        if vector is None or width is not None and len(vector) != width or not len(vector):
            continue
        values = np.array([np.nan if v is None else v for v in vector], float)
        largest = np.abs(values).max()
        if np.isfinite(largest) and largest > 0:
            values = values / largest
            usable.append(values / np.linalg.norm(values))
            places.append(place)
    return np.array(usable).reshape(len(usable), -1 if usable else 0), np.array(places, int)


def choose_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Vectors of the sample, in order, that aren't close to one chosen before."""
    chosen = np.empty((0, sample.shape[1]))
    for start in range(0, len(sample), 256):
        for vector in sample[start : start + 256]:
            if len(chosen) < most and not (chosen @ vector > _APART).any():
                chosen = np.vstack([chosen, vector])
    return chosen


def cell_pairs(a: np.ndarray, b: np.ndarray, seen_a: np.ndarray, seen_b: np.ndarray, pivot: int, cosine: float):
    """Places of linked pairs between two blocks of a pivot's list.

    ``seen_a`` and ``seen_b`` hold the nearest pivots of each vector, in order.
    """
    pivots = int(max(seen_a.max(), seen_b.max())) + 1
    marks_a = np.zeros((len(a), pivots), np.float32)
    marks_b = np.zeros((len(b), pivots), np.float32)
    np.put_along_axis(marks_a, seen_a, 1, axis=1)
    np.put_along_axis(marks_b, seen_b, 1, axis=1)
    least = min(SHARED, seen_a.shape[1])
    candidates = marks_a @ marks_b.T >= least
    left, right = np.nonzero(candidates & (a @ b.T >= cosine))
    # The pair belongs to the smallest pivot in whose list both are.
    listed_a, listed_b = np.sort(seen_a[:, :LISTED], axis=1), seen_b[:, :LISTED]
    first = np.full(len(left), pivots)
    for column in listed_a.T:
        common = (listed_b[right] == column[left][:, None]).any(axis=1)
        first = np.where(common, np.minimum(first, column[left]), first)
    own = first == pivot
    return left[own], right[own]


def _joined(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For every place, the smallest place that links lead to."""
    labels = np.arange(size)
    while True:
        near = labels.copy()
        np.minimum.at(near, left, labels[right])
        np.minimum.at(near, right, labels[left])
        near = near[near]
        if (near == labels).all():
            return labels
        labels = near


def _pivots_by_length(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The pivots for every length that vectors have."""
    length = F.size("embedding")
    pivots = {}
    for width, count in vectors.where(length > 0).groupBy(length).count().collect():
        sample = (
            vectors.where(length == width).orderBy(F.xxhash64("embedding"), "vec_id")
            .limit(min(SAMPLE, 16 * int(count**0.5) + 16)).select("embedding").toPandas()
        )
        sampled, _ = unit_vectors(sample["embedding"], width)
        if len(sampled):
            pivots[width] = choose_pivots(sampled, min(PIVOTS, max(64, 2 * int(count**0.5))))
    return pivots


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding), its links and its group.

    Columns: vec_id, n_links, component_id (the smallest id of the group), kept.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(_pivots_by_length(vectors))

    def describe(batches):
        for batch in batches:
            for width in sorted({len(v) for v in batch["embedding"] if v is not None} & shared.value.keys()):
                units, places = unit_vectors(batch["embedding"], width)
                if not len(units):
                    continue
                seen = np.argsort(-(units @ shared.value[width].T), axis=1, kind="stable")[:, :NEAREST]
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].to_numpy()[places],
                    "unit": [u.tobytes() for u in units],
                    "seen": list(seen.astype(np.int32)),
                })

    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", "embedding")
    described = stored(
        rows.mapInPandas(describe, "vec_id long, unit binary, seen array<int>").withColumn("digest", F.unhex(F.sha2("unit", 256))),
        "described-vectors",
    )
    index = stored(
        described.groupBy("digest")
        .agg(F.first("unit").alias("unit"), F.first("seen").alias("seen"), F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("row", F.monotonically_increasing_id()),
        "pivot-index",
    )
    lists = index.select("row", "copies", "unit", "seen", F.octet_length("unit").alias("width"), F.explode(F.slice("seen", 1, LISTED)).alias("pivot"))
    parts = lists.groupBy("width", "pivot").agg(F.ceil(F.count(F.lit(1)) / CELL_VECTORS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")
    cells = lists.join(F.broadcast(parts), ["width", "pivot"]).withColumn("part", own).select(
        "width", "pivot", "part", "row", "copies", "unit", "seen", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        _, pivot, first, second = key
        units = np.frombuffer(b"".join(cell["unit"]), float).reshape(len(cell), -1)
        seen = np.stack(cell["seen"].to_numpy()).astype(np.int64)
        part, rows, copies = cell["part"].to_numpy(), cell["row"].to_numpy(), cell["copies"].to_numpy()
        a, b = np.flatnonzero(part == first), np.flatnonzero(part == second)
        if not len(a) or not len(b):
            return pd.DataFrame({"row": [], "links": [], "near": []})
        left, right = cell_pairs(units[a], units[b], seen[a], seen[b], pivot, cosine)
        left, right = a[left], b[right]
        once = rows[left] < rows[right] if first == second else slice(None)
        left, right = left[once], right[once]
        links = np.bincount(left, copies[right], len(cell)) + np.bincount(right, copies[left], len(cell))
        near = rows[_joined(len(cell), left, right)]
        found = links > 0
        return pd.DataFrame({"row": rows[found], "links": links[found].astype(np.int64), "near": near[found]})

    found = stored(
        cells.groupBy("width", "pivot", "first", "second").applyInPandas(compare, "row long, links long, near long"), "vector-links"
    )
    components = connected_components(found.select(F.col("row").alias("a"), F.col("near").alias("b")))
    linked = (
        index.select("row", "digest", "first_id", "copies")
        .join(found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
        .join(components.withColumnRenamed("id", "row"), "row", "left")
        .select(
            "digest", "first_id", F.coalesce("component", "row").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .where("n_links > 0")
    )
    named = stored(linked, "linked-vectors")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").select("digest", "n_links", "component_id")
    groups = described.select("vec_id", "digest").join(classes, "digest").groupBy("vec_id").agg(
        F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    return vectors.select("vec_id").join(groups, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return near_vector_groups(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
