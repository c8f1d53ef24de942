"""Property graph operators: edges, degrees, PageRank and top-k reports.

A graph is two DataFrames, vertices with an ``id`` column and edges with
``src`` and ``dst``.  Degrees are partial aggregates, so hot targets are summed
map-side.  PageRank iterates on ids alone: the edge weights are computed once
and cached, and each step is one join of the edges to the current ranks plus
one aggregate.  A hub source's edges are salted over several join keys and
only its rank row is copied to each, so no task holds a hub's whole fan-out.
What a hub's edges are joined with before that, vertex ids and out-degrees, is
written first: adaptive execution splits a skewed join only if both of its sides
come straight from a shuffle, which an aggregate on the join key doesn't.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplegraph.operators.components import connected_components
from triplegraph.operators.enrich import Enrichment, apply_enrichments
from triplegraph.operators.subjects import DEFAULT_MAX_OBJECTS_PER_ROW, group_subjects
from triplegraph.session import remove_table, written


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices`` (id, ...) and ``edges`` (src, dst, ...)."""

    vertices: DataFrame
    edges: DataFrame


def graph_edges(triples: DataFrame) -> DataFrame:
    """One edge per IRI-valued triple, labelled with the full predicate IRI."""
    return triples.where(F.col("uri").isNotNull()).select(
        F.col("subject").alias("src"), F.col("uri").alias("dst"), F.col("predicate").alias("entity")
    )


def build_graph(
    triples: DataFrame,
    enrichments: Iterable[Enrichment] = (),
    max_objects_per_row: int = DEFAULT_MAX_OBJECTS_PER_ROW,
) -> Graph:
    """Vertices from grouped subjects (id, part, properties), edges from IRI objects.

    The enriched triples are written once, as both are made from them."""
    enriched = written(apply_enrichments(triples, enrichments), "graph-triples")
    return Graph(group_subjects(enriched, max_objects_per_row), graph_edges(enriched))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per target, parallel edges and self-loops counted."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per source."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def count_edges(edges: DataFrame, condition: str) -> DataFrame:
    """Number of edges satisfying a SQL predicate, as one row ``edge_count``."""
    return edges.where(F.expr(condition)).agg(F.count("*").alias("edge_count"))


def top_by(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest ``value`` (ties by ``key`` ascending), with ``rank``.

    The limit is taken per partition before the final merge, so only k rows
    per partition move; the rank window runs over those k rows alone.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).alias("rank"), key, value)


def dangling_edges(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Targets that are not vertices, with edges into each and distinct labels."""
    # Counted first, so that a frequent target meets the vertices as few rows.
    per_label = edges.groupBy("dst", "entity").agg(F.count("*").alias("n"))
    outside = per_label.join(vertex_ids.select(F.col("id").alias("dst")), "dst", "left_anti")
    return outside.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").alias("n_edges"), F.count("*").alias("n_predicates")
    )


def vertex_edges(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Edges whose two endpoints are vertices."""
    ids = vertex_ids.select("id")
    return edges.join(ids.select(F.col("id").alias("src")), "src", "left_semi").join(
        ids.select(F.col("id").alias("dst")), "dst", "left_semi"
    )


def pagerank_edge_weights(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Edges between vertices with ``weight = 1 / out-degree`` of the source."""
    inside = written(vertex_edges(edges, written(vertex_ids.select("id"), "vertex-ids")), "vertex-edges")
    degree = written(inside.groupBy("src").agg(F.count("*").alias("out_degree")), "out-degrees")
    weight = (F.lit(1.0) / F.col("out_degree")).alias("weight")
    return inside.join(degree, "src").select(*edges.columns, weight)


def separate_subgraphs(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """The parts of the graph that no chain of edges connects, in either direction.

    Columns: id, part (the smallest id of the vertex's part), n_vertices (of the
    part).  Edges to anything but vertices connect nothing.
    """
    ids = written(vertex_ids.select("id").distinct(), "vertex-ids")
    links = vertex_edges(edges, ids).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    parts = written(
        ids.join(connected_components(links), "id", "left").select("id", F.coalesce("component", "id").alias("part")), "vertex-parts"
    )
    # Most vertices tend to lie in one part; its rows can be split over tasks.
    sizes = written(parts.groupBy("part").agg(F.count("*").alias("n_vertices")), "part-sizes")
    return parts.join(sizes, "part").select("id", "part", "n_vertices")


def suggest_neighbours(follows: DataFrame, excluded: DataFrame, k: int = 10) -> DataFrame:
    """For every source, the ``k`` vertices that most of its targets point at.

    ``follows`` and ``excluded`` have the columns src and dst; what a vertex
    follows already, itself, and the pairs in ``excluded`` are never suggested.
    Columns: id, rank, suggested_id, n_shared (targets of id that point at it);
    equal counts by suggested_id.
    """
    follows = written(follows.where("src != dst").select("src", "dst").distinct(), "follows")
    onward = follows.select(F.col("src").alias("dst"), F.col("dst").alias("suggested_id"))
    shared = follows.join(onward, "dst").where("src != suggested_id").groupBy(F.col("src").alias("id"), "suggested_id").agg(
        F.count("*").alias("n_shared")
    )
    known = follows.union(excluded.select("src", "dst")).distinct().toDF("id", "suggested_id")
    order = Window.partitionBy("id").orderBy(F.col("n_shared").desc(), "suggested_id")
    ranked = shared.join(known, ["id", "suggested_id"], "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "suggested_id", "n_shared")


# Edges per source vertex before its edges are spread over several join
# keys, so that no task of a PageRank step holds a hub's whole fan-out.
DEFAULT_HUB_EDGES = 1_000_000


def _transitions(edges: DataFrame, vertex_ids: DataFrame, partitions: int, hub_edges: int) -> DataFrame:
    """``(src, salt, dst, weight, n_salts)``: folded, salted edge weights.

    Parallel edges fold into one weighted pair, computed once per run and
    hash-partitioned by (src, salt) like the salted ranks, so the per-step
    join moves only the ranks.  A source with more than ``hub_edges`` edges
    spreads its pairs over ``n_salts`` keys by a hash of the target.
    ``vertex_ids`` is a table.
    """
    folded = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    return _weighted(written(vertex_edges(folded, vertex_ids), "vertex-pairs"), hub_edges).repartition(partitions, "src", "salt")


def _weighted(inside: DataFrame, hub_edges: int) -> DataFrame:
    """The transitions of a table of pairs of vertices, each with its ``n`` edges."""
    degree = written(inside.groupBy("src").agg(F.sum("n").alias("out_degree")), "out-degrees")
    n_salts = F.ceil(F.col("out_degree") / F.lit(hub_edges)).cast("int")
    return inside.join(degree, "src").select(
        "src",
        F.pmod(F.xxhash64("dst"), n_salts).cast("int").alias("salt"),
        "dst",
        (F.col("n") / F.col("out_degree")).alias("weight"),
        n_salts.alias("n_salts"),
    )


def _fanout(transitions: DataFrame) -> DataFrame:
    """The hub sources and their number of salts; at most edges / hub_edges rows."""
    return transitions.where(F.col("n_salts") > 1).select("src", "n_salts").distinct()


def _step(transitions: DataFrame, fanout: DataFrame, ranks: DataFrame, vertex_ids: DataFrame, reset: float) -> DataFrame:
    # Every rank row meets each salt of its source: one copy for most
    # vertices, n_salts copies for the few hubs.
    salts = F.sequence(F.lit(0), F.coalesce(F.col("n_salts"), F.lit(1)) - 1)
    salted = ranks.withColumnRenamed("id", "src").join(fanout, "src", "left").select(
        "src", F.explode(salts).alias("salt"), "rank"
    )
    sent = transitions.join(salted, ["src", "salt"]).groupBy("dst").agg(
        F.sum(F.col("rank") * F.col("weight")).alias("received")
    )
    return vertex_ids.join(sent.withColumnRenamed("dst", "id"), "id", "left").select(
        "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("received", F.lit(0.0))).alias("rank")
    )


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pagerank(
    graph: Graph,
    reset_probability: float,
    max_iter: int,
    initial_rank: float | None = None,
    hub_edges: int = DEFAULT_HUB_EDGES,
) -> Graph:
    """Fixed-iteration, unnormalised PageRank.

    Only edges between vertices count, each parallel edge separately, with
    weight 1 / out-degree.  Ranks start at ``initial_rank`` (default: the reset
    probability); each step sets ``rank(v) = p + (1 - p) * sum(rank(u) * w(u, v))``.
    Returns the graph with ``pagerank`` on vertices and ``weight`` on edges.
    """
    n = _partitions(graph.edges)
    ids = written(graph.vertices.select("id").distinct(), "vertex-ids")
    start = reset_probability if initial_rank is None else initial_rank
    transitions = _transitions(graph.edges, ids, n, hub_edges).persist(StorageLevel.MEMORY_AND_DISK)
    fanout = _fanout(transitions).persist(StorageLevel.MEMORY_AND_DISK)
    ranks = ids.select("id", F.lit(float(start)).alias("rank"))
    for _ in range(max_iter):
        ranks = _step(transitions, fanout, ranks, ids, reset_probability)
    ranks = written(ranks, "ranks")
    transitions.unpersist()
    fanout.unpersist()
    vertices = graph.vertices.join(ranks.withColumnRenamed("rank", "pagerank"), "id", "left")
    return Graph(vertices, pagerank_edge_weights(graph.edges, ids))


def _materialize(df: DataFrame, path: str) -> DataFrame:
    # A written table cuts the lineage and carries its real size to the
    # planner, unlike a chain of estimates that grows with every step.
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Pairs of vertices that one task of a step reads.
_PAIRS_PER_TASK = 500_000


@contextmanager
def _fixed_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Shuffle in ``partitions`` parts, so that what is kept in parts of a key isn't shuffled again for a join."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _numbered_pairs(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Pairs of vertices (src, dst) by their numbers in ``ids`` (id, number), with their ``n`` edges."""
    source = ids.select(F.col("id").alias("src"), F.col("number").alias("a"))
    target = ids.select(F.col("id").alias("dst"), F.col("number").alias("b"))
    inside = edges.select("src", "dst").join(target, "dst").join(source, "src")
    return inside.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.count("*").alias("n"))


def _extrapolated(steps: DataFrame, n_steps: int) -> tuple[float, DataFrame]:
    """The largest relative change of the last step, and ranks nearer to the fixed point.

    ``steps`` has the ranks r0 to r<n_steps> of each vertex.  Of all weighted means of
    the steps, the one whose relative change would be least (in squares) is taken.
    Only sums over all vertices reach the driver.
    """
    last = F.col(f"r{n_steps}")
    changes = [(F.col(f"r{i + 1}") - F.col(f"r{i}")) / last for i in range(n_steps)]
    products = [F.sum(changes[i] * changes[j]) for i in range(n_steps) for j in range(i + 1)]
    largest, *sums = steps.agg(F.max(F.abs(changes[-1])), *products).first()
    if not largest:
        return 0.0, steps.select("id", last.alias("rank"))
    gram = np.zeros((n_steps, n_steps))
    gram[np.tril_indices(n_steps)] = sums
    gram += np.tril(gram, -1).T
    scale = 1 / np.sqrt(np.diag(gram))
    # The small term keeps the matrix regular where a mean of the steps is the fixed point itself.
    shares = scale * np.linalg.solve(gram * np.outer(scale, scale) + 1e-14 * np.eye(n_steps), scale)
    shares /= shares.sum()
    mean = sum((F.col(f"r{i + 1}") * F.lit(float(share)) for i, share in enumerate(shares)), F.lit(0.0))
    return largest, steps.select("id", mean.alias("rank"))


def pagerank_until_converged(
    graph: Graph,
    reset_probability: float,
    work_dir: str,
    tolerance: float = 1e-6,
    max_iter: int = 1000,
    steps_per_table: int = 5,
    hub_edges: int = DEFAULT_HUB_EDGES,
) -> DataFrame:
    """PageRank iterated to its fixed point: ``(id, pagerank)``.

    Stops once the largest relative change of a rank in the last step, times
    (1 - p) / p, falls below ``tolerance * p``: changes shrink by (1 - p) per
    step, so what is left to come is that much smaller than ``tolerance``.  A
    largest change, unlike a sum, means the same for any number of vertices.
    Raises an error if ``max_iter`` steps don't suffice.

    After every ``steps_per_table`` steps the ranks go on from a weighted mean of
    these steps that lies nearer to the fixed point, which saves more than half of
    all steps.  What is returned is always the result of a step.

    Vertices are numbered, so that steps compare no IRIs.  Their ids and the
    transitions are written once as tables under ``work_dir`` (a shared folder), and
    kept in parts by which steps join them.  Every step is written as a table, so a
    lost executor costs at most one step; these tables are removed after the mean is taken.
    """
    spark = graph.edges.sparkSession
    p = reset_probability
    distinct = graph.vertices.select("id").distinct()
    ids = _materialize(distinct.withColumn("number", F.monotonically_increasing_id()), f"{work_dir}/ids")
    pairs = _materialize(_numbered_pairs(graph.edges, ids), f"{work_dir}/pairs")
    weighted = _materialize(_weighted(pairs, hub_edges), f"{work_dir}/transitions")
    n = max(spark.sparkContext.defaultParallelism, math.ceil(max(pairs.count(), ids.count()) / _PAIRS_PER_TASK))
    with _fixed_partitions(spark, n):
        numbers = ids.select(F.col("number").alias("id")).repartition(n, "id").persist(StorageLevel.MEMORY_AND_DISK)
        transitions = weighted.repartition(n, "src", "salt").persist(StorageLevel.MEMORY_AND_DISK)
        fanout = _materialize(_fanout(weighted), f"{work_dir}/fanout")
        try:
            ranks = _fixed_point(transitions, fanout, numbers, p, work_dir, tolerance, max_iter, steps_per_table)
        finally:
            transitions.unpersist()
            numbers.unpersist()
    return ids.join(ranks.withColumnRenamed("id", "number"), "number").select("id", F.col("rank").alias("pagerank"))


def _fixed_point(
    transitions: DataFrame, fanout: DataFrame, ids: DataFrame, p: float,
    work_dir: str, tolerance: float, max_iter: int, steps_per_table: int,
) -> DataFrame:
    ranks = ids.select("id", F.lit(float(p)).alias("rank"))
    previous, done, change = None, 0, math.inf
    while done < max_iter:
        n_steps = min(steps_per_table, max_iter - done)
        steps, paths = [ranks], [f"{work_dir}/ranks-{done + i + 1}" for i in range(n_steps)]
        for path in paths:
            steps.append(_materialize(_step(transitions, fanout, steps[-1], ids, p), path))
        together = steps[-1].withColumnRenamed("rank", f"r{n_steps}")
        for i, step in enumerate(steps[:-1]):
            together = together.join(step.withColumnRenamed("rank", f"r{i}"), "id")
        done += n_steps
        table = _materialize(together, f"{work_dir}/steps-{done}")
        for path in [*paths, previous] if previous else paths:
            remove_table(table.sparkSession, path)
        previous = f"{work_dir}/steps-{done}"
        change, ranks = _extrapolated(table, n_steps)
        if change * (1.0 - p) / p <= tolerance * p:
            return table.select("id", F.col(f"r{n_steps}").alias("rank"))
    raise RuntimeError(f"PageRank did not converge in {max_iter} steps: the largest relative change is {change:.3g}")
