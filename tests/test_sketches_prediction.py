"""Sketch estimates stay within their bounds; type proposals beat the base rate."""

from pyspark.sql import functions as F

from triplegraph.model import TRIPLE_COLUMNS
from triplegraph.operators import graph, schema, sketches
from triplegraph.operators.type_prediction import predict_types
from triplegraph.plans.tables import dump_triples


def test_distinct_estimates_within_three_percent(spark, data_dir):
    t = dump_triples(spark, f"{data_dir}/sf0.01")
    est = sketches.approx_distinct_counts(t).first()
    exact = t.agg(*[F.count_distinct(c) for c in ("subject", "predicate", "uri")]).first()
    for e, x in zip(est, exact):
        assert abs(e - x) <= 0.03 * x


def test_per_predicate_estimates_within_five_percent(spark, data_dir):
    t = dump_triples(spark, f"{data_dir}/sf0.01")
    est = {r.predicate: r.distinct_objects_est for r in sketches.approx_distinct_objects_per_predicate(t).collect()}
    objects = t.where(F.col("uri").isNotNull() | F.col("datatype").isNotNull())
    exact = {r.predicate: r.n for r in objects.groupBy("predicate").agg(
        F.count_distinct(F.struct("uri", "value", "datatype", "lang")).alias("n")).collect()}
    assert set(est) == set(exact)
    for p, x in exact.items():
        assert abs(est[p] - x) <= 0.05 * x


def test_heavy_hitters_are_exact_and_complete(spark, data_dir):
    t = dump_triples(spark, f"{data_dir}/sf0.01")
    edges = graph.graph_edges(t)
    exact = {r.id: r.in_degree for r in graph.in_degrees(edges).collect()}
    got = {r.id: r.in_degree_est for r in sketches.approx_top_referenced(edges, 20).collect()}
    assert len(got) == 20
    for i, n in got.items():
        assert abs(n - exact[i]) <= 0.02 * exact[i]
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert {i for i, n in exact.items() if n >= 1.1 * twentieth} <= set(got)


def test_top_targets_of_a_flat_graph_are_complete(spark):
    # 60,000 targets with two edges each, and 20 of them with a third one.
    ids = spark.range(60_000).select(F.concat(F.lit("t"), "id").alias("dst"), "id")
    edges = ids.union(ids).union(ids.where("id % 3000 = 7")).select("dst")
    got = {r.id: r.in_degree_est for r in sketches.approx_top_referenced(edges, 20).collect()}
    assert got == {f"t{i}": 3.0 for i in range(7, 60_000, 3000)}


def test_type_proposals_on_held_out_subjects(spark, data_dir):
    t = dump_triples(spark, f"{data_dir}/sf0.01")
    types = schema.subject_types(t).where(F.col("type").isNotNull())
    held = types.where(F.xxhash64("subject") % 5 == 0)
    # Hide the types of the held-out subjects, then predict them back.
    hidden = t.join(held.select("subject"), "subject", "left_anti").unionByName(
        t.join(held.select("subject"), "subject", "left_semi").where(~F.col("predicate").endswith("#type"))
    ).select(*TRIPLE_COLUMNS)
    proposed = predict_types(hidden).join(held, "subject")
    n = proposed.count()
    correct = proposed.where(F.col("predicted_type") == F.col("type")).count()
    base_rate = types.groupBy("type").count().agg(F.max("count")).first()[0] / types.count()
    assert n > 0 and correct / n > base_rate
