"""Grouping, schema inference and graph operators on small known graphs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplegraph.operators import components, enrich, graph, profile, schema, subjects

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
TYPE = RDF + "type"
XSD = "http://www.w3.org/2001/XMLSchema#string"
TRIPLES = "subject string, predicate string, uri string, value string, datatype string, lang string"


def _f4(spark):
    d, alt, r = "http://e/def/", "http://e/alt/", "http://e/r/"
    iri = lambda s, p, o: (s, p, o, None, None, None)
    lit = lambda s, p, v: (s, p, None, v, XSD, None)
    rows = [
        iri(r + "A1", TYPE, d + "Person"), lit(r + "A1", d + "name", "Ana"), lit(r + "A1", alt + "name", "Ana"),
        iri(r + "A1", d + "knows", r + "A2"), iri(r + "A2", TYPE, d + "Writer"), iri(r + "A2", TYPE, d + "Person"),
        lit(r + "A2", d + "knows", "someone"), lit(r + "A3", d + "name", "Cy"),
    ]
    return spark.createDataFrame(rows, "subject string, predicate string, uri string, value string, datatype string, lang string")


def test_grouping_merges_namespaces_and_keeps_duplicates(spark):
    v = subjects.group_subjects(_f4(spark)).collect()
    assert len(v) == 3
    a1 = next(r for r in v if r.id.endswith("A1"))
    assert len(a1.properties["name"]) == 2
    exploded = subjects.explode_vertices(subjects.group_subjects(_f4(spark)))
    assert exploded.count() == 8


def test_hub_subjects_split_into_bounded_fragments(spark):
    rows = [("http://e/hub", "http://e/p/has", f"http://e/m{i}", None, None, None) for i in range(50)]
    t = spark.createDataFrame(rows, "subject string, predicate string, uri string, value string, datatype string, lang string")
    v = subjects.group_subjects(t, max_objects_per_row=10)
    sizes = [sum(len(a) for a in r.properties.values()) for r in v.collect()]
    assert sum(sizes) == 50 and len(sizes) >= 5
    assert subjects.explode_vertices(v).count() == 50


def test_types_and_schema(spark):
    types = {r.subject.rsplit("/", 1)[1]: r.type for r in schema.subject_types(_f4(spark)).collect()}
    assert types == {"A1": "http://e/def/Person", "A2": "http://e/def/Person", "A3": None}
    rows = {(r.type, r.property): r.has_literal for r in schema.extract_schema(_f4(spark)).collect()}
    assert rows == {
        ("http://e/def/Person", "22-rdf-syntax-ns#type"): False,
        ("http://e/def/Person", "knows"): True,
        ("http://e/def/Person", "name"): True,
        (None, "name"): True,
    }


def test_edges_keep_dangling_targets(spark):
    e = graph.graph_edges(_f4(spark))
    assert e.count() == 4
    ids = _f4(spark).select(F.col("subject").alias("id")).distinct()
    assert graph.dangling_edges(e, ids).agg(F.sum("n_edges")).first()[0] == 3


def _papers(spark):
    v = spark.createDataFrame([("u", 2019), ("v", 2021), ("w", None)], "id string, year int")
    e = spark.createDataFrame(
        [("u", "v", "cites"), ("u", "w", "extends"), ("v", "w", "cites"), ("w", "u", "extends"), ("x", "u", "cites")],
        "src string, dst string, relationship string",
    )
    return graph.Graph(v, e)


def test_degrees_and_counts(spark):
    g = _papers(spark)
    assert {r.id: r.in_degree for r in graph.in_degrees(g.edges).collect()} == {"u": 2, "v": 1, "w": 2}
    assert graph.count_edges(g.edges, "relationship = 'cites'").first().edge_count == 3


@pytest.mark.parametrize(
    "initial, expected",
    [(None, {"u": 0.0346015, "v": 0.0198505, "w": 0.034651}), (1.0, {"u": 1.49005, "v": 0.505, "w": 1.00495})],
)
def test_two_pagerank_steps_by_hand(spark, initial, expected):
    ranked = graph.pagerank(_papers(spark), 0.01, 2, initial_rank=initial).vertices
    assert {r.id: r.pagerank for r in ranked.collect()} == pytest.approx(expected, abs=1e-9)


def test_pagerank_converges_to_the_fixed_point(spark, tmp_path):
    g = _papers(spark)
    got = {r.id: r.pagerank for r in graph.pagerank_until_converged(g, 0.15, str(tmp_path / "pr"), 1e-9).collect()}
    # u = p + c w, v = p + c u / 2, w = p + c (u / 2 + v)
    c = 0.85
    ranks = np.linalg.solve([[1, 0, -c], [-c / 2, 1, 0], [-c / 2, -c, 1]], [0.15] * 3)
    assert got == pytest.approx(dict(zip("uvw", ranks)), rel=1e-6)
    with pytest.raises(RuntimeError, match="did not converge"):
        graph.pagerank_until_converged(g, 0.15, str(tmp_path / "short"), 1e-9, max_iter=3)


def test_pagerank_of_a_small_cycle_needs_few_steps(spark, tmp_path):
    # Nothing leaves these cycles, so plain steps come nearer by 0.85 each and take about 100.
    links = [(0, 1), (1, 2), (2, 0), (0, 2)]
    edges = spark.createDataFrame([(f"v{a}", f"v{b}") for a, b in links], "src string, dst string")
    g = graph.Graph(edges.select(F.col("src").alias("id")).distinct(), edges)
    got = {r.id: r.pagerank for r in graph.pagerank_until_converged(g, 0.15, str(tmp_path / "pr"), 1e-6, max_iter=20).collect()}
    moves = np.zeros((3, 3))
    for a, b in links:
        moves[b, a] = 1 / sum(a == source for source, _ in links)
    ranks = np.linalg.solve(np.eye(3) - 0.85 * moves, np.full(3, 0.15))
    assert got == pytest.approx({f"v{i}": rank for i, rank in enumerate(ranks)}, rel=1e-6)


def test_literals_duplicates_and_matched_statements(spark, tmp_path):
    lit = lambda s, p, v, lang=None: (s, p, None, v, XSD, lang)
    a, b, p = "http://e/r/A1", "http://e/r/B2", "http://e/p/name"
    t = spark.createDataFrame([lit(a, p, "Ana"), lit(a, p, "Ana"), lit(b, p, "Bo", "en"), (a, p, b, None, None, None)], TRIPLES)
    assert sorted((r.subject, r.property, r.value) for r in schema.subject_literals(t).collect()) == [
        (a, "name", "Ana"), (a, "name", "Ana"), (b, "name", "Bo")
    ]
    repeated = profile.duplicate_statements(t).collect()
    assert len(repeated) == 1 and repeated[0].subject == a and repeated[0].value == "Ana"
    external = spark.createDataFrame([lit("http://x/Q1", "http://x/id", "B2"), lit("http://x/Q1", "http://x/size", "7")], TRIPLES)
    matched = enrich.match_entities(t, external).select("subject")
    assert [r.subject for r in subjects.subject_statements(t, matched).collect()] == [b]
    enriched = enrich.apply_enrichments(t, [enrich.identifier_enrichment(external)] * 2)
    assert enriched.count() == 4 + 2 + 2
    found = {(r.type, r.property) for r in schema.extract_schema(enriched).collect()}
    assert found == {(None, "name"), (None, "id"), (None, "size")}


def test_salting_hub_sources_changes_no_rank(spark, data_dir, tmp_path):
    from triplegraph.plans.tables import dump_triples

    t = dump_triples(spark, f"{data_dir}/sf0.01", ("subject", "predicate", "uri"))
    g = graph.Graph(t.select(F.col("subject").alias("id")).distinct(), graph.graph_edges(t))
    # hub_edges=1 salts every source with more than one edge.
    plain = graph.pagerank(g, 0.01, 3).vertices.select("id", F.col("pagerank").alias("plain"))
    salted = graph.pagerank(g, 0.01, 3, hub_edges=1).vertices.select("id", F.col("pagerank").alias("salted"))
    both = plain.join(salted, "id", "full")
    assert both.count() == plain.count()
    assert both.where(~(F.abs(F.col("plain") - F.col("salted")) <= 1e-12)).count() == 0
    converged = graph.pagerank_until_converged(g, 0.15, str(tmp_path / "pr"), 1e-6, hub_edges=2)
    reference = graph.pagerank_until_converged(g, 0.15, str(tmp_path / "pr-plain"), 1e-6)
    diff = converged.join(reference.withColumnRenamed("pagerank", "other"), "id")
    assert diff.count() == reference.count()
    assert diff.where(F.abs(F.col("pagerank") - F.col("other")) > 1e-6 * F.col("other")).count() == 0


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_the_edges_of_a_hub_source_are_split_over_tasks(spark):
    n = 60_000
    edges = spark.range(n, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(0)).cast("string").alias("src"), F.col("id").cast("string").alias("dst")
    )
    ids = spark.range(n).select(F.col("id").cast("string").alias("id"))
    before = {key: spark.conf.get(key) for key in SKEW_CONF}
    try:
        for key, value in SKEW_CONF.items():
            spark.conf.set(key, value)
        for joined in (graph.pagerank_edge_weights(edges, ids), graph._transitions(edges, ids, 8, 1_000)):
            assert joined.agg(F.count("*"), F.round(F.sum("weight"))).first() == (n, n // 3)
            counted = joined.groupBy("dst").count()
            counted.collect()
            assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_components_take_few_rounds_whatever_the_order_of_ids(spark, monkeypatch):
    ids = list(range(1_000))
    random.Random(1).shuffle(ids)
    written, tables = components.written, []
    monkeypatch.setattr(components, "written", lambda frame, name: tables.append(name) or written(frame, name))
    chain = [(f"{a:04}", f"{b:04}") for a, b in zip(ids, ids[1:])] + [("x", "y"), ("z", "y"), ("y", "x"), ("q", "q")]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(chain, "a string, b string")).collect()}
    assert found == {f"{i:04}": "0000" for i in ids} | {"x": "x", "y": "x", "z": "x"}
    # Two tables of least neighbours per round.
    assert tables.count("least-neighbours") <= 2 * 20
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
