"""Entities merged, uploads checked against a dump, and hubs divided into bounded rows."""

import os

import pytest

from triplegraph.model import TRIPLE_COLUMNS
from triplegraph.operators import enrich, schema, subjects
from triplegraph.plans import reports
from triplegraph.plans.tables import dump_triples

XSD = "http://www.w3.org/2001/XMLSchema#string"
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
TRIPLE = "subject string, predicate string, uri string, value string, datatype string, lang string"


def _link(subject, predicate, uri):
    return (subject, predicate, uri, None, None, None)


def _text(subject, predicate, value):
    return (subject, predicate, None, value, XSD, None)


def _bag(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture(params=["odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(path, "nt_lines.parquet")):
        pytest.skip("no such tables folder")
    return path


def test_chained_matches_become_one_entity(spark):
    t = spark.createDataFrame([_link("c", "p", "Q1"), _text("b", "p", "x"), _text("b", "p", "x"), _link("z", "p", "Q9"), _link("a", "p", "a")], TRIPLE)
    pairs = spark.createDataFrame([("Q1", "c"), ("Q1", "b"), ("Q2", "b"), ("Q2", "a")], "external_subject string, subject string")
    got = enrich.merge_same_entities(t, pairs)
    want = [_link("a", "p", "a"), _text("a", "p", "x"), _text("a", "p", "x"), _link("z", "p", "Q9"), _link("a", "p", "a")]
    assert _bag(got) == sorted(want, key=str)


def test_merged_dump_equals_brute_force(spark, tables):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for item, subject in reports.match_entities(spark, tables).select("external_subject", "subject").collect():
        parent[root(item)] = root(subject)
    rows = [tuple(r) for r in dump_triples(spark, tables).collect()]
    described = {r[0] for r in rows}
    names = {}
    for x in list(parent):
        if x in described:
            names[root(x)] = min(x, names.get(root(x), x))
    name = lambda x: names[root(x)] if x in parent else x
    want = [(name(r[0]), r[1], name(r[2]), *r[3:]) for r in rows]
    assert _bag(reports.merge_same_entities(spark, tables).select(*TRIPLE_COLUMNS)) == sorted(want, key=str)


def test_no_fragment_exceeds_the_bound(spark):
    hub = [_text("hub", "p", "same")] * 57 + [_text("hub", "q", str(i)) for i in range(40)]
    t = spark.createDataFrame(hub + [_text("small", "p", "x")] * 10, TRIPLE)
    vertices = subjects.group_subjects(t, 10)
    assert _bag(subjects.explode_vertices(vertices).select("id", "property", "value")) == sorted(((r[0], r[1], r[3]) for r in t.collect()), key=str)
    (row,) = subjects.fragment_sizes(vertices, 10).collect()
    assert (row.id, row.n_objects, row.n_fragments) == ("hub", 97, len(row.fragment_objects))
    assert max(row.fragment_objects) <= 10 and sum(row.fragment_objects) == 97
    assert row.fragment_objects == sorted(row.fragment_objects, reverse=True)


def test_each_problem_of_an_upload_is_named(spark):
    known = schema.extract_schema(spark.createDataFrame([
        _link("s", TYPE, "Ship"), _link("s", "d/owner", "o"), _text("s", "d/name", "n"), _text("untyped", "d/name", "n"),
    ], TRIPLE))
    uploads = spark.createDataFrame([
        _link("u", TYPE, "Ship"), _text("u", "d/owner", "text"), _link("u", "d/name", "o"), _text("u", "d/age", "1"),
        _link("v", TYPE, "Car"), _text("w", "d/name", "n"), _text("w", "d/age", "1"),
    ], TRIPLE)
    assert _bag(schema.schema_problems(uploads, known)) == sorted([
        ("u", "Ship", "owner", "unexpected literal"), ("u", "Ship", "age", "unknown property"),
        ("v", "Car", "22-rdf-syntax-ns#type", "unknown type"), ("w", None, "age", "unknown property"),
    ], key=str)
