"""Graph parts, suggestions, corrections and blank nodes against plain versions."""

import os

import pytest
from triplegraph.plans import reports
from triplegraph.plans.tables import dump_triples
from triplegraph.sources import ntriples


@pytest.fixture(params=["odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_parts_equal_a_plain_search(spark, tables):
    triples = [(r.subject, r.uri) for r in dump_triples(spark, tables).select("subject", "uri").collect()]
    near = {s: set() for s, _ in triples}
    for s, o in triples:
        if o in near:
            near[s].add(o)
            near[o].add(s)
    expected, seen = set(), set()
    for start in sorted(near):
        if start in seen:
            continue
        part, rest = {start}, [start]
        while rest:
            new = near[rest.pop()] - part
            part |= new
            rest += new
        seen |= part
        expected |= {(v, start, len(part)) for v in part}
    got = reports.separate_subgraphs(spark, tables).collect()
    assert {(r.id, r.part, r.n_vertices) for r in got} == expected and len(got) == len(expected)


def test_blank_nodes_keep_their_statements(spark, tables):
    key = ["file_name", "line_no"]
    kept = {(r.file_name, r.line_no): r for r in reports.keep_blank_nodes(spark, tables).collect()}
    plain = {(r.file_name, r.line_no): r for r in reports.read_ntriples(spark, tables).collect()}
    assert all(r.uri is not None or r.datatype is not None for r in kept.values())
    named = {k for k, r in kept.items() if "/.well-known/genid/" not in r.subject}
    assert named == set(plain) and len(kept) > len(plain)
    columns = ["subject", "predicate", "value", "datatype", "lang"]
    assert all([plain[k][c] for c in columns] == [kept[k][c] for c in columns] for k in plain)
    assert all(plain[k].uri == kept[k].uri for k in plain if plain[k].uri or plain[k].datatype)
    lines = [("f", 1, '_:a.b <http://e/p> _:c.'), ("g", 2, "_:a.b<http://e/p> _:c # end"), ("f", 3, "_: <http://e/p> _:c .")]
    made = ntriples.read_with_blank_nodes(spark.createDataFrame(lines, "file_name string, line_no bigint, value string"), "urn:b:")
    assert sorted((r.subject, r.uri) for r in made.select(*key, "subject", "uri").collect()) == [("urn:b:f#a.b", "urn:b:f#c"), ("urn:b:g#a.b", "urn:b:g#c")]
