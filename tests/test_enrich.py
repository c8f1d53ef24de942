"""Identifier enrichment on a hand-made input with known answers."""

from triplegraph.operators import enrich
from triplegraph.operators.enrich import classify_values

XSD = "http://www.w3.org/2001/XMLSchema#string"


def _input(spark):
    rows = [(s, "http://e/p/name", None, "n", XSD, None) for s in ("http://e/r/A1", "http://other/A1", "http://e/r/A2")]
    return spark.createDataFrame(rows, "subject string, predicate string, uri string, value string, datatype string, lang string")


def _external(spark):
    rows = [
        ("http://x/Q1", "http://x/id", "A1"),
        ("http://x/Q1", "http://x/alias", "A1"),
        ("http://x/Q1", "http://x/born", "http://x/Q9"),
        ("http://x/Q2", "http://x/id", "A1"),
        ("http://x/Q3", "http://x/id", "a2"),
        ("http://x/Q4", "http://x/same", "http://e/r/A2"),
    ]
    return classify_values(spark.createDataFrame(rows, "item string, property string, value string"))


def test_matches_are_distinct_many_to_many_pairs(spark):
    pairs = {tuple(r) for r in enrich.match_entities(_input(spark), _external(spark)).collect()}
    assert pairs == {
        ("http://x/Q1", "http://e/r/A1"), ("http://x/Q1", "http://other/A1"),
        ("http://x/Q2", "http://e/r/A1"), ("http://x/Q2", "http://other/A1"),
    }


def test_enrichment_returns_only_new_triples(spark):
    new = enrich.enrich_by_identifier(_input(spark), _external(spark))
    assert new.count() == 8
    ids = new.where("subject = 'http://e/r/A1' and predicate = 'http://x/id'").count()
    assert ids == 2


def test_enrichments_append_in_order(spark):
    step = enrich.identifier_enrichment(_external(spark))
    assert enrich.apply_enrichments(_input(spark), []).count() == 3
    assert enrich.apply_enrichments(_input(spark), [step]).count() == 11
    assert enrich.apply_enrichments(_input(spark), [step, step]).count() == 19


def test_http_prefix_decides_iri(spark):
    rows = [("i", "p", v) for v in ("httpd-worker", "http", "HTTP://X", "urn:x", "", None)]
    x = classify_values(spark.createDataFrame(rows + [(None, "p", "v"), ("i", None, "v")], "item string, property string, value string"))
    got = sorted(((r.uri is not None), r.value or "", r.datatype or "") for r in x.collect())
    assert len(got) == 6
    assert sum(1 for g in got if g[0]) == 2
