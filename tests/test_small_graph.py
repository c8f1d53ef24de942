"""Reports and jobs on a small invented graph whose answers were worked out by hand."""

from triplegraph.operators import enrich, profile, schema, subjects

XSD = "http://www.w3.org/2001/XMLSchema#string"
LANG = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
TYPE_NAME = "22-rdf-syntax-ns#type"
TRIPLE = "subject string, predicate string, uri string, value string, datatype string, lang string"

BOAT, CREW = "http://e/r/boat", "http://e/r/crew"


def _triples(spark):
    rows = [
        (BOAT, "http://e/def/name", None, "Åse", XSD, None),
        (BOAT, "http://e/def/name", None, "Åse", XSD, None),
        (BOAT, "http://e/def/label", None, "hello", LANG, "en"),
        (BOAT, TYPE, "http://e/def/Ship", None, None, None),
        (CREW, "http://e/def/sails", BOAT, None, None, None),
        (CREW, "http://e/def/name", None, "Al", XSD, None),
    ]
    return spark.createDataFrame(rows, TRIPLE)


def _external(spark):
    rows = [("http://x/Q1", "http://x/id", "boat"), ("http://x/Q2", "http://x/id", "nobody")]
    return enrich.classify_values(spark.createDataFrame(rows, "item string, property string, value string"))


def _bag(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def _sorted(rows):
    return sorted(rows, key=str)


def test_literal_profile(spark):
    got = profile.literal_profile(_triples(spark)).select("predicate", "lang", "datatype", "n_literals", "max_chars")
    assert _bag(got) == _sorted([("http://e/def/name", None, XSD, 3, 3), ("http://e/def/label", "en", LANG, 1, 5)])


def test_duplicate_statements(spark):
    got = profile.duplicate_statements(_triples(spark)).select("subject", "value", "n")
    assert _bag(got) == [(BOAT, "Åse", 2)]


def test_subject_literals_leave_out_links(spark):
    got = schema.subject_literals(_triples(spark)).select("subject", "property", "value", "lang")
    assert _bag(got) == _sorted(
        [(BOAT, "name", "Åse", None)] * 2 + [(BOAT, "label", "hello", "en"), (CREW, "name", "Al", None)]
    )


def test_statements_of_matched_subjects(spark):
    t = _triples(spark)
    matched = enrich.match_entities(t, _external(spark)).select("subject")
    got = subjects.subject_statements(t, matched)
    assert got.count() == 4 and {r.subject for r in got.collect()} == {BOAT}


def test_schema_after_enrichment(spark):
    enriched = enrich.apply_enrichments(_triples(spark), [enrich.identifier_enrichment(_external(spark))])
    got = schema.extract_schema(enriched).select("type", "property", "has_literal")
    ship = "http://e/def/Ship"
    assert _bag(got) == _sorted([
        (ship, "name", True), (ship, "label", True), (ship, "id", True), (ship, TYPE_NAME, False),
        (None, "sails", False), (None, "name", True),
    ])


def test_near_matches_fold_case_by_letter(spark):
    t = spark.createDataFrame([("http://e/r/ΟΔΟΣ", "http://e/def/name", None, "n", XSD, None)], TRIPLE)
    rows = [("i1", "P", " οδος "), ("i2", "P", "οδοσ"), ("i3", "P", "οδο"), ("i4", "P", "ΟΔΟΣ")]
    external = spark.createDataFrame(rows, "item string, property string, value string")
    got = enrich.unmatched_identifiers(t, external, "P").select("item", "near_match")
    assert _bag(got) == [("i1", True), ("i2", True), ("i3", False)]
