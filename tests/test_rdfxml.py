"""RDF/XML documents: grammar cases, bad documents and per-document stats."""

from triplegraph.sources import rdfxml
from triplegraph.sources.rdfxml_syntax import parse_document

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"

F5 = b"""<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:d="http://e/def/">
  <rdf:Description rdf:about="http://e/r/A1">
    <d:name xml:lang="es">Ana</d:name>
    <d:name xml:lang="es">Ana</d:name>
    <d:age rdf:datatype="http://www.w3.org/2001/XMLSchema#integer">34</d:age>
    <d:knows rdf:resource="http://e/r/A2"/>
    <d:address rdf:nodeID="b1"/>
  </rdf:Description>
  <d:Person rdf:about="http://e/r/A2" d:name="Bo"/>
  <rdf:Description rdf:nodeID="b1"><d:city>Madrid</d:city></rdf:Description>
</rdf:RDF>"""

FEATURES = """<?xml version="1.0" encoding="utf-8"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:d="http://e/def/"
         xml:base="http://e/r/" xml:lang="pt-BR">
  <d:Thing rdf:about="X1">
    <d:label>Olá &lt;b&gt;</d:label>
    <d:plain xml:lang="">none</d:plain>
    <d:list><rdf:Seq rdf:about="L1"><rdf:li>one</rdf:li><rdf:li rdf:resource="X2"/></rdf:Seq></d:list>
    <d:addr rdf:parseType="Resource"><d:city>Lisboa</d:city></d:addr>
    <d:said rdf:ID="st1">hi</d:said>
    <d:nested><d:Thing rdf:about="X3"/></d:nested>
  </d:Thing>
  <rdf:Description rdf:ID="frag" d:code="7"/>
</rdf:RDF>""".encode("utf-8")


def _set(doc):
    return set(parse_document(doc))


def test_hand_traced_document():
    lang = RDF + "langString"
    assert _set(F5) == {
        ("http://e/r/A1", "http://e/def/name", None, "Ana", lang, "es"),
        ("http://e/r/A1", "http://e/def/age", None, "34", XSD + "integer", None),
        ("http://e/r/A1", "http://e/def/knows", "http://e/r/A2", None, None, None),
        ("http://e/r/A1", "http://e/def/address", None, None, None, None),
        ("http://e/r/A2", RDF + "type", "http://e/def/Person", None, None, None),
        ("http://e/r/A2", "http://e/def/name", None, "Bo", XSD + "string", None),
    }


def test_grammar_features():
    got = _set(FEATURES)
    lang = RDF + "langString"
    assert ("http://e/r/X1", "http://e/def/label", None, "Olá <b>", lang, "pt-BR") in got
    assert ("http://e/r/X1", "http://e/def/plain", None, "none", XSD + "string", None) in got
    assert ("http://e/r/L1", RDF + "_1", None, "one", lang, "pt-BR") in got
    assert ("http://e/r/L1", RDF + "_2", "http://e/r/X2", None, None, None) in got
    assert ("http://e/r/X1", "http://e/def/addr", None, None, None, None) in got
    assert ("http://e/r/X1", "http://e/def/nested", "http://e/r/X3", None, None, None) in got
    assert ("http://e/r/X3", RDF + "type", "http://e/def/Thing", None, None, None) in got
    assert ("http://e/r/#st1", RDF + "subject", "http://e/r/X1", None, None, None) in got
    assert ("http://e/r/#frag", "http://e/def/code", None, "7", lang, "pt-BR") in got
    assert not any(t[0].startswith("\u0000") for t in got)


def test_bad_documents_are_reported_not_fatal(spark):
    rows = [
        ("a.rdf", 1, F5),
        ("b.rdf", 1, F5[:-20]),
        ("c.rdf", 1, b"<rdf:RDF xmlns:rdf='http://www.w3.org/1999/02/22-rdf-syntax-ns#'><rdf:li/></rdf:RDF>"),
        ("d.rdf", 1, F5),
    ]
    docs = spark.createDataFrame(rows, "path string, length bigint, content binary")
    parsed = rdfxml.parse_documents(docs)
    assert sorted(r.path for r in rdfxml.bad_documents(parsed).collect()) == ["b.rdf", "c.rdf"]
    assert rdfxml.document_triples(parsed).count() == 6
    stats = {r.path: (r.parsed, r.n_triples, r.n_subjects) for r in rdfxml.document_stats(parsed).collect()}
    assert stats == {"a.rdf": (True, 6, 2), "b.rdf": (False, 0, 0), "c.rdf": (False, 0, 0), "d.rdf": (True, 6, 2)}


def _document(attributes: str, body: str) -> bytes:
    return (
        '<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:d="http://e/def/" '
        f"{attributes}>{body}</rdf:RDF>"
    ).encode("utf-8")


def test_iris_are_resolved_as_written():
    about = lambda base, iri: parse_document(_document(f'xml:base="{base}"', f'<d:T rdf:about="{iri}"/>'))[0][0]
    assert about("http://e/r/", "http://www.w3.org/2002/07/owl#") == "http://www.w3.org/2002/07/owl#"
    assert about("http://e/r/x#f", "") == "http://e/r/x"
    assert about("http://e/r/x", "../y?q") == "http://e/y?q"
    assert about("store://e/r/x", "y") == "store://e/r/y"
    named = parse_document(_document('xml:base="urn:x:doc"', '<d:T rdf:ID="a"/>'))
    assert named[0][0] == "urn:x:doc#a"


def test_markup_stays_escaped_and_prefixes_may_be_missing():
    found = parse_document(_document("", '<rdf:Description about="http://e/a"><d:n rdf:parseType="Literal">AT&amp;T</d:n></rdf:Description>'))
    assert [(t[0], t[3]) for t in found] == [("http://e/a", "AT&amp;T")]


def test_no_document_stops_the_others(spark):
    # Documents damaged on purpose, and one that is deep but valid.
    deep = "<d:T><d:p>" * 3000 + '<d:T rdf:about="http://e/last"/>' + "</d:p></d:T>" * 3000
    contents = {
        "iri": _document("", '<d:T rdf:about="http://[bad"/>'),
        "encoding": b"<?xml version='1.0' encoding='no-such'?>" + _document("", ""),
        "multibyte": b"<?xml version='1.0' encoding='utf-32'?>" + _document("", ""),
        "deep": _document("", deep),
        "good": F5,
    }
    docs = spark.createDataFrame([(k, len(v), v) for k, v in contents.items()], "path string, length bigint, content binary")
    parsed = rdfxml.parse_documents(docs, min_partitions=3)
    assert sorted(r.path for r in rdfxml.bad_documents(parsed).collect()) == ["encoding", "iri", "multibyte"]
    assert rdfxml.document_triples(parsed.where("path = 'deep'")).count() == 1
    assert rdfxml.document_triples(parsed.where("path = 'good'")).count() == 6


def test_xml_literals_take_their_exclusive_canonical_form():
    content = (
        '<rdf:Description about="http://e/a" xmlns:q="http://e/q" xmlns:unused="http://e/u">'
        '<d:first rdf:parseType="Literal"><b xmlns="http://e/x" z="1" a="&lt;">x<br/></b> and <q:i>y</q:i><!-- note --></d:first>'
        '<d:plain>text</d:plain>'
        '<d:second rdf:parseType="Literal"><q:i><d:n rdf:parseType="Literal">inner</d:n></q:i></d:second>'
        '<d:none rdf:parseType="Literal"/></rdf:Description>'
    )
    values = {t[1].rpartition("/")[2]: t[3] for t in parse_document(_document("", content))}
    assert values == {
        "first": '<b xmlns="http://e/x" a="&lt;" z="1">x<br></br></b> and <q:i xmlns:q="http://e/q">y</q:i><!-- note -->',
        "plain": "text",
        "second": f'<q:i xmlns:q="http://e/q"><d:n xmlns:d="http://e/def/" xmlns:rdf="{RDF}" rdf:parseType="Literal">inner</d:n></q:i>',
        "none": "",
    }
