"""Implied statements, graph patterns and search documents against plain versions."""

import itertools
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from triplegraph.model import TRIPLE_COLUMNS, XSD_STRING
from triplegraph.operators.inference import Rule, consequences, infer_statements
from triplegraph.operators.patterns import Literal, match_patterns
from triplegraph.plans import reports
from triplegraph.plans.tables import FRIENDS_OF_CREATORS, VOCABULARY_RULES, dump_triples
from triplegraph.sinks import search_documents as search

TRIPLE = ", ".join(f"{name} string" for name in TRIPLE_COLUMNS)


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def link(subject, predicate, uri):
    return (subject, predicate, uri, None, None, None)


def text(subject, predicate, value, lang=None):
    return (subject, predicate, None, value, XSD_STRING, lang)


def follow_rules(triples, rules):
    """Apply every rule to every new statement until nothing new follows."""
    known, fresh = set(triples), set(triples)
    while fresh:
        found = set()
        for t, rule in itertools.product(fresh, rules):
            (gs, gp, go), (s, p, o) = rule
            if gp != t[1] or not gs.startswith("?") and gs != t[0] or not go.startswith("?") and go != t[2]:
                continue
            values = {gs: (t[0], None, None, None), go: t[2:]}
            ends = [values.get(term, (term, None, None, None)) for term in (s, o)]
            if ends[0][0] is not None:
                found.add((ends[0][0], p, *ends[1]))
        fresh = found - known
        known |= fresh
    return known - set(triples)


def test_dump_implies_what_rules_add_step_by_step(spark, tables):
    stated = {tuple(r) for r in dump_triples(spark, tables).select(*TRIPLE_COLUMNS).collect()}
    got = [tuple(r) for r in reports.infer_statements(spark, tables).collect()]
    assert set(got) == follow_rules(stated, VOCABULARY_RULES) and len(got) == len(set(got)) > 0
    whole = spark.createDataFrame([*stated, *got], TRIPLE)
    assert infer_statements(whole, VOCABULARY_RULES).count() == 0


def test_chains_circles_and_constants_of_rules(spark):
    rules = [
        Rule(("?x", "p", "?y"), ("?y", "q", "?x")),
        Rule(("?x", "q", "A"), ("?x", "r", "B")),
        Rule(("?x", "r", "B"), ("A", "p", "?x")),
        Rule(("?x", "r", "?o"), ("?x", "s", "?o")),
        Rule(("?x", "s", "?o"), ("?x", "r", "?o")),
        Rule(("A", "s", "?o"), ("?o", "p", "A")),
    ]
    stated = [
        link("A", "p", "x"), link("x", "p", "A"), link("y", "p", "z"), text("A", "p", "A"), text("A", "s", "t", "en"),
        link("A", "s", "w"), link("v", "s", None), link("B", "r", "B"), link("A", "q", "A"), link("A", "q", "A"), link("n", "none", "A"),
    ]
    got = [tuple(r) for r in infer_statements(spark.createDataFrame(stated, TRIPLE), rules).collect()]
    assert set(got) == follow_rules(stated, rules) and len(got) == len(set(got))
    assert infer_statements(spark.createDataFrame([], TRIPLE), rules).count() == 0
    assert infer_statements(spark.createDataFrame(stated, TRIPLE), []).count() == 0


@pytest.mark.parametrize("rule", [
    Rule(("?x", "?p", "?y"), ("?x", "q", "?y")), Rule(("?x", "p", "?x"), ("?x", "q", "A")), Rule(("?x", "p", "A"), ("?x", "q", "?y")),
])
def test_rules_of_other_kinds_are_refused(rule):
    with pytest.raises(ValueError):
        consequences([rule])


def plain_answers(triples, patterns):
    """Try every statement for every pattern, one pattern after another."""
    answers = [{}]
    for pattern in patterns:
        further = []
        for known, t in itertools.product(answers, set(triples)):
            values = dict(known)
            ends = (link(None, None, t[0])[2:], link(None, None, t[1])[2:], t[2:])
            fits = t[2] is not None or t[4] is not None
            for term, value in zip(pattern, ends):
                if isinstance(term, Literal):
                    fits &= value == (None, *term)
                elif term.startswith("?"):
                    fits &= values.setdefault(term, value) == value
                else:
                    fits &= value[0] == term
            if fits:
                further.append(values)
        answers = further
    return {tuple(sorted((v[1:], value) for v, value in a.items())) for a in answers}


SMALL = [
    link("a", "knows", "b"), link("b", "knows", "a"), link("a", "knows", "a"), link("b", "knows", "c"), link("b", "knows", "c"),
    link("c", "knows", None), link("knows", "is", "knows"), text("a", "name", "Ana"), text("b", "name", "Ana"), text("c", "name", "Ana", "es"),
    text("c", "knows", "a"), text("a", "title", "Ana"), link("b", "title", "a"), text("c", "name", ""),
]


@pytest.mark.parametrize("patterns", [
    [("?x", "knows", "?y"), ("?y", "knows", "?z"), ("?x", "name", "?n")],
    [("?x", "knows", "?x")],
    [("?x", "?p", "?y"), ("?p", "is", "?p")],
    [("?x", "name", "?n"), ("?y", "title", "?n")],
    [("?x", "name", Literal("Ana", lang="es")), ("?y", "knows", "?x")],
    [("?x", "knows", "?o"), ("?y", "title", "?t")],
    [("a", "knows", "b"), ("?x", "name", "?n"), ("b", "knows", "a")],
    [("a", "knows", "nobody"), ("?x", "name", "?n")],
    [("?x", "?p", "?o"), ("?x", "knows", "b")],
])
def test_patterns_find_what_trying_everything_finds(spark, patterns):
    triples = spark.createDataFrame(SMALL, TRIPLE)
    expected = plain_answers(SMALL, patterns)
    iris = {term for p in patterns for term in p[:2]}
    for order in itertools.permutations(patterns):
        rows = match_patterns(triples, order).collect()
        got = [
            tuple(sorted((n, (v, None, None, None) if "?" + n in iris else tuple(v)) for n, v in r.asDict().items())) for r in rows
        ]
        assert set(got) == expected and len(got) == len(expected)


def test_patterns_without_variables_tell_whether_they_hold(spark):
    triples = spark.createDataFrame(SMALL, TRIPLE)
    assert [r.holds for r in match_patterns(triples, [("a", "knows", "b"), ("b", "knows", "c")]).collect()] == [True]
    assert match_patterns(triples, [("a", "knows", "b"), ("a", "knows", "c")]).count() == 0
    with pytest.raises(ValueError):
        match_patterns(triples, [])


def test_creators_friends_are_found(spark, tables):
    objects = defaultdict(set)
    for r in dump_triples(spark, tables).select(*TRIPLE_COLUMNS).collect():
        objects[r.subject, r.predicate].add(tuple(r)[2:])
    (_, creator, _), (_, kind, person), (_, knows, _), (_, name, _) = FRIENDS_OF_CREATORS
    expected = {
        (work, by, friend, *called[1:])
        for (work, predicate), makers in list(objects.items()) if predicate == creator
        for by, *_ in makers if by and any(o[0] == person for o in objects.get((by, kind), ()))
        for friend, *_ in objects.get((by, knows), ()) if friend
        for called in objects.get((friend, name), ()) if called[2] is not None
    }
    got = [tuple(r) for r in reports.match_graph_pattern(spark, tables).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_search_documents_are_bounded_and_replaced(spark, tmp_path):
    texts = spark.range(500).select(
        F.when(F.col("id") < 450, "hub").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("id"),
        F.concat(F.lit("p"), F.col("id") % 3).alias("property"), F.concat(F.lit("line\n  "), "id").alias("text"),
    )
    path = str(tmp_path / "documents")
    for _ in range(2):
        search.write_search_documents(search.search_documents(texts, max_texts=20), path)
    documents = spark.read.schema(search.DOCUMENTS_SCHEMA).json(path).collect()
    assert len({d.doc_id for d in documents}) == len(documents)
    assert max(sum(map(len, d.properties.values())) for d in documents) <= 20
    assert all(d.doc_id == d.id + "#0" for d in documents if d.id != "hub")
    assert sorted(search.read_search_texts(spark, path).collect()) == sorted(texts.collect())
