"""Statements that follow from others by rules of a vocabulary.

A rule turns one statement into another.  Both are patterns with variables, so
``Rule(("?x", CREATOR, "?y"), ("?y", TYPE, AGENT))`` says that whatever is named as
a creator is an agent.  That covers classes within classes, properties within
properties, inverse and symmetric properties, domains and ranges.

As every rule looks at a single statement, all that ever follows from a statement,
through chains and circles of rules, is known from the rules alone.  It is worked
out once, before any data is read (``consequences``).  The data is then read in one
pass, without a join or a loop over the implied statements.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplegraph.model import OBJECT_COLUMNS, TRIPLE_COLUMNS
from triplegraph.operators.patterns import is_variable

# The two ends of the statement that others follow from.
SUBJECT, OBJECT = "?subject", "?object"


class Rule(NamedTuple):
    """``given`` and ``implied`` are (subject, predicate, object): IRIs or variables."""

    given: tuple[str, str, str]
    implied: tuple[str, str, str]


class Consequence(NamedTuple):
    """A statement that follows if each end in ``ends`` is the IRI beside it.

    ``linked`` asks that the object is an IRI, as it was made a subject on the way.
    """

    ends: frozenset[tuple[str, str]]
    linked: bool
    statement: tuple[str, str, str]


def _check(rule: Rule) -> None:
    (subject, predicate, obj), implied = rule
    if is_variable(predicate) or is_variable(implied[1]):
        raise ValueError(f"a rule names its predicates: {rule}")
    if is_variable(subject) and subject == obj:
        raise ValueError(f"a rule can't ask for a statement whose ends are equal: {rule}")
    if {term for term in implied if is_variable(term)} - {subject, obj}:
        raise ValueError(f"a rule implies nothing about variables that it isn't given: {rule}")


def _apply(rule: Rule, known: Consequence) -> Consequence | None:
    """What the rule makes of a statement, or None if it doesn't fit."""
    if rule.given[1] != known.statement[1]:
        return None
    ends, values = dict(known.ends), {}
    for term, value in ((rule.given[0], known.statement[0]), (rule.given[2], known.statement[2])):
        if is_variable(term):
            values[term] = value
        elif is_variable(value):
            if ends.setdefault(value, term) != term:
                return None
        elif value != term:
            return None
    subject, predicate, obj = (values.get(term, term) for term in rule.implied)
    return Consequence(frozenset(ends.items()), known.linked or subject == OBJECT, (subject, predicate, obj))


def consequences(rules: Sequence[Rule]) -> dict[str, list[Consequence]]:
    """For each predicate, all that follows from a statement with it."""
    for rule in rules:
        _check(rule)
    found = {}
    for predicate in sorted({rule.given[1] for rule in rules}):
        stated = Consequence(frozenset(), False, (SUBJECT, predicate, OBJECT))
        seen, fresh = {stated: None}, [stated]
        while fresh:
            known = fresh.pop()
            for rule in rules:
                further = _apply(rule, known)
                if further is not None and further not in seen:
                    seen[further] = None
                    fresh.append(further)
        found[predicate] = [c for c in seen if c.statement != stated.statement]
    return found


def _implied(consequence: Consequence) -> Column:
    """The implied statement as a struct, or null where it doesn't follow."""
    subject, predicate, obj = consequence.statement
    ends = {SUBJECT: F.col("subject"), OBJECT: F.col("uri")}
    if obj == OBJECT:
        parts = [F.col(name) for name in OBJECT_COLUMNS]
    else:
        parts = [ends.get(obj, F.lit(obj)), *[F.lit(None).cast("string")] * 3]
    values = [ends.get(subject, F.lit(subject)), F.lit(predicate), *parts]
    follows = F.col("uri").isNotNull() if consequence.linked else F.lit(True)
    for end, iri in consequence.ends:
        follows &= ends[end] == iri
    return F.when(follows, F.struct(*[v.alias(n) for v, n in zip(values, TRIPLE_COLUMNS)], F.lit(False).alias("stated")))


def infer_statements(triples: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The distinct statements that ``rules`` imply and ``triples`` doesn't hold.

    Objects are carried over as they are; only IRIs become subjects.  Stated and
    implied statements meet in one aggregate over whole statements, which is
    combined before its shuffle, so a statement implied by millions of others is
    no hot key.  Only statements that could be implied take part.
    """
    found = consequences(rules)
    targets = sorted({c.statement[1] for following in found.values() for c in following})
    stated = F.when(F.col("predicate").isin(targets), F.struct(*TRIPLE_COLUMNS, F.lit(True).alias("stated")))
    following = F.array(stated)
    for predicate, implied in found.items():
        following = F.when(F.col("predicate") == predicate, F.array(stated, *map(_implied, implied))).otherwise(following)
    return (
        triples.select(F.inline(F.array_compact(following)))
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.bool_or("stated").alias("stated"))
        .where(~F.col("stated"))
        .select(*TRIPLE_COLUMNS)
    )
