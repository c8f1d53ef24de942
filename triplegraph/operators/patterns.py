"""Questions to a graph, put as patterns of statements.

A pattern is ``(subject, predicate, object)``.  A term that starts with ``?`` is a
variable, any other text an IRI, and a :class:`Literal` a literal object.  An
answer gives every variable one value, so that each pattern becomes a statement.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplegraph.model import OBJECT_COLUMNS, XSD_STRING


class Literal(NamedTuple):
    value: str
    datatype: str = XSD_STRING
    lang: str | None = None


Term = str | Literal
Pattern = tuple[Term, Term, Term]

# What patterns without variables bind: only whether they hold.
_HOLDS = "?holds"


def is_variable(term: Term | None) -> bool:
    return isinstance(term, str) and term.startswith("?")


def match_patterns(triples: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """All distinct answers, with a column for every variable, named without its ``?``.

    A variable that stands for a subject or predicate anywhere is a string, the
    IRI.  One that stands only for objects is a struct of uri, value, datatype and
    lang, where either uri or the literal's fields are set.  Blank-node objects
    match nothing.  Patterns without any variable give a column ``holds``, true or
    without rows.

    Patterns are joined on the variables they share; the order in which they are
    given changes nothing.  One that adds no variable only filters, so it needs
    neither a distinct nor more rows.  Patterns that share no variable with the
    rest are answered by every combination, as the question then asks for that.
    ``triples`` is read once for each pattern, so it should be a stored table.
    """
    if not patterns:
        raise ValueError("a question needs at least one pattern")
    iris = {term for pattern in patterns for term in pattern[:2] if is_variable(term)}
    rest = [(_variables(pattern), pattern) for pattern in patterns]
    answers, bound = None, set()
    while rest:
        # Filters first, then patterns that share a variable.
        following = min(rest, key=lambda p: (not p[0] <= bound, not p[0] & bound, _HOLDS not in p[0]))
        rest.remove(following)
        variables, pattern = following
        found = _bindings(triples, pattern, iris)
        shared = [_column(v) for v in sorted(variables & bound)]
        if answers is None:
            answers = found.distinct()
        elif variables <= bound:
            answers = answers.join(found, shared, "left_semi")
        elif shared:
            answers = answers.join(found.distinct(), shared)
        else:
            answers = answers.crossJoin(found.distinct())
        bound |= variables
    return answers.drop(_column(_HOLDS)) if _HOLDS in bound and len(bound) > 1 else answers


def _column(variable: str) -> str:
    return variable[1:]


def _variables(pattern: Pattern) -> set[str]:
    return {term for term in pattern if is_variable(term)} or {_HOLDS}


def _bindings(triples: DataFrame, pattern: Pattern, iris: set[str]) -> DataFrame:
    """What one pattern gives its variables, repeats included."""
    subject, predicate, obj = pattern
    whole = F.struct(*OBJECT_COLUMNS)
    places = [(subject, F.col("subject")), (predicate, F.col("predicate"))]
    places.append((obj, whole if is_variable(obj) and obj not in iris else F.col("uri")))
    fits: Column = F.col("uri").isNotNull() | F.col("datatype").isNotNull()
    columns: dict[str, Column] = {}
    for term, column in places:
        if isinstance(term, Literal):
            for name, part in term._asdict().items():
                fits &= F.col(name).eqNullSafe(F.lit(part))
        elif not is_variable(term):
            fits &= column == term
        elif term in columns:
            fits &= columns[term] == column
        else:
            fits &= column.isNotNull()
            columns[term] = column
    columns = columns or {_HOLDS: F.lit(True)}
    return triples.where(fits).select(*[column.alias(_column(v)) for v, column in columns.items()])
