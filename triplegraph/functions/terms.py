"""Column expressions over RDF terms.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplegraph.model import RDF_LANG_STRING, XSD_STRING

# One statement per line: subject IRI, predicate IRI, object term, then an
# optional graph term, optional '.', optional comment.  Groups: subject,
# predicate, object token.  Quantifiers are possessive so that literals tens of
# thousands of characters long match in linear time without deep recursion.
# The end is \z, as $ also matches before a final line or paragraph separator,
# which would then stay behind in the object token.
_IRI = r"<[^<>]++>"
_BLANK = r"_:[^\s<\"#]*[^\s<\"#.]"
# Escapes name code points up to 10FFFF; surrogates count only as a pair.
_HEX = "[0-9A-Fa-f]"
_ESCAPE = (
    r"\\(?:[tbnrf\"'\\]"
    rf"|u(?![dD][89A-Fa-f]){_HEX}{{4}}"
    rf"|u[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]{_HEX}{{2}}"
    rf"|U(?:0000(?![dD][89A-Fa-f])|000[1-9A-Fa-f]|0010){_HEX}{{4}})"
)
_LITERAL = r"\"(?:[^\"\\]++|" + _ESCAPE + r")*+\"(?:@[A-Za-z]++(?:-[A-Za-z0-9]++)*+|\^\^" + _IRI + r")?"
_REST = (
    r"\s*+<([^<>\x00]++)>\s*+("
    + _IRI + "|" + _BLANK + "|" + _LITERAL
    + r")\s*+(?:" + _IRI + "|" + _BLANK + r")?\s*+\.?\s*+(?:#.*)?\z"
)
STATEMENT_PATTERN = r"(?s)^\s*+<([^<>\x00]++)>" + _REST

# The same for lines whose subject may also be a blank node; the first group is
# the subject as written, with its brackets or its '_:'.
ANY_SUBJECT_PATTERN = r"(?s)^\s*+(<[^<>\x00]++>|_:[^\s<\"#\x00]*[^\s<\"#.\x00])" + _REST

# Replacement that lays the three groups out behind and between NUL, a
# character that the pattern does not allow in subject or predicate IRIs.  The
# leading NUL marks a line that matched, so one pass both tests and splits.
TERMS_REPLACEMENT = "\u0000$1\u0000$2\u0000$3"

# Lines that carry no statement and are skipped silently: empty or white
# space only, comments, and statements about blank nodes.
IGNORABLE_PATTERN = r"(?s)^\s*+(?:\z|#|_:)"

# Pieces of an escaped literal: surrogate pairs written as two \u escapes,
# single \u and \U code points, one-letter escapes, and plain runs.
_ESCAPE_PIECE = (
    r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
    r"|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[tbnrf\"'\\]|[^\\]++|\\"
)

# The characters that the one-letter N-Triples escapes stand for.
_SINGLE_ESCAPES = {
    "t": "\t",
    "b": "\b",
    "n": "\n",
    "r": "\r",
    "f": "\f",
    '"': '"',
    "'": "'",
    "\\": "\\",
}


def local_name(iri: Column) -> Column:
    """Text after the last '/'; the whole IRI if it has none, '' if it ends in '/'."""
    return F.substring_index(iri, "/", -1)


def namespace(iri: Column) -> Column:
    """Text up to and including the last '/'; '' if the IRI has none."""
    return F.substring(iri, F.lit(1), F.length(iri) - F.length(local_name(iri)))


def _decode_piece(piece: Column) -> Column:
    escapes = F.create_map(*[F.lit(x) for kv in _SINGLE_ESCAPES.items() for x in kv])
    return (
        F.when(
            piece.startswith("\\u") & (F.length(piece) == 12),
            F.decode(F.unhex(F.concat(F.substring(piece, 3, 4), F.substring(piece, 9, 4))), "UTF-16BE"),
        )
        .when(piece.startswith("\\u"), F.decode(F.unhex(F.substring(piece, 3, 4)), "UTF-16BE"))
        .when(piece.startswith("\\U"), F.decode(F.unhex(F.substring(piece, 3, 8)), "UTF-32"))
        .when(
            piece.startswith("\\") & (F.length(piece) == 2),
            F.try_element_at(escapes, F.substring(piece, 2, 1)),
        )
        .otherwise(piece)
    )


def unescape(raw: Column) -> Column:
    """Decode N-Triples string escapes; text without a backslash passes through."""
    pieces = F.regexp_extract_all(raw, F.lit(_ESCAPE_PIECE), 0)
    return F.when(raw.contains("\\"), F.array_join(F.transform(pieces, _decode_piece), ""))\
        .otherwise(raw)


def escape_literal(value: Column) -> Column:
    """Escape backslash, quote, line feed and carriage return, in that order."""
    out = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def object_columns(token: Column) -> list[Column]:
    """Type an object token as written in a line into uri, value, datatype, lang.

    ``<iri>`` sets uri; ``_:label`` leaves all four null; a quoted literal is
    decoded, and its datatype is the declared IRI, else rdf:langString when
    tagged, else xsd:string.
    """
    is_iri = token.startswith("<")
    is_literal = token.startswith('"')
    # A datatype IRI may contain quotes but no '<', a language tag neither.
    typed = is_literal & token.endswith(">")
    suffix = F.when(typed, F.concat(F.lit("^^<"), F.substring_index(token, "<", -1))).otherwise(F.substring_index(token, '"', -1))
    raw = F.substring(token, F.lit(2), F.length(token) - F.length(suffix) - 2)
    lang = F.when(suffix.startswith("@"), F.substring(suffix, F.lit(2), F.length(suffix)))
    declared = F.when(typed, F.substring(suffix, F.lit(4), F.length(suffix) - 4))
    datatype = F.coalesce(
        declared, F.when(lang.isNotNull(), F.lit(RDF_LANG_STRING)), F.lit(XSD_STRING)
    )
    return [
        F.when(is_iri, F.substring(token, F.lit(2), F.length(token) - 2)).alias("uri"),
        F.when(is_literal, unescape(raw)).alias("value"),
        F.when(is_literal, datatype).alias("datatype"),
        F.when(is_literal, lang).alias("lang"),
    ]


def classify_value(value: Column) -> list[Column]:
    """Type a plain text value: lower-case 'http' prefix means IRI, else a string literal."""
    is_iri = F.coalesce(value.startswith("http"), F.lit(False))
    return [
        F.when(is_iri, value).alias("uri"),
        F.when(~is_iri, value).alias("value"),
        F.when(~is_iri, F.lit(XSD_STRING)).alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
    ]


def render_object(uri: Column, value: Column, datatype: Column, lang: Column, blank_label: Column) -> Column:
    """N-Triples text of an object term; blank nodes take the given label."""
    literal = F.concat(
        F.lit('"'),
        escape_literal(F.coalesce(value, F.lit(""))),
        F.lit('"'),
        F.when(lang.isNotNull(), F.concat(F.lit("@"), lang))
        .when(datatype != XSD_STRING, F.concat(F.lit("^^<"), datatype, F.lit(">")))
        .otherwise(F.lit("")),
    )
    return (
        F.when(uri.isNotNull(), F.concat(F.lit("<"), uri, F.lit(">")))
        .when(datatype.isNotNull(), literal)
        .otherwise(F.concat(F.lit("_:"), blank_label))
    )


def object_struct(uri: Column, value: Column, datatype: Column, lang: Column) -> Column:
    """Nested object term ``struct<uri, literal struct<value, datatype, lang>>``."""
    literal = F.when(
        datatype.isNotNull(),
        F.struct(value.alias("value"), datatype.alias("datatype"), lang.alias("lang")),
    )
    return F.struct(uri.alias("uri"), literal.alias("literal"))
