"""Loading the input tables of a knowledge-graph build from one folder.

A tables folder holds one Parquet dataset per table (``<name>.parquet``):
``nt_lines`` (raw dump lines), ``ext_triples`` (external identifier dump),
``rdfxml_docs`` (document uploads), ``members`` and ``member_links`` (an
attributed graph).  Every table is read with a fixed schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplegraph.model import DOCUMENTS_SCHEMA, EXTERNAL_SCHEMA, RDF_TYPE, TRIPLE_COLUMNS
from triplegraph.operators.enrich import classify_values
from triplegraph.operators.inference import Rule
from triplegraph.session import deal_finely
from triplegraph.sources.ntriples import line_partitions, read_lines_table, triples

MEMBERS_SCHEMA = "id string, name string, age int, scores array<int>"
MEMBER_LINKS_SCHEMA = "src string, dst string, relationship string"

# Property of the external dump that holds identifiers of input subjects.
IDENTIFIER_PROPERTY = "http://ext.example.org/prop/P1"
# Property of the external dump that holds full subject IRIs.
SUBJECT_IRI_PROPERTY = "http://ext.example.org/prop/P7"

# Where the IRIs begin that blank nodes of the dump are given.
BLANK_NODE_IRIS = "http://kb.example.org/.well-known/genid/"

_DEF = "http://kb.example.org/def/"

# What the vocabulary of the dump says about its classes and properties.
VOCABULARY_RULES = [
    Rule(("?x", RDF_TYPE, _DEF + "Person"), ("?x", RDF_TYPE, _DEF + "Agent")),
    Rule(("?x", RDF_TYPE, _DEF + "Organization"), ("?x", RDF_TYPE, _DEF + "Agent")),
    Rule(("?x", _DEF + "creator", "?y"), ("?x", _DEF + "relatedTo", "?y")),
    Rule(("?x", _DEF + "creator", "?y"), ("?y", RDF_TYPE, _DEF + "Agent")),
    Rule(("?x", _DEF + "relatedTo", "?y"), ("?y", _DEF + "relatedTo", "?x")),
    Rule(("?x", _DEF + "hasMember", "?y"), ("?y", _DEF + "memberOf", "?x")),
    Rule(("?x", _DEF + "memberOf", "?y"), ("?y", _DEF + "hasMember", "?x")),
    Rule(("?x", "http://vocab.example.net/core/name", "?y"), ("?x", _DEF + "name", "?y")),
]

# Works by a person who knows someone, and what that someone is called.
FRIENDS_OF_CREATORS = [
    ("?work", _DEF + "creator", "?person"),
    ("?person", RDF_TYPE, _DEF + "Person"),
    ("?person", _DEF + "knows", "?friend"),
    ("?friend", _DEF + "name", "?name"),
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the N-Triples dump; what is made from them is dealt to tasks by their number."""
    lines = read_lines_table(spark, table_path(tables_dir, "nt_lines"))
    deal_finely(spark, line_partitions(lines))
    return lines


def dump_triples(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = tuple(TRIPLE_COLUMNS), copies: bool = True
) -> DataFrame:
    """The triples of the N-Triples dump, one per distinct parseable line.

    ``columns`` narrows the triple columns read, so the shuffle that removes
    copied lines carries only those.  ``copies=False`` saves that shuffle; it
    is for reports whose result copies can't change."""
    return triples(dump_lines(spark, tables_dir), copies, columns)


def external_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(EXTERNAL_SCHEMA).parquet(table_path(tables_dir, "ext_triples"))


def external_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The external dump typed as triples."""
    return classify_values(external_rows(spark, tables_dir))


def document_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(tables_dir, "rdfxml_docs"))


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MEMBERS_SCHEMA).parquet(table_path(tables_dir, "members"))


def member_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MEMBER_LINKS_SCHEMA).parquet(table_path(tables_dir, "member_links"))
