"""Table shapes and RDF vocabulary shared by every job.

Triples travel as flat columns: ``subject, predicate, uri, value, datatype, lang``.
An IRI object sets only ``uri``; a literal sets ``value`` (possibly null),
``datatype`` (never null) and maybe ``lang``; a blank-node object leaves all four
null.  Nested ``OBJECT`` structs are built only where a map of objects is stored
(the vertex table and its documents).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Standard RDF / XML Schema IRIs used for literal datatypes and typing.
RDF_NS = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDF_TYPE = RDF_NS + "type"
RDF_LANG_STRING = RDF_NS + "langString"
RDF_XML_LITERAL = RDF_NS + "XMLLiteral"
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"

# Local name of rdf:type: the text after the last '/' of its IRI.
TYPE_PROPERTY = "22-rdf-syntax-ns#type"

TRIPLE_COLUMNS = ["subject", "predicate", "uri", "value", "datatype", "lang"]
OBJECT_COLUMNS = ["uri", "value", "datatype", "lang"]

TRIPLES_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRIPLE_COLUMNS]
)

LITERAL = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("datatype", T.StringType(), True),
        T.StructField("lang", T.StringType(), True),
    ]
)
OBJECT = T.StructType(
    [T.StructField("uri", T.StringType(), True), T.StructField("literal", LITERAL, True)]
)
PROPERTIES = T.MapType(T.StringType(), T.ArrayType(OBJECT, True), True)

# The raw dump: one row per line read, possibly ingested more than once.
NT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

# An external identifier dump with columns taken by position.
EXTERNAL_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType(), True),
        T.StructField("property", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# A listing of uploaded documents, as Spark's binaryFile source gives it.
DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)
