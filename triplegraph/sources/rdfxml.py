"""RDF/XML source: a folder of uploaded documents parsed in parallel.

Each document is one row (Spark's ``binaryFile`` listing) and is parsed once,
inside the task that holds it, by ``mapInPandas``; the work scales with the
number of documents.  A single document must fit in one task, so very large
dumps should be sharded into many files.  Bad documents are kept as status
rows instead of failing the job, so they can be quarantined.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree.ElementTree import ParseError

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplegraph.model import TRIPLE_COLUMNS
from triplegraph.sources.rdfxml_syntax import parse_document

PARSED_SCHEMA = (
    "path string, length bigint, parsed boolean, error string, subject string, predicate string, "
    "uri string, value string, datatype string, lang string"
)


def read_documents(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List documents as whole binary files: path, modified_at, length, content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )


# Rows per output frame: a document with many statements is emitted in
# several bounded frames rather than one.
_ROWS_PER_FRAME = 50_000


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = PARSED_SCHEMA.replace(",", "").split()[::2]
    rows: list[tuple] = []
    for batch in batches:
        for path, length, content in zip(batch["path"], batch["length"], batch["content"]):
            try:
                found = parse_document(bytes(content))
            except (ParseError, ValueError, LookupError, RecursionError) as exc:
                rows.append((path, length, False, f"{type(exc).__name__}: {exc}", *([None] * 6)))
                continue
            rows.append((path, length, True, None, *([None] * 6)))
            for t in found:
                rows.append((path, length, True, None, *t))
                if len(rows) >= _ROWS_PER_FRAME:
                    yield pd.DataFrame.from_records(rows, columns=columns)
                    rows = []
    if rows:
        yield pd.DataFrame.from_records(rows, columns=columns)


def parse_documents(documents: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Per document: one status row (``subject`` null) and one row per triple found.

    Blank-node subjects are already left out; duplicates within a document stay.
    A listing that Spark reads as fewer than ``min_partitions`` partitions (by
    default the number of cores), such as a small Parquet table, is spread first.
    """
    listing = documents.select("path", "length", "content")
    wanted = min_partitions or documents.sparkSession.sparkContext.defaultParallelism
    if not documents.isStreaming and listing.rdd.getNumPartitions() < wanted:
        listing = listing.repartition(wanted)
    return listing.mapInPandas(_parse_batches, PARSED_SCHEMA)


def document_triples(parsed: DataFrame) -> DataFrame:
    """The distinct triples of all parsed documents."""
    return parsed.where(F.col("subject").isNotNull()).select(*TRIPLE_COLUMNS).distinct()


def bad_documents(parsed: DataFrame) -> DataFrame:
    """Documents that are not well-formed UTF-8 XML or not valid RDF/XML."""
    return parsed.where(~F.col("parsed")).select("path", "length", "error")


def document_stats(parsed: DataFrame) -> DataFrame:
    """Per document: parsed or not, distinct triples and distinct subjects it yields."""
    per_triple = parsed.groupBy("path", *TRIPLE_COLUMNS).agg(F.bool_and("parsed").alias("parsed"))
    return per_triple.groupBy("path").agg(
        F.bool_and("parsed").alias("parsed"),
        F.count("subject").alias("n_triples"),
        F.count_distinct("subject").alias("n_subjects"),
    )


def read_rdfxml(documents: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Duplicate-free triples of a document listing; bad documents add nothing."""
    return document_triples(parse_documents(documents, min_partitions))
