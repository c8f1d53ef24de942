"""Data-quality profiles of a triple table.

Each report is a chain of native aggregates.  Counts of distinct values are
taken in two levels (first per key pair, then per key), so a hot predicate or
subject is reduced map-side and never sits whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplegraph.functions.terms import local_name
from triplegraph.model import TRIPLE_COLUMNS
from triplegraph.operators.graph import top_by
from triplegraph.operators.subjects import subject_sizes, with_property


def predicate_usage(triples: DataFrame) -> DataFrame:
    """Per predicate: triples, distinct subjects, and IRI / literal / blank objects."""
    per_subject = triples.groupBy("predicate", "subject").agg(
        F.count("*").alias("n"),
        F.count("uri").alias("n_iri"),
        F.count("datatype").alias("n_literal"),
        F.count_if(F.col("uri").isNull() & F.col("datatype").isNull()).alias("n_blank"),
    )
    return per_subject.groupBy("predicate").agg(
        F.sum("n").alias("n_triples"),
        F.count("*").alias("n_subjects"),
        F.sum("n_iri").alias("n_iri"),
        F.sum("n_literal").alias("n_literal"),
        F.sum("n_blank").alias("n_blank"),
    )


def literal_profile(triples: DataFrame) -> DataFrame:
    """Literals per (predicate, lang, datatype) with the longest value in code points."""
    return (
        triples.where(F.col("datatype").isNotNull())
        .groupBy("predicate", "lang", "datatype")
        .agg(F.count("*").alias("n_literals"), F.max(F.length("value")).alias("max_chars"))
    )


def duplicate_statements(triples: DataFrame) -> DataFrame:
    """Triples occurring at least twice, with their count (nulls compare equal)."""
    return triples.groupBy(*TRIPLE_COLUMNS).agg(F.count("*").alias("n")).where(F.col("n") >= 2)


def largest_subjects(triples: DataFrame, k: int = 20) -> DataFrame:
    """The k subjects with the most statements, ranked."""
    return top_by(subject_sizes(triples), "n_statements", "subject", k)


def local_name_collisions(triples: DataFrame) -> DataFrame:
    """Properties shared by predicates of several namespaces, with those predicates sorted."""
    pairs = with_property(triples.select("predicate")).select("property", "predicate").distinct()
    return (
        pairs.groupBy("property")
        .agg(F.count("*").cast("int").alias("n_predicates"), F.array_sort(F.collect_list("predicate")).alias("predicates"))
        .where(F.col("n_predicates") >= 2)
    )


def shared_local_names(triples: DataFrame) -> DataFrame:
    """Local names carried by several distinct subjects, with those subjects sorted.

    Subjects are made distinct before grouping, so each list holds one entry
    per namespace that publishes the name.
    """
    subjects = triples.select("subject").distinct().withColumn("local_name", local_name(F.col("subject")))
    return (
        subjects.groupBy("local_name")
        .agg(F.count("*").cast("int").alias("n_subjects"), F.array_sort(F.collect_list("subject")).alias("subjects"))
        .where(F.col("n_subjects") >= 2)
    )


def compare_statements(dump: DataFrame, uploads: DataFrame) -> DataFrame:
    """Distinct statements of both sources about what the uploads describe.

    Columns: those of a triple, in_dump and in_upload.  Only subjects and
    predicates that the uploads use take part.
    """
    described = uploads.select("subject", "predicate").distinct()
    marked = dump.join(described, ["subject", "predicate"], "left_semi").withColumn("upload", F.lit(False))
    both = marked.unionByName(uploads.withColumn("upload", F.lit(True)))
    return both.groupBy(*TRIPLE_COLUMNS).agg(F.bool_or(~F.col("upload")).alias("in_dump"), F.bool_or("upload").alias("in_upload"))


def source_overlap(compared: DataFrame) -> DataFrame:
    """Per subject and predicate: statements in both sources and in one only."""
    return compared.groupBy("subject", "predicate").agg(
        F.count_if(F.col("in_dump") & F.col("in_upload")).alias("n_shared"),
        F.count_if(~F.col("in_dump")).alias("n_upload_only"),
        F.count_if(~F.col("in_upload")).alias("n_dump_only"),
    )
