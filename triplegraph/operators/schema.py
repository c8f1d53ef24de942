"""Schema inference: a type per subject and, per type, the union of its
subjects' properties flagged as literal-valued or not.

Everything is a native aggregate with a partial (map-side) phase, so a hub
subject's rows shrink to one row per property before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplegraph.model import TYPE_PROPERTY
from triplegraph.operators.subjects import with_property
from triplegraph.session import written


def subject_types(triples: DataFrame) -> DataFrame:
    """Each subject with its smallest rdf:type IRI (matched by local name), or null.

    A minimum over strings needs a sort-based aggregate, so the statements
    first collapse, by a hash-based count, to one row per subject and type
    (non-type statements to one null row per subject); only those few rows
    are then sorted for the minimum.  A plain distinct would be optimised away.
    """
    is_type = (F.col("property") == TYPE_PROPERTY) & F.col("uri").isNotNull()
    candidates = with_property(triples).select("subject", F.when(is_type, F.col("uri")).alias("type"))
    counted = candidates.groupBy("subject", "type").agg(F.count("*").alias("n"))
    return counted.groupBy("subject").agg(F.min(F.when(F.col("n") > 0, F.col("type"))).alias("type"))


def property_kinds(triples: DataFrame) -> DataFrame:
    """Per (subject, property): whether any object is a literal."""
    return with_property(triples).groupBy("subject", "property").agg(
        F.bool_or(F.col("datatype").isNotNull()).alias("has_literal")
    )


def subject_literals(triples: DataFrame) -> DataFrame:
    """Literal-only view: one row per literal triple with its property."""
    return with_property(triples).where(F.col("datatype").isNotNull()).select(
        "subject", "property", "value", "datatype", "lang"
    )


def extract_schema(triples: DataFrame) -> DataFrame:
    """One row per (type, property) with ``has_literal``; untyped subjects give type null."""
    kinds = property_kinds(triples)
    types = subject_types(triples)
    return kinds.join(types, "subject").groupBy("type", "property").agg(
        F.bool_or("has_literal").alias("has_literal")
    )


def type_counts(triples: DataFrame) -> DataFrame:
    """Subjects per inferred type, null type included."""
    return subject_types(triples).groupBy("type").agg(F.count("*").alias("n_subjects"))


def type_links(triples: DataFrame, edges: DataFrame) -> DataFrame:
    """How types link to each other: edges per source type, predicate and target type.

    Edges are counted per target before they meet the targets' types, so a
    resource that many edges point at is looked up a few times only.
    """
    types = written(subject_types(triples), "subject-types")
    sources = types.select(F.col("subject").alias("src"), F.col("type").alias("source_type"))
    targets = types.select(F.col("subject").alias("dst"), F.col("type").alias("target_type"))
    per_target = edges.join(sources, "src").groupBy("source_type", "entity", "dst").agg(F.count("*").alias("n"))
    return (
        per_target.join(targets, "dst", "left")
        .groupBy("source_type", F.col("entity").alias("predicate"), "target_type")
        .agg(F.sum("n").alias("n_edges"))
    )


def schema_problems(triples: DataFrame, known: DataFrame) -> DataFrame:
    """Properties of ``triples`` that don't fit the schema ``known`` (as ``extract_schema`` gives it).

    One row per subject and property with the first problem that applies: the
    subject's type is unknown, its type lacks the property, or the property
    holds no literals there but does so here.
    """
    expected = known.select(F.col("type").alias("t"), F.col("property").alias("p"), F.col("has_literal").alias("literals"))
    types = known.select(F.col("type").alias("known_type"), F.lit(True).alias("type_known")).distinct()
    problem = (
        F.when(F.col("type_known").isNull(), "unknown type")
        .when(F.col("literals").isNull(), "unknown property")
        .when(~F.col("literals") & F.col("has_literal"), "unexpected literal")
    )
    return (
        property_kinds(triples)
        .join(subject_types(triples), "subject")
        .join(types, F.col("type").eqNullSafe(F.col("known_type")), "left")
        .join(expected, F.col("type").eqNullSafe(F.col("t")) & (F.col("property") == F.col("p")), "left")
        .select("subject", "type", "property", problem.alias("problem"))
        .where("problem IS NOT NULL")
    )
