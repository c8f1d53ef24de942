"""Propose a type for untyped subjects from the properties they carry.

A Bernoulli naive Bayes model over property presence, trained on the typed
subjects.  Training is two aggregates (subjects per type, subjects per
(type, property)); scoring joins each untyped subject's properties to the
per-(type, property) weights, so only types that share at least one property
with a subject are ever scored for it.  Subjects with the same properties get
the same answer, so each set of properties is scored once, however many subjects
carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplegraph.model import TYPE_PROPERTY
from triplegraph.operators.schema import subject_types
from triplegraph.operators.subjects import with_property
from triplegraph.session import written


def subject_features(triples: DataFrame) -> DataFrame:
    """Distinct (subject, property) presence, the type property left out."""
    return (
        with_property(triples)
        .where(F.col("property") != TYPE_PROPERTY)
        .select("subject", "property")
        .distinct()
    )


def train_type_model(features: DataFrame, types: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Per-type constants and per-(type, property) weights of the model.

    ``constants(type, base, absent_weight)``: log prior plus the log
    probability of lacking every property, and the weight of a property never
    seen with the type.  ``weights(type, property, weight)``: log-odds of
    having the property.  A subject's score for a type is
    ``base + sum over its properties of weight`` (``absent_weight`` for
    properties the type never showed).
    """
    typed = types.where(F.col("type").isNotNull())
    # Two scalars, computed by distributed aggregates in one job.
    scalars = typed.agg(F.count("*").alias("n"), F.lit("typed").alias("name")).unionByName(
        features.agg(F.count_distinct("property").alias("n"), F.lit("vocabulary").alias("name"))
    )
    counts = {r["name"]: r["n"] for r in scalars.collect()}
    n_total, n_vocab = counts["typed"], counts["vocabulary"]
    per_type = typed.groupBy("type").agg(F.count("*").alias("n_type"))
    per_pair = features.join(typed, "subject").groupBy("type", "property").agg(F.count("*").alias("n_pair"))
    a = F.lit(smoothing)
    theta = (F.col("n_pair") + a) / (F.col("n_type") + 2 * a)
    theta0 = a / (F.col("n_type") + 2 * a)
    weights = per_pair.join(per_type, "type").select(
        "type", "property", theta.alias("theta"), theta0.alias("theta0")
    )
    seen = weights.groupBy("type").agg(
        F.sum(F.log1p(-F.col("theta"))).alias("seen_absent"), F.count("*").alias("n_seen")
    )
    constants = (
        per_type.join(seen, "type")
        .select(
            "type",
            (
                F.log(F.col("n_type") / F.lit(max(n_total, 1)))
                + F.col("seen_absent")
                + (F.lit(n_vocab) - F.col("n_seen")) * F.log1p(-theta0)
            ).alias("base"),
            (F.log(theta0) - F.log1p(-theta0)).alias("absent_weight"),
        )
    )
    return constants, weights.select(
        "type", "property", (F.log(F.col("theta")) - F.log1p(-F.col("theta"))).alias("weight")
    )


def predict_types(triples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Untyped subjects with a proposed type: ``(subject, predicted_type, score, n_properties)``.

    Candidates are the types that share a property with the subject; the score
    is the naive Bayes log-joint.  Subjects sharing no property with any typed
    subject get a null proposal.
    """
    triples = written(triples.select("subject", "predicate", "uri"), "typed-triples")
    features = written(subject_features(triples), "subject-properties")
    types = written(subject_types(triples), "subject-types")
    constants, weights = train_type_model(features, types, smoothing)
    untyped = types.where(F.col("type").isNull()).select("subject")
    carried = features.join(untyped, "subject").groupBy("subject").agg(F.array_sort(F.collect_set("property")).alias("properties"))
    carried = written(
        untyped.join(carried, "subject", "left").select("subject", F.coalesce("properties", F.array().cast("array<string>")).alias("properties")),
        "property-sets",
    )
    matched = (
        carried.select("properties").distinct().select("properties", F.explode("properties").alias("property"))
        .join(weights, "property").groupBy("properties", "type")
        .agg(F.sum("weight").alias("matched_weight"), F.count("*").alias("n_matched"))
    )
    score = F.col("base") + F.col("matched_weight") + (F.size("properties") - F.col("n_matched")) * F.col("absent_weight")
    best = written(
        matched.join(constants, "type").groupBy("properties").agg(F.max(F.struct(score.alias("score"), "type")).alias("best")), "best-types"
    )
    return carried.join(best, "properties", "left").select(
        "subject",
        F.col("best.type").alias("predicted_type"),
        F.col("best.score").alias("score"),
        F.size("properties").cast("bigint").alias("n_properties"),
    )
